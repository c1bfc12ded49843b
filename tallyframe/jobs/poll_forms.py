"""Poll answers pivoted to one row per submitted form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.jobs.publishing import open_output
from tallyframe.operators.reshaping import pivot, find_duplicate_cell_rows
from tallyframe.plans.staging import staged
from tallyframe.sources.output import Output
from tallyframe.sources.tables import read_validated_table

QUESTIONS = ("purpose", "frequency", "helmet", "recommend", "wish")


def pivot_answers_strict(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the poll with one column per question, rejecting forms with duplicate answers."""
    target = open_output(spark, output)
    publish_forms(read_validated_table(spark, data_dir, "poll_answers"), target, strict)
    return target.read("forms")


def publish_forms(answers: DataFrame, target: Output, strict: bool = False) -> None:
    """Publish the pivoted `forms`, and `repeated_answers` for review.

    If `strict`, a form with multiple answers to one question raises an error. Exact duplicate
    rows are dropped first, so they count as a single answer.
    """
    relevant_answers = answers.filter(col("question").isin(*QUESTIONS))
    with staged(relevant_answers.distinct()) as deduped, target.run() as run:
        forms = pivot(deduped, "response_id", "question", "answer", QUESTIONS, strict)
        run.write("forms", forms)
        duplicate_answers = find_duplicate_cell_rows(deduped, "response_id", "question")
        run.write("repeated_answers", duplicate_answers)


PIVOT_ANSWERS_STRICT_SQL = """
SELECT response_id, refused,
       CASE WHEN NOT refused THEN COLUMNS(* EXCLUDE (response_id, refused)) END
FROM (
    SELECT response_id, count(*) > count(DISTINCT question) AS refused,
           max(answer) FILTER (question = 'purpose') AS purpose,
           max(answer) FILTER (question = 'frequency') AS frequency,
           max(answer) FILTER (question = 'helmet') AS helmet,
           max(answer) FILTER (question = 'recommend') AS recommend,
           max(answer) FILTER (question = 'wish') AS wish
    FROM (SELECT DISTINCT * FROM poll_answers)
    WHERE question IN ('purpose', 'frequency', 'helmet', 'recommend', 'wish') GROUP BY response_id)
"""
