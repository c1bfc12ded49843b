"""Language identification for documents that may mix languages.

Each word is assumed to come from one language, with a likelihood based on its character n-grams.
Expectation-maximization (EM) estimates each document's language proportions. Languages are then
selected greedily, largest proportion first, while the penalized likelihood improves. A background
component accounts for words that fit none of the model's languages.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, get, lit

from tallyframe.columns import ColumnOrName
from tallyframe.llm.corpus import to_valid_utf8, unwrap_rows, wrap_rows
from tallyframe.llm.models import broadcast_model
from tallyframe.llm.ragged import lengths_to_offsets, iter_chunk_slices
from tallyframe.plans.staging import with_column_evaluated_once, stage

UNDETERMINED = "und"
NGRAM_ORDERS = 3
BUCKET_BITS = 17
BUCKETS = 2**BUCKET_BITS
# Fraction of each language's probability mass that is spread uniformly over all buckets.
SMOOTHING = 0.01
# The model needs 0.5 MB per language; more labels than this suggest the wrong label column.
MAX_LANGUAGES = 512
EM_STEPS, REFIT_STEPS = 10, 4
CHUNK_BYTES = 2**17

_MIXTURE_ARROW_TYPE = pa.list_(
    pa.struct([("lang", pa.string()), ("share", pa.float64())])
)
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model with `log_odds` against the background per language and bucket."""

    languages: list[str]
    log_odds: np.ndarray


def fit_language_model(
    docs: DataFrame, label: str = "lang", text: ColumnOrName = "text"
) -> LanguageModel:
    """Fit an n-gram model on labelled documents, ignoring null labels and texts with no letters.

    Counts are pre-aggregated in each task, and at most `BUCKETS` totals per language are collected
    to the driver.
    """
    letter_table_bc = broadcast_model(docs.sparkSession, _letter_table())

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_chunk_slices(texts, 8 * CHUNK_BYTES):
                    buckets, _, _ = _hash_ngrams(texts[chunk], letter_table_bc.value)
                    totals[language.as_py()] += np.bincount(
                        buckets.ravel(), minlength=BUCKETS
                    )
        for language, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts)
            columns = [
                pa.repeat(language, len(nonzero_buckets)),
                nonzero_buckets,
                counts[nonzero_buckets],
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "count"])

    labelled = docs.select(
        col(label).cast("string").alias("lang"), to_valid_utf8(text).alias("text")
    )
    partial_counts = labelled.dropna().mapInArrow(
        count_ngrams, "lang string, bucket bigint, count bigint"
    )
    counts = stage(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    if counts.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} different values")

    arrow_counts = counts.toArrow()
    languages = sorted(pc.unique(arrow_counts["lang"]).tolist())
    count_matrix = np.zeros((len(languages), BUCKETS))
    lang_idx = pc.index_in(
        arrow_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[lang_idx, arrow_counts["bucket"].to_numpy()] = arrow_counts[
        "count"
    ].to_numpy()
    odds = (1 - SMOOTHING) * BUCKETS * count_matrix / count_matrix.sum(
        axis=1, keepdims=True
    ) + SMOOTHING
    return LanguageModel(languages, np.log(odds).astype(np.float32))


def with_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: ColumnOrName = "text",
    penalty: float = 1.0,
) -> DataFrame:
    """Add or replace `lang_pred`, `score` (that language's share of the words) and `languages`.

    `languages` lists the selected languages and their shares in descending order. Each additional
    language must improve the log-likelihood by `penalty` * (1 + ln(word count)). Ties are broken
    alphabetically. A text that fits no language gets the closest one with a score of 0. Null texts
    and texts with no letters are `UNDETERMINED` with a score of 0, as is every text if the model
    has no languages. Each row is scored independently.
    """
    return unwrap_rows(
        _predict_languages(docs, model, text, penalty),
        "lang_pred",
        "score",
        "languages",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
    text: ColumnOrName = "text",
    penalty: float = 1.0,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` and scores at least `min_score`.

    `languages` defaults to all languages in the model. Null texts and texts with no letters are
    dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(to_valid_utf8(text).rlike(r"\p{L}"))
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = _predict_languages(docs, model, text, penalty)
    return unwrap_rows(
        predictions.filter(is_target_language & (col("score") >= min_score))
    )


def _predict_languages(
    docs: DataFrame, model: LanguageModel, text: ColumnOrName, penalty: float
) -> DataFrame:
    df = wrap_rows(docs, text=to_valid_utf8(text))
    df = with_column_evaluated_once(
        df, "languages", _language_mixture_column(docs.sparkSession, model, penalty)
    )
    top_language = get("languages", 0)
    return df.withColumns(
        {
            "lang_pred": coalesce(top_language["lang"], lit(UNDETERMINED)),
            "score": coalesce(top_language["share"], lit(0.0)),
        }
    )


def _language_mixture_column(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    model_bc = broadcast_model(spark, (model, _letter_table()))

    @arrow_udf("array<struct<lang: string, share: double>>")
    def infer_languages(texts: pa.Array) -> pa.Array:
        mixtures = []
        for chunk in iter_chunk_slices(texts, CHUNK_BYTES):
            mixtures += _infer_mixtures(texts[chunk], *model_bc.value, penalty)
        return pa.array(mixtures, _MIXTURE_ARROW_TYPE)

    return infer_languages("text")


def _infer_mixtures(
    texts: pa.Array, model: LanguageModel, letter_table: np.ndarray, penalty: float
) -> list[list[tuple[str, float]]]:
    buckets, word_starts, word_counts = _hash_ngrams(texts, letter_table)
    mixtures = [[] for _ in word_counts]
    if not (model.languages and len(word_starts)):
        return mixtures

    # The last row is the background. Average over n-gram orders so each letter counts once.
    log_odds = np.zeros((len(model.languages) + 1, len(word_starts)), np.float32)
    for lang_idx, bucket_log_odds in enumerate(model.log_odds):
        log_odds[lang_idx] = (
            np.add.reduceat(bucket_log_odds.take(buckets).sum(axis=0), word_starts)
            / NGRAM_ORDERS
        )
    # Clip so that the likelihood of a very long foreign word does not underflow to 0.
    likelihood = np.exp(np.maximum(log_odds - log_odds.max(axis=0), -30))

    weights, ranking = select_mixture(likelihood, word_counts[word_counts > 0], penalty)
    for doc_idx, doc_weights, doc_ranking in zip(
        np.flatnonzero(word_counts), weights.T.tolist(), ranking.T.tolist()
    ):
        candidates = [
            (model.languages[i], doc_weights[i])
            for i in doc_ranking
            if i < len(model.languages)
        ]
        selected = [
            (name, round(weight, 6)) for name, weight in candidates if weight > 0
        ]
        mixtures[doc_idx] = (
            sorted(selected, key=lambda entry: -entry[1]) or candidates[:1]
        )
    return mixtures


def select_mixture(
    likelihood: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's selected mixture weights and its ranking of components, best first.

    `likelihood` has shape (components, words). `word_counts` is the number of words per document.
    """
    uniform_weights = np.full(
        (len(likelihood), len(word_counts)), 1 / len(likelihood), np.float32
    )
    full_weights, _ = _run_em(likelihood, word_counts, uniform_weights, EM_STEPS)
    ranking = np.argsort(-full_weights, axis=0, kind="stable")
    component_ranks = np.argsort(ranking, axis=0)
    weights = np.zeros_like(uniform_weights)
    best_scores = np.full(len(word_counts), -np.inf)
    active_docs = np.arange(len(word_counts))
    for num_components in range(1, len(likelihood) + 1):
        init_weights = np.where(component_ranks < num_components, full_weights, 0)[
            :, active_docs
        ]
        steps = REFIT_STEPS if num_components > 1 else 0
        fitted_weights, scores = _run_em(
            likelihood, word_counts, init_weights / init_weights.sum(axis=0), steps
        )
        scores -= num_components * penalty * (1 + np.log(word_counts))
        improved = scores > best_scores[active_docs]
        active_docs = active_docs[improved]
        if not len(active_docs):
            break
        weights[:, active_docs], best_scores[active_docs] = (
            fitted_weights[:, improved],
            scores[improved],
        )
        likelihood = likelihood.compress(improved.repeat(word_counts), axis=1)
        word_counts = word_counts[improved]
    return weights, ranking


def _run_em(
    likelihood: np.ndarray, word_counts: np.ndarray, weights: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all documents at once and return their mixture weights and log-likelihoods."""
    doc_starts = lengths_to_offsets(word_counts)[:-1]
    for _ in range(steps):
        posterior = likelihood * weights.repeat(word_counts, axis=1)
        posterior /= posterior.sum(axis=0)
        weights = np.add.reduceat(posterior, doc_starts, axis=1)
        # Round negligible weights to 0, since arithmetic on subnormal numbers is very slow.
        weights = (weights / weights.sum(axis=0)).round(12)
    marginal = (likelihood * weights.repeat(word_counts, axis=1)).sum(axis=0)
    return weights, np.add.reduceat(np.log(marginal), doc_starts, dtype=np.float64)


def _hash_ngrams(
    texts: pa.Array, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hash buckets by n-gram order and position, word start offsets and words per text.

    Each position is a letter or an end-of-word marker. N-grams never cross word boundaries.
    """
    joined = " ".join(["", *texts.to_numpy(zero_copy_only=False), ""])
    code_points = letter_table.take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    )
    is_letter = code_points != 0
    word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:])
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    word_counts = np.diff(np.searchsorted(word_ends, text_offsets))

    code_points = code_points[1:][is_letter[1:] | is_letter[:-1]]
    follows_letter = np.roll(code_points, 1) != 0
    buckets = np.empty((NGRAM_ORDERS, len(code_points)), np.intp)
    hashes = np.zeros_like(code_points)
    for order in range(NGRAM_ORDERS):
        hashes = (
            np.roll(hashes, 1) * follows_letter + code_points + np.uint32(order << 24)
        ) * _HASH_MULTIPLIER
        buckets[order] = hashes >> (32 - BUCKET_BITS)
    return buckets, np.flatnonzero(~follows_letter), word_counts


def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and non-letters to 0."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.char.isalpha(characters)
    table = np.zeros(len(characters), np.uint32)
    table[is_letter] = np.char.lower(characters[is_letter]).astype("U1").view(np.uint32)
    return table
