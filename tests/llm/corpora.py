"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tallyframe.llm.bpe import DEFAULT_TOKENIZER
from tallyframe.llm.corpus import DOCUMENTS
from tests.support import table

SYLLABLES = {
    "aa": "ka ko mi na ri su ta yo".split(),
    "bb": "sch ung ver keit lich ein über zw".split(),
    "cc": "пра ло ве ни сто ду жи ка".split(),
}
# Names that collide with intermediate and output columns, plus two that require quoting.
CLASHING_NAMES = (
    """row id key salt digest winner copies copy count rate draw score languages
    fingerprint words size weight start length shuffle_key _salt a.b c`d""".split()
)


def generate_text(seed: int, num_words: int = 60, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "1 2 3",
    "\0",
    "É e\u0301 🙂\u00a0ß",
    generate_text(0, 70_000),
]


def documents(spark, texts, ids=None, lang=None, source=None) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, lang, source, text and len(text) or None)
        for doc_id, text in zip(ids, texts)
    ]
    return table(spark, DOCUMENTS, rows)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    extra_columns = [lit(f"own {name}").alias(name) for name in CLASHING_NAMES]
    return docs.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("value"))


def read_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def store(data_dir: Path, df: DataFrame, name: str = "documents") -> str:
    df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def index_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def arrow_texts(texts) -> pa.Array:
    return pa.array([text or "" for text in texts], pa.string())


def assert_native_plan(plan: str) -> None:
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
