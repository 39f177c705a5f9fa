"""Builders for small test corpora. All prose, names, addresses and keys are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu ä ñe".split()
_ENDINGS = ["", "l", "ns", "rt"]
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in ["", *_SYLLABLES] for c in _ENDINGS
]
random.Random(0).shuffle(VOCABULARY)
_ZIPF_WEIGHTS = [1 / (rank + 5) for rank in range(len(VOCABULARY))]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "one",
    "It's ÉCOLE, İstanbul ΟΔΟΣ straße!! we'LL 12.5% <|endoftext|>x<|ENDOFTEXT|> a<|startoftext|>",
    "é ́a b c\u0085d\x1ce \x00 \x7f 漢字。かな 👩‍👩‍👧 ×÷ ªµº   ­",
    "line\nline\n\n \n \nline \n#*$%&|<> ...a a... ''s",
    "x" * 3000,
    "again and " * 60_000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "count fingerprint score label key stack pool start ids root first stratum counts leaks spans "
    "host path sha1 n_bytes row order draw unwanted_id tick stretch pre_token"
).split()


def prose(n_words: int, seed: int) -> str:
    """Generate sentences and lines with Zipf-distributed word frequencies, as in natural language."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, _ZIPF_WEIGHTS, k=n_words)
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def junk(n_words: int, seed: int) -> str:
    return " ".join(word + "###" for word in prose(n_words, seed).split())


def create_documents_df(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create a documents DataFrame with conflicting column names; ``ids`` default to 0, 1, 2, ..."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("clash")))


def create_labels_df(
    spark: SparkSession, labels: Iterable, ids: Iterable | None = None
) -> DataFrame:
    labels = pa.array(labels, pa.int32())
    ids = pa.array(range(len(labels)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "label": labels}))


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }
