"""Cleaning, holdout splitting and training-set sampling for labels (``doc_id``, ``label``)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from gridclim.llm.tables import bounded_sample, materialise_as_parquet
from gridclim.llm.tasks import select_id_and_text


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text bytes for a classifier's training sample."""

    documents: int = 30_000
    text_bytes: int = 128 << 20


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are never held out."""
    id_col = col(doc_id) if isinstance(doc_id, str) else doc_id
    return (crc32(id_col.cast("string")) % 5).eqNullSafe(0)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 label per document, dropping invalid and conflicting labels."""
    return (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Materialise a random sample with untruncated ``text``, ``label`` and the sort key ``draw``.

    Texts are deduplicated so that a heavily repeated one cannot dominate training.
    """
    sampled_labels = bounded_sample(
        clean_labels(labels), col("doc_id"), limit.documents
    )
    texts = (
        select_id_and_text(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
    sample = materialise_as_parquet(
        texts.distinct().withColumn("draw", xxhash64("text", "label")), "sample"
    )
    sizes = (
        sample.select("draw", octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    keys_over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > limit.text_bytes
    ]
    return (
        sample.filter(col("draw") < int(keys_over_limit[0]))
        if len(keys_over_limit)
        else sample
    )


def collect_examples(
    sample: DataFrame, encoded_col: Column
) -> tuple[list[np.ndarray], np.ndarray]:
    """Encode the sample on the executors and collect the arrays and labels, ordered by ``draw``."""
    table = sample.select("draw", "label", encoded_col.alias("encoded")).toArrow()
    examples = [example.values.to_numpy() for example in table["encoded"]]
    order = np.argsort(table["draw"].to_numpy())
    return [examples[i] for i in order], table["label"].to_numpy()[order]
