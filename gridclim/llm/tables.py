"""Shared DataFrame helpers for materialising, sampling and excluding documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from gridclim.frames import broadcast_if_small
from gridclim.runtime import checkpoint_with_count, new_scratch_path


def materialise_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, like a compressed checkpoint."""
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, independent of partitioning.

    Rows are prefiltered to about twice ``size`` to keep the final top-k small.
    """
    key_hash = shiftrightunsigned(xxhash64(key), 1)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash).limit(size)


def exclude_doc_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``, broadcasting ``excluded`` if small to avoid shuffling the texts."""
    ids = broadcast_if_small(
        *checkpoint_with_count(excluded.select("doc_id").toDF("unwanted_id"))
    )
    return documents.join(ids, documents["doc_id"] == ids["unwanted_id"], "left_anti")
