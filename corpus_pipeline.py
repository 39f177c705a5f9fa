"""Build training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes a session, the previous stage's output, and the data directory containing the labels
and benchmark. Every stage except the last preserves its input columns, regardless of their names.
Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from gridclim.llm import queries
from gridclim.llm.decontamination import decontaminate
from gridclim.llm.packing import assemble_sequences, pack_documents
from gridclim.llm.pii import PiiModel
from gridclim.llm.quality_classifier import QualityModel
from gridclim.llm.simhash import drop_near_duplicates
from gridclim.llm.tables import materialise_as_parquet
from gridclim.llm.tokenizer import resolve_tokenizer_path
from gridclim.runtime import session_builder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality classifier's threshold.

    Null and empty texts are scored normally, and duplicate rows are kept or dropped together. If
    there are no training labels, all rows are kept.
    """
    model = QualityModel.train(docs, queries.training_labels(spark, sf_dir, "quality"))
    return docs.filter(model.score() >= queries.QUALITY_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each near-duplicate cluster.

    Null and empty texts form one cluster. A row with a null ID is kept only if every ID in its
    cluster is null. Distinct texts are kept even if they share an ID.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, queries.load(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and nulls."""
    redacted = when(col("text").isNotNull(), PiiModel.for_corpus(docs).redact())
    docs = docs.withColumn("text", redacted)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into one row per chunk of token IDs. Null text counts as empty."""
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER)
    chunks = pack_documents(
        docs, tokenizer_path, queries.SEQUENCE_TOKENS, queries.END_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materialising each result in the shared directory."""
    docs = queries.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, one per row")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
