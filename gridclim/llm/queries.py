"""Queries that run each operator with production settings, given a session and a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from gridclim.llm import pii_patterns
from gridclim.llm.decontamination import find_leaks
from gridclim.llm.labels import is_held_out
from gridclim.llm.packing import pack_documents
from gridclim.llm.pii import PiiModel
from gridclim.llm.quality_classifier import QualityModel
from gridclim.llm.quality_rules import apply_rules
from gridclim.llm.simhash import near_duplicate_groups
from gridclim.llm.token_counts import count_tokens
from gridclim.llm.tokenizer import resolve_tokenizer_path
from gridclim.llm.toxicity import ToxicityModel
from gridclim.llm.url_filter import apply_url_rules, create_rule_table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2
TOKEN_LIMIT = 2048
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Brute-force DuckDB equivalent of ``url_verdicts`` that checks every rule against every URL.
URL_VERDICTS_SQL = f"""
    WITH urls AS (
        SELECT page_id,
            translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages
    ), rules (rule_host, rule_path, rule_verdict) AS (VALUES {", ".join(map(repr, URL_RULES))})
    SELECT page_id, host, path,
        arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
        coalesce(arg_max(rule_verdict, length(rule_host || rule_path)), 'allow') AS verdict
    FROM urls
    LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    GROUP BY page_id, host, path
"""


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def load_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return load(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return load_labels(spark, data_dir, label_col).filter(~is_held_out())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token ID checksum."""
    documents = load(spark, data_dir, "documents")
    chunks = pack_documents(
        documents, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the token limit."""
    counts = count_tokens(
        load(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% held-out split."""
    documents = load(spark, data_dir, "documents")
    model = ToxicityModel.train(documents, training_labels(spark, data_dir, "toxic"))
    return _predict(documents, model.score(), TOXICITY_THRESHOLD)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    documents = load(spark, data_dir, "documents")
    verdicts = apply_rules(
        documents, load_labels(spark, data_dir, "quality"), stratum="lang"
    )
    return verdicts.drop("n_lines")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, with the supporting evidence."""
    return find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the regex spans."""
    documents = load(spark, data_dir, "documents")
    doc_spans = documents.select(
        "doc_id", PiiModel.for_corpus(documents).spans().alias("spans")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return doc_spans.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_patterns.KINDS
        ),
        sha2(format_spans(filter_spans(*pii_patterns.KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best matching rule and verdict for each page's URL. Unmatched URLs are allowed."""
    return apply_url_rules(
        load(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    documents = load(spark, data_dir, "documents")
    groups = near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% held-out split."""
    documents = load(spark, data_dir, "documents")
    model = QualityModel.train(documents, training_labels(spark, data_dir, "quality"))
    return _predict(documents, model.score(), QUALITY_THRESHOLD)


def _predict(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
