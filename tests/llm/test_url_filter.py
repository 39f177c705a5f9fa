"""Test URL verdicts against a brute-force match of every rule to every URL. Hosts and paths are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, size, spark_partition_id

from gridclim.llm import queries
from gridclim.llm.url_filter import apply_url_rules, create_rule_table, match_prefixes
from tests.building import collect_sorted
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://A.B",
    "http://a.b?next=http://b.a/x",
    "http://ab.b#/x",
    "http://a.b:80/x",
    "http://.b/x\ny",
    "http://Ä.b./",
    "http://" + "a." * 300 + "b/" + "x" * 100_000,
]


def create_pages_df(spark, urls, page_ids=None):
    page_ids = pa.array(page_ids or range(len(urls)), pa.int64())
    pages = pa.table({"page_id": page_ids, "url": pa.array(urls, "string")})
    return with_conflicting_columns(spark.createDataFrame(pages))


def compute_reference_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "block"))[2:]


@pytest.mark.parametrize("n_stretches", [1, 23])
def test_nested_rules_match_across_partition_boundaries(spark, configure, n_stretches):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": n_stretches,
        }
    )
    rng = random.Random(1)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_labels))
        )

    def random_path(max_length):
        return ("/" + "".join(rng.choices("xy/😀", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (random_host(3), random_path(4), rng.choice(["allow", "block"]))
        for _ in range(70)
    ]
    urls = [
        *EDGE_CASE_URLS,
        *(f"https://{random_host(4)}{random_path(6)}?q" for _ in range(500)),
    ]
    verdicts_df = apply_url_rules(
        create_pages_df(spark, urls), create_rule_table(spark, rules), default="block"
    )
    expected = [
        (page_id, *compute_reference_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert collect_sorted(verdicts_df, *verdicts_df.columns) == expected


def test_handles_duplicate_pages_invalid_rules_and_empty_tables(spark):
    pages_df = create_pages_df(spark, ["http://a.b/x"] * 3, [1, 1, None])
    invalid_rules = [(None, "/", "allow"), ("a.b", "/x", "maybe"), ("", "", "block")]
    rules = [("A.B", None, "block"), *invalid_rules]
    verdicts = collect_sorted(
        apply_url_rules(pages_df, create_rule_table(spark, rules)), "page_id", "rule"
    )
    assert verdicts == [(None, "a.b"), (1, "a.b"), (1, "a.b")]
    assert (
        collect_sorted(
            apply_url_rules(pages_df, create_rule_table(spark, [])), "verdict"
        )
        == ["allow"] * 3
    )
    assert apply_url_rules(
        create_pages_df(spark, []), create_rule_table(spark, rules)
    ).isEmpty()


def test_hot_key_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    prefixes_df = spark.sql("SELECT 'ho' AS key, 1 AS value")
    matched_df = match_prefixes(
        spark.range(8000).withColumn("key", lit("hot")), prefixes_df
    )
    counts_df = (
        matched_df.where(size("stack") == 1).groupBy(spark_partition_id()).count()
    )
    assert (
        sum(collect_sorted(counts_df, "count")) == 8000
        and max(collect_sorted(counts_df, "count")) < 4000
    )


def test_sample_verdicts_match_sql_without_python_udfs_or_cross_joins(
    spark, medium_data, capsys
):
    verdicts_df = queries.url_verdicts(spark, medium_data)
    assert_same_rows(verdicts_df, run_sql(medium_data, queries.URL_VERDICTS_SQL))
    verdicts_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
