"""Allow or block URLs by host and path rules, using only DataFrame operations.

Both inputs may be large, so only one row per partition is broadcast. All strings with a given
prefix form an interval in sort order, and any two such intervals are nested or disjoint. Sorting
rules and URLs together and sweeping over them therefore finds every matching rule. Reversing the
labels makes host matching a prefix match too: ``www.example.com`` becomes ``com.example.www.``,
which starts with ``com.``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    inline,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    struct,
    translate,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from gridclim.frames import broadcast_if_small
from gridclim.operators.salting import ROWS_PER_SALT, HotKeySalts
from gridclim.runtime import checkpoint, checkpoint_with_aggregates

VERDICTS = ("allow", "block")

_RULES_TYPE = "array<struct<host: string, path: string, verdict: string>>"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Separates host and path in a composite key. It cannot occur in either.
_HOST_END = "#"


def create_rule_table(
    spark: SparkSession, rules: list[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a few (host, path, verdict) literals. Read long lists from files."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(inline(rows.cast(_RULES_TYPE)))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best ``rule`` and ``verdict`` for each ``url``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule takes precedence, then the longer host, then block
    over allow. If no rule matches, ``rule`` is null and ``default`` applies.

    Hosts are compared with A-Z lowercased but otherwise verbatim, including any port.
    A URL that is null or has no ``://`` has an empty host and path. Duplicate pages are preserved.
    A rule without a path matches all paths; one without a host or a known verdict is ignored.
    Other columns are ignored, and empty ``pages`` produces empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    valid_rules = checkpoint(_canonical_rules(rules))
    host, path = (
        regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    urls = pages.select(
        "page_id",
        _lower_ascii(coalesce(host, lit(""))).alias("host"),
        coalesce(path, lit("")).alias("path"),
    )

    # The first pass finds the rule hosts matching each URL; the second, the longest path per host.
    hosts = valid_rules.select(col("host_key").alias("key")).distinct()
    host_matches = match_prefixes(
        urls.withColumn("key", reversed_host(col("host"))),
        hosts.withColumn("value", lit(0)),
    )
    per_host = host_matches.select(
        *urls.columns,
        col("tick").alias("row"),
        explode_outer("stack.size").alias("host_size"),
    )
    host_key = left(reversed_host(col("host")), coalesce("host_size", lit(0)))
    path_matches = match_prefixes(
        per_host.withColumn("key", concat(host_key, lit(_HOST_END), "path")),
        valid_rules.select(
            concat("host_key", lit(_HOST_END), "path").alias("key"), "value"
        ),
    )
    longest_match = try_element_at("stack", lit(-1))["value"]
    return (
        path_matches.groupBy("row", *urls.columns)
        .agg(F.max(longest_match).alias("best"))
        .select(
            *urls.columns,
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def reversed_host(host: Column) -> Column:
    """Return the host's labels in reverse order, each followed by a dot."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def match_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column of all distinct prefixes that match each row's ``key``.

    A stack lists (``size``, ``value``) from the shortest prefix to the longest. Each row also gets
    a unique id, ``tick``. Rows are range-partitioned evenly, splitting hot keys where needed, and
    each partition is seeded with the last prefix from the preceding partitions.
    """
    prefix_events = _with_prefix_stacks(prefixes).select(
        "key", struct("key", "stack").alias("opened")
    )
    events = df.unionByName(prefix_events, allowMissingColumns=True)
    order = [col("key"), col("opened").isNull()]
    # Checkpoint to pin the partition and row ids, which could change on recomputation.
    partitioned, stats = checkpoint_with_aggregates(
        events.repartitionByRange(*order, xxhash64(*df.columns)).withColumns(
            {"stretch": spark_partition_id(), "tick": monotonically_increasing_id()}
        ),
        n_stretches=zeroifnull(F.max("stretch")) + 1,
    )
    preceding_partitions = Window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_prefixes = (
        partitioned.groupBy("stretch")
        .agg(F.max("opened").alias("opened"))
        .select("stretch", F.max("opened").over(preceding_partitions).alias("carried"))
    )
    window = (
        Window.partitionBy("stretch")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_prefix = coalesce(last("opened", ignorenulls=True).over(window), "carried")

    def is_matching_prefix(entry: Column) -> Column:
        return col("key").startswith(left("top.key", entry["size"]))

    return (
        partitioned.join(
            broadcast_if_small(seed_prefixes, stats["n_stretches"]), "stretch"
        )
        .withColumn("top", last_prefix)
        .filter(col("opened").isNull())
        .select(
            *df.columns,
            "tick",
            F.filter("top.stack", is_matching_prefix).alias("stack"),
        )
    )


def _with_prefix_stacks(prefixes: DataFrame) -> DataFrame:
    """Return each prefix with a ``stack`` of its ancestor prefixes and itself, shortest first."""
    candidates = prefixes.select(
        "key", explode(sequence(lit(1), length("key"))).alias("size")
    ).withColumn("head", left("key", "size"))
    salts = HotKeySalts.for_counts(
        candidates.groupBy("head").count(), ["head"], ROWS_PER_SALT
    )
    return (
        salts.left_join(candidates, prefixes.withColumnRenamed("key", "head"))
        .filter(col("value").isNotNull())
        .groupBy("key")
        .agg(sort_array(collect_list(struct("size", "value"))).alias("stack"))
    )


def _canonical_rules(rules: DataFrame) -> DataFrame:
    """Return one valid rule per ``host_key`` and ``path``; a higher ``value`` takes precedence."""
    normalised = rules.select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule_name = concat("host", "path")
    precedence = struct(
        length(rule_name).alias("rule_size"),
        length("host").alias("host_size"),
        rule_name.alias("rule"),
        "verdict",
    )
    return (
        normalised.filter(
            col("host").rlike(r"\A[^/?#]+\z") & col("verdict").isin(*VERDICTS)
        )
        .groupBy(reversed_host(col("host")).alias("host_key"), "path")
        .agg(F.max(precedence).alias("value"))
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
