"""Test checkpointing, parallel execution and helpers for large or skewed inputs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, row_number, spark_partition_id

from gridclim.operators.ordering import number_rows
from gridclim.operators.salting import HotKeySalts
from gridclim.runtime import (
    CHECKPOINT_SETTING,
    checkpoint,
    run_in_parallel,
    get_shared_folder,
)
from tests.building import collect_sorted
from tests.comparing import assert_same_rows


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_in_parallel_preserves_result_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(5).count, lambda: "quick") == [5, "quick"]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(5).count, lambda: 1 / 0)


def test_number_rows_distributes_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "IF(id % 3 > 0, 7, id % 50) AS key", "id * 7 % 3001 AS at"
    )
    numbered_df = number_rows(df, ["key"], ["at"], "position", "size")

    window = Window.partitionBy("key")
    position = row_number().over(window.orderBy("at")).cast("long")
    expected_df = df.withColumns(
        {"position": position, "size": count("*").over(window)}
    )
    assert_same_rows(numbered_df.select(*expected_df.columns), expected_df)
    assert (
        numbered_df.filter("key = 7").select(spark_partition_id()).distinct().count()
        > 3
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(3000).selectExpr(
        "IF(id % 3 > 0, 7, nullif(id % 50, 0)) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    salts = HotKeySalts.for_counts(df.groupBy("key").count(), ["key"], rows_per_salt=50)
    joined_df = salts.left_join(df, lookup_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert (
        max(collect_sorted(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 750
    )
