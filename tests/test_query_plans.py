"""Test the query plan properties that jobs need to scale to large tables."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from mirrorline.execution import get_shared_dir, repartition_by_workload
from mirrorline.operators.deliveries import get_current_urls
from mirrorline.operators.outcomes import failed_lines, with_outcomes
from mirrorline.operators.running import with_row_number
from mirrorline.queries import catalog, manifests, request_log

# Disable automatic broadcast joins and lower the AQE thresholds so a few rows count as a skewed partition.
LARGE_TABLE_SETTINGS = {
    "autoBroadcastJoinThreshold": -1,
    "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "adaptive.advisoryPartitionSizeInBytes": "1k",
    "adaptive.forceOptimizeSkewedJoin": False,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(f"spark.sql.{key}") for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(f"spark.sql.{key}", value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(f"spark.sql.{key}", value)


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_row_numbering_splits_large_group_across_partitions(spark):
    lines_df = spark.range(2_000_000).selectExpr(
        "string(id DIV 2000000) AS manifest", "id AS line_no"
    )
    with settings(spark, {"adaptive.coalescePartitions.enabled": False}):
        assert (
            max_partition_fraction(
                with_row_number(lines_df, ["manifest"], "line_no", "url_no").filter(
                    "url_no > 0"
                )
            )
            < 0.3
        )


def test_skewed_delivery_is_split_when_lookup_cannot_be_broadcast(spark):
    lines_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, string(id), 'huge') AS manifest",
        "make_timestamp_ntz(2024, 7, 1, int(id < 0), 0, 0) AS delivered_at",
        "id AS line_no",
        "string(id) AS line",
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert max_partition_fraction(get_current_urls(lines_df)) < 0.3


@pytest.mark.parametrize("look_up", [failed_lines, with_outcomes])
def test_outcome_lookup_uses_skew_join_for_hot_url(spark, plan_of, look_up):
    urls_df = spark.range(100_000, numPartitions=8).selectExpr(
        "hex(id) AS manifest", "hex(id DIV 99000 * id) AS url"
    )
    outcomes_df = spark.range(100).selectExpr(
        "hex(id) AS url", "'failed' AS status", "3 AS attempts", "'gone' AS error"
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = look_up(urls_df, outcomes_df)
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)


def test_repartition_is_preserved_after_aggregation_on_same_keys(spark):
    assert (
        max_partition_fraction(
            repartition_by_workload(
                spark.range(1_000).selectExpr("string(id) AS path").distinct(), "path"
            )
        )
        < 0.3
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
