"""Test the physical plan properties that the reports rely on at scale."""

import contextlib
import io
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from wiretally.operators import itemsets
from wiretally.operators.joins import join_aggregate
from wiretally.operators.sequences import find_transitions
from wiretally.plans import estimates, queries, reports
from wiretally.schema import GATEWAY_IP, SUBSCRIBER
from wiretally.session import scoped_settings
from wiretally.sources.datasets import load_all
from wiretally.workspace import spool


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_plan_nodes(plan, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, flags=re.MULTILINE))


@pytest.mark.parametrize(
    ("report", "tables", "columns", "shuffles"),
    [
        (reports.domain_tonnage, ["edr"], 6, 1),
        (reports.content_share, ["edr", "content_types"], 6, 4),
        (reports.gateway_tonnage, ["edr", "gateways"], 5, 1),
        (reports.top_subscribers, ["edr"], 4, 3),
        (reports.top_content_types, ["edr", "content_types"], 6, 4),
    ],
)
def test_report_scans_once_and_broadcasts_lookup(
    spark, small_dir, report, tables, columns, shuffles
):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(report(*load_all(spark, small_dir, *tables)))
    (read_schema,) = re.findall(r"ReadSchema: struct<(hour.*)>", plan)
    assert len(read_schema.split(",")) == columns
    lookup_count = len(tables) - 1
    assert (
        count_plan_nodes(plan, r"\w*Join")
        == count_plan_nodes(plan, "BroadcastHashJoin")
        == lookup_count
    )
    assert count_plan_nodes(plan, "Exchange") <= shuffles
    assert "Python" not in plan


def test_reconciliation_scans_the_records_twice(spark, small_dir):
    plan = get_query_plan(queries.report_reconciliation(spark, small_dir))
    assert len(re.findall(r"ReadSchema: struct<hour", plan)) == 2


def test_daily_usage_scans_once_without_joins(spark, small_dir):
    plan = get_query_plan(queries.subscriber_daily_usage(spark, small_dir))
    assert plan.count("ReadSchema") == 1
    assert count_plan_nodes(plan, r"\w*Join") == 0


def test_sampling_filters_before_shuffling_full_rows(spark, small_dir):
    plan = get_query_plan(
        estimates.sample_records_by_size(*load_all(spark, small_dir, "edr"))
    )
    assert re.search(r"Condition : .*pmod\(hash", plan.partition("hashpartitioning")[0])


def test_not_null_filters_are_pushed_down(spark, small_dir):
    plan = get_query_plan(
        reports.top_content_types(*load_all(spark, small_dir, "edr", "content_types"))
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*)", plan))
    for column in ("hour", "minute", "radius_user_name", "http_content_type"):
        assert f"IsNotNull({column})" in pushed_filters


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(50_000))
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with scoped_settings(spark, skew_join_settings):
        joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(joined_df)


def test_baskets_with_hot_item_are_balanced_across_tasks(spark, monkeypatch):
    spooled_dfs = []
    monkeypatch.setattr(
        itemsets, "spool", lambda df: spooled_dfs.append(spool(df)) or spooled_dfs[-1]
    )
    baskets_df = spark.range(1, 401).select(F.array(F.lit(0), "id").alias("items"))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        itemsets.find_frequent_itemsets(baskets_df, needed=2)
    rows_per_file = [
        count
        for _, count in spooled_dfs[0].groupBy("_metadata.file_name").count().collect()
    ]
    assert len(rows_per_file) == 4 and max(rows_per_file) < 150


def test_transitions_are_not_partitioned_by_subscriber_alone(spark, small_dir):
    (edr,) = load_all(spark, small_dir, "edr")
    plan = get_query_plan(
        find_transitions(edr, SUBSCRIBER, GATEWAY_IP, timedelta(minutes=30))
    )
    assert count_plan_nodes(plan, "Exchange") == 3
    assert not re.search(rf"hashpartitioning\({SUBSCRIBER}#\d+, \d+\)", plan)


def hourly_top_subscribers(spark, data_dir):
    return reports.top_subscribers(*load_all(spark, data_dir, "edr"))


@pytest.mark.parametrize(
    "query",
    [hourly_top_subscribers, queries.gateway_top_subscribers, queries.trending_domains],
)
def test_ranking_uses_partial_window_group_limit(spark, small_dir, query):
    plan = get_query_plan(query(spark, small_dir))
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        queries.gateway_tonnage_as_of,
        queries.domain_traffic_ranking,
        queries.similar_subscribers,
        queries.peak_open_transactions,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(spark, small_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_query_plan(query(spark, small_dir))
    )
