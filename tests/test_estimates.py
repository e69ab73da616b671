"""Tests that estimates and samples match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, fetch_rows
from tests.tables import GATEWAYS, T0, time_at, make_df, record
from wiretally.jobs import exports
from wiretally.plans import estimates
from wiretally.registry import QUERIES
from wiretally.schema import SUBSCRIBER, URL
from wiretally.sources.datasets import load

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward", "empty"], indirect=True
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def copies(spark, count, **fields):
    """Return a DataFrame with ``count`` copies of one record, differing only in ``id``."""
    ids = F.explode(F.sequence(F.lit(1), F.lit(count)))
    return make_df(spark, "edr", [record(**fields)]).withColumn("id", ids)


@parametrize_datasets
def test_domain_reach(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        """SELECT usage_date, domain_name, count(*), count(DISTINCT radius_user_name) FROM records
        WHERE domain_name <> '' AND start_time IS NOT NULL AND radius_user_name IS NOT NULL
        GROUP BY ALL""",
    )
    estimated = {
        row[:3]: row[3]
        for row in QUERIES["approx_domain_reach"](spark, data_dir).collect()
    }
    assert estimated == {row[:3]: approx_count(row[3]) for row in exact}


def test_domain_reach_with_high_subscriber_cardinality(spark):
    edr = copies(spark, 300_000).withColumn(
        SUBSCRIBER, (F.col("id") % 200_000).cast("string")
    )
    assert estimates.approx_domain_reach(edr).first().subscribers == approx_count(
        200_000
    )


@parametrize_datasets
def test_active_subscribers(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        """WITH named AS (FROM gateway_records WHERE radius_user_name IS NOT NULL),
        hours AS (
            SELECT ggsn_name, hour_start, count(*), count(DISTINCT radius_user_name)
            FROM named GROUP BY ALL
        )
        SELECT hours.*, count(DISTINCT radius_user_name)
        FROM hours JOIN named ON named.ggsn_name = hours.ggsn_name
            AND date_diff('hour', named.hour_start, hours.hour_start) BETWEEN 0 AND 23
        GROUP BY ALL""",
    )
    rows = QUERIES["approx_active_subscribers"](spark, data_dir).collect()
    assert {row[:3]: row[3:] for row in rows} == {
        row[:3]: approx_count(row[3:]) for row in exact
    }


def test_subscriber_summaries_merge_across_loads(spark, database):
    gateways = make_df(spark, "gateways", GATEWAYS)
    for day, subscribers in enumerate((["a", ""], ["a", "b"])):
        daily_load = make_df(
            spark,
            "edr",
            [record(subscriber=s, loaded=time_at(days=day)) for s in subscribers],
        )
        table = exports.write_subscriber_summaries(daily_load, gateways, database)
    assert_rows_equal(
        estimates.approx_active_subscribers(table.read(spark)), [("gw-a", T0, 4, 3, 3)]
    )


@parametrize_datasets
def test_transfer_size_quantiles(spark, data_dir):
    sql = """SELECT category, list_sort(list(down))
        FROM category_records WHERE down >= 0 GROUP BY ALL"""
    sizes_by_category = dict(fetch_rows(data_dir, sql))
    rows = QUERIES["approx_transfer_size_quantiles"](spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(c, len(s), s[-1]) for c, s in sizes_by_category.items()],
    )
    for row in rows:
        sizes = sizes_by_category[row.category]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in sizes
            assert bisect_left(sizes, estimate) / len(sizes) <= quantile + 0.005
            assert bisect_right(sizes, estimate) / len(sizes) >= quantile - 0.005


def assert_heavy_hitters(rows, exact_hits):
    total = sum(exact_hits.values())
    rows_by_resource = {row.resource: row for row in rows}
    assert len(rows_by_resource) == len(rows)
    assert {
        resource for resource, hits in exact_hits.items() if hits >= total / 1000
    } <= rows_by_resource.keys()
    for resource, row in rows_by_resource.items():
        assert exact_hits[resource] >= total / 2000
        assert abs(row.estimated_hits - exact_hits[resource]) <= total / 2000
        assert row.total_hits == total


@parametrize_datasets
def test_heavy_urls(spark, data_dir):
    sql = """SELECT regexp_extract(http_url, '^[^?#]*') AS resource, count(*)
        FROM edr WHERE resource <> '' GROUP BY ALL"""
    rows = QUERIES["approx_heavy_urls"](spark, data_dir).collect()
    assert_heavy_hitters(rows, dict(fetch_rows(data_dir, sql)))


def test_heavy_urls_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    page = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, F.floor(F.sqrt(row_id)))
    url = F.concat(F.lit("/é"), page.otherwise(-row_id).cast("string")).alias(URL)
    edr = spark.range(400_000, numPartitions=4).select(url)
    exact_hits = dict(edr.groupBy(URL).count().collect())
    assert_heavy_hitters(estimates.approx_heavy_urls(edr).collect(), exact_hits)


def assert_unbiased(estimate, total, threshold=1_000_000):
    assert abs(estimate - total) <= 6 * math.sqrt(threshold * total) + 6 * threshold


@parametrize_datasets
def test_sample_includes_large_records_and_estimates_total_bytes(spark, data_dir):
    sql = "SELECT record_id, radius_user_name, ggsn_ip, total FROM records WHERE total > 0"
    candidates = fetch_rows(data_dir, sql)
    sample = QUERIES["sample_records_by_size"](spark, data_dir).collect()
    large_records = Counter(row for row in candidates if row[3] >= 1_000_000)
    assert large_records <= Counter(row[:4] for row in sample) <= Counter(candidates)
    assert all(row.estimated_bytes == max(row.total_bytes, 1_000_000) for row in sample)
    assert_unbiased(sum(row[4] for row in sample), sum(row[3] for row in candidates))
    for address in {row[2] for row in candidates}:
        estimate = sum(row[4] for row in sample if row[2] == address)
        assert_unbiased(
            estimate, sum(row[3] for row in candidates if row[2] == address)
        )


def test_sample_does_not_depend_on_row_order(spark, awkward_dir):
    edr = load(spark, awkward_dir, "edr")
    shuffled = edr.repartition(7).sortWithinPartitions(URL)
    assert_rows_equal(
        estimates.sample_records_by_size(shuffled),
        estimates.sample_records_by_size(edr),
    )


def test_duplicate_records_are_sampled_separately(spark):
    edr = copies(spark, 10_000, down=250_000, up=0)
    assert estimates.sample_records_by_size(edr).count() == 2_500
