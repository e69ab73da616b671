"""Boundary tests for each query, using small inputs and hand-computed expected results.

By default, a record belongs to subscriber s1, starts at T0 on gw-a, and has 110 bytes.
"""

import math

import pytest

from tests.compare import assert_rows_equal
from tests.tables import GATEWAYS, LOOKUP, T0, time_at, record, write_tables
from wiretally.registry import QUERIES

DAY, NEXT_DAY = T0.date(), time_at(days=1).date()
MULTI_CATEGORY_TYPE = "application/x-javascript"
TWO_GATEWAYS = "192.0.2.3"
LISTED_TWICE = "192.0.2.4"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, edr=(), **tables):
        inputs = {"edr": edr, "content_types": LOOKUP, "gateways": GATEWAYS, **tables}
        return QUERIES[name](spark, write_tables(tmp_path, **inputs))

    return run_query


def make_domain_record(domain, **fields):
    return record(url=f"http://{domain}/", **fields)


def test_quality_checks_fail_just_past_each_boundary(run):
    valid = record(1, hour=23, minute=59, down=2**31 - 1, up=0, end=T0)
    invalid = record(
        1, hour=24, subscriber="", down=2**31 - 1, up=1, code="200 ", end=time_at(-1)
    )
    result = run("record_quality_profile", [valid, invalid]).filter("failed_rows > 0")
    check_names = [
        "no_subscriber",
        "overflow",
        "bad_clock",
        "bad_code",
        "bad_times",
        "repeated_id",
    ]
    assert_rows_equal(result, [(DAY, name, 2, 1, 50.0) for name in check_names])


def test_reconciliation_separates_dropped_duplicated_and_deduplicated_bytes(run):
    anomalous = record(down=990, code="404", header="un/listed", address=LISTED_TWICE)
    expected = [
        ("domain_tonnage", 10, 1220, 1000, 220, 0),
        ("content_share", 10, 1220, 1000, 110, -110),
        ("gateway_tonnage", 10, 1220, 0, 2220, 1000),
    ]
    assert_rows_equal(
        run("report_reconciliation", [record(1), record(2), anomalous]), expected
    )


def test_unmatched_content_types_include_padded_but_not_uncategorized_types(run):
    headers = ["text/css ;v=1", "TEXT/CSS ", "no/category", ";", None]
    result = run(
        "unmatched_content_types", [record(header=header) for header in headers]
    )
    assert_rows_equal(result, [("text/css ", 2, 220, 2, True), ("", 1, 110, 1, False)])


def test_lookup_key_audit_assigns_first_matching_status(run):
    lookup = [
        ("", "x"),
        ("n", None),
        ("c", "x"),
        ("c", "X"),
        ("r", "x"),
        ("r", "x"),
        ("u", "x"),
    ]
    edr = [record(header="r"), record(header="k"), record(header="")]
    result = run("lookup_key_audit", edr, content_types=[*lookup, ("k", "x")])
    statuses = ["blank", "no_category", "conflict", "repeated", "unused", "ok"]
    expected = zip(["", *"ncruk"], [0, 0, 0, 1, 0, 1], statuses)
    assert_rows_equal(result.select("content_type", "hits", "status"), expected)


def test_address_audit_assigns_first_matching_status(run):
    edr = [record(), record(address=LISTED_TWICE), record(address="192.0.2.1 ")]
    expected = [
        ("192.0.2.1", 1, 1, 1, 110, "ok"),
        ("192.0.2.1 ", 0, 0, 1, 110, "unknown"),
        ("192.0.2.2", 1, 1, 0, 0, "unused"),
        (TWO_GATEWAYS, 2, 2, 0, 0, "shared"),
        (LISTED_TWICE, 2, 1, 1, 110, "repeated"),
    ]
    assert_rows_equal(run("gateway_address_audit", edr), expected)


def test_load_delays_round_down_and_one_hour_is_not_late(run):
    delays = [-0.5] * 10 + [5] * 8 + [3600.9, 3601]
    result = run(
        "load_delay_profile",
        [record(end=T0, loaded=time_at(delay)) for delay in delays],
    )
    assert_rows_equal(result, [("192.0.2.1", 20, -1, 3600, 3601, 3601, 1)])


def test_id_gap_is_reported_until_all_missing_ids_arrive(run):
    boundary, max_id = 2**20, 2**63 - 1
    first_day = [record(n) for n in (-max_id - 1, boundary - 2, boundary + 1, max_id)]
    late_records = [
        record(boundary - 1, loaded=time_at(days=1)),
        record(boundary, loaded=time_at(60, days=1)),
    ]
    result = run(
        "missing_record_ranges",
        [*first_day, *late_records, record(boundary, loaded=time_at(days=2))],
    )
    expected = [(DAY, boundary - 1, boundary, 2, time_at(60, days=1))]
    for day in (DAY, NEXT_DAY, time_at(days=2).date()):
        expected += [
            (day, -max_id, boundary - 3, 0, None),
            (day, boundary + 2, max_id - 1, 0, None),
        ]
    assert_rows_equal(result, expected)


def test_silent_period_requires_thirty_full_minutes(run):
    start_times = [T0, time_at(59, minutes=30), time_at(minutes=61)]
    result = run(
        "gateway_silent_periods", [record(start=start) for start in start_times]
    )
    assert_rows_equal(result, [("gw-a", time_at(minutes=31), time_at(minutes=61), 30)])


def test_busy_hour_is_earliest_window_with_peak_traffic(run):
    edr = [record(start=time_at(minutes=minute)) for minute in (0, 60, 61, 300)]
    assert_rows_equal(
        run("gateway_busy_hour", edr),
        [("gw-a", DAY, time_at(minutes=2), 220, 440, 50.0)],
    )


def test_nonzero_p95_load_requires_fifteen_active_buckets(run):
    edr = [
        record(start=time_at(minutes=5 * n), down=300, up=300 if n else -1)
        for n in range(15)
    ]
    expected = [("downlink", 8.0, 8.0, 120 / 288), ("uplink", 0.0, 8.0, 112 / 288)]
    assert_rows_equal(
        run("gateway_p95_load", edr).drop("ggsn_name", "usage_date"), expected
    )


@pytest.mark.parametrize(
    ("hits", "expected"), [(4, []), (5, [("gw-a", time_at(days=1), 5, 1.0, 1.0)])]
)
def test_spike_must_exceed_three_standard_deviations(run, hits, expected):
    edr = [record(start=time_at(hours=hour)) for hour in [*range(12)] * 2 + [24] * hits]
    assert_rows_equal(run("gateway_traffic_spikes", edr).filter("hits > 2"), expected)


def test_proration_excludes_minute_starting_at_transfer_end(run):
    edr = [
        record(start=time_at(30), end=time_at(120), down=290),
        record(start=time_at(60), end=time_at(0)),
    ]
    expected = [("gw-a", T0, 100.0, 1), ("gw-a", time_at(60), 310.0, 2)]
    assert_rows_equal(run("prorated_minute_tonnage", edr), expected)


def test_open_transaction_end_time_is_inclusive(run):
    next_hour = time_at(hours=1)
    edr = [
        record(end=next_hour),
        record(start=next_hour, end=next_hour),
        record(start=time_at(3601), end=time_at(3602)),
    ]
    expected = [("gw-a", T0, 1, 1, T0), ("gw-a", next_hour, 2, 2, next_hour)]
    assert_rows_equal(run("peak_open_transactions", edr), expected)


def test_shares_sum_to_over_100_percent_with_multi_category_type(run):
    result = run(
        "category_share_overall",
        [record(header=MULTI_CATEGORY_TYPE), record(header=None)],
    )
    assert_rows_equal(
        result,
        [(10, 0, name, 110, 50.0) for name in ("application", "javascript", None)],
    )


def test_tied_categories_share_rank_and_nulls_rank_last(run):
    headers = [
        "text/css",
        "image/png",
        "video/mp4",
        "audio/mpeg",
        "font/woff",
        "application/json",
    ]
    edr = [record(header=h, down=n or None) for n, h in enumerate(headers)]
    result = run("subscriber_top_categories", edr)
    assert_rows_equal(
        result.filter("measure = 'hits'").select("category_rank"), [(1,)] * 6
    )
    downlink = result.filter("measure = 'downlink'").select("category", "category_rank")
    assert_rows_equal(
        downlink, zip(["json", "font", "audio", "video", "image"], range(1, 6))
    )


def test_cube_counts_each_record_once_per_group(run):
    result = run(
        "gateway_category_cube",
        [record(header=MULTI_CATEGORY_TYPE, address=TWO_GATEWAYS)] * 2,
    )
    grains = ["both"] * 4 + ["gateway", "category"] * 2 + ["all"]
    assert_rows_equal(
        result.drop("ggsn_name", "category"), [(grain, 2, 1, 220) for grain in grains]
    )


def test_domain_in_only_one_top_ten_has_null_rank_in_the_other(run):
    result = run(
        "top_domains", [make_domain_record(f"d{n}", down=n, up=0) for n in range(11)]
    )
    assert_rows_equal(
        result.filter("tonnage < 2"),
        [(10, "d1", 1, 1, 10, 1), (10, "d0", 0, 1, None, 1)],
    )


def test_hosts_are_normalized_before_grouping(run):
    urls = [
        " HTTP://u:p@WWW.a.example.:80/x",
        "www.a.example:",
        "www.a.example?/",
        "a.example",
        "/",
    ]
    expected = [
        ("www.a.example", "a.example", 3, 330, 75.0),
        ("a.example", "a.example", 1, 110, 25.0),
    ]
    assert_rows_equal(run("host_tonnage", [record(url=url) for url in urls]), expected)


def test_rollup_sums_hits_and_counts_distinct_subscribers(run):
    edr = [
        record(),
        record(start=time_at(hours=1)),
        record(subscriber=None),
        record(code="304"),
    ]
    result = run("domain_tonnage_rollup", edr).drop("domain_name", "tonnage")
    hourly_rows = [("hour", T0, 2, 1), ("hour", time_at(hours=1), 1, 1)]
    assert_rows_equal(
        result, [*hourly_rows, ("day", time_at(hours=-2), 3, 1), ("all", None, 3, 1)]
    )


def test_error_rate_excludes_invalid_reply_codes(run):
    edr = [
        record(code=code) for code in ("200", "399", "400", "599", "600", "200 ", None)
    ]
    assert_rows_equal(
        run("domain_reply_mix", edr), [(DAY, "a.example", 7, 1, 1, 1, 1, 3, 50.0, 220)]
    )


def test_top_domains_end_at_exactly_eighty_percent_cumulative_share(run):
    edr = [
        make_domain_record(domain, down=down, up=0)
        for domain, down in (("c", 10), ("b", 10), ("a", 80))
    ]
    expected = [
        ("a", 80, 1, 80.0, True),
        ("b", 10, 2, 90.0, False),
        ("c", 10, 3, 100.0, False),
    ]
    assert_rows_equal(run("domain_traffic_ranking", edr), expected)


def test_trend_requires_records_on_previous_day(run):
    domains_by_day = {0: "ab", 1: "aabc", 3: "aaaa"}
    edr = [
        make_domain_record(domain, start=time_at(days=day))
        for day, domains in domains_by_day.items()
        for domain in domains
    ]
    expected = [(NEXT_DAY, "a", 2, 1, 100.0, 1), (NEXT_DAY, "c", 1, 0, None, 2)]
    assert_rows_equal(run("trending_domains", edr), expected)


def test_cache_savings_count_only_repeat_downloads_with_same_day_and_size(run):
    edr = [
        record(1),
        record(1),
        record(2),
        record(3, start=time_at(days=1)),
        record(4, down=200),
    ]
    assert_rows_equal(run("cache_savings", edr), [("a.example", 3, 4, 500, 100, 20.0)])


def test_running_total_carries_forward_to_day_without_domains(run):
    edr = [
        make_domain_record("b"),
        make_domain_record("a", start=time_at(59)),
        record(url=None, up=None, start=time_at(days=1)),
    ]
    expected = [
        ("s1", DAY, 200, 20, 220, 220, 1, 2, "a"),
        ("s1", NEXT_DAY, 100, 0, 0, 220, 1, 0, None),
    ]
    assert_rows_equal(run("subscriber_daily_usage", edr), expected)


def test_session_continues_after_gap_of_exactly_thirty_minutes(run):
    edr = [
        record(url="/"),
        make_domain_record("b", start=time_at(1800)),
        make_domain_record("a", start=time_at(3600.5)),
    ]
    expected = [
        ("s1", T0, time_at(1800), 2, 220, 1, "b"),
        ("s1", time_at(3600.5), time_at(3600.5), 1, 110, 1, "a"),
    ]
    assert_rows_equal(run("subscriber_sessions", edr), expected)


def test_subscriber_percentile_bands_round_up(run):
    edr = [record(subscriber=f"s{down}", down=down, up=0) for down in (50, 30, 20, 0)]
    result = run("subscriber_usage_percentiles", edr).select(
        "band", "tonnage", "cumulative_percent"
    )
    assert_rows_equal(result, [(34, 50, 50.0), (67, 30, 80.0), (100, 20, 100.0)])


def test_retention_omits_days_without_active_cohort_members(run):
    edr = [
        record(),
        record(subscriber=""),
        record(start=time_at(days=2)),
        record(start=time_at(1, days=2)),
    ]
    assert_rows_equal(
        run("subscriber_retention", edr), [(DAY, 0, 2, 2, 100.0), (DAY, 2, 2, 1, 50.0)]
    )


def test_null_subscriber_counts_toward_gateway_total_but_is_not_ranked(run):
    result = run(
        "gateway_top_subscribers", [record(), record(subscriber=None, down=320)]
    )
    assert_rows_equal(result, [(DAY, "gw-a", "s1", 110, 1, 25.0)])


def test_handover_requires_gap_of_at_most_thirty_minutes(run):
    edr = [
        record(),
        record(address="192.0.2.2", start=time_at(1800)),
        record(start=time_at(3601)),
    ]
    assert_rows_equal(run("gateway_handovers", edr), [("gw-a", "gw-b", 1, 1)])


def test_gateway_pool_counts_shared_address_once(run):
    result = run(
        "gateway_pools", [record(address=TWO_GATEWAYS), record(address=LISTED_TWICE)]
    )
    expected = [
        (["gw-a", "gw-b"], 3, 1, 110),
        (["gw-c"], 0, 0, 0),
        (["gw-d"], 1, 1, 110),
    ]
    assert_rows_equal(result.drop("pool_name"), expected)


def test_domain_cluster_similarity_threshold_is_inclusive(run):
    audiences = {"a": range(6), "b": range(20), "c": range(14, 21)}
    edr = [
        make_domain_record(domain, subscriber=f"s{n}")
        for domain, subscriber_ids in audiences.items()
        for n in subscriber_ids
    ]
    expected = [("a", "a", 2, 20), ("b", "a", 2, 20), ("c", "c", 1, 7)]
    assert_rows_equal(run("domain_clusters", edr), expected)


def test_subsets_of_itemset_in_five_baskets_are_frequent(run):
    baskets = ["abcdef"] + ["abcdefx"] * 4
    edr = [
        make_domain_record(domain, subscriber=f"s{n}")
        for n, basket in enumerate(baskets)
        for domain in basket
    ]
    size_counts = (
        run("frequent_domain_sets", edr)
        .groupBy("set_size", "baskets", "support")
        .count()
    )
    assert_rows_equal(
        size_counts, [(size, 5, 1.0, math.comb(6, size)) for size in range(2, 7)]
    )


def test_request_trees_have_thirty_minute_lookback_and_unbounded_depth(run):
    chain = [(n, "s1", time_at(1800 * n), "/feed", "/feed", 1, 1) for n in range(40)]
    unlinked = [
        (40, "s1", time_at(1800 * 40 + 1), "/x", "/feed", 1, None),
        (41, "S1", T0, "/y", "/feed", 1, 1),
    ]
    result = run("request_trees", proxy_requests=chain + unlinked)
    expected = [(0, "/feed", 40, 39, 80), (40, "/x", 1, 0, None), (41, "/y", 1, 0, 2)]
    assert_rows_equal(
        result.select("root_id", "root_url", "hits", "depth", "tonnage"), expected
    )
