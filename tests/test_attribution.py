"""Third-party traffic is attributed to its originating service, and byte totals are preserved."""

import random
from collections import Counter

import pytest

from tests.compare import assert_rows_equal, fetch_rows
from tests.tables import LOOKUP, time_at, make_df, record
from wiretally.functions.urls import host_site, url_host
from wiretally.operators.sequences import with_nearest
from wiretally.plans import attribution, queries
from wiretally.schema import SUBSCRIBER, URL
from wiretally.sources.datasets import load_all


def run_attribution(spark, records):
    lookup_df = make_df(spark, "content_types", LOOKUP)
    return attribution.attribute_traffic_to_services(
        make_df(spark, "edr", records), lookup_df
    )


def test_attribution_matches_synthetic_ground_truth(spark):
    rng = random.Random(5)
    records = []
    expected_bytes = Counter()
    for visit in range(300):
        site = f"site{rng.randrange(10)}.example"
        start_seconds = visit * 200 + rng.randrange(60)
        # Half of the services are apps, which serve no HTML pages.
        first_request = (
            ("api", "application/json") if site < "site5" else ("www", "text/html")
        )
        requests = [
            (f"{first_request[0]}.{site}", first_request[1]),
            (f"cdn.{site}", "image/png"),
        ]
        requests += [("edge.delivery.test", "video/mp4")] * rng.randrange(4)
        requests += [(rng.choice(["t.tracker.test", "203.0.113.7"]), "image/png")]
        for step, (host, header) in enumerate(requests):
            size = rng.randrange(1000)
            expected_bytes[site] += size
            fields = {
                "subscriber": f"s{visit % 7}",
                "down": size,
                "up": 0,
                "header": header,
            }
            records.append(
                record(
                    url=f"https://{host}/",
                    start=time_at(start_seconds + step),
                    **fields,
                )
            )
    assert_rows_equal(
        run_attribution(spark, records).select("service", "tonnage"),
        expected_bytes.items(),
    )


def make_visit_records(site, subscriber, start_seconds, third_parties):
    """Yield a zero-byte page request, then a 100-byte request per third party at 0.5 s intervals."""
    yield record(
        url=f"http://{site}/",
        subscriber=subscriber,
        start=time_at(start_seconds),
        down=0,
        up=0,
    )
    for step, party_id in enumerate(third_parties, 1):
        fields = {"subscriber": subscriber, "header": "image/png", "up": 0}
        yield record(
            url=f"http://t.party{party_id}.test/",
            start=time_at(start_seconds + step / 2),
            **fields,
        )


def test_attributes_all_ten_third_party_requests_to_originating_page(spark):
    records = [
        r
        for n in range(40)
        for r in make_visit_records(f"site{n % 5}.example", "s1", 600 * n, range(10))
    ]
    expected = [(f"site{n}.example", 8000) for n in range(5)]
    assert_rows_equal(
        run_attribution(spark, records).select("service", "credited_tonnage"), expected
    )


def test_misattribution_is_low_with_overlapping_visits_and_shared_login(spark):
    rng = random.Random(7)
    records = []
    expected_bytes = Counter()
    for visit in range(900):
        rank = min(rng.randrange(12), rng.randrange(12))
        site, third_parties = f"site{rank}.example", rng.sample(range(12), 1 + rank)
        # A third of the visits share one login, which starts a new visit about every 12 seconds.
        subscriber = f"s{rng.randrange(30)}" if visit % 3 else "shared"
        records += make_visit_records(
            site, subscriber, rng.uniform(0, 3600), third_parties
        )
        expected_bytes[site] += 100 * len(third_parties)
    actual_bytes = dict(
        run_attribution(spark, records).select("service", "tonnage").collect()
    )
    assert actual_bytes.keys() == expected_bytes.keys()
    misattributed_bytes = (
        sum(abs(actual_bytes[site] - expected_bytes[site]) for site in expected_bytes)
        / 2
    )
    assert misattributed_bytes <= 0.05 * expected_bytes.total()


def test_records_with_same_timestamp_are_aggregated_before_sorting(spark, monkeypatch):
    input_counts = []

    def with_nearest_spy(df, events_df, *args):
        input_counts.append((df.count(), events_df.count()))
        return with_nearest(df, events_df, *args)

    monkeypatch.setattr(attribution, "with_nearest", with_nearest_spy)
    records = [
        record(url=f"http://site{n}.example/", start=time_at(0)) for n in range(200)
    ]
    records += [
        record(url=f"http://203.0.113.{n}/", start=time_at(1)) for n in range(200)
    ]
    attributed_df = run_attribution(spark, records).filter("credited_hits > 0")
    assert_rows_equal(
        attributed_df.select("service", "credited_hits"), [("site0.example", 200)]
    )
    assert input_counts == [(1, 1)]


def test_most_attributions_match_proxy_log_referrers(spark, medium_dir):
    tables = "proxy_requests", "content_types", "shared_sites"
    log_df, lookup_df, shared_sites_df = load_all(spark, medium_dir, *tables)
    shared_sites = [
        site.strip().lower() for site, _ in shared_sites_df.collect() if site
    ]
    site, referrer = (
        host_site(url_host(log_df[name])) for name in (URL, "http_referer")
    )
    referred_df = log_df.filter(
        site.isin(shared_sites) & referrer.contains(".") & ~referrer.isin(shared_sites)
    )
    referred_df = referred_df.withColumns({"site": site, "referrer": referrer})

    records_df = log_df.withColumnRenamed("request_id", "record_id").drop(
        "http_referer"
    )
    attributed_df = attribution.trace_causes(records_df, lookup_df, shared_sites_df)
    rows = attributed_df.join(referred_df, [SUBSCRIBER, "start_time", "site"]).collect()
    matches_referrer = [row.cause == row.referrer for row in rows if row.cause]
    assert len(matches_referrer) >= 0.7 * len(rows) and sum(
        matches_referrer
    ) >= 0.75 * len(matches_referrer)


@pytest.mark.parametrize(("sightings", "is_service"), [(5, True), (30, False)])
def test_third_party_classification_requires_enough_cooccurrences(
    spark, sightings, is_service
):
    records = []
    for hour in range(sightings):
        records.append(
            record(url=f"http://site{hour}.example/", start=time_at(hours=hour))
        )
        records.append(
            record(url="http://app.test/", header=None, start=time_at(1, hours=hour))
        )
    services = {row.service for row in run_attribution(spark, records).collect()}
    assert ("app.test" in services) == is_service


def test_unattributed_traffic_falls_back_to_own_host(spark):
    records = [
        record(url="http://www.a.example/", start=time_at(0)),
        record(url="http://203.0.113.7/", start=time_at(30)),
        record(url="http://203.0.113.7/", start=time_at(31)),
        record(url="http://203.0.113.7/", start=time_at(1), subscriber="someone else"),
        record(url=None, start=time_at(1), subscriber=None),
        record(url="/path", start=None, up=None),
    ]
    expected = [
        ("a.example", "service", 2, 220, 110, 110, 1),
        ("203.0.113.7", "address", 2, 220, 220, 0, 0),
        ("", "no_host", 2, 110, 110, 0, 0),
    ]
    assert_rows_equal(run_attribution(spark, records), expected)


@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
def test_every_record_is_counted_once(spark, data_dir):
    rows = queries.attribute_traffic_to_services(spark, data_dir).collect()
    totals = (sum(row.hits for row in rows), sum(row.tonnage for row in rows))
    assert [totals] == fetch_rows(
        data_dir, "SELECT count(*), coalesce(sum(total), 0) FROM records"
    )
    assert len({row.service for row in rows}) == len(rows)
    assert all(row.tonnage == row.own_tonnage + row.credited_tonnage for row in rows)
