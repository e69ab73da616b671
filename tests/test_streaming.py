"""Test streaming jobs across micro-batch boundaries, failures and restarts."""

import os
import time
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.faults import stopping
from tests.tables import (
    GATEWAYS,
    LOOKUP,
    T0,
    make_arrow_table,
    time_at,
    make_df,
    record,
)
from wiretally.schema import CONTENT_TYPE_HEADER, SUBSCRIBER
from wiretally.sources.catalog import Table
from wiretally.sources.journal import Journal
from wiretally.streaming import alerts, reports, retries, visits
from wiretally.streaming.live_table import LiveTable
from wiretally.streaming.stream import Stream

parametrize_stateless_jobs = pytest.mark.parametrize(
    ("name", "start"),
    [
        ("failed_requests", retries.start_failed_request_retries),
        ("domain_visits", visits.start_domain_visits),
    ],
)


class FileStreamHarness:
    """Test harness that writes one input file at a time and restarts the job for each."""

    def __init__(self, spark, database, folder):
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.stream = Stream(
            spark, str(self.inbox), database, str(folder / "checkpoint")
        )
        self.job, self.began = None, time.time()

    def deliver(self, *records):
        path = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        staging_path = self.inbox / "_unfinished"
        pq.write_table(make_arrow_table("edr", records), staging_path)
        os.utime(staging_path, (self.began, self.began + int(path.stem)))
        staging_path.rename(path)

    def run(self, start, *records):
        if records:
            self.deliver(*records)
        self.job = start(self.stream)
        self.job.await_termination()
        return self.job.result(self.stream.spark)

    def stored(self, table_name):
        return self.stream.table(table_name).read(self.stream.spark)


@pytest.fixture
def feed(spark, database, tmp_path):
    return FileStreamHarness(spark, database, tmp_path)


@pytest.fixture
def sought(monkeypatch):
    """Record the subscribers whose stored state is looked up in each batch."""
    subscribers_per_batch = []
    original_before = LiveTable.before

    def record_lookup(table, batch_id, keys_df, *args):
        subscribers_per_batch.append(
            {name for (name,) in keys_df.select(SUBSCRIBER).collect()}
        )
        return original_before(table, batch_id, keys_df, *args)

    monkeypatch.setattr(LiveTable, "before", record_lookup)
    return subscribers_per_batch


def test_batch_replayed_after_failure_is_counted_once(feed):
    run = partial(feed.run, reports.start_domain_tonnage)
    run(record(), record(hour=None))
    with stopping(Journal, "mark_finished", after=True):
        run(record())
    expected = [(10, 0, "a.example", 330, 3), (None, 0, "a.example", 110, 1)]
    assert_rows_equal(run(record()), expected)


def test_rejects_tables_from_another_checkpoint(feed, tmp_path):
    feed.run(reports.start_domain_tonnage)
    with pytest.raises(ValueError, match="doesn't belong to"):
        reports.start_domain_tonnage(
            replace(feed.stream, checkpoint=str(tmp_path / "new"))
        )


def test_content_share_deduplicates_across_batches_and_updates_percentages(spark, feed):
    start = partial(
        reports.start_content_share, lookup=make_df(spark, "content_types", LOOKUP)
    )
    day_later = time_at(59, hours=24)
    feed.run(
        start,
        record(),
        record(url="http://b.example/", start=day_later, loaded=day_later),
    )
    late_timestamps = {"start": time_at(59), "loaded": day_later}
    report_df = feed.run(
        start,
        record(**late_timestamps),
        record(header="image/png", down=320, **late_timestamps),
    )
    shares_df = report_df.filter("domain_name = 'a.example'").select(
        CONTENT_TYPE_HEADER, "tonnage", "percent_tonnage"
    )
    assert_rows_equal(shares_df, [("text", 110, 25.0), ("image", 330, 75.0)])


def test_content_share_does_not_cache_batches(spark, feed, monkeypatch):
    lookup_df = make_df(spark, "content_types", LOOKUP)
    persist_calls = []
    monkeypatch.setattr(
        type(lookup_df), "persist", lambda df: persist_calls.append(df.columns) or df
    )
    start = partial(reports.start_content_share, lookup=lookup_df)
    assert_rows_equal(
        feed.run(start, record(1), record(2, start=None)).select("tonnage"), [(110,)]
    )
    assert persist_calls == []


def test_content_share_view_shuffles_once_and_prunes_date_partitions(
    spark, feed, capsys
):
    start = partial(
        reports.start_content_share, lookup=make_df(spark, "content_types", LOOKUP)
    )
    feed.run(start, record()).filter(f"usage_date = '{T0.date()}'").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort") == 1
    assert "PartitionFilters: [isnotnull(usage_date" in plan


def test_content_share_preserves_state_across_failures_and_noop_batches(spark, feed):
    start = partial(
        reports.start_content_share, lookup=make_df(spark, "content_types", LOOKUP)
    )
    missing_start = record(2, url=None, start=None)
    with stopping(Journal, "mark_finished", after=True):
        feed.run(start, record(), record(), record(url="", up=None))
    feed.run(
        start,
        record(),
        record(url=None),
        record(header=None),
        missing_start,
        missing_start,
    )
    report_df = feed.run(start, record(), record(header="image/png", down=320))
    expected = [("a.example", 110, 25.0), ("a.example", 330, 75.0), ("", None, None)]
    assert_rows_equal(
        report_df.select("domain_name", "tonnage", "percent_tonnage"), expected
    )
    assert_rows_equal(
        feed.stored("live_content_share_versions").select("batch_id"),
        [(0,), (0,), (2,)],
    )
    quarantined_df = feed.stored("content_share_set_aside").drop("batch_id")
    assert_rows_equal(quarantined_df, [(*missing_start, "no_start_time")] * 2)


def test_quarantines_late_records_and_invalid_start_times(spark, database, feed):
    start = partial(
        reports.start_gateway_load, gateways=make_df(spark, "gateways", GATEWAYS)
    )
    feed.run(start, record(1, start=time_at(days=9), loaded=T0), record(2, start=None))
    windows_df = feed.run(
        start, record(3, loaded=time_at(7200)), record(4, loaded=time_at(7201))
    )
    expected = [(time_at(minutes=-offset), 1) for offset in (0, 5, 10)]
    assert_rows_equal(windows_df.select("window_start", "hits"), expected)
    quarantined_df = (
        Table(f"{database}.gateway_load_set_aside")
        .read(spark)
        .select("record_id", "reason")
    )
    assert_rows_equal(
        quarantined_df,
        [(1, "starts_after_load"), (2, "no_start_time"), (4, "too_late")],
    )


@parametrize_stateless_jobs
def test_reads_source_once_for_output_and_quarantine_tables(feed, name, start):
    make_failure = partial(record, code="500")
    invalid_records = [
        make_failure(2, subscriber=None),
        make_failure(3, url=None),
        record(4, url="", code=None),
    ]
    late_record = make_failure(5, loaded=time_at(7201))
    missing_start = record(
        6, subscriber=None, url=None, code=None, down=None, start=None
    )
    future_start = make_failure(7, start=time_at(1), loaded=T0)
    result_df = feed.run(
        start,
        make_failure(1),
        make_failure(1),
        *invalid_records,
        late_record,
        late_record,
        missing_start,
        future_start,
    )
    assert result_df.count() == 1
    assert sum(query.lastProgress.numInputRows for query in feed.job.queries) == 9
    expected = [
        (*missing_start, "no_start_time", 0),
        (*future_start, "starts_after_load", 0),
    ]
    assert_rows_equal(
        feed.stored(f"{name}_set_aside"), expected + [(*late_record, "too_late", 0)] * 2
    )


@parametrize_stateless_jobs
def test_no_data_loss_after_failures_or_batches_without_valid_records(
    feed, name, start
):
    run = partial(feed.run, start)
    assert_rows_equal(run(record(1, start=None)), [])
    with stopping(Journal, "mark_finished", after=True):
        run(record(2, code="500"), record(3, start=None))
    assert run(record(4, subscriber=None)).count() == 1
    assert_rows_equal(
        feed.stored(f"{name}_set_aside").select("record_id", "batch_id"),
        [(1, 0), (3, 1)],
    )


@parametrize_stateless_jobs
def test_preserves_progress_of_standalone_quarantine_query(feed, name, start):
    for record_id in (1, 2):
        feed.deliver(record(record_id, start=None))
        feed.stream.start_set_aside(name, timedelta(hours=2)).awaitTermination()
    assert feed.run(start, record(3, start=None), record(4, code="500")).count() == 1
    quarantined_df = feed.stored(f"{name}_set_aside").select("record_id", "batch_id")
    assert_rows_equal(quarantined_df, [(1, 0), (2, 1), (3, 2)])


def test_outranked_subscribers_are_removed_from_top_k(feed):
    run = partial(feed.run, reports.start_top_subscribers)
    run(*(record(subscriber=f"s{n}", down=n) for n in range(11)))
    with stopping(Table, "append", on_call=2):
        run(record(subscriber="s0", down=50, loaded=time_at(days=30)))
    ranking_df = (
        run()
        .filter("measure = 'downlink'")
        .select(SUBSCRIBER, "amount", "subscriber_rank")
    )
    assert_rows_equal(
        ranking_df, [("s0", 50, 1), *((f"s{n}", n, 12 - n) for n in range(2, 11))]
    )


def test_late_record_merges_two_visits(feed):
    run = partial(feed.run, visits.start_domain_visits)
    lateness_cutoff = time_at(300, hours=2)
    unrelated_record = record(
        subscriber="s2", start=lateness_cutoff, loaded=lateness_cutoff
    )
    run(record(start=time_at(0)), record(start=time_at(600)), unrelated_record)
    with stopping(Journal, "mark_finished"):
        run(record(start=time_at(300), loaded=lateness_cutoff))
    visits_df = run(record(start=time_at(days=1))).filter(f"{SUBSCRIBER} = 's1'")
    expected = [(time_at(0), time_at(600), 3), (time_at(days=1), time_at(days=1), 1)]
    assert_rows_equal(visits_df.select("visit_start", "visit_end", "hits"), expected)
    unchanged_df = feed.stored("domain_visits_versions").filter(f"{SUBSCRIBER} = 's2'")
    assert_rows_equal(unchanged_df.select("batch_id"), [(0,)])


def test_looks_up_state_only_for_records_within_gap_of_stored_visit(feed, sought):
    run = partial(feed.run, visits.start_domain_visits)
    end_of_hour = time_at(3600, microseconds=-1)
    gap_boundary = time_at(3900, microseconds=-1)
    run(record(start=end_of_hour), record(subscriber="s2", start=end_of_hour))
    later_records = [
        record(start=time_at(4000)),
        record(subscriber="s2", start=time_at(3900)),
    ]
    visits_df = run(record(start=gap_boundary), *later_records).select(
        SUBSCRIBER, "visit_start", "hits"
    )
    assert_rows_equal(
        visits_df,
        [("s1", end_of_hour, 3), ("s2", end_of_hour, 1), ("s2", time_at(3900), 1)],
    )
    assert sought == [set(), {"s1"}]


def test_visits_count_duplicates_and_use_third_url_segment_as_domain(feed):
    # These malformed URLs are synthetic test data.
    urls = [
        "http://a",
        "https://a/x/y",
        "//a/",
        "x/y/a",
        "a/b",
        "a",
        "http:///a",
        "/",
        "",
        None,
    ]
    missing_uplink = record(subscriber="", up=None)
    visits_df = feed.run(
        visits.start_domain_visits,
        *(record(url=url) for url in urls * 2),
        missing_uplink,
    )
    expected = [("s1", "a", 8, 880), ("", "a.example", 1, None)]
    assert_rows_equal(
        visits_df.select(SUBSCRIBER, "domain_name", "hits", "tonnage"), expected
    )


def test_alert_is_emitted_once_in_batch_that_reaches_threshold(feed):
    run = partial(
        feed.run, partial(alerts.start_usage_alerts, thresholds=[200, 220, 400])
    )
    assert_rows_equal(run(record()), [])
    with stopping(Journal, "mark_finished"):
        run(record(loaded=time_at(600)), record(loaded=time_at(900)))
    alerts_df = run(record(loaded=time_at(days=40))).select(
        "threshold_bytes", "alerted_at", "batch_id"
    )
    assert_rows_equal(
        alerts_df,
        [(200, time_at(600), 1), (220, time_at(600), 1), (400, time_at(days=40), 2)],
    )


def test_retry_matches_failure_regardless_of_arrival_order(feed):
    run = partial(feed.run, retries.start_failed_request_retries)
    run(record(1, start=time_at(60)), record(2, code="503", start=time_at(100)))
    run(
        record(3, code="500", loaded=time_at(hours=2)),
        record(4, start=time_at(130), loaded=time_at(hours=2)),
    )
    failures_df = run(record(5, code="500", start=time_at(days=1))).select(
        "record_id", "recovered_at"
    )
    assert_rows_equal(failures_df, [(2, time_at(130)), (3, time_at(60)), (5, None)])
    versions_df = feed.stored("failed_requests_versions").select(
        "record_id", "batch_id"
    )
    assert_rows_equal(versions_df, [(2, 0), (2, 1), (3, 1), (5, 2)])


def test_looks_up_state_only_for_attempts_within_retry_window_of_stored_failure(
    feed, sought
):
    run = partial(feed.run, retries.start_failed_request_retries)
    end_of_hour = time_at(3600, microseconds=-1)
    retry_deadline = time_at(3660, microseconds=-1)
    run(*(record(n, subscriber=f"s{n}", code="500", start=end_of_hour) for n in (1, 2)))
    failures_df = run(
        record(3, start=retry_deadline), record(4, subscriber="s2", start=time_at(3660))
    )
    assert_rows_equal(
        failures_df.select("record_id", "recovered_at"),
        [(1, retry_deadline), (2, None)],
    )
    assert sought == [set(), {"s1"}]


def test_recent_successes_are_written_once_and_evicted_when_expired(feed):
    run = partial(feed.run, retries.start_failed_request_retries)
    run(record(1))
    initial_files = set(feed.stored("recent_successes").inputFiles())
    run(record(2, start=time_at(1)))
    assert initial_files < set(feed.stored("recent_successes").inputFiles())
    run(record(3, start=time_at(days=1)))
    assert_rows_equal(
        feed.stored("recent_successes").select("start_time"), [(time_at(days=1),)]
    )


def test_tie_promotes_unchanged_subscriber_into_top_k(feed):
    run = partial(feed.run, reports.start_top_subscribers)
    run(*(record(subscriber=f"s{n}", down=n) for n in range(12)))
    ranking_df = run(record(subscriber="s10", down=1)).filter("measure = 'downlink'")
    expected = [("s11", 1), *((f"s{n}", 11 - n) for n in range(1, 11))]
    assert_rows_equal(ranking_df.select(SUBSCRIBER, "subscriber_rank"), expected)


def test_backlog_is_processed_in_small_batches_that_write_only_changed_rows(feed):
    feed.stream = replace(feed.stream, max_batch_bytes=1, compact_every=4)
    feed.deliver(*(record(url=f"http://d{n}.example/") for n in range(200)))
    for _ in range(10):
        feed.deliver(record())
    report_df = feed.run(reports.start_domain_tonnage)
    assert_rows_equal(report_df.groupBy("url_hits_count").count(), [(1, 200), (10, 1)])
    # Compaction ran before batch 4 but was skipped before batch 8, as the partition had not doubled in size.
    batch_counts_df = (
        feed.stored("live_domain_tonnage_versions").groupBy("batch_id").count()
    )
    assert_rows_equal(
        batch_counts_df, [(-1, 201), *((batch_id, 1) for batch_id in range(4, 11))]
    )


def test_interrupted_compaction_keeps_only_latest_versions(feed):
    feed.stream = replace(feed.stream, compact_every=2)
    run = partial(feed.run, visits.start_domain_visits)
    run(record(start=time_at(0)))
    run(record(start=time_at(1)))
    with stopping(Table, "replace_partitions", after=True):
        run(record(start=time_at(2)))
    assert_rows_equal(
        run().select("visit_start", "visit_end", "hits"), [(time_at(0), time_at(2), 3)]
    )
    non_deleted_df = feed.stored("domain_visits_versions").filter("NOT is_deleted")
    assert_rows_equal(non_deleted_df.select("hits", "batch_id"), [(2, -1), (3, 2)])


def test_job_with_trigger_interval_keeps_running(spark, feed):
    stream_config = replace(feed.stream, interval="1 second")
    job = visits.start_domain_visits(stream_config, gap=timedelta(seconds=10))
    try:
        for seconds, expected in ((0, [(1,)]), (10, [(2,)]), (21, [(2,), (1,)])):
            feed.deliver(record(start=time_at(seconds)))
            job.queries[0].processAllAvailable()
            assert_rows_equal(job.result(spark).select("hits"), expected)
    finally:
        for query in job.queries:
            query.stop()
