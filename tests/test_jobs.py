"""Tests for batch job output tables, including failure recovery and idempotent reruns."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_rows_equal, connect_duckdb
from tests.faults import stopping
from tests.tables import (
    GATEWAYS,
    LOOKUP,
    T0,
    time_at,
    make_df,
    record,
    make_staged_line,
)
from wiretally.jobs import (
    backfill,
    compaction,
    expiry,
    exports,
    late_records,
    lookups,
    reports,
    restatement,
    staging,
)
from wiretally.jobs.loads import filter_by_dates
from wiretally.jobs.queries import run_all_reports
from wiretally.schema import DOWNLINK, EDR_COLUMNS, SUBSCRIBER
from wiretally.sources.catalog import Table
from wiretally.sources.datasets import load, load_all
from wiretally.sources.journal import Journal
from wiretally.sources.lookup_csv import read_lookup
from wiretally.workspace import checkpoint

REPORT_NAMES = list(reports.REPORTS)


def list_partition_files(spark, table, path_fragment=""):
    return {file for file in table.read(spark).inputFiles() if path_fragment in file}


def test_report_appends_unless_replace_is_set(spark, report_inputs, database):
    for _ in range(2):
        table = reports.run_report(spark, "domain_tonnage", report_inputs, database)
    assert table.name == f"{database}.edr_tonnage_per_domain_table"
    assert len(list_partition_files(spark, table, "/hour=10/minute=0/")) == 2
    assert_rows_equal(table.read(spark), [("a.example", 220, 2, 10, 0)] * 2)

    reports.run_report(spark, "domain_tonnage", report_inputs, database, replace=True)
    assert_rows_equal(table.read(spark), [("a.example", 220, 2, 10, 0)])


def test_report_accepts_custom_time_keys_and_options(spark, report_inputs, database):
    options = {"time_keys": ["hour"], "dedupe": "lookup"}
    table = reports.run_report(
        spark, "content_share", report_inputs, database, **options
    )
    assert_rows_equal(table.read(spark), [("a.example", "text", 220, 100.0, 10)])


def test_report_failure_is_logged_and_raised(spark, database, caplog):
    with pytest.raises(AnalysisException):
        reports.run_report(
            spark, "top_subscribers", reports.ReportInputs("absent"), database
        )
    assert "Report top_subscribers failed" in caplog.text


def test_missing_input_fails_before_any_write(spark, report_inputs, database, tmp_path):
    table_without_subscriber = f"{report_inputs.usage_table}_without_names"
    spark.table(report_inputs.usage_table).drop(SUBSCRIBER).write.saveAsTable(
        table_without_subscriber
    )
    for overrides in (
        {"usage_table": table_without_subscriber},
        {"lookup_path": None},
        {"gateways_path": str(tmp_path / "absent.xml")},
    ):
        with pytest.raises((ValueError, AnalysisException)):
            reports.run_reports(
                spark, REPORT_NAMES, replace(report_inputs, **overrides), database
            )
    assert spark.catalog.listTables(database) == []


def test_interrupted_run_resumes_at_first_report_not_marked_finished(
    spark, report_inputs, database
):
    with stopping(Table, "set_properties", on_call=3):
        reports.run_reports(spark, REPORT_NAMES, report_inputs, database)
    assert (
        reports.run_reports(spark, REPORT_NAMES, report_inputs, database)
        == REPORT_NAMES[2:]
    )
    assert reports.run_reports(spark, REPORT_NAMES, report_inputs, database) == []
    expected = [
        (name, 1, 1, total) for name, total in zip(REPORT_NAMES, [220, 110, 220, 3, 3])
    ]
    assert_rows_equal(reports.control_totals(spark, REPORT_NAMES, database), expected)


def test_run_does_not_overwrite_table_owned_by_another_job(
    spark, report_inputs, database
):
    reports.run_report(spark, "top_subscribers", report_inputs, database)
    with pytest.raises(ValueError, match="another job"):
        reports.run_reports(spark, REPORT_NAMES, report_inputs, database)
    assert len(spark.catalog.listTables(database)) == 1


def test_backfill_resumes_and_rerun_rewrites_only_requested_date(spark, database):
    edr = make_df(
        spark, "edr", [record(start=time_at(days=day)) for day in (0, 1, 2, 2)]
    )
    days = [time_at(days=day).date() for day in range(3)]
    table = backfill.daily_domain_table(database)
    with stopping(Journal, "mark_finished", on_call=2):
        backfill.backfill_domain_report(edr, database, dates_per_write=1)
    assert backfill.backfill_domain_report(edr, database) == days[1:]

    files_before = list_partition_files(spark, table)
    assert (
        backfill.backfill_domain_report(edr, database, days[2:], rerun=True) == days[2:]
    )
    assert list_partition_files(spark, table) - files_before == list_partition_files(
        spark, table, str(days[2])
    )
    hits = table.read(spark).select("usage_date", "url_hits_count")
    assert_rows_equal(hits, zip(days, [1, 1, 2]))


def make_three_loads(spark):
    edr = make_df(spark, "edr", [record(loaded=time_at(days=day)) for day in range(3)])
    return (
        edr,
        make_df(spark, "gateways", GATEWAYS),
        [time_at(days=day).date() for day in range(3)],
    )


def test_compaction_recovers_from_interruption_and_leaves_one_file(spark, database):
    edr, gateways, days = make_three_loads(spark)
    table = compaction.gateway_loads_table(database)
    compaction.append_gateway_reports(edr, gateways, database, days[:2])
    assert len(list_partition_files(spark, table)) == 2
    with stopping(Table, "replace_partitions"):
        compaction.compact_gateway_report(spark, database)
    for _ in range(2):
        compaction.append_gateway_reports(edr, gateways, database, days)
        compaction.compact_gateway_report(spark, database)
        assert_rows_equal(table.read(spark), [(None, 0, "gw-a", 330, 3, 10)])
    assert len(list_partition_files(spark, table)) == 1


def test_load_interrupted_after_append_is_counted_once_across_compaction(
    spark, database
):
    edr, gateways, days = make_three_loads(spark)
    with stopping(Journal, "mark_finished", on_call=2):
        compaction.append_gateway_reports(edr, gateways, database, days)
    compaction.compact_gateway_report(spark, database)
    compaction.append_gateway_reports(edr, gateways, database, days)
    compaction.compact_gateway_report(spark, database)
    compacted = compaction.gateway_loads_table(database).read(spark)
    assert_rows_equal(compacted, [(None, 0, "gw-a", 330, 3, 10)])


def test_summary_and_sample_writes_are_idempotent(spark, database):
    edr, gateways, days = make_three_loads(spark)
    edr = edr.withColumn(DOWNLINK, edr[DOWNLINK] * 10**5)
    with stopping(Journal, "mark_finished", on_call=2):
        exports.write_subscriber_summaries(
            filter_by_dates(edr, "loaded_at", days[:2]), gateways, database
        )
    for _ in range(2):
        summaries = exports.write_subscriber_summaries(edr, gateways, database)
        assert_rows_equal(summaries.read(spark).select("hits"), [(3,)])
        assert exports.write_record_sample(edr, database).read(spark).count() == 3


def test_late_load_rewrites_only_affected_dates_without_double_counting(
    spark, database
):
    records = [record(), record(start=time_at(days=1)), record(loaded=time_at(days=2))]
    edr = make_df(spark, "edr", records)
    table = late_records.daily_usage_table(database)
    days = [time_at(days=day).date() for day in range(3)]
    late_records.merge_usage_loads(edr, database, days[:2])
    unaffected_files = list_partition_files(spark, table, str(days[1]))

    assert late_records.merge_usage_loads(edr, database, days) == days[2:]
    assert list_partition_files(spark, table, str(days[1])) == unaffected_files
    expected = [
        ("s1", 2, 220, 2, days[2], days[0]),
        ("s1", 1, 110, 1, days[1], days[1]),
    ]
    assert_rows_equal(table.read(spark), expected)


def test_refresh_ranks_late_and_existing_records_together(spark, database):
    initial_rows = [record(subscriber="a", down=500), record(subscriber="b", down=300)]
    initial_rows.append(record(subscriber="c", start=time_at(hours=1)))
    late_rows = [record(subscriber="b", down=300, loaded=time_at(days=1))]
    table = late_records.hourly_top_table(database)
    late_records.build_hourly_top(make_df(spark, "edr", initial_rows), database, k=1)
    files_before = list_partition_files(spark, table)

    edr = make_df(spark, "edr", initial_rows + late_rows)
    new_load = make_df(spark, "edr", late_rows)
    late_records.refresh_hourly_top(edr, new_load, database, k=1)
    assert_rows_equal(
        table.read(spark), [(["b"], True, T0), (["c"], False, time_at(hours=1))]
    )
    assert len(files_before & list_partition_files(spark, table)) == 1


def test_resumed_load_writes_each_line_to_exactly_one_table(spark, database):
    lines = [
        make_staged_line(1, 7),
        make_staged_line(2, 7),
        make_staged_line(3, 8, end="", down="x"),
    ]
    staged = make_df(spark, "edr_staging", lines)
    with stopping(Table, "append", on_call=2):
        staging.load_staged_records(staged, database)
    assert staging.load_staged_records(staged, database) == staging.LoadCounts(2, 1)

    loaded = staging.loaded_table(database).read(spark)
    assert loaded.select(*EDR_COLUMNS).dtypes == make_df(spark, "edr", []).dtypes
    assert_rows_equal(
        loaded.select("line_id", "loaded_at", "usage_year"),
        [(1, T0, 2024), (2, T0, 2024)],
    )
    assert_rows_equal(
        staging.quarantine_table(database).read(spark), [(*lines[2], "end_time")]
    )


def test_load_fails_if_row_counts_do_not_reconcile(spark, database):
    staging.load_staged_records(
        make_df(spark, "edr_staging", [make_staged_line(1, 7)]), database
    )
    invalid_redelivery = make_df(
        spark, "edr_staging", [make_staged_line(1, 7, start=None)]
    )
    with pytest.raises(RuntimeError, match="don't add up"):
        staging.load_staged_records(invalid_redelivery, database)


def test_upsert_is_resumable_idempotent_and_ignores_stale_versions(spark, database):
    edr = make_df(
        spark, "edr", [record(1), record(1), record(2, start=time_at(days=5))]
    )
    lines = [
        make_staged_line(5, 1, down="7"),
        make_staged_line(6, 1, down="x"),
        make_staged_line(7, 3, down="8"),
    ]
    staged = make_df(spark, "edr_staging", lines)
    table = staging.merged_table(database)
    staging.copy_usage_table(edr, database)
    unaffected_files = list_partition_files(spark, table, str(date(2024, 3, 15)))
    with stopping(Table, "replace_partitions", after=True):
        staging.upsert_staged_records(staged, database)

    stale = make_df(
        spark, "edr_staging", [make_staged_line(9, 1, down="9", received=time_at(-1))]
    )
    for batch in (staged, stale):
        staging.copy_usage_table(edr, database)
        staging.upsert_staged_records(batch, database)
        expected = [
            (1, 7, "updated"),
            (1, 7, "updated"),
            (2, 100, "kept"),
            (3, 8, "inserted"),
        ]
        assert_rows_equal(
            table.read(spark).select("record_id", DOWNLINK, "outcome"), expected
        )
    assert unaffected_files and unaffected_files <= list_partition_files(spark, table)
    assert_rows_equal(
        staging.merge_quarantine_table(database).read(spark), [(*lines[1], "downlink")]
    )


def test_write_by_year_copies_all_rows_into_existing_table(
    spark, awkward_dir, database
):
    edr = load(spark, awkward_dir, "edr")
    table_name = f"{database}.by_year"
    schema_ddl = ", ".join(
        f"{column} {data_type}" for column, data_type in reversed(edr.dtypes)
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet PARTITIONED BY (usage_year int)"
    )
    assert_rows_equal(
        exports.write_by_year(edr, table_name).read(spark).select(*edr.columns), edr
    )


def test_enrichment_preserves_source_records(spark, awkward_dir, database):
    edr, lookup, gateways = load_all(
        spark, awkward_dir, "edr", "content_types", "gateways"
    )
    table = exports.write_enriched_records(edr, lookup, gateways, database)
    assert_rows_equal(table.read(spark).select(*edr.columns), edr)


def test_lookup_merge_round_trips_and_is_idempotent(spark, awkward_dir, tmp_path):
    files = load(spark, awkward_dir, "content_type_files")
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    merged = lookups.write_merged_lookup(
        make_df(spark, "content_types", LOOKUP), files, first_path
    )
    assert_rows_equal(
        read_lookup(spark, first_path), merged.select("content_type", "category")
    )
    assert_rows_equal(
        lookups.write_merged_lookup(read_lookup(spark, first_path), files, second_path),
        merged,
    )


def test_rejected_gateway_files_are_listed_once(spark, awkward_dir, database):
    for _ in range(2):
        lookups.write_rule_history(load(spark, awkward_dir, "gateway_files"), database)
    rejected = lookups.rejected_files_table(database).read(spark).collect()
    assert sorted(row.file_id for row in rejected) == [4, 5, 6, 7]
    assert Counter(row.reject_reason for row in rejected) == {
        "not_well_formed": 3,
        "no_body": 1,
    }


@pytest.mark.parametrize(
    "step", [(Journal, "mark_finished"), (Table, "clear_partition")]
)
def test_resumed_expiry_counts_each_record_once_including_late_arrivals(
    spark, database, step
):
    records = [
        record(start=time_at(days=-1)),
        record(),
        record(start=None, loaded=time_at(days=1)),
    ]
    edr = make_df(spark, "edr", [*records, record(loaded=time_at(days=2))])
    days = [time_at(days=n).date() for n in range(-1, 3)]
    table = expiry.retained_records_table(database)
    expiry.store_loads(edr, database, days[:3])
    unexpired_files = list_partition_files(spark, table, f"usage_date={days[2]}")
    with stopping(*step, on_call=2):
        expiry.expire_records(spark, database, days[2])
    for _ in range(2):
        expiry.store_loads(edr, database, days)
        expiry.expire_records(spark, database, days[2])
        usage = expiry.usage_by_tier(spark, database).select(
            "usage_date", "tier", "hits"
        )
        assert_rows_equal(usage, zip(days, ["summary", "summary", "detail"], [1, 2, 1]))
    assert list_partition_files(spark, table) == unexpired_files


def test_restatement_rewrites_only_changed_hours(spark, database):
    def make_gateway_file(file_id, hours, name):
        rule = '<rule><condition value="192.0.2.1"/></rule>'
        return (
            file_id,
            time_at(hours=hours),
            f'<g><ggsn name="{name}">{rule}</ggsn></g>',
        )

    files = [
        make_gateway_file(1, 0, "a"),
        make_gateway_file(2, 4, "a"),
        (3, time_at(days=9), "<cut"),
        make_gateway_file(4, 1.5, "b"),
    ]
    parsed = lookups.ingest_gateway_files(
        make_df(spark, "gateway_files", files), database
    )
    records = [record(start=time_at(hours=hours)) for hours in (0, 1, 1.5, 2, 4)]
    edr = make_df(
        spark, "edr", [*records, record(start=time_at(hours=3), address=None)]
    )
    table = restatement.hourly_report_table(database)
    restatement.build_hourly_report(edr, parsed.filter("file_id < 4"), database)
    original_report = checkpoint(table.read(spark))
    files_before = list_partition_files(spark, table)

    with stopping(Table, "replace_partitions", after=True):
        restatement.restate_hourly_report(edr, parsed, database)
    files_after = list_partition_files(spark, table)
    restatement.restate_hourly_report(edr, parsed, database)
    assert (
        list_partition_files(spark, table) == files_after
        and len(files_after - files_before) == 2
    )
    outcomes = [
        (0, "a", "kept"),
        (1, "a", "updated"),
        (1, "b", "inserted"),
        (2, "a", "deleted"),
    ]
    outcomes += [(2, "b", "inserted"), (3, None, "kept"), (4, "a", "kept")]
    diff = restatement.compare_versions(original_report, table.read(spark))
    expected = [(time_at(hours=hour), *rest) for hour, *rest in outcomes]
    assert_rows_equal(diff.select("hour_start", "ggsn_name", "outcome"), expected)
