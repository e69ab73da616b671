"""Tests for the gateway XML queries, using a DOM parser on the same files as the reference."""

from collections import defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from tests.compare import assert_rows_equal
from tests.tables import read_table
from wiretally.jobs.queries import (
    gateway_report_restatement,
    gateway_rule_history,
    scan_gateway_xml,
)
from wiretally.plans.queries import gateway_tonnage_as_of
from wiretally.schema import GATEWAY_IP, DOWNLINK, UPLINK

pytestmark = pytest.mark.parametrize(
    "data_dir", ["small", "awkward", "empty"], indirect=True
)


def parse_conditions(body):
    """Return ``(name, address)`` for each condition, or None if the XML cannot be parsed."""

    def find_children(element, tag):
        return [node for node in element.childNodes if node.nodeName == tag]

    def get_attribute(element, name):
        return element.getAttribute(name) if element.hasAttribute(name) else None

    try:
        root = minidom.parseString(body or "").documentElement
    except ExpatError:
        return None
    return [
        (get_attribute(ggsn, "name"), get_attribute(condition, "value"))
        for ggsn in find_children(root, "ggsn")
        for rule in find_children(ggsn, "rule")
        for condition in find_children(rule, "condition")
    ]


def read_editions(data_dir, with_late=True):
    """Return each edition's ``valid_from`` and non-null ``(name, address)`` pairs, oldest first."""
    editions = {}
    for file in sorted(
        read_table(data_dir, "gateway_files"), key=lambda file: file["file_id"]
    ):
        should_include = with_late or all(
            valid_from < file["valid_from"] for valid_from in editions
        )
        if (
            should_include
            and (conditions := parse_conditions(file["body"])) is not None
        ):
            editions[file["valid_from"]] = {
                pair for pair in conditions if None not in pair
            }
    return sorted(editions.items())


def test_scan_reads_all_conditions_from_well_formed_files(spark, data_dir):
    files = read_table(data_dir, "gateway_files")
    expected = [
        (f["file_id"], *pair)
        for f in files
        for pair in parse_conditions(f["body"]) or []
    ]
    assert_rows_equal(scan_gateway_xml(spark, data_dir), expected)


def test_history_has_one_row_per_contiguous_validity_period(spark, data_dir):
    expected, open_periods = [], {}
    for valid_from, pairs in read_editions(data_dir):
        expected += [
            (*pair, open_periods[pair], valid_from)
            for pair in open_periods.keys() - pairs
        ]
        open_periods = {pair: open_periods.get(pair, valid_from) for pair in pairs}
    expected += [(*pair, start, None) for pair, start in open_periods.items()]
    assert_rows_equal(gateway_rule_history(spark, data_dir), expected)


def expected_hourly_report(data_dir, editions):
    totals = defaultdict(list)
    for row in read_table(data_dir, "edr"):
        if (start := row["start_time"]) is None:
            continue
        effective_pairs = next(
            (pairs for valid_from, pairs in reversed(editions) if valid_from <= start),
            [],
        )
        total_bytes = (
            None
            if None in (row[DOWNLINK], row[UPLINK])
            else row[DOWNLINK] + row[UPLINK]
        )
        for name in [
            name for name, address in effective_pairs if address == row[GATEWAY_IP]
        ] or [None]:
            totals[start.replace(minute=0, second=0, microsecond=0), name].append(
                total_bytes
            )

    def sum_non_null(values):
        non_null = [value for value in values if value is not None]
        return sum(non_null) if non_null else None

    return [(*key, len(values), sum_non_null(values)) for key, values in totals.items()]


def test_gateway_names_are_resolved_as_of_record_start_time(spark, data_dir):
    expected = expected_hourly_report(data_dir, read_editions(data_dir))
    assert_rows_equal(gateway_tonnage_as_of(spark, data_dir), expected)


def test_restated_report_matches_full_rebuild(spark, data_dir):
    rows = gateway_report_restatement(spark, data_dir).collect()
    original = [row[:4] for row in rows if row.outcome != "inserted"]
    assert_rows_equal(
        original,
        expected_hourly_report(data_dir, read_editions(data_dir, with_late=False)),
    )
    restated = [row[:2] + row[4:6] for row in rows if row.outcome != "deleted"]
    assert_rows_equal(
        restated, expected_hourly_report(data_dir, read_editions(data_dir))
    )
