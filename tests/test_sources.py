"""Test catalog tables, journaled merges, and lookup file I/O."""

from functools import partial
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from tests.compare import assert_rows_equal
from tests.faults import stopping
from tests.tables import LOOKUP, T0, make_df
from wiretally.operators.aggregate import add_totals
from wiretally.operators.enrich import flatten_gateway_rules
from wiretally.session import scoped_settings
from wiretally.sources.catalog import Table, scan_table
from wiretally.sources.datasets import load
from wiretally.sources.files import Folder
from wiretally.sources.gateway_xml import (
    explode_gateways,
    parse_gateway_files,
    read_gateways,
    write_gateways,
)
from wiretally.sources.journal import merge_once
from wiretally.sources.lookup_csv import read_lookup, write_lookup


@pytest.fixture
def totals(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "day int, name string, amount long"
    )


@pytest.fixture
def table(database):
    return Table(f"{database}.totals", ("day",))


@pytest.mark.parametrize("file_format", ["orc", "parquet"])
def test_append_creates_the_table_and_matches_columns_by_name(
    spark, database, totals, file_format
):
    table = Table(f"{database}.totals", ("day",), file_format)
    table.append(totals((1, "a", 5), (None, "b", 6)))
    table.append(totals((1, "a", 5)).select("amount", "day", "name"))
    assert_rows_equal(table.read(spark), [("a", 5, 1), ("a", 5, 1), ("b", 6, None)])
    assert all(file.endswith(file_format) for file in table.read(spark).inputFiles())


def test_append_writes_one_file_per_small_partition(spark, table, totals):
    table.append(
        totals(*[(day, "a", n) for day in (1, 2) for n in range(20)]).repartition(8)
    )
    assert len(table.read(spark).inputFiles()) == 2


def test_partition_overwrite_preserves_other_partitions_of_existing_table(
    spark, table, totals
):
    totals((1, "a", 5), (2, "b", 6)).write.partitionBy("day").format("orc").saveAsTable(
        table.name
    )
    table.replace_partitions(totals((2, "c", 7)))
    assert_rows_equal(table.read(spark), [("a", 5, 1), ("c", 7, 2)])


def test_rejects_schema_and_partitioning_mismatches(spark, table, totals):
    table.append(totals((1, "a", 5)))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(totals((1, "a", 5)).drop("name"))
    with pytest.raises(ValueError, match="not partitioned by"):
        Table(table.name, ("name",)).replace_partitions(totals((1, "a", 5)))
    with pytest.raises(ValueError, match="lacks the columns price, size"):
        scan_table(spark, table.name, ["NAME", "size", "price"])


@pytest.mark.parametrize(
    "stop",
    [
        partial(stopping, Folder, "add_marker"),
        partial(stopping, Table, "replace_partitions"),
        partial(stopping, Table, "replace_partitions", after=True),
        partial(stopping, Folder, "remove"),
    ],
    ids=["while saving", "before copying", "after copying", "after marking"],
)
def test_interrupted_merge_is_applied_exactly_once(spark, table, totals, stop):
    merge_fn = partial(add_totals, keys=["day", "name"])
    merge_once(
        table, "first", totals((1, "a", 1), (None, "a", 1), (3, "a", 1)), merge_fn
    )
    second_batch_df = totals((1, "a", 10), (None, "a", 10), (2, "b", 10))
    with stop():
        merge_once(table, "second", second_batch_df, merge_fn)
    merge_once(table, "third", totals((1, "a", 100)), merge_fn)
    merge_once(table, "second", second_batch_df, merge_fn)
    assert not merge_once(table, "second", second_batch_df, merge_fn)
    assert_rows_equal(
        table.read(spark), [("a", 111, 1), ("a", 11, None), ("b", 10, 2), ("a", 1, 3)]
    )


def test_merge_recovers_partition_lost_during_overwrite(spark, table, totals):
    merge_fn = partial(add_totals, keys=["day", "name"])
    merge_once(table, "first", totals((1, "a", 1)), merge_fn)
    with stopping(Table, "replace_partitions"):
        merge_once(table, "second", totals((1, "b", 2)), merge_fn)
    for file in table.read(spark).inputFiles():
        Path(unquote(urlparse(file).path)).unlink()
    merge_once(table, "second", totals((1, "b", 2)), merge_fn)
    assert_rows_equal(table.read(spark), [("a", 1, 1), ("b", 2, 1)])


def test_scoped_settings_are_restored_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    original_values = [spark.conf.get(key) for key in settings]
    with pytest.raises(KeyError), scoped_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["3", "9"]
        raise KeyError
    assert [spark.conf.get(key) for key in settings] == original_values


def test_read_lookup_handles_bom_quotes_and_ragged_rows(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_bytes(
        'mp4,video\r\n"a, b",text\r\n,none\r\nlone\nx,y,z'.encode("utf-8-sig")
    )
    expected = [
        ("mp4", "video"),
        ("a, b", "text"),
        (None, "none"),
        ("lone", None),
        ("x", "y"),
    ]
    assert_rows_equal(read_lookup(spark, str(path)), expected)


def test_lookup_round_trip(spark, tmp_path):
    write_lookup(make_df(spark, "content_types", LOOKUP), str(tmp_path / "lookup"))
    assert_rows_equal(read_lookup(spark, str(tmp_path / "lookup")), LOOKUP)


def test_gateway_rules_round_trip(spark, awkward_dir, tmp_path):
    gateways_df = load(spark, awkward_dir, "gateways")
    write_gateways(gateways_df, str(tmp_path / "rules"))
    reloaded_df = read_gateways(spark, str(tmp_path / "rules"))
    assert reloaded_df.count() == gateways_df.count()
    assert_rows_equal(
        flatten_gateway_rules(reloaded_df), flatten_gateway_rules(gateways_df)
    )


def test_read_gateways_rejects_truncated_gateway_element(spark, tmp_path):
    path = tmp_path / "rules.xml"
    path.write_text('<g><ggsn name="a"><rule><condition value="192.0.2.1"/></ru')
    with pytest.raises(ValueError, match="could not be read as XML"):
        read_gateways(spark, str(path))


def test_read_gateways_accepts_empty_gateway_list(spark, tmp_path):
    path = tmp_path / "rules.xml"
    path.write_text("<gateways/>", encoding="utf-8-sig")
    assert_rows_equal(read_gateways(spark, str(path)), [])


def test_ignores_gateway_elements_in_other_namespaces(spark):
    body = '<g xmlns="urn:own" xmlns:x="urn:other"><ggsn name="own"/><x:ggsn name="other"/></g>'
    parsed_df = parse_gateway_files(make_df(spark, "gateway_files", [(1, T0, body)]))
    assert_rows_equal(explode_gateways(parsed_df).select("ggsn_name"), [("own",)])


def test_lookup_round_trip_preserves_line_breaks(spark, tmp_path):
    rows = [("x\ntext/html", "a\r\nb"), ('"\r",', "\n"), ("plain", "text")]
    write_lookup(make_df(spark, "content_types", rows), str(tmp_path / "lookup"))
    assert_rows_equal(read_lookup(spark, str(tmp_path / "lookup")), rows)


def test_unclosed_quote_does_not_affect_other_lines(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text('"open,text\nmp4,video\n"a, b",text\n')
    expected = [("open,text", None), ("mp4", "video"), ("a, b", "text")]
    assert_rows_equal(read_lookup(spark, str(path)), expected)
