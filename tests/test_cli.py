"""Tests that the CLI runs each job against catalog tables and files."""

import pytest

from tests.compare import assert_rows_equal
from tests.tables import make_df, record
from wiretally.cli import parse_arguments, run_command
from wiretally.session import cluster_settings
from wiretally.sources.datasets import register_external_table
from wiretally.workspace import create_database

_USAGE_ARGS = "--usage-table {usage}"
_LOOKUP_ARGS = "--lookup {lookup}"
_GATEWAYS_ARGS = "--gateways {gateways}"
_GATEWAY_FILES_ARGS = "--files-table {inputs}.gateway_files"
_LOAD_DATE_ARGS = "--load-date 2024-03-10"


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    """Create a database with the staging table and the raw file tables."""
    database = create_database(spark)
    for table in ("edr_staging", "content_type_files", "gateway_files"):
        register_external_table(spark, awkward_dir, table, database)
    return database


@pytest.fixture
def run(spark, report_inputs, inputs, tmp_path):
    def run_cli(command_template):
        arguments = command_template.format(
            usage=report_inputs.usage_table,
            lookup=report_inputs.lookup_path,
            gateways=report_inputs.gateways_path,
            inputs=inputs,
            tmp=tmp_path,
        )
        return run_command(spark, parse_arguments(arguments.split()))

    return run_cli


@pytest.mark.parametrize(
    ("lines", "table"),
    [
        ([f"domain-tonnage {_USAGE_ARGS}"], "edr_tonnage_per_domain_table"),
        (
            [f"content-share {_USAGE_ARGS} {_LOOKUP_ARGS}"],
            "edr_tonnage_per_content_table",
        ),
        (
            [f"gateway-tonnage {_USAGE_ARGS} {_GATEWAYS_ARGS}"],
            "edr_tonnage_per_ggsn_table",
        ),
        ([f"top-subscribers {_USAGE_ARGS} --replace"], "edr_top_subs_table"),
        (
            [f"top-content-types {_USAGE_ARGS} {_LOOKUP_ARGS}"],
            "edr_top_content_type_table",
        ),
        ([f"all-reports {_USAGE_ARGS} --names top_subscribers"], "edr_top_subs_table"),
        (
            [f"backfill-domains {_USAGE_ARGS} --dates 2024-03-10"],
            "daily_tonnage_per_domain",
        ),
        (
            [
                f"append-gateway-load {_USAGE_ARGS} {_GATEWAYS_ARGS} {_LOAD_DATE_ARGS}",
                "compact-gateway-loads",
            ],
            "gateway_tonnage_by_load",
        ),
        ([f"merge-usage {_USAGE_ARGS} {_LOAD_DATE_ARGS}"], "subscriber_daily_totals"),
        (
            [
                f"hourly-top {_USAGE_ARGS}",
                f"hourly-top {_USAGE_ARGS} {_LOAD_DATE_ARGS}",
            ],
            "hourly_top_subscribers",
        ),
        (["load-staged --staging-table {inputs}.edr_staging"], "loaded_records"),
        (
            [f"upsert-staged {_USAGE_ARGS} --staging-table {{inputs}}.edr_staging"],
            "merged_records",
        ),
        ([f"write-by-year {_USAGE_ARGS}"], "usage_by_year"),
        ([f"enrich {_USAGE_ARGS} {_LOOKUP_ARGS} {_GATEWAYS_ARGS}"], "enriched_records"),
        (
            [f"summarize-load {_USAGE_ARGS} {_GATEWAYS_ARGS} {_LOAD_DATE_ARGS}"],
            "hourly_subscriber_summaries",
        ),
        (
            [
                f"keep-load {_USAGE_ARGS} {_LOAD_DATE_ARGS}",
                "expire --cutoff 2024-03-11",
            ],
            "expired_usage_summary",
        ),
        (
            [
                f"{prefix}hourly-gateways {_USAGE_ARGS} {_GATEWAY_FILES_ARGS}"
                for prefix in ("", "restate-")
            ],
            "hourly_gateway_tonnage",
        ),
        (["rule-history --files-table {inputs}.gateway_files"], "gateway_rule_history"),
    ],
    ids=lambda value: value if isinstance(value, str) else value[0].split()[0],
)
def test_command_populates_output_table(spark, run, database, lines, table):
    for line in lines:
        assert run(f"{line} --database {database}") == 0
    assert not spark.table(f"{database}.{table}").isEmpty()


def test_merge_lookup_fails_if_output_dir_exists(run):
    files_args = "--files-table {inputs}.content_type_files"
    command = f"merge-lookup {_LOOKUP_ARGS} {files_args} --output {{tmp}}/new"
    assert [run(command), run(command)] == [0, 1]


def test_stream_processes_inbox_files(spark, run, database, tmp_path):
    make_df(spark, "edr", [record()]).write.parquet(str(tmp_path / "inbox"))
    path_args = "--inbox {tmp}/inbox --checkpoint {tmp}/checkpoint"
    assert (
        run(
            f"stream --job gateway-load {_GATEWAYS_ARGS} {path_args} --database {database}"
        )
        == 0
    )
    assert spark.table(f"{database}.live_gateway_load").count() == 3


def test_query_writes_parquet(spark, run, awkward_dir, tmp_path):
    assert (
        run(
            f"query --name gateway_pools --data-dir {awkward_dir} --output {{tmp}}/pools"
        )
        == 0
    )
    pools = spark.read.parquet(str(tmp_path / "pools")).filter("size(members) > 1")
    assert_rows_equal(
        pools.select("members"), [(["", "gw-a", "gw-b", 'süd & <"west">'],)]
    )


def test_failed_command_logs_error_and_returns_nonzero(run, database, caplog):
    assert run(f"domain-tonnage --usage-table absent --database {database}") == 1
    assert "Command domain-tonnage failed" in caplog.text


# These malformed files are synthetic test data.
@pytest.mark.parametrize(
    "text", ["", '<g><ggsn name="a"/>', '<g><ggsn name="a"/><ggsn name="b']
)
@pytest.mark.parametrize("command", ["gateway-tonnage", f"all-reports {_LOOKUP_ARGS}"])
def test_malformed_rules_file_fails_before_any_write(
    spark, run, database, tmp_path, command, text
):
    (tmp_path / "rules.xml").write_text(text)
    assert (
        run(
            f"{command} {_USAGE_ARGS} --gateways {{tmp}}/rules.xml --database {database}"
        )
        == 1
    )
    assert spark.catalog.listTables(database) == []


def test_cluster_uses_hive_catalog_unless_overridden():
    config_key = "spark.sql.catalogImplementation"
    assert cluster_settings({})[config_key] == "hive"
    assert cluster_settings({config_key: "in-memory"})[config_key] == "in-memory"


def test_missing_option_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(
            ["content-share", "--usage-table", "edr", "--database", "reports"]
        )
    assert "--lookup" in capsys.readouterr().err
