import os
from pathlib import Path

import pytest

from tests.tables import (
    GATEWAYS,
    LOOKUP,
    make_edge_case_tables,
    make_df,
    record,
    write_tables,
)
from wiretally.jobs.reports import ReportInputs
from wiretally.session import local_session
from wiretally.sources.gateway_xml import write_gateways
from wiretally.sources.lookup_csv import write_lookup
from wiretally.workspace import create_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose unintended conversions of wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with local_session(os.cpu_count(), settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def database(spark):
    return create_database(spark)


@pytest.fixture(scope="session")
def report_inputs(spark, tmp_path_factory):
    """A catalog table with two near-identical records, plus both lookup files."""
    input_dir = tmp_path_factory.mktemp("inputs")
    inputs = ReportInputs(
        f"{create_database(spark)}.edr", str(input_dir / "csv"), str(input_dir / "xml")
    )
    make_df(spark, "edr", [record(1), record(2)]).write.saveAsTable(inputs.usage_table)
    write_lookup(make_df(spark, "content_types", LOOKUP), inputs.lookup_path)
    write_gateways(make_df(spark, "gateways", GATEWAYS), inputs.gateways_path)
    return inputs


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    """A data directory with 2,000 realistic records."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """A data directory with 20,000 realistic records, enough to test estimates and models."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A data directory of edge cases: nulls, duplicates, ties and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory with empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request):
    """The data directory selected by indirect parametrization."""
    return request.getfixturevalue(f"{request.param}_dir")
