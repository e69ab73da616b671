"""Small input tables for the tests. All names, addresses and data errors are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wiretally.schema import (
    GATEWAY_IP,
    DOWNLINK,
    EDR_TYPES,
    GATEWAY,
    CONTENT_TYPE_HEADER,
    REPLY_CODE,
    RULES_TYPE,
    SUBSCRIBER,
    UPLINK,
    URL,
)

# Start of the one-hour daylight saving time (DST) gap in the tests' time zone.
T0 = datetime(2024, 3, 10, 2)

_STAGED_TEXT_COLUMNS = (
    "start_time",
    "end_time",
    SUBSCRIBER,
    DOWNLINK,
    UPLINK,
    URL,
    CONTENT_TYPE_HEADER,
    REPLY_CODE,
)
COLUMNS = {
    "edr": EDR_TYPES,
    "edr_staging": {
        "line_id": "bigint",
        "record_id": "bigint",
        **dict.fromkeys([*_STAGED_TEXT_COLUMNS, GATEWAY_IP], "string"),
        "received_at": "timestamp_ntz",
    },
    "content_types": {"content_type": "string", "category": "string"},
    "content_type_files": {
        "file_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "gateways": {GATEWAY: "string", "rules": RULES_TYPE},
    "gateway_files": {
        "file_id": "bigint",
        "valid_from": "timestamp_ntz",
        "body": "string",
    },
    "proxy_requests": {
        "request_id": "bigint",
        SUBSCRIBER: "string",
        "start_time": "timestamp_ntz",
        URL: "string",
        "http_referer": "string",
        DOWNLINK: "int",
        UPLINK: "int",
    },
}
_CONDITIONS = pa.list_(pa.struct({"value": pa.string()}))
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    RULES_TYPE: pa.list_(pa.struct({"conditions": _CONDITIONS})),
}


def time_at(seconds: float = 0, **kwargs: float) -> datetime:
    """Return ``T0`` offset by ``seconds`` and any other ``timedelta`` keyword arguments."""
    return T0 + timedelta(seconds=seconds, **kwargs)


def record(
    record_id=1,
    *,
    hour=10,
    minute=0,
    subscriber="s1",
    down=100,
    up=10,
    url="http://a.example/x",
    header="text/html",
    code="200",
    address="192.0.2.1",
    start=T0,
    end=None,
    loaded=None,
) -> tuple:
    """Build a usage record. The load time defaults to five minutes after the start time."""
    loaded = loaded or (start or T0) + timedelta(minutes=5)
    fields = (
        hour,
        minute,
        subscriber,
        down,
        up,
        url,
        header,
        code,
        address,
        start,
        end,
        loaded,
    )
    return (record_id, *fields)


def make_staged_line(
    line_id,
    record_id,
    *,
    start="03/10/2024 02:00:00",
    end=None,
    down="100",
    up="10",
    received=T0,
) -> tuple:
    request = ("http://a.example/x", "text/html", "200", "192.0.2.1")
    return (
        line_id,
        record_id,
        start,
        end,
        f"staged{line_id}",
        down,
        up,
        *request,
        received,
    )


def make_gateway(name: str | None, *addresses: str | None) -> tuple:
    """Build a gateway row with one rule per address."""
    return (name, [{"conditions": [{"value": address}]} for address in addresses])


def make_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())
    return spark.createDataFrame(make_arrow_table(table, rows), schema)


def make_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in COLUMNS[table].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in COLUMNS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


LOOKUP = [
    ("text/html", "text"),
    ("text/html", "text"),
    ("text/css", "text"),
    ("image/png", "image"),
    ("image/g", "Image"),
    ("video/mp4", "video"),
    ("audio/mpeg", "audio"),
    ("font/woff", "font"),
    ("application/json", "json"),
    ("application/x-javascript", "javascript"),
    ("application/x-javascript", "application"),
    ("text/é, text/html", " text"),
    ('odd"\\key ', 'quo"ted'),
    ("no/category", None),
    ("blank/category", ""),
    ("font/woff", None),
    ("never/seen", "text"),
    ("", "none"),
    (None, "none"),
]

GATEWAYS = [
    make_gateway("gw-a", "192.0.2.1", "192.0.2.3"),
    make_gateway("gw-b", "192.0.2.2", "192.0.2.3"),
    make_gateway("gw-c"),
    make_gateway("gw-d", "192.0.2.4", "192.0.2.4"),
]

_EDGE_CASE_GATEWAYS = [
    make_gateway("gw-a", "2001:db8::1"),
    make_gateway("GW-A", "192.0.2.5 ", None, ""),
    make_gateway(None, "192.0.2.6", "192.0.2.4"),
    make_gateway('süd & <"west">', "192.0.2.2", "192.0.2.7"),
    make_gateway("", "192.0.2.7", "192.0.2.99"),
    (
        "gw-e",
        [{"conditions": None}, None, {"conditions": [{"value": "192.0.2.8"}] * 2}],
    ),
    ("gw-f", None),
]

_LOOKUP_FILES = [
    (
        1,
        time_at(20),
        '\ufefftext/html,page\r\n"a, b",text\r\n\r\n  \r\n"",other\nlonely\nx,y,z\r\nq,',
    ),
    (
        2,
        time_at(10),
        "text/html,old\ntext/css,style\ntext/css,style\ntext/css,text\n é ,  Ü\n",
    ),
    (
        3,
        time_at(20),
        'text/html,tie\n#hash,kept\n"say ""hi""","quo,ted"\nback\\slash,""\n\t\n,\n',
    ),
    (4, time_at(30), ""),
    (5, time_at(30), None),
]

_RULE = '<rule><condition value="192.0.2.{}"/></rule>'.format
_GATEWAY_FILES = [
    (
        1,
        time_at(-600),
        f'<g><ggsn name="a">{_RULE(1)}{_RULE(1)}{_RULE(2)}</ggsn><ggsn/></g>',
    ),
    (
        3,
        time_at(0),
        f'<g><ggsn name="a">{_RULE(1)}</ggsn><ggsn name="b">{_RULE(1)}</ggsn></g>',
    ),
    (2, time_at(0), f'<g><ggsn name="overruled">{_RULE(3)}</ggsn></g>'),
    (4, time_at(0), f'<g><ggsn name="cut off">{_RULE(3)}</ggsn>'),
    (5, time_at(900), f'<g><ggsn name="trailing">{_RULE(3)}</ggsn></g><g>'),
    (6, time_at(1200), None),
    (7, time_at(1500), ""),
    (8, time_at(1800), "<network/>"),
    (
        9,
        time_at(3630),
        "\ufeff<?xml version='1.0' encoding='UTF-8'?>\r\n<net><?note x?>"
        f'<!-- <ggsn name="retired">{_RULE(1)}</ggsn> -->'
        f"<ggsn id='1' name='a'><note>&lt;<![CDATA[</ggsn>]]></note>{_RULE(2)}<rule/></ggsn>"
        '<ggsn name=" r&amp;d &#252;"><rule>text<condition value="192.0.2.5 "><x/></condition>'
        '<condition/><condition value=""/></rule></ggsn>'
        f'<ggsn>{_RULE(4)}</ggsn><spare><ggsn name="nested">{_RULE(3)}</ggsn></spare></net>\n',
    ),
]

_SUBSCRIBERS = (
    ["shared"] * 12 + [f"s{n}" for n in range(20)] + ["S1", "s1 ", "", "ｚ", "😀", None]
)
_EDGE_CASE_URLS = [
    *(None, "", "/", "//", "a.example", "a.example/x", "a.example/v/clip", "http:///x"),
    *(
        "HTTP://D0.Example.:80/x",
        " ftp://u:p@d0.example:/ ",
        "http://d0.example?q=/1#f",
    ),
    *(
        "http://[2001:db8::1]:443/",
        "http://203.0.113.9/a",
        "localhost:8080",
        "http://É.b.c../",
    ),
]
_HEADERS = [key for key, _ in LOOKUP] + [
    *(
        "TEXT/HTML; charset=UTF-8",
        '"image/png"',
        '"image/png',
        '"',
        ";",
        "TEXT/É, text/html",
    ),
    *(
        "text/html ;q=1",
        " text/css",
        "un/listed",
        "UN/listed;v=1",
        '""video/mp4""',
        " ",
        ";;x",
    ),
]
_CODES = ["200"] * 14 + ["500"] * 4 + ["503", "206", "304", "404", "101", "600", "2000"]
_EDGE_CASE_CODES = [
    None,
    "",
    "-",
    "+200",
    "0200",
    "200 ",
    "200\n",
    "-200",
    "２００",
    "200 OK",
    "2e2",
]
_BYTE_COUNTS = [None, -1, 0, 0, 1, 100, 100, 100, 250, 2_500_000, 2**31 - 1]
_ADDRESSES = [f"192.0.2.{n}" for n in (1, 1, 1, 1, *range(2, 10))] + [
    "192.0.2.5 ",
    "",
    None,
]
_TIMESTAMP_STRINGS = ["03/10/2024 02:30:00"] * 20 + [
    *("3/9/2024 1:2:3", "12/31/2023 23:59:59.999+01:00", "02/29/2024 00:00:00\n"),
    *("1/1/0001 0:0:0", "10/10/1582 1:1:1", "12/31/9999 23:59:59", "1/1/0000 0:0:0"),
    *(
        "02/30/2024 00:00:00",
        "13/01/2024 00:00:00",
        "1/1/2024 24:00:00",
        "1/1/2024 0:60:00",
    ),
    *(
        "1/1/2024 0:0:60",
        "1/1/2024 0:0:001",
        " 1/1/2024 0:0:0",
        "1/1/24 0:0:0",
        "2024-01-01",
        "",
    ),
    None,
]
_NUMBER_STRINGS = ["7", "1200"] * 12 + [
    *("+5", "-0", "-2147483648", "2147483647", "2147483648", "0" * 40 + "9", "9" * 30),
    *(" 5", "5\n", "5.0", "1e3", "1,000", "５", "+", "-", "", None),
]


def make_edge_case_tables(seed: int, size: int = 1200) -> dict[str, list[tuple]]:
    """Generate random low-cardinality tables so ties, duplicates and boundary values are common."""
    rng = random.Random(seed)
    edr = [_make_edge_case_record(rng, size) for _ in range(size)]
    for *fields, loaded in rng.sample(edr, size // 8):
        edr.append((*fields, loaded + timedelta(minutes=rng.choice([0, 5, 100, 1500]))))
    rng.shuffle(edr)
    return {
        "edr": edr,
        "edr_staging": [
            _make_edge_case_line(rng, line_id, size) for line_id in range(size // 3)
        ],
        "content_types": LOOKUP,
        "content_type_files": _LOOKUP_FILES,
        "gateways": GATEWAYS + _EDGE_CASE_GATEWAYS,
        "gateway_files": _GATEWAY_FILES,
        "proxy_requests": [
            _make_edge_case_request(rng, request_id) for request_id in range(size // 2)
        ],
    }


def _make_edge_case_record(rng: random.Random, n_ids: int) -> tuple:
    choice = rng.choice
    hours = choice([-24 * 400, -26, -3, -2, -1, 0, 0, 0, 1, 21, 22, 46])
    start = time_at(
        choice([0, 0, 1e-6, 60, 60.5, 300, 300.5, 600, 1800, 1800.5, 3599]), hours=hours
    )
    end = start + timedelta(seconds=choice([-5, 0, 0, 0.5, 30, 60, 61, 120, 185, 4000]))
    load_delay = timedelta(
        seconds=choice([-1, 0, 300, 300, 300, 3600.5, 7200, 7201, 86400, 86401])
    )
    domain = min(rng.randrange(12), rng.randrange(12))
    return record(
        rng.randrange(n_ids),
        hour=choice([None, -1, 0, 0, 0, 23, 24]),
        minute=choice([None, 0, 0, 0, 60]),
        subscriber=choice(_SUBSCRIBERS),
        down=choice(_BYTE_COUNTS) if rng.random() < 0.8 else rng.randrange(10**4),
        up=choice(_BYTE_COUNTS),
        url=(
            f"http://d{domain}.example/{choice('aab')}"
            if rng.random() < 0.85
            else choice(_EDGE_CASE_URLS)
        ),
        header=choice(_HEADERS),
        code=choice(_CODES if rng.random() < 0.85 else _EDGE_CASE_CODES),
        address=choice(_ADDRESSES),
        start=start if rng.random() < 0.97 else None,
        end=end if rng.random() < 0.95 else None,
        loaded=start + load_delay,
    )


def _make_edge_case_line(rng: random.Random, line_id: int, n_ids: int) -> tuple:
    return make_staged_line(
        line_id,
        rng.randrange(n_ids - 100, n_ids + 50),
        start=rng.choice(_TIMESTAMP_STRINGS),
        end=rng.choice(_TIMESTAMP_STRINGS),
        down=rng.choice(_NUMBER_STRINGS),
        up=rng.choice(_NUMBER_STRINGS),
        received=time_at(days=rng.choice([0, 0, 9])),
    )


def _make_edge_case_request(rng: random.Random, request_id: int) -> tuple:
    choice = rng.choice
    pages = [None, "", "/A", "/a ", *(f"/{page}" for page in "aaabcdef")]
    start = time_at(choice([0, 0, 1e-6, 1]), minutes=30 * rng.randrange(6))
    subscriber = choice(["shared", "shared", "shared", "s1", "S1", "", None])
    start_time = start if rng.random() < 0.97 else None
    return (
        request_id,
        subscriber,
        start_time,
        choice(pages),
        choice(pages),
        choice(_BYTE_COUNTS),
        choice(_BYTE_COUNTS),
    )
