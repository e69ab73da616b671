"""Edge-case tests for column expressions."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.tables import T0, time_at
from wiretally.functions import headers, numbers, times, urls


def assert_column_mapping(spark, column_fn, expected, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {data_type}"
    )
    assert (
        dict(input_df.select("value", column_fn(F.col("value"))).collect()) == expected
    )


def test_url_domain_returns_third_segment_unchanged(spark):
    expected = {
        "http://User@A.example:80/x": "User@A.example:80",
        "http://a.example?q=1": "a.example?q=1",
        "a.example/v/clip": "clip",
        "a.example/x": "",
        "a.example": "",
        "http:///x": "",
        "//é": "é",
        "": "",
        None: None,
    }
    assert_column_mapping(spark, urls.url_domain, expected)


def test_url_host_returns_normalized_host(spark):
    expected = {
        " HTTPS://u:p@x@WWW.É.example.:8443/a@b?c ": "www.é.example",
        "a.example:443": "a.example",
        "a.example:#f": "a.example",
        "a.example..": "a.example.",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "/only/a/path": "",
    }
    assert_column_mapping(spark, urls.url_host, expected)


def test_host_site_returns_last_two_hostname_labels(spark):
    expected = {"x.a.example": "a.example", "solo": "solo", "192.0.2.1": "192.0.2.1"}
    assert_column_mapping(
        spark, urls.host_site, expected | {"[::ffff:1.2.3.4]": "[::ffff:1.2.3.4]"}
    )


def test_header_is_normalized_but_not_trimmed(spark):
    expected = {
        "TEXT/HTML; charset=UTF-8": "text/html",
        "text/html ;q=1": "text/html ",
        '"image/png";x="y"': "image/png",
        '""a""': '"a"',
        'a"\n': 'a"\n',
        '"': "",
        ";;": "",
        None: None,
    }
    assert_column_mapping(
        spark, lambda header: headers.unquote(headers.media_type(header)), expected
    )


def test_integers_are_parsed_strictly(spark):
    valid = {"+7": 7, "-0": 0, "0" * 30 + "12": 12, "-2147483648": -(2**31)}
    invalid = ["2147483648", " 1", "1\n", "1.0", "1e3", "１", "+", "", None]
    assert_column_mapping(spark, numbers.parse_integer, valid | dict.fromkeys(invalid))


def test_only_numeric_success_accepts_plus_sign_and_leading_zeros(spark):
    rejected = dict.fromkeys(
        ["199", "300", "200 ", "200\n", "２００", "-200", "", None], False
    )
    accepted = {"200": True, "299": True}
    assert_column_mapping(
        spark,
        headers.is_numeric_success,
        rejected | accepted | {"+200": True, "0200": True},
    )
    assert_column_mapping(
        spark,
        headers.is_plain_success,
        rejected | accepted | {"+200": False, "0200": False},
    )


def test_parse_month_first_accepts_only_valid_timestamps(spark):
    valid = {
        "03/10/2024 02:30:00": time_at(minutes=30),
        "2/29/2024 1:2:3.9+01:00": datetime(2024, 2, 29, 1, 2, 3),
        "10/10/1582 0:0:59 x": datetime(1582, 10, 10, 0, 0, 59),
    }
    invalid = [
        *(
            "2/29/2023 0:0:0",
            "1/1/0000 0:0:0",
            "1/1/2024 24:0:0",
            "1/1/2024 0:0:60",
            "",
            None,
        ),
        *(
            "1/1/2024 0:0:123",
            " 1/1/2024 0:0:0",
            "1/1/2024  0:0:0",
            "2024-01-01 00:00:00",
        ),
    ]
    assert_column_mapping(
        spark, times.parse_month_first, valid | dict.fromkeys(invalid)
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    expected_hours = {
        time_at(1799.5): T0,
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23),
    }
    assert_column_mapping(
        spark,
        lambda ts: times.floor_time(ts, times.HOUR),
        expected_hours,
        "timestamp_ntz",
    )

    start = times.timestamp_ntz_literal(time_at(hours=-1))
    expected_seconds = {
        time_at(3600.25): Decimal("7200.25"),
        time_at(-3601): Decimal(-1),
    }
    assert_column_mapping(
        spark,
        lambda ts: times.seconds_between(start, ts),
        expected_seconds,
        "timestamp_ntz",
    )
