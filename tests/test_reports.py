"""Test the five standard reports against hand-computed results for eleven records."""

import pytest

from tests.compare import assert_rows_equal
from tests.tables import GATEWAYS, LOOKUP, make_df
from wiretally.plans import reports

_SCHEMA = (
    "hour int, minute int, radius_user_name string, transaction_downlink_bytes int,"
    " transaction_uplink_bytes int, http_url string, http_content_type string,"
    " http_reply_code string, ggsn_ip string"
)
_JAVASCRIPT_TYPE = "application/x-javascript"
_RECORDS = [
    (
        10,
        0,
        "s1",
        100,
        10,
        "http://a.example/x",
        "text/html; charset=UTF-8",
        "200",
        "192.0.2.1",
    ),
    (10, 0, "s1", 100, 10, "http://a.example/y", "TEXT/HTML", "200", "192.0.2.1"),
    (10, 0, "s1", 300, 30, "http://a.example/p.png", '"image/png"', "206", "192.0.2.2"),
    (
        10,
        0,
        "s2",
        50,
        50,
        "http://b.example:8080/s.js",
        _JAVASCRIPT_TYPE,
        "304",
        "192.0.2.3",
    ),
    (10, 0, "s2", 70, None, "http://a.example/z", "text/css", "200", "192.0.2.1"),
    (10, 0, None, 900, 100, "a.example/v/clip", "video/mp4", "200", "192.0.2.9"),
    (10, 1, "s3", 0, 0, "a.example", "text/html", "204", "192.0.2.2"),
    (10, 1, "s3", 5, 5, None, "text/css", "200", None),
    (10, 1, "s3", 7, 3, "http://a.example/", None, None, "192.0.2.1"),
    (10, 1, "s4", 20, 1, "http://A.example/", "text/html ;q=1", "200", "192.0.2.4"),
    (11, 0, "s5", 2**31 - 1, 1, "http://c.example/", "video/mp4", "200", "192.0.2.2"),
]


@pytest.fixture(scope="module")
def edr(spark):
    return spark.createDataFrame(_RECORDS, _SCHEMA)


@pytest.fixture(scope="module")
def lookup(spark):
    return make_df(spark, "content_types", LOOKUP)


def test_domain_tonnage_counts_hits_with_null_bytes_and_avoids_int_overflow(edr):
    expected = [
        (10, 0, "a.example", 550, 4),
        (10, 0, "clip", 1000, 1),
        (10, 1, "", 0, 1),
        (10, 1, "A.example", 21, 1),
        (11, 0, "c.example", 2**31, 1),
    ]
    assert_rows_equal(reports.domain_tonnage(edr), expected)


def test_accepts_string_time_keys_and_integer_reply_codes(edr):
    cast_df = edr.filter("hour = 11").withColumns(
        {
            "hour": edr.hour.cast("string"),
            "http_reply_code": edr.http_reply_code.cast("int"),
        }
    )
    assert_rows_equal(
        reports.domain_tonnage(cast_df, ["hour"]), [("11", "c.example", 2**31, 1)]
    )


@pytest.mark.parametrize(
    ("dedupe", "text", "image"),
    [("records", (110, 25.0), (330, 75.0)), ("lookup", (220, 40.0), (330, 60.0))],
)
def test_content_share_counts_content_type_in_every_matching_category(
    edr, lookup, dedupe, text, image
):
    expected = [
        (10, 0, "a.example", "text", *text),
        (10, 0, "a.example", "image", *image),
        (10, 0, "b.example:8080", "javascript", 100, 50.0),
        (10, 0, "b.example:8080", "application", 100, 50.0),
        (10, 0, "clip", "video", 1000, 100.0),
        (10, 1, "", "text", 0, None),
        (11, 0, "c.example", "video", 2**31, 100.0),
    ]
    assert_rows_equal(reports.content_share(edr, lookup, dedupe), expected)


def test_gateway_tonnage_counts_every_matching_gateway_entry(spark, edr):
    expected = [
        (10, 0, "gw-a", 320),
        (10, 0, "gw-b", 430),
        (10, 1, "gw-a", 10),
        (10, 1, "gw-b", 0),
        (10, 1, "gw-d", 42),
        (11, 0, "gw-b", 2**31),
    ]
    assert_rows_equal(
        reports.gateway_tonnage(edr, make_df(spark, "gateways", GATEWAYS)), expected
    )


@pytest.mark.parametrize(
    ("k", "lists"),
    [
        (10, [["s1", "s2", "s3", "s4"]] * 3),
        (2, [["s1"], ["s1", "s2"], ["s1"]]),
        (1, [[], [], []]),
    ],
)
def test_null_subscriber_is_ranked_but_excluded_from_output(edr, k, lists):
    assert_rows_equal(
        reports.top_subscribers(edr, k), [(10, *lists), (11, ["s5"], ["s5"], ["s5"])]
    )


def test_top_content_types_keeps_ties(edr, lookup):
    tied_categories = ["application", "javascript"]
    expected = [
        (10, 0, "s1", ["image"], ["image"], ["image"]),
        (10, 0, "s2", ["text"], tied_categories, tied_categories),
        (10, 1, "s3", ["text"], ["text"], ["text"]),
        (11, 0, "s5", ["video"], ["video"], ["video"]),
    ]
    assert_rows_equal(reports.top_content_types(edr, lookup, k=1), expected)


def test_rejects_invalid_parameters(edr, lookup):
    with pytest.raises(ValueError, match="dedupe"):
        reports.content_share(edr, lookup, dedupe="none")
    with pytest.raises(ValueError, match="at least 1"):
        reports.top_subscribers(edr, k=0)
