"""WARC archives round-trip their pages, are byte-for-byte reproducible, and commit atomically."""

import base64
import gzip
import hashlib
import re
import zlib

import pytest

from tests.compare import assert_rows_equal
from tests.faults import stopping
from tests.llm.corpus import prose, with_extra_columns
from tests.tables import read_table
from wiretally.llm import queries, warc
from wiretally.sources.files import Folder

SMALL_FILES = warc.ShardingConfig(file_bytes=6000, min_shards=4)
PAGES = [
    (n, f"https://{'hot' if n % 3 else n}.example/", prose(n % 70))
    for n in range(-10, 80)
]


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_warc_bytes(archive_dir):
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    warc.write_archives(
        make_pages_df(spark, PAGES), str(archive_dir), sharding=SMALL_FILES
    )
    return archive_dir


def test_files_are_sorted_rolled_over_and_listed_in_manifest(spark, archive):
    files, sort_keys = read_warc_bytes(archive), []
    for data in files.values():
        warcinfo, *records = iter_gzip_members(data)
        assert (
            b"WARC-Type: warcinfo" in warcinfo
            and records
            and len(data) <= SMALL_FILES.file_bytes
        )
        for record in records:
            header, block = re.fullmatch(
                rb"(?s)WARC/1.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", record
            ).groups()
            fields = dict(line.split(": ", 1) for line in header.decode().splitlines())
            size, digest = payload_length_and_digest(block.decode())
            assert fields["Content-Length"] == str(size)
            assert fields["WARC-Block-Digest"] == f"sha1:{digest}"
            sort_keys.append((fields["WARC-Target-URI"], int(fields["Page-ID"])))
    assert sort_keys == sorted((url, page_id) for page_id, url, _ in PAGES)
    assert len(files) > len({name.split("-")[1] for name in files}) == 4

    expected_manifest = [
        (
            name,
            len(list(iter_gzip_members(data))) - 1,
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        for name, data in files.items()
    ]
    assert_rows_equal(warc.read_manifest(spark, str(archive)), expected_manifest)
    assert {entry.name for entry in archive.iterdir()} == {*files, warc.MANIFEST}


def test_output_is_identical_after_reordering_and_retry(
    spark, archive, tmp_path, as_if_large
):
    shuffled_df = make_pages_df(spark, PAGES[::-1]).repartition(5)
    with stopping(Folder, "move_to"):
        warc.write_archives(shuffled_df, str(tmp_path), sharding=SMALL_FILES)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        warc.read_archives(spark, str(tmp_path))
    warc.write_archives(shuffled_df, str(tmp_path), sharding=SMALL_FILES)
    assert read_warc_bytes(tmp_path) == read_warc_bytes(archive)


def test_does_not_overwrite_existing_files(spark, archive, tmp_path):
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, PAGES), str(archive))
    (tmp_path / "shard-00000-00000.warc.gz").write_bytes(b"other")
    with pytest.raises(Exception, match="holds other records"):
        warc.write_archives(make_pages_df(spark, PAGES[:1]), str(tmp_path))
    assert list(read_warc_bytes(tmp_path).values()) == [b"other"]


def test_edge_cases_round_trip_and_duplicates_refer_to_max_page_id(spark, tmp_path):
    # A synthetic payload and URL that attempt to terminate the record early and inject a header.
    injected_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = prose(1, 5000)
    rows = [(1, "a", "same"), (3, "b", "same"), (3, "b", "same"), (None, "c", "same")]
    rows += [
        (4, None, None),
        (5, "", ""),
        (6, "x y\r\nPage-ID: 0", injected_html),
        (7, "l", long_html),
    ]
    input_df = with_extra_columns(
        make_pages_df(spark, rows), "sha1", "payload", "order", "shard"
    )
    warc.write_archives(input_df, str(tmp_path / "a b%20"), sharding=SMALL_FILES)
    records = warc.read_archives(spark, str(tmp_path / "a b%20")).collect()
    expected = [
        ("response", 3, "b", b"same", *payload_length_and_digest("same"), None),
        *(
            ("revisit", page_id, url, None, *payload_length_and_digest("same"), 3)
            for page_id, url, _ in rows[:2] + rows[3:4]
        ),
        ("revisit", 4, "about:blank", None, *payload_length_and_digest(""), 5),
        ("response", 5, "about:blank", b"", *payload_length_and_digest(""), None),
        (
            "response",
            6,
            "x%20y%0D%0APage-ID:%200",
            injected_html.encode(),
            *payload_length_and_digest(injected_html),
            None,
        ),
        (
            "response",
            7,
            "l",
            long_html.encode(),
            *payload_length_and_digest(long_html),
            None,
        ),
    ]
    assert_rows_equal([record[2:] for record in records], expected)
    assert len({record.record_id for record in records}) == len(rows)


@pytest.mark.parametrize(("min_revisit_bytes", "revisits"), [(3, [(2, 3)]), (None, [])])
def test_small_payloads_are_not_deduplicated(
    spark, tmp_path, min_revisit_bytes, revisits
):
    rows = [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    warc.write_archives(make_pages_df(spark, rows), str(tmp_path), min_revisit_bytes)
    revisits_df = warc.read_archives(spark, str(tmp_path)).filter(
        "record_type = 'revisit'"
    )
    assert_rows_equal(revisits_df.select("page_id", "refers_to"), revisits)


def test_reading_corrupt_archive_raises(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, [(1, "u", "right")]), str(tmp_path))
    ((name, data),) = read_warc_bytes(tmp_path).items()
    warcinfo, record = iter_gzip_members(data)
    for corrupt_data, message in (
        (warcinfo + record.replace(b"right", b"wrong"), "damaged"),
        (warcinfo, "lists"),
    ):
        (tmp_path / name).write_bytes(gzip.compress(corrupt_data))
        with pytest.raises(Exception, match=message):
            warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert_rows_equal(warc.write_archives(make_pages_df(spark, []), str(tmp_path)), [])
    assert_rows_equal(warc.read_archives(spark, str(tmp_path)), [])


def test_query_round_trips_every_page(spark, small_dir):
    rows = sorted(
        (row["page_id"], row["html"] or "") for row in read_table(small_dir, "pages")
    )
    max_ids = {html: page_id for page_id, html in rows}
    expected = [
        (
            page_id,
            *payload_length_and_digest(html),
            *(
                ("response", None)
                if max_ids[html] == page_id
                else ("revisit", max_ids[html])
            ),
        )
        for page_id, html in rows
    ]
    assert_rows_equal(queries.archived_pages(spark, small_dir), expected)
