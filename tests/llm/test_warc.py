"""Test WARC archives of synthetic pages, independently of the library's reader where possible."""

import gzip
import hashlib
import random
import re
import zlib
from pathlib import Path

import pytest

from tests.llm.corpus import (
    PAGES_SCHEMA,
    collect_by_id,
    generate_text,
    make_dirty_input,
)
from tests.support import as_dicts, as_tuples, read_input_rows
from wagelens.llm.queries import archived_pages
from wagelens.llm.warc import ArchiveSettings, read_archives, write_archives
from wagelens.sources.outputs import VersionedOutput
from wagelens.sources.tables import create_local_dataframe

SMALL_FILES = ArchiveSettings(shard_bytes=60_000, file_bytes=9_000)


def make_page_rows():
    rng = random.Random(9)
    forged_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5
    bodies = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        forged_headers,
        forged_headers,
    ]
    bodies += [generate_text(rng, 300) for _ in range(60)] + [
        generate_text(rng, 40_000)
    ]
    urls = [
        None,
        "http://a.example/é b\r\nWARC-Type: forged",
        *(f"http://a.example/{n}?q=%20" for n in range(99)),
    ]
    return [(i - 3, url, body) for i, (url, body) in enumerate(zip(urls, bodies))]


def files(spark, output_dir):
    return {
        path.name: path
        for path in Path(VersionedOutput(spark, str(output_dir)).current()).glob(
            "*.warc*"
        )
    }


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_round_trip_with_revisits(spark, tmp_path):
    pages = make_page_rows()
    output_dir = str(tmp_path / "a folder")
    write_archives(
        make_dirty_input(create_local_dataframe(spark, pages, PAGES_SCHEMA)), output_dir
    )
    records = collect_by_id(read_archives(spark, output_dir))
    revisits = {2: 1, 3: 1, 5: 4}
    assert len(records) == len(pages)
    for page_id, _, html in pages:
        record = records[page_id]
        payload = (html or "").encode()
        assert record["payload_bytes"] == len(payload)
        assert record["payload_digest"] == hashlib.sha256(payload).hexdigest()
        expected = (
            ("revisit", revisits[page_id], None)
            if page_id in revisits
            else ("response", None, payload)
        )
        assert (
            record["record_type"],
            record["refers_to"],
            record["payload"],
        ) == expected
    expected_urls = [
        "about:blank",
        "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20forged",
        "http://a.example/0?q=%20",
    ]
    assert [records[page_id]["url"] for page_id in (-3, -2, -1)] == expected_urls


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, spark_at_scale, tmp_path
):
    pages = make_page_rows()
    manifest = as_dicts(
        write_archives(
            create_local_dataframe(spark, pages, PAGES_SCHEMA),
            str(tmp_path / "a"),
            SMALL_FILES,
        )
    )
    write_archives(
        create_local_dataframe(spark_at_scale, pages[::-1], PAGES_SCHEMA).repartition(
            5
        ),
        str(tmp_path / "b"),
        SMALL_FILES,
    )
    first_run, second_run = (
        {name: path.read_bytes() for name, path in files(spark, tmp_path / run).items()}
        for run in "ab"
    )
    assert first_run == second_run
    assert (
        first_run.keys()
        == {entry["file"] for entry in manifest}
        > {"pages-00000001-00001.warc.gz"}
    )
    page_ids = []
    for entry in sorted(manifest, key=lambda entry: entry["file"]):
        data = first_run[entry["file"]]
        records = list(iter_gzip_members(data))
        assert (entry["n_records"], entry["sha256"]) == (
            len(records),
            hashlib.sha256(data).hexdigest(),
        )
        assert len(data) <= SMALL_FILES.file_bytes or len(records) == 1
        for record in records:
            header, _, body = record.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            assert (header[:8], body[-4:], int(fields["Content-Length"])) == (
                b"WARC/1.1",
                b"\r\n\r\n",
                len(body) - 4,
            )
            assert (
                fields["WARC-Block-Digest"]
                == f"sha256:{hashlib.sha256(body[:-4]).hexdigest()}"
            )
            page_ids.append(int(fields["Page-ID"]))
    assert page_ids == [page_id for page_id, _, _ in pages]


def test_archived_pages_query_matches_python_reference(spark_at_scale, medium_data):
    expected, first_id_by_payload = [], {}
    for page in sorted(
        read_input_rows(medium_data, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        original_id = first_id_by_payload.get(payload) if len(payload) >= 100 else None
        first_id_by_payload.setdefault(payload, page["page_id"])
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (
                page["page_id"],
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert as_tuples(archived_pages(spark_at_scale, medium_data)) == expected


def test_percent_encodes_non_utf8_url_and_rejects_unsupported_filesystem(
    spark, tmp_path
):
    pages_df = spark.sql("SELECT 1 AS page_id, string(X'2FFF') AS url, 'text' AS html")
    write_archives(pages_df, str(tmp_path))
    assert read_archives(spark, str(tmp_path)).first().url == "/%FF"
    with pytest.raises(ValueError, match="tasks cannot open"):
        write_archives(pages_df, "wasbs://container@account.example/archives")


@pytest.mark.parametrize(
    "damage",
    [(b"original", b"tampered"), (b"Page-ID: 1", b"Page-ID: 7")],
    ids=["body", "header"],
)
def test_reader_ignores_partial_files_and_detects_corruption(spark, tmp_path, damage):
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(tmp_path))
    pages_df = create_local_dataframe(
        spark, [(1, "http://a.example/", "<p>original</p>")], PAGES_SCHEMA
    )
    write_archives(pages_df, str(tmp_path), ArchiveSettings(compression_level=0))
    [archive] = files(spark, tmp_path).values()
    archive.with_name(f"{archive.name}.lost-task.open").write_bytes(
        archive.read_bytes()[:40]
    )
    assert read_archives(spark, str(tmp_path)).count() == 1
    # Corrupt the archive while keeping the file size unchanged and the gzip checksum valid.
    archive.write_bytes(
        zlib.compress(gzip.decompress(archive.read_bytes()).replace(*damage), 0, 31)
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archives(spark, str(tmp_path)).collect()
