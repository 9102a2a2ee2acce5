"""Tests that WARC archives round-trip their pages, are deterministic and are committed atomically."""

import gzip
import hashlib
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException

from fleetgauge.llm import warc
from fleetgauge.sources.filesystem import Folder
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import generate_words, table, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
SMALL = {"shard_bytes": 60_000, "file_bytes": 9000}


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    """Generate synthetic pages, a third of which have identical HTML."""
    rng = Random(1)
    bodies = [
        "same" if page_id % 3 == 0 else " ".join(generate_words(rng, 90))
        for page_id in range(240)
    ]
    return [
        (page_id, f"http://example.org/{rng.randrange(100)}", f"<p>{body}</p>")
        for page_id, body in enumerate(bodies)
    ]


def read_archive_files(archive_dir: Path) -> dict[str, bytes]:
    """Return the contents of the completed WARC files, keyed by file name."""
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, pages, tmp_path
):
    manifest_df = warc.write_archive(
        table(spark, pages, SCHEMA), str(tmp_path / "a"), **SMALL
    )
    warc.write_archive(
        table(spark, pages[::-1], SCHEMA).repartition(3),
        (tmp_path / "b").as_uri(),
        **SMALL,
    )
    files = read_archive_files(tmp_path / "a")
    assert files == read_archive_files(tmp_path / "b")
    assert (
        2 < len({name[:5] for name in files}) < len(files)
        and max(map(len, files.values())) <= 9000
    )
    expected_manifest = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert (
        collect_sorted_rows(manifest_df, "name", "bytes", "sha256") == expected_manifest
    )
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )
    records = sorted(
        warc.read_archive(spark, str(tmp_path / "a")).collect(),
        key=lambda record: record.file,
    )
    assert [
        (row.url, row.page_id, row.payload_bytes, row.refers_to, row.payload)
        for row in records
    ] == [
        (
            (url, page_id, len(html), 237, None)
            if page_id % 3 == 0 and page_id < 237
            else (url, page_id, len(html), None, html.encode())
        )
        for url, page_id, html in sorted(
            (url, page_id, html) for page_id, url, html in pages
        )
    ]


def test_handles_edge_case_pages(spark, tmp_path):
    # Include a synthetic payload that mimics the start of another WARC record.
    header_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    large_html = " ".join(generate_words(Random(1), 200_000))
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nX: y", header_like_html),
        (4, "ü", header_like_html),
        (4, "ü", header_like_html),
    ]
    pages_df = with_clashing_columns(
        table(spark, [*rows, (5, "z", large_html), (None, "u", "h")], SCHEMA)
    )
    warc.write_archive(pages_df, str(tmp_path), min_revisit_bytes=1, **SMALL)
    records_df = warc.read_archive(spark, str(tmp_path))
    assert collect_sorted_rows(
        records_df, "page_id", "url", "record_type", "payload_bytes", "payload"
    ) == [
        (1, "urn:page:1", "response", 0, b""),
        (2, "urn:page:2", "response", 0, b""),
        (3, "a%20b%0D%0AX:%20y", "revisit", 37, None),
        (4, "ü", "response", 37, header_like_html.encode()),
        (5, "z", "response", len(large_html), large_html.encode()),
    ]
    assert collect_sorted_rows(records_df.where("page_id = 1"), "payload_digest") == [
        ("3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",)
    ]


def test_failure_before_commit_leaves_no_archive_and_allows_retry(
    spark, pages, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    pages_df = table(spark, pages[:9], SCHEMA)
    archive_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename_if_free", fail_commit)
        warc.write_archive(pages_df, archive_dir)
    with pytest.raises(AnalysisException):
        warc.read_archive(spark, archive_dir)
    warc.write_archive(pages_df, archive_dir)
    assert warc.read_archive(spark, archive_dir).count() == 9
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, archive_dir)

    # Deliberately corrupt the archive's only file.
    ((name, data),) = read_archive_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"same", b"sane"))
    )
    with pytest.raises(PythonException, match="is damaged"):
        warc.read_archive(spark, archive_dir).collect()


def test_rejects_file_that_does_not_match_manifest(spark, pages, tmp_path):
    warc.write_archive(table(spark, pages[:9], SCHEMA), str(tmp_path))
    # Deliberately modify a header that is not covered by any digest in the file.
    ((name, data),) = read_archive_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"Page-ID: 1", b"Page-ID: 9"))
    )
    with pytest.raises(PythonException, match="not the file that the manifest lists"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_task_retries_after_partial_writes_produce_identical_archive(
    spark, pages, tmp_path, monkeypatch
):
    original_page_record = warc.page_record

    def fail_on_first_attempt(page: dict, date: str) -> bytes:
        if page["page_id"] % 40 == 1 and TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        return original_page_record(page, date)

    baseline_manifest_df = warc.write_archive(
        table(spark, pages, SCHEMA), str(tmp_path / "steady"), **SMALL
    )
    monkeypatch.setattr(warc, "page_record", fail_on_first_attempt)
    retried_manifest_df = warc.write_archive(
        table(spark, pages, SCHEMA), str(tmp_path / "retried"), **SMALL
    )
    assert list((tmp_path / "retried").glob("_*.open"))
    assert read_archive_files(tmp_path / "retried") == read_archive_files(
        tmp_path / "steady"
    )
    assert sorted(retried_manifest_df.collect()) == sorted(
        baseline_manifest_df.collect()
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert warc.write_archive(table(spark, [], SCHEMA), str(tmp_path)).collect() == []
    assert warc.read_archive(spark, str(tmp_path)).collect() == []


def test_deduplicates_empty_payloads_and_supports_spaces_in_path(spark, tmp_path):
    archive_uri = f"file:{tmp_path}/my archive"
    warc.write_archive(
        table(spark, [(1, "a", None), (2, "b", ""), (3, "c", "x")], SCHEMA), archive_uri
    )
    records = collect_sorted_rows(
        warc.read_archive(spark, archive_uri), "page_id", "record_type", "refers_to"
    )
    assert records == [(1, "revisit", 2), (2, "response", None), (3, "response", None)]
    assert read_archive_files(tmp_path / "my archive")


def test_rejects_shard_size_that_produces_too_many_shards(
    spark, pages, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "MAX_SHARDS", 2)
    with pytest.raises(ValueError, match="need shard_bytes of at least"):
        warc.write_archive(table(spark, pages, SCHEMA), str(tmp_path), **SMALL)
