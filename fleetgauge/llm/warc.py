"""Read and write web pages as a sorted, sharded WARC archive.

Output is byte-for-byte deterministic regardless of input partitioning. Tasks write each file under a temporary name and
rename it on completion; the final name includes a content digest, so task retries are idempotent. The manifest is
committed last, also by rename. Readers only see files listed in the manifest, and without it the archive does not exist.
"""

import gzip
import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from io import BufferedReader, RawIOBase
from itertools import groupby
from operator import itemgetter
from os.path import abspath
from urllib.parse import quote, urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.llm.frames import (
    limit_arrow_batch_size,
    deduplicate_by_key,
    deterministic_uniform,
)
from fleetgauge.llm.warc_records import build_warcinfo_record, page_record, read_pages
from fleetgauge.llm.words import CHUNK_BYTES, iter_chunks
from fleetgauge.operators.joins import join_skewed
from fleetgauge.sources.filesystem import Folder
from fleetgauge.sources.scratch import materialize

MANIFEST = "manifest"
# Shard boundaries are chosen from about this many sampled keys per shard. They are broadcast, hence the cap on shards.
KEYS_PER_SHARD = 16
MAX_SHARDS = 80_000
DEFAULT_SHARD_BYTES = 32 << 20

_MANIFEST_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    shard_bytes: int | None = None,
    file_bytes: int = 8 << 20,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``), sorted by URL and id, and return the manifest.

    ``folder`` must be accessible to Spark and to pyarrow on the executors, and must not already contain an archive.
    ``shard_bytes`` is the target shard size; a value needing more than ``MAX_SHARDS`` shards is rejected. It defaults
    to ``DEFAULT_SHARD_BYTES``, increased if needed to meet that limit. Each record is a gzip member, and files roll
    over before exceeding ``file_bytes``; an oversized record gets its own file. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response record and the others
    become revisit records. All records are timestamped with ``date``.

    Null html becomes an empty payload. A null or empty URL becomes ``urn:page:<id>``, and spaces and control characters
    in URLs are percent-encoded. Rows with a null id are dropped, rows are deduplicated by id keeping the greatest html,
    and other columns are ignored. Empty input produces an archive with no files.
    """
    spark = pages.sparkSession
    archive = Folder(spark, folder)
    if archive.exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds an archive")
    columns = [
        "bigint(page_id) AS page_id",
        "coalesce(url, '') AS url",
        "binary(coalesce(html, '')) AS payload",
    ]
    pages = deduplicate_by_key(
        limit_arrow_batch_size(pages).selectExpr(*columns), "page_id", "payload"
    )
    keys = materialize(
        pages.selectExpr(
            "url",
            "page_id",
            "sha2(payload, 256) AS content",
            "length(payload) AS bytes",
        )
    )

    # Match revisit markers to their pages by union and sort instead of a join, so payloads are shuffled only once.
    shard, num_shards = _assign_range_shards(keys, shard_bytes)
    combined = pages.unionByName(
        _find_revisits(keys.where(F.col("bytes") >= min_revisit_bytes)),
        allowMissingColumns=True,
    )
    sort_keys = ["shard", "url", "page_id"]
    records = (
        combined.withColumn("shard", shard)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(*sort_keys, F.col("original").isNull())
    )
    writer = _ShardWriter(_to_pyarrow_uri(folder), date, file_bytes)
    temp_name = f"_{MANIFEST}-{uuid4().hex}"
    records.mapInArrow(writer.write, from_arrow_schema(_MANIFEST_SCHEMA)).write.json(
        f"{archive.path}/{temp_name}"
    )
    if not archive.rename_if_free(temp_name, MANIFEST):
        raise FileExistsError(f"another writer has finished an archive in {folder}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file: ``name``, ``records``, ``bytes``, ``sha256``, ``first_url`` and ``last_url``."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{folder}/{MANIFEST}"
    )


def read_archive(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = tuple(_RECORD_SCHEMA.names),
) -> DataFrame:
    """Return one row per archived page. Files are streamed, and a corrupt, truncated or modified file fails the job.

    Available columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page id of a revisit's response),
    ``payload_bytes``, ``payload_digest`` (both of the full payload), ``payload`` (null for a revisit) and ``file``.
    """
    schema = pa.schema([_RECORD_SCHEMA.field(name) for name in columns])
    folder_uri = _to_pyarrow_uri(folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for page in _read_file(folder_uri, entry):
                buffer.append(page)
                buffered_bytes += page["payload_bytes"] + len(page["url"])
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    manifest = read_manifest(spark, folder)
    num_partitions = min(max(manifest.count(), 1), MAX_SHARDS)
    return manifest.repartition(num_partitions, "name").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _to_pyarrow_uri(folder: str) -> str:
    """Convert a folder to a URI or absolute path for pyarrow, which unlike Spark requires percent-encoded URIs."""
    return quote(folder, safe=":/@") if urlparse(folder).scheme else abspath(folder)


class _ChecksumReader(RawIOBase):
    """Stream wrapper that computes a SHA-256 checksum while reading, so verification needs no second pass."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        self.checksum = hashlib.sha256()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray) -> int:
        size = self.stream.readinto(buffer)
        self.checksum.update(memoryview(buffer)[:size])
        return size


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    num_records = 0
    with filesystem.open_input_stream(
        f"{root}/{entry['name']}", compression=None
    ) as raw_stream:
        with pa.CompressedInputStream(
            checksum_reader := _ChecksumReader(raw_stream), "gzip"
        ) as stream:
            for num_records, page in enumerate(
                read_pages(BufferedReader(stream, CHUNK_BYTES)), start=1
            ):
                yield page | {"file": entry["name"]}
    if num_records != entry["records"]:
        raise ValueError(
            f"{entry['name']} has {num_records} records instead of {entry['records']}"
        )
    if checksum_reader.checksum.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['name']} is not the file that the manifest lists")


def _find_revisits(keys: DataFrame) -> DataFrame:
    """Find duplicate pages. ``original`` holds the id and URL of the highest-id page with the same content."""
    max_id_page = F.max(F.struct("page_id", "url")).alias("original")
    originals = (
        keys.groupBy("content")
        .agg(max_id_page, F.count("*").alias("pages"))
        .where("pages > 1")
    )
    duplicates = join_skewed(keys, originals, ["content"]).where(
        "page_id != original.page_id"
    )
    return duplicates.select("page_id", "url", "original")


def _assign_range_shards(
    keys: DataFrame, shard_bytes: int | None
) -> tuple[Column, int]:
    """Return a shard id column and the shard count. Spark's own range partitioning is not deterministic across runs."""
    # Add the approximate header overhead, which applies even to empty pages.
    size = F.col("bytes") + 512
    total_bytes = keys.agg(F.sum(size)).first()[0] or 1
    min_shard_bytes = math.ceil(total_bytes / MAX_SHARDS)
    if (
        shard_bytes := shard_bytes or max(DEFAULT_SHARD_BYTES, min_shard_bytes)
    ) < min_shard_bytes:
        raise ValueError(
            f"these pages need shard_bytes of at least {min_shard_bytes}, not {shard_bytes}"
        )
    rate = KEYS_PER_SHARD / shard_bytes
    sampled = keys.where(deterministic_uniform("page_id") < size * rate).select(
        "url", "page_id", F.greatest(size * rate, F.lit(1.0))
    )
    boundaries, shard_weight = [], 0.0
    for url, page_id, weight in sorted(sampled.collect()):
        if shard_weight >= KEYS_PER_SHARD:
            boundaries.append((url, page_id))
            shard_weight = 0.0
        shard_weight += weight
    columns = pa.array([url for url, _ in boundaries], pa.string()), pa.array(
        [page_id for _, page_id in boundaries], pa.int64()
    )
    broadcast_boundaries = keys.sparkSession.sparkContext.broadcast(columns)

    @F.arrow_udf("int")
    def assign_shard(urls: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(
            _search_shard_boundaries(*broadcast_boundaries.value, urls, ids), pa.int32()
        )

    return assign_shard("url", "page_id"), len(boundaries) + 1


def _search_shard_boundaries(
    boundary_urls: pa.Array, boundary_ids: pa.Array, urls: pa.Array, ids: pa.Array
) -> np.ndarray:
    """Count the sorted boundaries at or before each page's (URL, id) key, using a vectorised binary search."""
    counts = np.zeros(len(urls), np.int64)
    for bit in reversed(range(len(boundary_urls).bit_length())):
        probe = np.minimum(counts + (1 << bit), len(boundary_urls))
        url = boundary_urls.take(probe - 1)
        page_id = boundary_ids.take(probe - 1)
        is_at_or_before = pc.if_else(
            pc.equal(url, urls), pc.less_equal(page_id, ids), pc.less(url, urls)
        )
        counts = np.where(is_at_or_before.to_numpy(zero_copy_only=False), probe, counts)
    return counts


@dataclass(frozen=True)
class _ShardWriter:
    """Writes a partition's sorted records to WARC files."""

    folder: str
    date: str
    file_bytes: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each shard's files and yield one manifest entry per file."""
        for shard, pages in groupby(
            _iter_pages_with_originals(batches), itemgetter("shard")
        ):
            for file_index, members in groupby(
                self._members(shard, pages), itemgetter(0)
            ):
                yield pa.RecordBatch.from_pylist(
                    [self._write_file(f"{shard:05}-{file_index:05}", members)],
                    _MANIFEST_SCHEMA,
                )

    def _members(
        self, shard: int, pages: Iterable[dict]
    ) -> Iterator[tuple[int, str | None, bytes]]:
        """Yield (file index, URL, compressed bytes) per record. Each file's leading warcinfo record has no URL."""
        file_index, file_size = -1, math.inf
        for page in pages:
            member = _compress_record(page_record(page, self.date))
            if file_size + len(member) > self.file_bytes:
                warcinfo = _compress_record(
                    build_warcinfo_record(
                        f"{shard}/{page['page_id']}/{page['url']}", self.date
                    )
                )
                file_index = file_index + 1
                file_size = len(warcinfo)
                yield file_index, None, warcinfo
            file_size += len(member)
            yield file_index, page["url"], member

    def _write_file(
        self, stem: str, members: Iterable[tuple[int, str | None, bytes]]
    ) -> dict:
        filesystem, root = fs.FileSystem.from_uri(self.folder)
        temp_path = f"{root}/_{stem}-{uuid4().hex}.open"
        checksum = hashlib.sha256()
        entry = {"records": 0, "bytes": 0}
        with filesystem.open_output_stream(
            temp_path, buffer_size=CHUNK_BYTES
        ) as stream:
            for _, url, member in members:
                stream.write(member)
                checksum.update(member)
                entry["bytes"] += len(member)
                if url is not None:
                    entry.setdefault("first_url", url)
                    entry.update(last_url=url, records=entry["records"] + 1)
        name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        filesystem.move(temp_path, f"{root}/{name}")
        return entry | {"name": name, "sha256": checksum.hexdigest()}


def _iter_pages_with_originals(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each page with ``original`` taken from the revisit marker sorted immediately before it, if any."""
    original = None
    for row in (
        row
        for batch in batches
        for chunk in iter_chunks(batch["payload"])
        for row in batch[chunk].to_pylist()
    ):
        if row["original"] is None:
            yield row | {"original": original}
        original = row["original"]


def _compress_record(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=6, mtime=0)
