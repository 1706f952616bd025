"""Write pages to byte-for-byte reproducible WARC archives and read them back.

Pages are range-sorted by id and sharded by cumulative size, so shard boundaries depend only on
the data, not on the cluster. Each task writes one shard as files of bounded compressed size.
Each file is written under a unique temporary name and renamed when complete, so task retries are
idempotent. The manifest is published last, and readers open only the files it lists.

Each payload is shuffled once: to its shard for a response, or to the join that drops it for a revisit.
"""

import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagelens.distributed.bloom import bloom_filter_join
from wagelens.distributed.joins import lookup_join
from wagelens.distributed.lineage import materialize_as_table
from wagelens.distributed.ordered import Running, with_running_aggregates
from wagelens.llm import warc_records
from wagelens.llm.frames import deduplicate_by_id
from wagelens.sources import storage
from wagelens.sources.outputs import VersionedOutput

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_PAYLOAD_METADATA_EXPRS = (
    "bigint(length(payload)) AS payload_bytes",
    "sha2(payload, 256) AS payload_digest",
)
_HEADER_BYTES = 600
_BUFFER_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive layout settings. Pages have no timestamp, so every record uses ``date``.

    ``shard_bytes`` is an uncompressed size. ``file_bytes`` is a compressed size limit that only a
    single-record file can exceed. Payloads under ``min_revisit_bytes`` are not deduplicated, since
    a revisit record would save no space.
    """

    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 100
    shard_bytes: int = 64 << 20
    file_bytes: int = 16 << 20
    compression_level: int = 4


def write_archives(
    pages: DataFrame, location: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Publish one WARC record per ``page_id`` and return the manifest.

    The payload is the UTF-8 encoded ``html``, or empty if null. Among pages with identical payloads,
    the smallest id is written as a response and the rest as revisits. Spaces, control characters and
    non-ASCII bytes in ``url`` are percent-encoded; a null or empty URL becomes 'about:blank'. An
    oversized page is stored untruncated in its own file.

    Rows with a null id are dropped, the rest are deduplicated by id, and extra columns are ignored.
    Empty input produces an empty manifest. ``location`` must be shared by all executors; the call
    fails fast if tasks cannot open it.
    """
    spark = pages.sparkSession
    storage.to_arrow_uri(spark, location)
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(url) AS url",
        "binary(nvl(html, '')) AS payload",
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")
    shard_plan = materialize_as_table(_plan_shards(pages, settings))
    with_refs = bloom_filter_join(
        pages, shard_plan.select("page_id", "refers_to").dropna(), "page_id"
    )
    payload_expr = "if(refers_to IS NULL, payload, NULL) AS payload"
    num_shards, shard = _shard_by_id(shard_plan)
    records = with_refs.selectExpr(
        "page_id", "url", *_PAYLOAD_METADATA_EXPRS, "refers_to", payload_expr
    ).withColumn("shard", shard)
    sorted_records = records.repartitionById(num_shards, "shard").sortWithinPartitions(
        "page_id"
    )
    with VersionedOutput(spark, location).publish("archives") as archive_dir:
        write_partition = partial(
            _write_shards, storage.to_arrow_uri(spark, archive_dir), settings
        )
        sorted_records.mapInArrow(
            write_partition, from_arrow_schema(MANIFEST_SCHEMA)
        ).write.json(posixpath.join(archive_dir, "manifest"))
    return _read_manifest(spark, archive_dir)


def read_archives(
    spark: SparkSession, location: str, with_payloads: bool = True
) -> DataFrame:
    """Read the latest archives published at ``location``, verifying them against the manifest.

    Columns: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``refers_to``, ``payload``
    and ``record_type``. A revisit has the size and digest of the referenced payload, but a null
    ``payload``. A corrupt or truncated file fails the job.
    """
    archive_dir = VersionedOutput(spark, location).current()
    if archive_dir is None:
        raise FileNotFoundError(f"no archives have been published at {location}")
    manifest = _read_manifest(spark, archive_dir)
    read_partition = partial(
        _read_files, storage.to_arrow_uri(spark, archive_dir), with_payloads
    )
    files = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    records = files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn(
        "record_type", F.expr("if(refers_to IS NULL, 'response', 'revisit')")
    )


def _read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.json(
        posixpath.join(archive_dir, "manifest"), from_arrow_schema(MANIFEST_SCHEMA)
    )


def _plan_shards(pages: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Return ``page_id``, ``refers_to`` and ``shard`` for each page, without payloads."""
    digests = materialize_as_table(
        pages.selectExpr("page_id", *_PAYLOAD_METADATA_EXPRS)
    )
    by_digest = digests.where(
        F.col("payload_bytes") >= settings.min_revisit_bytes
    ).groupBy("payload_digest")
    originals = (
        by_digest.agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    size_expr = f"{_HEADER_BYTES} + if(refers_to IS NULL, payload_bytes, 0) AS stored"
    with_originals = lookup_join(digests, originals, ["payload_digest"])
    sizes = with_originals.selectExpr(
        "page_id", "nullif(original, page_id) AS refers_to", size_expr
    )
    offsets = with_running_aggregates(
        sizes, [], ["page_id"], before=Running("sum", "stored", "before")
    )
    return offsets.selectExpr(
        "page_id", "refers_to", f"before DIV {settings.shard_bytes} AS shard"
    )


def _shard_by_id(shard_plan: DataFrame) -> tuple[int, Column]:
    """Return the shard count and a column that maps ``page_id`` to its shard.

    Only one boundary id per shard, and therefore per task, is broadcast.
    """
    min_page_ids = np.sort(
        shard_plan.groupBy("shard").agg(F.min("page_id")).toArrow()[1].to_numpy()
    )
    bounds = shard_plan.sparkSession.sparkContext.broadcast(min_page_ids[1:])

    def look_up_shards(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds.value, page_ids.to_numpy(), "right"), pa.int32()
        )

    return max(len(min_page_ids), 1), F.arrow_udf(look_up_shards, "int")("page_id")


def _write_shards(
    uri: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, archive_dir = FileSystem.from_uri(uri)
    file_system.create_dir(archive_dir)
    rows = (row for batch in batches for row in batch.to_pylist())
    for file_name, members in groupby(
        _assign_records_to_files(rows, settings), itemgetter(0)
    ):
        final_path = posixpath.join(archive_dir, file_name)
        temp_path = f"{final_path}.{uuid.uuid4().hex}.open"
        entry = {"file": file_name, "n_records": 0, "n_bytes": 0}
        digest = hashlib.sha256()
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for _, page_id, gzip_member in members:
                stream.write(gzip_member)
                digest.update(gzip_member)
                entry["n_records"] += 1
                entry["n_bytes"] += len(gzip_member)
                entry.setdefault("first_page_id", page_id)
                entry["last_page_id"] = page_id
        file_system.move(temp_path, final_path)
        yield pa.RecordBatch.from_pylist(
            [entry | {"sha256": digest.hexdigest()}], MANIFEST_SCHEMA
        )


def _assign_records_to_files(
    rows: Iterable[dict], settings: ArchiveSettings
) -> Iterator[tuple[str, int, bytes]]:
    """Yield each record's file name, page id and bytes, rolling to a new file before exceeding ``file_bytes``."""
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        file_index = file_size = 0
        for row in shard_rows:
            record = warc_records.Record(
                *(row[name] for name in warc_records.Record._fields)
            )
            gzip_member = warc_records.encode(
                record, settings.date, settings.compression_level
            )
            if file_size and file_size + len(gzip_member) > settings.file_bytes:
                file_index, file_size = file_index + 1, 0
            file_size += len(gzip_member)
            yield f"pages-{shard:08d}-{file_index:05d}.warc.gz", record.page_id, gzip_member


def _read_files(
    uri: str, with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, archive_dir = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        path = posixpath.join(archive_dir, entry["file"])
        with file_system.open_input_stream(path, compression=None) as stream:
            data = stream.read()
        if hashlib.sha256(data).hexdigest() != entry["sha256"]:
            raise ValueError(
                f"{entry['file']} is damaged: it has not the digest that the manifest gives"
            )
        buffered_rows, buffered_bytes = [], 0
        for record in warc_records.decode(
            io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)))
        ):
            buffered_rows.append(
                record._asdict() | ({} if with_payloads else {"payload": None})
            )
            buffered_bytes += _HEADER_BYTES + record.payload_bytes
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)
