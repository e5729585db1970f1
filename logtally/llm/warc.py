"""Write pages to WARC archives, make monolithic archives splittable, and read records by offset.

An archive stored as a single gzip stream must be read sequentially by one task. Normalisation decompresses
it once, recompresses each record as a separate gzip member, and lists the members in a sidecar
index. Tasks can then read the archive in parallel or fetch individual records by random access.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    lit,
    make_valid_utf8,
    regexp_extract,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from logtally.llm import warc_format
from logtally.llm.storage import create_output_folder
from logtally.llm.text import each_value, to_utf8_bytes
from logtally.operators.joins import join_lookup, shuffle_partitions
from logtally.sources.files import qualify_path
from logtally.sources.scratch import materialize
from logtally.sources.sizes import measure_size
from logtally.sources.task_files import create_file, open_file

INDEX_SUFFIX = ".index.jsonl"
COMPRESSION_LEVEL = 3
SPLIT_BYTES = 4 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 * 2**20
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["record_type", "record_id", "refers_to", "url", "date", "payload_digest"],
            pa.string(),
        ),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame,
    folder: str,
    date: str,
    min_revisit_bytes: int = 0,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as single-stream gzip archives and return each file's ``path``.

    Each row becomes a record with the capture ``date``. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ID is written as a response record and the rest as revisit records.
    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null IDs sort last. Duplicate rows
    produce duplicate records with the same record ID, and empty input produces none. ``folder`` must be new or empty.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    payloads = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        to_utf8_bytes(col("html")).alias("payload"),
    )
    hashed = payloads.withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():08d}.warc.gz"
        compressor = zlib.compressobj(level, wbits=warc_format.GZIP_WINDOW)
        with create_file(path) as file:
            for row in chain([first_row], rows):
                file.write(compressor.compress(_build_page_record(*row, date)))
            file.write(compressor.flush())
        yield pa.record_batch({"path": [path]})

    records = join_lookup(hashed, materialize(originals), ["content"], "left")
    return materialize(
        records.select("page_id", "url", "payload", "original_id").mapInArrow(
            write_partition, "path string"
        )
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the ``page_id`` from a record ID written by :func:`write_pages`, or return null for any other ID."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``folder``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite each distinct, non-null ``path`` into a new or empty folder, with one gzip member per record and an index.

    Sources may be single-member gzip, multi-member gzip or uncompressed. Headers and blocks are preserved byte for byte.
    Each task buffers one compressed record at a time. Returns ``source``, the new ``path``, ``n_records`` and
    ``error``. For a corrupt source, the records before the corruption are kept and ``error`` gives the cause.
    """
    folder = create_output_folder(archives.sparkSession, folder)
    sources = materialize(archives.select("path").dropna().distinct())

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (source,) in _iter_rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(source, folder, level)], _REPORT_SCHEMA
            )

    repartitioned = sources.repartition(max(measure_size(sources).rows, 1))
    return materialize(
        repartitioned.mapInArrow(normalise_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each normalised record's ``path``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    index = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return index.withColumn(
        "path", concat(lit(f"{qualify_path(spark, folder)}/"), "archive")
    ).drop("archive")


def fetch_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by any subset of :func:`read_index` rows, reading only their byte ranges.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``url``, ``date``, ``payload`` (the block without
    any HTTP header), ``payload_bytes`` and ``payload_digest``. The last two are computed from the payload.
    Revisit records have no payload, so they report the original's size and digest from their header fields.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for record in _fetch_record_bytes(_iter_rows(batches)):
            records.append(_parse_record(record))
            n_bytes += len(record)
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    members = index.select("path", "offset", "length")
    splits = members.repartition(
        shuffle_partitions(index), "path", floor(col("offset") / SPLIT_BYTES)
    )
    return splits.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*map(each_value, batch.columns)) for batch in batches
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    digest = warc_format.payload_digest(payload)
    is_revisit = original_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'none' if page_id is None else page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x1f\x7f\s]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{original_id}:{digest}>",
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.format_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    stem = re.sub(
        r"[^\w.-]",
        "-",
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc"),
        flags=re.ASCII,
    )
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    report = {
        "source": source,
        "path": f"{folder}/{name}",
        "n_records": 0,
        "error": None,
    }
    with (
        open_file(source) as file,
        create_file(report["path"] + INDEX_SUFFIX) as index,
        create_file(report["path"]) as archive,
    ):
        stream, offset = io.BufferedReader(file, 2**20), 0
        try:
            for fields, member in _iter_gzip_members(
                gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream,
                level,
            ):
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    **_extract_record_identifiers(fields),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                offset += len(member)
                report["n_records"] += 1
        except (
            warc_format.MalformedRecord,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as error:
            report["error"] = str(error)
    return report


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """For each record in a decompressed stream, yield its header fields and the record compressed as a gzip member."""
    while header := warc_format.read_header(stream):
        fields = warc_format.parse_header_fields(header)
        compressor = zlib.compressobj(level, wbits=warc_format.GZIP_WINDOW)
        chunks = chain(
            [header], warc_format.read_block(stream, fields), [warc_format.RECORD_END]
        )
        yield fields, b"".join(map(compressor.compress, chunks)) + compressor.flush()


def _extract_record_identifiers(fields: dict[str, str]) -> dict:
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
    }


def _fetch_record_bytes(members: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    for path, archive_members in groupby(members, itemgetter(0)):
        with open_file(path) as file:
            for _, offset, length in archive_members:
                yield zlib.decompress(
                    file.read_at(length, offset), warc_format.GZIP_WINDOW
                )


def _parse_record(record: bytes) -> dict:
    fields, body = warc_format.split_header(record)
    http_fields = {}
    payload = body[: warc_format.content_length(fields)]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_fields, payload = warc_format.split_header(payload)
    row = {
        **_extract_record_identifiers(fields),
        "refers_to": fields.get("warc-refers-to"),
        "date": fields.get("warc-date"),
    }
    if row["record_type"] == "revisit":
        declared_digest = (
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
        return row | {
            "payload_digest": declared_digest,
            "payload_bytes": warc_format.content_length(http_fields),
        }
    digest = warc_format.payload_digest(payload)
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }
