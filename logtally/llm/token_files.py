"""Read and write token ids as compact binary files for training.

Ids are replaced by their frequency rank in the corpus, most frequent first, and ranks are encoded with Stream
VByte. The 256 most frequent tokens therefore take one data byte, regardless of their vocabulary id.

A folder contains shards in ``doc_id`` order and ``manifest.json``, which is written last. The manifest lists
``id_by_rank`` and each shard's ``name``, ``n_docs``, ``n_tokens`` and global token offset ``start``.
A shard is a sequence of frames, each holding whole documents. All numbers are little-endian. The frame layout is:

    uint64 number of documents, uint64 number of data bytes
    per document: int64 doc_id, uint8 doc_id non-null flag, uint32 number of tokens
    control bytes
    data bytes
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from logtally.llm import stream_vbyte
from logtally.llm.storage import create_output_folder
from logtally.llm.tokenization import Encoder, encode_packed_ids
from logtally.sources.files import create_text_atomically, qualify_path, read_text
from logtally.sources.scratch import materialize_columns, scratch_scope
from logtally.sources.task_files import create_file, open_file

MANIFEST = "manifest.json"
FRAME_TOKENS = 2**16

_FRAME_HEADER_FORMAT = "<QQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
) -> dict:
    """Tokenize ``docs`` (``doc_id``, ``text``), write shards to a new or empty folder, and return the manifest.

    Each text is encoded in full, without special tokens, and terminated with ``end_id``; null or empty
    text yields only ``end_id``. Rows are sorted by ``doc_id``, nulls last, with ties broken by token ids.
    Duplicate rows are all written. Equally frequent tokens are ranked by id. Empty input yields a
    manifest with no shards. ``tokenizer_file`` is a local path that is read only on the driver.
    See :class:`Encoder` for ``by_word``.
    """
    spark = docs.sparkSession
    encoder = Encoder(Path(tokenizer_file).read_text("utf-8"), end_id, by_word)
    folder = create_output_folder(spark, folder)
    with scratch_scope():
        encoded_df = docs.select(
            col("doc_id").cast("bigint"),
            encode_packed_ids(spark, encoder, col("text")).alias("ids"),
        )
        encoded_df = materialize_columns(encoded_df, compression="zstd")
        id_by_rank = _rank_ids(encoded_df, encoder.id_type, encoder.n_ids)
        rank_by_id = np.zeros(encoder.n_ids, np.uint32)
        rank_by_id[id_by_rank] = np.arange(len(id_by_rank))
        manifest = {
            "shards": _write_shards(encoded_df, folder, encoder.id_type, rank_by_id),
            "id_by_rank": id_by_rank,
        }
    create_text_atomically(spark, folder, MANIFEST, json.dumps(manifest))
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into one row per document: ``doc_id``, global token offset ``start``, and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, which can be decoded with ``numpy.frombuffer(ids, "<u4")``.
    """
    folder = qualify_path(spark, folder)
    manifest = json.loads(read_text(spark, f"{folder}/{MANIFEST}"))
    shards = manifest["shards"]
    id_by_rank = np.array(manifest["id_by_rank"], "<u4")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield from _read_shard(folder, shards[shard_index], id_by_rank)

    shard_indices_df = spark.range(len(shards), numPartitions=max(len(shards), 1))
    return shard_indices_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _iter_frames(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup encoded rows into frames of about ``FRAME_TOKENS`` tokens, yielding document metadata and token ids."""
    documents, packed_ids = [], bytearray()
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            documents.append(
                (
                    doc_id or 0,
                    doc_id is not None,
                    ids.as_buffer().size // id_type.itemsize,
                )
            )
            packed_ids += ids.as_buffer()
            if len(packed_ids) >= FRAME_TOKENS * id_type.itemsize:
                yield np.array(documents, _DOCUMENT_DTYPE), np.frombuffer(
                    packed_ids, id_type
                )
                documents, packed_ids = [], bytearray()
    if documents:
        yield np.array(documents, _DOCUMENT_DTYPE), np.frombuffer(packed_ids, id_type)


def _rank_ids(encoded_df: DataFrame, id_type: np.dtype, n_ids: int) -> list[int]:
    """Return the observed token ids by descending frequency. The collected result is bounded by the vocabulary size."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for _, ids in _iter_frames(batches, id_type):
            counts += np.bincount(ids, minlength=n_ids)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals_df = (
        encoded_df.mapInArrow(count_ids, "id bigint, n bigint")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    return [
        row.id for row in sorted(totals_df.collect(), key=lambda row: (-row.n, row.id))
    ]


def _write_shards(
    encoded_df: DataFrame, folder: str, id_type: np.dtype, rank_by_id: np.ndarray
) -> list[dict]:
    """Range-partition, sort, and write one shard per partition. A retried task writes the same bytes to the same path."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _iter_frames(batches, id_type)
        if (first_frame := next(frames, None)) is None:
            return
        name = f"shard-{TaskContext.get().partitionId():08d}.tokens"
        n_docs = 0
        n_tokens = 0
        with create_file(f"{folder}/{name}") as file:
            for documents, ids in chain([first_frame], frames):
                control, data = stream_vbyte.encode(rank_by_id.take(ids))
                header = struct.pack(_FRAME_HEADER_FORMAT, len(documents), len(data))
                file.write(header + documents.tobytes() + control + data)
                n_docs, n_tokens = n_docs + len(documents), n_tokens + len(ids)
        yield pa.record_batch(
            {"name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )

    sort_key = asc_nulls_last("doc_id")
    sorted_df = encoded_df.repartitionByRange(sort_key).sortWithinPartitions(
        sort_key, "ids"
    )
    shards, start = [], 0
    for shard in sorted(
        sorted_df.mapInArrow(
            write_partition, "name string, n_docs bigint, n_tokens bigint"
        ).collect()
    ):
        shards.append({**shard.asDict(), "start": start})
        start += shard.n_tokens
    return shards


def _read_shard(
    folder: str, shard: dict, id_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    start = shard["start"]
    with open_file(f"{folder}/{shard['name']}") as file:
        while header := file.read(struct.calcsize(_FRAME_HEADER_FORMAT)):
            n_docs, n_data_bytes = struct.unpack(_FRAME_HEADER_FORMAT, header)
            documents = np.frombuffer(
                file.read(n_docs * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
            )
            offsets = np.concatenate(
                [[0], np.cumsum(documents["n_tokens"], dtype=np.int64)]
            )
            control = file.read(stream_vbyte.control_size(offsets[-1]))
            ids = id_by_rank.take(
                stream_vbyte.decode(control, file.read(n_data_bytes), offsets[-1])
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": start + offsets[:-1],
                    "ids": [
                        ids[doc_start:doc_end].tobytes()
                        for doc_start, doc_end in zip(offsets, offsets[1:])
                    ],
                }
            )
            start += len(ids)
    if start != shard["start"] + shard["n_tokens"]:
        raise ValueError(
            f"{shard['name']} does not hold the tokens that the manifest lists"
        )
