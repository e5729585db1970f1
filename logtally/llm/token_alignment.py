"""Align two tokenizers over a corpus, for transferring embeddings or logits between vocabularies.

1. The first pass aligns every text (see :mod:`logtally.llm.aligner`) and counts links within each task.
2. A minimal perfect hash is built over the distinct id pairs. The partial counts are scattered into
   dense vectors indexed by that hash, then summed by tree aggregation.
3. The second pass realigns the texts and looks up their links. Texts and individual links are never shuffled.

Linked tokens end at the same byte, so the shorter is a suffix of the longer. The number of distinct pairs
therefore barely exceeds the size of the two vocabularies in bytes, regardless of corpus size. This bounds
driver memory and broadcast size: a few MB for vocabularies of 50,000 tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    split,
    struct,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)

from logtally.llm.aligner import ID_BITS, Aligner, segment_sums
from logtally.llm.perfect_hash import MISSING, PerfectHash
from logtally.llm.tokenization import PickleByValue
from logtally.sources.scratch import materialize_columns, scratch_scope

FAN_IN = 16

_ALIGNMENT_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, groups string, link_counts array<bigint>, n_best bigint"


class LinkCounts(NamedTuple):
    """The link count of each id pair and whether it is the highest for its B id, indexed by hash slot."""

    pairs: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    def look_up(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and ``is_best`` flag of each link. Unseen pairs get 0 and False."""
        slots = self.pairs.slots(links)
        is_known = slots != MISSING
        counts = np.zeros(len(links), np.int64)
        is_best = np.zeros(len(links), bool)
        counts[is_known], is_best[is_known] = (
            self.counts[slots[is_known]],
            self.is_best[slots[is_known]],
        )
        return counts, is_best

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``a_id``, ``b_id``, ``n_links`` and ``is_best``. The best rows map B's vocabulary to A's."""
        a_ids, b_ids = np.divmod(self.pairs.keys, 2**ID_BITS)
        columns = {
            "a_id": a_ids,
            "b_id": b_ids,
            "n_links": self.counts,
            "is_best": self.is_best,
        }
        return spark.createDataFrame(pa.table(columns))


def load_aligner(byte_level_file: str, sentencepiece_file: str) -> Aligner:
    """Load tokenizers A (byte-level) and B (SentencePiece) from local files on the driver."""
    return Aligner(
        Path(byte_level_file).read_text(encoding="utf-8"),
        Path(sentencepiece_file).read_bytes(),
    )


def count_links(docs: DataFrame, aligner: Aligner) -> LinkCounts:
    """Count links over the full ``text`` of every row, including duplicates. Empty input yields no pairs."""
    broadcast_aligner = docs.sparkSession.sparkContext.broadcast(PickleByValue(aligner))

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = pa.table({"pair": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)})
        for batch in batches:
            for aligned in broadcast_aligner.value.align(batch["text"]):
                combined = pa.concat_tables(
                    [
                        totals,
                        pa.table(
                            {"pair": aligned.links, "n": aligned.link_frequencies()}
                        ),
                    ]
                )
                sums = combined.group_by("pair", use_threads=False).aggregate(
                    [("n", "sum")]
                )
                totals = sums.rename_columns(["pair", "n"])
        yield from totals.to_batches()

    with scratch_scope():
        partial_counts_df = materialize_columns(
            docs.select(_normalized_text())
            .mapInArrow(count_partition_links, "pair long, n long")
            .filter("n > 0")
        )
        pairs = PerfectHash(
            partial_counts_df.select("pair").distinct().toArrow()["pair"].to_numpy()
        )
        counts = _tree_sum(partial_counts_df, pairs)
    b_ids = pairs.keys % 2**ID_BITS
    max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, b_ids, counts)
    return LinkCounts(pairs, counts, counts == max_counts[b_ids])


def align_documents(
    docs: DataFrame, aligner: Aligner, link_counts: LinkCounts
) -> DataFrame:
    """Align each row of ``docs`` (``doc_id``, ``text``). ``link_counts`` may come from a different corpus.

    The output columns are ``doc_id``; the token counts ``n_a`` and ``n_b``; the id ``groups``, formatted as
    ``a1,a2|b1;a3|b2,b3``; ``link_counts``, with one entry per group; and ``n_best``, the number of links
    with the highest count for their B id, including ties.

    A text has no tokens if it is null, empty or invalid UTF-8, or if it does not round-trip through both
    tokenizers. Its counts are then 0 and its groups empty. Long texts are not truncated and need a few dozen
    times their size in memory. Null ids and duplicate rows are preserved, and empty input yields no rows.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        PickleByValue((aligner, link_counts))
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_aligner, local_counts = broadcast_state.value
        for batch in batches:
            doc_ids = batch["doc_id"]
            for aligned in local_aligner.align(batch["text"]):
                counts, is_best = map(
                    aligned.along_links, local_counts.look_up(aligned.links)
                )
                columns = {
                    "doc_id": doc_ids[: len(counts)],
                    "n_a": aligned.totals("n_a"),
                    "n_b": aligned.totals("n_b"),
                    "groups": aligned.groups().cast(batch["text"].type),
                    "link_counts": counts,
                    "n_best": segment_sums(
                        is_best.values.to_numpy(zero_copy_only=False),
                        is_best.offsets.to_numpy(),
                    ),
                }
                yield pa.record_batch(columns)
                doc_ids = doc_ids[len(counts) :]

    return docs.select(col("doc_id").cast("bigint"), _normalized_text()).mapInArrow(
        align_partition, _ALIGNMENT_SCHEMA
    )


def parse_groups(groups: Column) -> Column:
    """Parse the ``groups`` column of :func:`align_documents` into ``array<struct<a: array<int>, b: array<int>>>``."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            split(substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return struct(a_ids.alias("a"), b_ids.alias("b"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def _normalized_text() -> Column:
    prefixed_text = when(col("text") != "", concat(lit(" "), try_validate_utf8("text")))
    return coalesce(prefixed_text, lit("")).alias("text")


def _tree_sum(partial_counts_df: DataFrame, pairs: PerfectHash) -> np.ndarray:
    """Sum counts per slot by tree aggregation. Each task, and the driver, adds at most about ``FAN_IN`` vectors."""
    broadcast_pairs = partial_counts_df.sparkSession.sparkContext.broadcast(
        PickleByValue(pairs)
    )
    n_slots = len(pairs)

    def scatter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(n_slots, "<i8")
        for batch in batches:
            slots = broadcast_pairs.value.slots(batch["pair"].to_numpy())
            if (slots == MISSING).any():
                raise RuntimeError("a tallied pair is not among the hashed keys")
            np.add.at(vector, slots, batch["n"].to_numpy())
        yield pa.record_batch({"vector": [vector.tobytes()]})

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            np.frombuffer(vector.as_buffer(), "<i8")
            for batch in batches
            for vector in batch["vector"]
        )
        yield pa.record_batch(
            {"vector": [sum(partial_sums, np.zeros(n_slots, "<i8")).tobytes()]}
        )

    vectors_df, n_vectors = (
        partial_counts_df.mapInArrow(scatter_counts, "vector binary"),
        partial_counts_df.rdd.getNumPartitions(),
    )
    while n_vectors > FAN_IN:
        n_vectors = -(-n_vectors // FAN_IN)
        vectors_df = vectors_df.repartition(n_vectors).mapInArrow(
            sum_vectors, "vector binary"
        )
    return sum(
        (np.frombuffer(row.vector, "<i8") for row in vectors_df.collect()),
        np.zeros(n_slots, np.int64),
    )
