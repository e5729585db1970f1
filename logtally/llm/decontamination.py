"""Benchmark decontamination using the SimHash of item-sized sliding windows. Uses DataFrame functions only.

1. Compute a 64-bit SimHash for every document window that has the same shingle count as some item.
2. Split fingerprints into blocks. Two fingerprints within ``radius`` bits have a block that differs in at
   most ``radius // n_blocks`` bits (Norouzi, Punjani and Fleet, 2012). Items are indexed under all such
   block values, so an equi-join finds every item of a window's size within the radius.
3. Verify the candidates with the exact weighted Jaccard similarity of their shingles.

A corpus has dozens of windows per word, so a prefilter before step 1 prunes windows that have too many
shingles outside the benchmark vocabulary to pass step 3 with any item. This causes no false negatives.

At a useful radius, a window shares a block with about a quarter of all items. The items of each size are
therefore hashed into small *shards*, and the prefilter is repeated per shard: a window probes only the shards
that contain enough of its region's shingles. Its candidate count then does not grow with the benchmark.

An item with fewer words than a shingle is treated as a single shingle. Such items go through the same
three steps, with the shingle width set to their word count.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logtally.functions.columns import bind_once, long_array
from logtally.llm.corpus import document_key, to_keyed_rows
from logtally.llm.simhash import split_bit_ranges, to_signed_int64
from logtally.llm.text import group_into_runs
from logtally.operators.joins import (
    is_broadcastable,
    join_lookup,
    prefilter_by_bitmap,
    shuffle_partitions,
)
from logtally.sources.scratch import materialize, materialize_columns
from logtally.sources.sizes import measure_size

REGION_SHINGLES = 2000

_ROUNDING = 1e-9
_REGION = ["key", "offset"]

# Thai, Lao, Japanese and Chinese characters. These scripts have no spaces between words, so each character is a word.
_UNSPACED = r"\u0E01-\u0E3A\u0E40-\u0E4E\u0E81-\u0ECD\u3041-\u3096\u30A1-\u30FA\u3400-\u4DBF\u4E00-\u9FFF"
_WORD = rf"[\p{{L}}\p{{N}}\p{{M}}&&[\x00-\u0E00[^{_UNSPACED}]]]+|[{_UNSPACED}]"

# Each bigint packs two SimHash vote counters: bit b in the low half and bit b + 32 in the high half.
_VOTE_PAIRS = [
    f"shiftrightunsigned(shingle, {bit}) & {1 << 32 | 1}L"
    for bit in reversed(range(32))
]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and tuning parameters for leak detection.

    ``radius`` is the maximum Hamming distance of a candidate. The default gives about 99% recall for
    windows exactly at the default ``min_similarity``, higher recall above it, and finds every verbatim copy.
    ``n_blocks`` trades index size against candidate count, and ``shard_items`` trades candidate count
    against the cost of shingles shared by many items. Neither affects the results.

    An item shorter than a shingle, such as the answer "A.", may just be common text. It is treated as such
    if it occurs in more than ``everyday_docs`` documents and more than ``everyday_share`` of the corpus. Its
    matches are still reported, with a warning, but are not contamination. With a share of 1, every match counts.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    n_blocks: int = 6
    everyday_docs: int = 20
    everyday_share: float = 0.001
    shard_items: int = 32

    @property
    def least_overlap(self) -> float:
        """The minimum overlap between a window and an item, as a fraction of their combined shingle count."""
        return self.min_similarity / (1 + self.min_similarity) - _ROUNDING


# Also matches items with a changed word, at several times the cost. One changed word alters five 5-word
# shingles, which puts most items under 50 words below the default similarity threshold.
EDIT_TOLERANT = MatchConfig(shingle_words=3, min_similarity=0.6, radius=23, n_blocks=8)


class CommonBenchmarkItems(UserWarning):
    """Warns that some very short benchmark items occur in too many documents to count as leaks."""


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report the ``benchmark`` items (``item_id``, ``text``) found in each row of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row, with columns ``doc_id``, ``contaminated`` and ``leaks``. ``leaks`` lists
    each item's best window by descending similarity: ``similarity``, ``item_id``, zero-based ``first_word``
    and ``n_words``. Ties go to the earliest window. Matching ignores case and punctuation, and a
    document shorter than an item is treated as a single window.

    An item with fewer words than one shingle matches where all its words appear consecutively, with
    similarity 1. Documents and items whose text is null or has no words never match.
    Duplicate documents are preserved, duplicate items count once, and null ids are reported as null.
    Very long texts are not truncated, so all their words are held in one task's memory. Empty ``docs``
    yield no rows, and an empty ``benchmark`` yields no leaks.
    """
    leak = struct("similarity", "item_id", "first_word", "n_words")
    agg_exprs = bool_or(~col("is_everyday")).alias("contaminated"), sort_array(
        collect_list(leak), asc=False
    )
    doc_leaks = (
        _find_best_windows(docs, benchmark, matching)
        .groupBy("key")
        .agg(*agg_exprs)
        .toDF("key", "contaminated", "leaks")
    )
    flagged = join_lookup(
        docs.select(document_key(), "doc_id"), materialize(doc_leaks), ["key"], "left"
    ).fillna(False)
    return flagged.select(
        "doc_id", "contaminated", coalesce("leaks", array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_leaks` flags as contaminated, preserving all columns."""
    contaminated_keys = materialize(
        _find_best_windows(docs, benchmark, matching)
        .filter("NOT is_everyday")
        .select("key")
    )
    return join_lookup(
        to_keyed_rows(docs), contaminated_keys, ["key"], "left_anti"
    ).select("row.*")


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each matched ``item_id`` with its distinct document count ``n_docs`` and its ``is_everyday`` flag."""
    return (
        _find_best_windows(docs, benchmark, matching)
        .groupBy("item_id", "is_everyday")
        .agg(F.count("*").alias("n_docs"))
    )


def _find_best_windows(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the best matching window per document ``key`` and ``item_id``, with an ``is_everyday`` flag."""
    width = least(F.size(_words(col("text"))), lit(matching.shingle_words))
    widths = sorted(
        n for (n,) in benchmark.select(width).distinct().collect() if n
    ) or [matching.shingle_words]
    match_dfs = (
        _find_similar_windows(
            docs, benchmark.filter(width == n), replace(matching, shingle_words=n)
        )
        for n in widths
    )
    best = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("key", "item_id")
        .agg(F.max("window").alias("best"))
    )
    best = best.select("key", "item_id", "best.*").withColumn(
        "first_word", -col("earliness")
    )
    if widths == [matching.shingle_words]:
        return best.withColumn("is_everyday", lit(False))

    best = materialize(
        best.withColumn(
            "item", struct("item_id", col("n_words") < matching.shingle_words)
        )
    )
    max_doc_freq = max(matching.everyday_docs, matching.everyday_share * docs.count())
    short_item_counts = (
        best.filter(col("n_words") < matching.shingle_words).groupBy("item").count()
    )
    common_items = materialize(short_item_counts.filter(col("count") > max_doc_freq))
    if n_items := measure_size(common_items).rows:
        warnings.warn(
            f"{n_items} short items are everyday text; leaked_items lists them",
            CommonBenchmarkItems,
            stacklevel=3,
        )
    return join_lookup(best, common_items, ["item"], "left").withColumn(
        "is_everyday", isnotnull("count")
    )


def _find_similar_windows(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return each ``window`` that meets the similarity threshold for an item, with its ``key`` and ``item_id``."""
    items = materialize(_fingerprint_items(benchmark, matching))
    counts_by_size = dict(
        items.groupBy("size").count().collect()
    )  # Bounded by the longest item's word count
    sizes = sorted(counts_by_size)
    items = _with_shards(items, counts_by_size, matching)
    regions = materialize_columns(
        _find_candidate_regions(docs, items, sizes or [1], matching)
    )
    windows = _fingerprint_windows(
        regions, _find_candidate_shards(regions, items, matching), matching
    )
    candidates = _sharing_a_block(windows, items, matching).filter(
        col("distance") <= matching.radius
    )

    starts = candidates.groupBy(*_REGION, "item").agg(
        collect_set("start").alias("starts")
    )
    item_shingles = items.select(
        "item",
        "item_id",
        "size",
        _disambiguate_repeats(col("shingles")).alias("wanted"),
    )
    pairs = join_lookup(
        starts.join(regions.drop("known"), _REGION), item_shingles, ["item"]
    )

    def score_window(start: Column) -> Column:
        length = least("size", F.size("shingles"))
        n_shared = F.size(
            array_intersect(
                _disambiguate_repeats(F.slice("shingles", start + 1, length)), "wanted"
            )
        )
        return struct(
            bind_once(
                n_shared, lambda overlap: overlap / (length + col("size") - overlap)
            ).alias("similarity"),
            (-col("offset") - start).alias("earliness"),
            (length + matching.shingle_words - 1).alias("n_words"),
        )

    verified = F.filter(
        transform("starts", score_window),
        lambda window: window["similarity"] >= matching.min_similarity,
    )
    return pairs.select("key", "item_id", explode(verified).alias("window"))


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)


def _hash_shingles(text: Column, width: int) -> Column:
    """Hash every shingle of ``width`` consecutive words, in order."""

    def hash_ngrams(words: Column) -> Column:
        last_words = F.slice(words, width, F.size(words))
        return transform(
            last_words,
            lambda _, start: xxhash64(*(words[start + i] for i in range(width))),
        )

    return bind_once(_words(text), hash_ngrams)


def _disambiguate_repeats(shingles: Column) -> Column:
    """Give each repeated shingle a unique value, so that set intersection behaves like multiset intersection."""

    def rehash_repeats(sorted_shingles: Column) -> Column:
        def to_unique_value(shingle: Column, index: Column) -> Column:
            repeat_hash = xxhash64(
                shingle, index - array_position(sorted_shingles, shingle)
            )
            return when(
                get(sorted_shingles, index - 1) == shingle, repeat_hash
            ).otherwise(shingle)

        return transform(sorted_shingles, to_unique_value)

    return bind_once(sort_array(shingles), rehash_repeats)


def _majority_vote_fingerprint(votes: Column, n_shingles: Column) -> Column:
    """Build a fingerprint from the sums of ``_VOTE_PAIRS``, setting each bit that has a strict majority."""

    def append_bits(acc: Column, vote_pair: Column) -> Column:
        low = (vote_pair.bitwiseAND(2**32 - 1) * 2 > n_shingles).cast("bigint")
        high = (shiftright(vote_pair, 32) * 2 > n_shingles).cast("bigint")
        return shiftleft(acc, 1).bitwiseOR(low).bitwiseOR(shiftleft(high, 32))

    return aggregate(votes, lit(0).cast("bigint"), append_bits)


def _fingerprint_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return ``item_id``, ``shingles``, ``size`` and the SimHash ``item_print`` per distinct ``item`` with shingles."""
    items = benchmark.select("item_id", "text").distinct()
    shingles = items.select(
        xxhash64("item_id", "text").alias("item"),
        "item_id",
        explode(_hash_shingles(col("text"), matching.shingle_words)).alias("shingle"),
    )
    item_votes = shingles.groupBy("item", "item_id").agg(
        collect_list("shingle").alias("shingles"),
        F.count("*").cast("int").alias("size"),
        expr(f"array({', '.join(f'sum({pair})' for pair in _VOTE_PAIRS)})").alias(
            "votes"
        ),
    )
    return item_votes.withColumn(
        "item_print", _majority_vote_fingerprint(col("votes"), col("size"))
    ).drop("votes")


def _with_shards(
    items: DataFrame, counts_by_size: dict[int, int], matching: MatchConfig
) -> DataFrame:
    """Assign each item a ``shard`` among the items of the same size, given the item count for each size."""
    n_shards = long_array(
        math.ceil(count / matching.shard_items) for count in counts_by_size.values()
    )
    n_shards_by_size = map_from_arrays(long_array(counts_by_size), n_shards)
    return items.withColumn("shard", pmod("item", n_shards_by_size[col("size")]))


def _find_candidate_regions(
    docs: DataFrame, items: DataFrame, sizes: list[int], matching: MatchConfig
) -> DataFrame:
    """Return the document regions that could contain a matching window.

    Each row has the document's ``key`` and ``doc_size`` in shingles, the region's ``offset`` and
    ``shingles``, and ``known``, the positions of those shingles that occur in the benchmark.
    """
    max_unknown = math.floor(sizes[-1] * (1 - 2 * matching.least_overlap))
    min_known = sizes[0] * matching.min_similarity - _ROUNDING
    texts = docs.select(document_key(), "text")
    shingles = _hash_shingles(col("text"), matching.shingle_words)

    vocabulary = materialize(
        items.select(explode("shingles").alias("shingle")).distinct()
    )
    doc_shingles = texts.select(
        "key", posexplode(shingles).alias("position", "shingle")
    )
    if not is_broadcastable(vocabulary):
        doc_shingles = materialize_columns(
            prefilter_by_bitmap(doc_shingles, vocabulary, "shingle")
        )  # Avoid a full shuffle
    hits = join_lookup(doc_shingles, vocabulary, ["shingle"], "left_semi")
    hits_by_doc = hits.groupBy("key").agg(
        sort_array(collect_set("position")).alias("hits")
    )
    candidate_docs = materialize(hits_by_doc.filter(F.size("hits") >= min_known))

    def extract_regions(all_shingles: Column) -> Column:
        def build_region(run: Column) -> Column:
            offset = greatest(run["first"] - max_unknown, lit(0))
            known = F.slice(
                "hits", array_position("hits", run["first"]).cast("int"), run["n"]
            )
            return struct(
                offset.alias("offset"),
                F.size(all_shingles).alias("doc_size"),
                F.slice(
                    all_shingles, offset + 1, run["last"] + max_unknown + 1 - offset
                ).alias("shingles"),
                transform(known, lambda position: position - offset).alias("known"),
            )

        dense_runs = F.filter(
            group_into_runs(col("hits"), max_unknown), lambda run: run["n"] >= min_known
        )
        return transform(dense_runs, build_region)

    regions = join_lookup(texts, candidate_docs, ["key"]).select(
        "key", inline(bind_once(shingles, extract_regions))
    )
    return (
        _split_long_regions(regions, sizes[-1])
        .filter(F.size("known") >= min_known)
        .dropDuplicates(_REGION)
    )


def _split_long_regions(regions: DataFrame, overlap: int) -> DataFrame:
    """Split long regions (e.g. from a document quoting a whole benchmark) into chunks that overlap by one window."""
    length = REGION_SHINGLES + overlap

    def build_chunk(start: Column) -> Column:
        known_in_chunk = F.filter(
            "known", lambda position: position.between(start, start + length - 1)
        )
        return struct(
            (col("offset") + start).alias("offset"),
            F.slice("shingles", start + 1, length).alias("shingles"),
            transform(known_in_chunk, lambda position: position - start).alias("known"),
        )

    starts = sequence(lit(0), F.size("shingles") - 1, lit(REGION_SHINGLES))
    return regions.select("key", "doc_size", inline(transform(starts, build_chunk)))


def _find_candidate_shards(
    regions: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """For each region and item ``size``, return the ``shards`` that contain enough of its shingles for a match."""
    shard_index = materialize(
        items.select("size", "shard", explode("shingles").alias("shingle")).distinct()
    )
    known_shingle = explode(
        transform("known", lambda position: col("shingles")[position])
    ).alias("shingle")
    region_shingles = regions.repartition(shuffle_partitions(regions), *_REGION).select(
        *_REGION, known_shingle
    )
    hit_counts = (
        join_lookup(region_shingles, shard_index, ["shingle"])
        .groupBy(*_REGION, "size", "shard")
        .count()
    )
    candidate_shards = hit_counts.filter(
        col("count") >= col("size") * matching.min_similarity - _ROUNDING
    )
    return candidate_shards.groupBy(*_REGION, "size").agg(
        collect_list("shard").alias("shards")
    )


def _fingerprint_windows(
    regions: DataFrame, candidate_shards: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the ``fingerprint`` and region-relative ``start`` of each window that could match in ``candidate_shards``.

    Vote prefix sums are computed once per region, so a window of any size costs one subtraction.
    """
    prefix_sums, size = col("tally"), col("size")
    length = least(size, "doc_size")

    def could_match(start: Column) -> Column:
        n_known = (
            get(prefix_sums, start + length)["n_known"] - prefix_sums[start]["n_known"]
        )
        return n_known >= (length + size) * matching.least_overlap

    def fingerprint_window(start: Column) -> Column:
        votes = zip_with(
            prefix_sums[start + length]["votes"],
            prefix_sums[start]["votes"],
            lambda after, before: after - before,
        )
        return struct(
            start.alias("start"),
            _majority_vote_fingerprint(votes, length).alias("fingerprint"),
        )

    regions_by_size = _compute_prefix_sums(regions).join(
        candidate_shards.hint("shuffle_hash"), _REGION
    )
    starts = F.filter(sequence(lit(0), F.size(prefix_sums) - 1 - length), could_match)
    windows = inline(transform(starts, fingerprint_window))
    return regions_by_size.filter(length < F.size(prefix_sums)).select(
        *_REGION, size, "shards", windows
    )


def _compute_prefix_sums(regions: DataFrame) -> DataFrame:
    """Compute each region's ``tally``: prefix sums of known shingles and votes, from zero up to the region total."""
    shingle_events = "transform(shingles, (shingle, at) -> struct(at + 1 AS position, shingle AS shingle, 0 AS known))"
    known_events = (
        "transform(known, at -> struct(at + 1 AS position, 0L AS shingle, 1 AS known))"
    )
    zero_event = "array(struct(0 AS position, 0L AS shingle, 0 AS known))"
    events_expr = f"inline(concat({zero_event}, {shingle_events}, {known_events}))"
    events = regions.repartition(shuffle_partitions(regions), *_REGION).selectExpr(
        *_REGION, "doc_size", events_expr
    )
    cumulative_window = Window.partitionBy(*_REGION).orderBy("position")
    votes = array(
        [expr(f"sum({pair})").over(cumulative_window) for pair in _VOTE_PAIRS]
    )
    totals = struct(
        "position",
        F.sum("known").over(cumulative_window).alias("n_known"),
        votes.alias("votes"),
    )
    running_totals = events.withColumn("totals", totals).filter("known = 0")
    return running_totals.groupBy(*_REGION, "doc_size").agg(
        sort_array(collect_list("totals")).alias("tally")
    )


def _sharing_a_block(
    windows: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Join windows to items in their shards, returning a superset of the pairs within the Hamming ``distance`` radius."""
    block_masks, flip_masks = [], []
    for bits in split_bit_ranges(matching.n_blocks):
        flip_sets = (
            subset
            for n in range(matching.radius // matching.n_blocks + 1)
            for subset in combinations(bits, n)
        )
        block_masks.append(to_signed_int64(sum(1 << bit for bit in bits)))
        flip_masks.append(
            long_array(
                to_signed_int64(sum(1 << bit for bit in subset)) for subset in flip_sets
            )
        )

    blocks = arrays_zip(
        long_array(block_masks).alias("block"), array(flip_masks).alias("flips")
    )
    item_cols = ["item", "size", "shard", "item_print"]
    index = items.select(*item_cols, inline(blocks)).withColumn(
        "flip", explode("flips")
    )
    index = index.selectExpr(
        *item_cols, "block", "(item_print & block) ^ flip AS value"
    )
    probes = windows.withColumn("shard", explode("shards")).drop("shards")
    probes = probes.withColumn("block", explode(long_array(block_masks))).selectExpr(
        "*", "fingerprint & block AS value"
    )
    candidates = join_lookup(probes, index, ["size", "shard", "block", "value"])
    return candidates.withColumn(
        "distance", expr("bit_count(fingerprint ^ item_print)")
    )
