"""Substring join that uses an n-gram index to avoid a cross join of texts and patterns.

Texts are indexed by byte n-grams of a few fixed widths. A text that contains a pattern contains all of its
n-grams, so each pattern needs only one lookup, by its *anchor*: its rarest n-gram of the largest width that
fits. Candidate matches are then verified. In UTF-8, byte containment is equivalent to character containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    contains,
    explode,
    flatten,
    greatest,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from logtally.functions.columns import bind_once
from logtally.operators.joins import (
    is_broadcastable,
    join_lookup,
    prefilter_by_bitmap,
    salted_join,
)
from logtally.sources.scratch import materialize, materialize_columns

# Trigrams alone are not selective enough: there are so few that even a pattern's rarest matches a fixed fraction of texts.
GRAM_WIDTHS = (0, 1, 2, 3, 6, 12, 24)

# Fraction of texts sampled to estimate n-gram frequencies. Affects the number of candidates, never the result.
_SAMPLE_FRACTION = 0.02


def join_containing(
    df: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Join each row to every distinct pattern that is a substring of its ``text_col``, adding ``pattern_col``.

    Matching is exact, with no wildcards. The empty pattern matches every text, and nulls match nothing.
    ``df`` is read more than once, so it should be a stored or materialized table.
    """
    eligible_widths = F.filter(
        lit(list(GRAM_WIDTHS)), lambda width: width <= octet_length(pattern_col)
    )
    metadata_columns = {
        "_width": array_max(eligible_widths),
        "_pattern_no": monotonically_increasing_id(),
    }
    distinct_patterns = materialize(
        patterns.select(pattern_col).dropna().distinct().withColumns(metadata_columns)
    )
    widths = lit(
        sorted(
            width
            for (width,) in distinct_patterns.select("_width").distinct().collect()
        )
        or [0]
    )
    texts = df.dropna(subset=text_col)
    ngrams = explode(_ngram_hashes(text_col, widths)).alias("_gram")
    anchors = materialize(
        _select_rarest_ngrams(
            distinct_patterns,
            pattern_col,
            texts.sample(_SAMPLE_FRACTION, seed=0).select(ngrams),
        )
    )

    if is_broadcastable(anchors):
        candidates = texts.select("*", ngrams).join(broadcast(anchors), "_gram")
    else:
        # A long text has many n-grams, so shuffle only its row ID with them and join the text back afterwards.
        texts = materialize_columns(
            texts.withColumn("_row", monotonically_increasing_id())
        )
        postings = materialize_columns(
            prefilter_by_bitmap(texts.select("_row", ngrams), anchors, "_gram")
        )
        candidates = salted_join(postings, anchors, ["_gram"]).join(texts, "_row")
    return candidates.filter(contains(col(text_col), col(pattern_col))).select(
        *df.columns, pattern_col
    )


def _ngram_hashes(text_col: str, widths: Column) -> Column:
    """Return the distinct hashes of a text's n-grams. Slices bytes, since indexing by character takes linear time."""

    def hash_all_ngrams(text_bytes: Column) -> Column:
        def hash_ngrams_of_width(width: Column) -> Column:
            last_start = when(
                width > 0, greatest(length(text_bytes) - width + 1, lit(1))
            ).otherwise(1)
            return transform(
                sequence(lit(1), last_start),
                lambda pos: xxhash64(substring(text_bytes, pos, width)),
            )

        return array_distinct(flatten(transform(widths, hash_ngrams_of_width)))

    return bind_once(col(text_col).cast("binary"), hash_all_ngrams)


def _select_rarest_ngrams(
    patterns: DataFrame, pattern_col: str, sampled_ngrams: DataFrame
) -> DataFrame:
    """Return each pattern with its least frequent ``_gram``, counted across the sampled texts and all patterns."""
    ngrams = explode(_ngram_hashes(pattern_col, array("_width"))).alias("_gram")
    pattern_ngrams = materialize(patterns.select("_pattern_no", ngrams))
    frequencies = materialize(
        pattern_ngrams.select("_gram")
        .union(sampled_ngrams)
        .groupBy("_gram")
        .count()
        .filter("count > 1")
    )
    ngram_counts = join_lookup(pattern_ngrams, frequencies, ["_gram"], "left").fillna(
        {"count": 1}
    )
    rarest = ngram_counts.groupBy("_pattern_no").agg(
        min_by("_gram", "count").alias("_gram")
    )
    return patterns.join(rarest, "_pattern_no").select(pattern_col, "_gram")
