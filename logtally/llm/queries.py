"""Queries that run each operator with its production settings on the full tables of a corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from logtally.llm.corpus import is_held_out, read_table
from logtally.llm.decontamination import find_leaks
from logtally.llm.divergence import (
    profile_sources,
    compute_source_distances,
    find_distinctive_terms,
)
from logtally.llm.embedding_dedup import find_near_duplicate_vectors
from logtally.llm.language_id import identify_languages, train_language_model
from logtally.llm.line_dedup import remove_repeated_passages
from logtally.llm.mixing import MixConfig, plan_mix, cyclic_weights
from logtally.llm.simhash import find_near_duplicate_groups
from logtally.llm.token_alignment import align_documents, count_links, load_aligner
from logtally.llm.token_files import read_token_files, write_token_files
from logtally.llm.toxicity import score_toxicity, train_toxicity_model
from logtally.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from logtally.sources.scratch import create_scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_MIX = MixConfig(cyclic_weights([5, 2, 1]), volume=1.5, max_copies=2)
BOILERPLATE_DOCS = 20
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
N_DISTINCTIVE_TERMS = 50


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching rule or predicted probability."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, boilerplate lines and passages, keeping the first occurrence."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), boilerplate_docs=BOILERPLATE_DOCS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and locate the matches."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset in the token files and a checksum of its stored token ids."""
    return write_and_digest_tokens(read_table(spark, data_dir, "documents"))


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report the corpus frequency of its alignment links."""
    docs = read_table(spark, data_dir, "documents")
    resolved_tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligner = load_aligner(
        *(os.path.join(resolved_tokenizer_dir, name) for name in ALIGNED_TOKENIZERS)
    )
    return align_documents(docs, aligner, count_links(docs, aligner)).selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "bigint(size(link_counts)) AS n_groups",
        "bigint(size(link_counts)) AS n_links",
        "n_best",
        "aggregate(link_counts, 0L, (total, n) -> total + n) AS count_sum",
        "if(groups = '', '', sha2(groups, 256)) AS groups_sha256",
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's number of near duplicates by cosine similarity, its group, and whether to keep it."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distances to other sources (``pair``) and distinctive terms (``term``) per language and source."""
    profiles = profile_sources(read_table(spark, data_dir, "documents"))
    pairs = compute_source_distances(profiles).selectExpr(
        "lang", "source", "'pair'", "peer", "distance", "rank"
    )
    terms = find_distinctive_terms(profiles, N_DISTINCTIVE_TERMS).selectExpr(
        "lang", "source", "'term'", "term", "excess", "rank"
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


SOURCE_DIVERGENCE_SQL = r"""
WITH doc AS (
    SELECT row_number() OVER () AS doc_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
occurrence AS (
    SELECT doc_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM doc
),
kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
    FROM occurrence GROUP BY lang, term HAVING count(DISTINCT doc_no) >= 30
),
member AS (SELECT DISTINCT lang, source FROM doc),
profile AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p
    FROM (
        SELECT lang, source, term, q, count(doc_no) AS n
        FROM member JOIN kept USING (lang) LEFT JOIN occurrence USING (lang, source, term) GROUP BY ALL
    )
),
finding AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(mine.p - theirs.p)), 0) AS value
    FROM member a JOIN member b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN profile mine ON mine.lang = a.lang AND mine.source = a.source
    LEFT JOIN profile theirs ON theirs.lang = a.lang AND theirs.source = b.source AND theirs.term = mine.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM profile WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM finding QUALIFY part = 'pair' OR rank <= 50
"""


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def write_and_digest_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` back from them.

    ``folder`` defaults to a scratch folder and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    folder = folder or create_scratch_folder(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_token_files(docs, folder, tokenizer_path, END_ID, by_word=True)
    stored_tokens = read_token_files(spark, folder)
    return stored_tokens.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
