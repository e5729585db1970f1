"""Test source divergence against a pure-Python reference using dense term distributions, and against SQL."""

import re
from collections import Counter

import duckdb
import pytest

from logtally.llm import queries
from logtally.llm.divergence import (
    profile_sources,
    compute_source_distances,
    find_distinctive_terms,
)
from tests.llm.support import WordGenerator, make_docs_df, write_corpus
from tests.support import assert_same_table, rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def extract_terms(text):
    return [
        term.decode()
        for term in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
    ]


def rank_items(lang, source, scores):
    ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
    return [
        (lang, source, item, scores[item], rank) for rank, item in enumerate(ranked, 1)
    ]


def brute_force_divergence(docs, min_docs, size):
    distances, distinctive_terms = [], []
    for lang in {lang or "" for _, _, lang, _ in docs}:
        texts = [
            (source or "", extract_terms(text))
            for _, text, doc_lang, source in docs
            if (doc_lang or "") == lang
        ]
        vocab = [
            term
            for term, n in Counter(
                term for _, terms in texts for term in set(terms)
            ).items()
            if n >= min_docs
        ]
        counts = {
            name: Counter(t for source, terms in texts if source == name for t in terms)
            for name in dict(texts)
        }

        def smooth(term_counts, vocab=vocab):
            total = sum(term_counts[term] + 5 for term in vocab)
            return {
                term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocab
            }

        overall, by_source = smooth(sum(counts.values(), Counter())), {
            source: smooth(counts[source]) for source in counts
        }
        for source, p in by_source.items():
            l1 = {
                peer: sum(abs(p[term] - q[term]) for term in vocab)
                for peer, q in by_source.items()
                if peer != source
            }
            excess = {
                t: p[t] - overall[t]
                for t in vocab
                if counts[source][t] and p[t] > overall[t]
            }
            distances += rank_items(lang, source, l1)
            distinctive_terms += rank_items(lang, source, excess)[:size]
    return sorted(distances), sorted(distinctive_terms)


@pytest.fixture(scope="module")
def planted():
    gen = WordGenerator(13)
    vocabulary = [
        *gen.words(150),
        "É",
        "é",
        "İx",
        "😀",
        "￮",
        "a\xa0b",
        "MiXed",
        "mixed",
    ]
    sources = ["hot"] * 8 + [None, "", "é", "😀", "￮", *(f"s{i}" for i in range(10))]

    def make_text(source):
        words = gen.choices(
            vocabulary[len(source or "") * 9 :: 2] + vocabulary[:20],
            k=gen.randrange(40),
        )
        return "".join(word + gen.choice(" ,7_\n@[`{\x7f\x00") for word in words)

    docs = [
        (make_text(name), gen.choice(["en", "en", "de", None]), name)
        for name in gen.choices(sources, k=400)
    ]
    docs += [
        (None, "en", "silent"),
        ("", "en", "mute"),
        ("123", "xx", "a"),
        ("rare", "xx", "b"),
        (None, "alone", None),
    ]
    docs += [(vocabulary[0], "en", source) for source in ("twin 1", "twin 2")]
    docs += [(" ".join(vocabulary * 1500), "de", "long")]
    docs_with_ids = [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    return [*docs_with_ids, *docs_with_ids[:5], (None, *docs[0])]


@pytest.mark.parametrize("sizes", [{}, {"block_sources": 4, "block_postings": 50}])
def test_matches_brute_force(spark, planted, either_route, sizes):
    profiles = profile_sources(make_docs_df(spark, planted, DOCS_SCHEMA), min_docs=4)
    result = rows(compute_source_distances(profiles, **sizes)), rows(
        find_distinctive_terms(profiles, 7)
    )
    assert result == brute_force_divergence(planted, 4, 7)


def test_shares_stay_exact_beyond_64_bits(spark):
    docs = make_docs_df(
        spark, [(1, "a a b", "en", "x"), (2, "c", "en", "y")], DOCS_SCHEMA
    )
    profiles = profile_sources(docs, min_docs=1, pseudo_count=10**12)
    expected = 1 + 10**9 * (10**12 + 2) // (3 * 10**12 + 3)
    assert rows(profiles.postings.filter("term = 'a'"), "share") == [(expected,)]


@pytest.mark.parametrize("corpus", ["sample", "planted", "empty"])
def test_query_matches_reference_sql(spark, sample_dir, planted, tmp_path, corpus):
    documents = [(*doc, None) for doc in planted if corpus == "planted"]
    folder = (
        sample_dir
        if corpus == "sample"
        else write_corpus(tmp_path, documents=documents)
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.SOURCE_DIVERGENCE_SQL).to_arrow_table()
    assert_same_table(queries.source_divergence(spark, folder).toArrow(), expected)
