"""Test benchmark leak detection against a brute-force comparison of every window with every item."""

import re
from collections import Counter
from dataclasses import replace
from functools import reduce

import pytest
from xxhash import xxh64_intdigest

from logtally.llm import decontamination, queries
from logtally.llm.decontamination import (
    EDIT_TOLERANT,
    CommonBenchmarkItems,
    MatchConfig,
    drop_contaminated,
    find_leaks,
    leaked_items,
)
from tests.llm.support import WordGenerator, make_docs_df, sort_rows, read_sample
from tests.support import rows

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_shingles(text, width=5):
    words = split_words(text)
    return list(zip(*(words[start:] for start in range(width))))


def reference_simhash(shingles):
    hashes = [
        reduce(lambda seed, word: xxh64_intdigest(word.encode(), seed), shingle, 42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_leaks(docs, items, config):
    leaks = []
    sized = [
        (item_id, item, min(len(split_words(item)), config.shingle_words))
        for item_id, item in items
    ]
    for doc_id, text in docs:
        for item_id, width, target in {
            (item_id, n, tuple(make_shingles(item, n)))
            for item_id, item, n in sized
            if n
        }:
            shingles = make_shingles(text, width)
            length = min(len(target), len(shingles))
            matches = []
            for start in range(len(shingles) - length + 1):
                window = shingles[start : start + length]
                similarity = (Counter(window) & Counter(target)).total() / (
                    Counter(window) | Counter(target)
                ).total()
                if similarity >= config.min_similarity:
                    if (
                        reference_simhash(window) ^ reference_simhash(target)
                    ).bit_count() <= config.radius:
                        matches.append((similarity, -start))
            if matches:
                leaks.append(
                    (
                        doc_id,
                        max(matches)[0],
                        item_id,
                        -max(matches)[1],
                        length + width - 1,
                    )
                )
    return sort_rows(leaks)


@pytest.fixture(scope="module")
def planted():
    gen = WordGenerator(5)
    passages = [gen.words(n) for n in (5, 6, 14, 30, 30, 60, 90)] + [gen.words(3) * 12]
    items = [(i, " ".join(words)) for i, words in enumerate(passages)]
    texts = [None, "", "too short", gen.text(200), " ".join(text for _, text in items)]
    for words in passages:
        edited = [word.upper() + "," for word in words]
        edited[gen.randrange(len(words))] = "changed"
        for variant in (
            words,
            edited,
            words[2:],
            words[: len(words) // 2],
            words + gen.words(40) + words,
        ):
            texts += [
                " ".join(variant),
                " ".join([*gen.words(30), *variant, *gen.words(gen.randrange(3))]),
            ]
    docs = list(enumerate(texts))
    return [*docs, docs[5], (None, items[2][1])], [
        *items,
        items[3],
        (None, items[2][1]),
        (20, None),
        (21, "too short"),
    ]


def collect_leaks(spark, docs, items, config):
    result = find_leaks(
        make_docs_df(spark, docs), make_docs_df(spark, items, ITEMS_SCHEMA), config
    ).collect()
    assert sort_rows((row.doc_id,) for row in result) == sort_rows(
        (doc_id,) for doc_id, _ in docs
    )
    assert all(row.contaminated == bool(row.leaks) for row in result)
    return sort_rows((row.doc_id, *leak) for row in result for leak in row.leaks)


def test_matches_brute_force(spark, planted, either_route):
    assert collect_leaks(spark, *planted, MatchConfig()) == brute_force_leaks(
        *planted, MatchConfig()
    )


def test_blocking_finds_exactly_the_fingerprints_within_hamming_radius(
    spark, planted, monkeypatch
):
    monkeypatch.setattr("logtally.llm.decontamination.REGION_SHINGLES", 25)
    config = MatchConfig(min_similarity=0.5, radius=7, n_blocks=4)
    expected = brute_force_leaks(*planted, config)
    assert expected != brute_force_leaks(
        *planted, MatchConfig(min_similarity=0.5, radius=64)
    )
    assert collect_leaks(spark, *planted, config) == expected


def test_drops_long_document_with_leak_at_end(spark):
    gen = WordGenerator(6)
    item, long_text = gen.text(20), gen.text(200_000)
    docs_df = make_docs_df(
        spark, [(1, f"{long_text} {item}"), (2, long_text), (3, None), (3, None)]
    )
    clean_df = drop_contaminated(
        docs_df, make_docs_df(spark, [(0, item)], ITEMS_SCHEMA)
    )
    assert (clean_df.columns, rows(clean_df, "doc_id")) == (
        docs_df.columns,
        [(2,), (3,), (3,)],
    )


def test_items_shorter_than_a_shingle_require_full_match(spark):
    # The questions are synthetic.
    items = [
        (1, "Zorblat"),
        (2, "Who painted blue herons?"),
        (3, "天是蓝的，草是绿的。为什么？"),
        (4, "?!"),
    ]
    docs = [
        (1, "zorblat"),
        (2, "So WHO painted blue herons, who painted blue herons"),
        (3, f"问：{items[2][1]}"),
    ]
    docs += [
        (4, "who painted blue zorblats?!"),
        (5, "blue herons who painted"),
        (6, ""),
        (7, None),
    ]
    assert collect_leaks(spark, docs, items, MatchConfig()) == [
        (1, 1.0, 1, 0, 1),
        (2, 1.0, 2, 1, 4),
        (3, 1.0, 3, 1, 11),
    ]
    clean_df = drop_contaminated(
        make_docs_df(spark, docs), make_docs_df(spark, items, ITEMS_SCHEMA)
    )
    assert rows(clean_df, "doc_id") == [(4,), (5,), (6,), (7,)]


def test_empty_tables(spark):
    data = [(1, "one two three four five")]
    assert (
        collect_leaks(spark, data, [], MatchConfig())
        == collect_leaks(spark, [], data, MatchConfig())
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        set(make_shingles(item["text"]))
        for item in read_sample(sample_dir, "benchmark")
    ]
    docs = {
        doc["doc_id"]: set(make_shingles(doc["text"]))
        for doc in read_sample(sample_dir, "documents")
    }
    coverage = {
        doc_id: max(len(item & shingles) / len(item) for item in items)
        for doc_id, shingles in docs.items()
    }
    flagged = {
        doc_id
        for (doc_id,) in rows(
            queries.benchmark_leaks(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    }
    assert flagged >= {doc_id for doc_id in docs if coverage[doc_id] == 1} != set()
    assert all(coverage[doc_id] >= 0.8 for doc_id in flagged)


def test_finds_cjk_item_inside_sentence(spark):
    # The sentences are synthetic.
    docs = [
        (1, "他说天是蓝的草是绿的然后走了"),
        (2, "他说天是灰的草是黄的"),
        (3, "abc天是蓝的草是绿的"),
    ]
    assert collect_leaks(spark, docs, [(7, "天是蓝的草是绿的")], MatchConfig()) == [
        (1, 1.0, 7, 2, 8),
        (3, 1.0, 7, 1, 8),
    ]


def test_common_item_is_reported_but_drops_documents_only_when_configured(spark):
    gen = WordGenerator(7)
    item = gen.text(12)
    texts = [f"{gen.text(9)} a {gen.text(9)}" for _ in range(30)] + [
        f"a {n} {item}" for n in range(30)
    ]
    docs = make_docs_df(spark, enumerate([*texts, "the zorblat", "clean"]))
    items = make_docs_df(spark, [(None, "A."), (2, item), (3, "Zorblat")], ITEMS_SCHEMA)
    with pytest.warns(CommonBenchmarkItems):
        assert rows(leaked_items(docs, items)) == [
            (None, True, 60),
            (2, False, 30),
            (3, False, 1),
        ]
        assert rows(drop_contaminated(docs, items), "doc_id") == list(
            zip([*range(30), 61])
        )
    assert rows(
        drop_contaminated(docs, items, MatchConfig(everyday_share=1)), "doc_id"
    ) == [(61,)]


def test_recall_on_items_with_a_changed_word(spark, sample_dir):
    gen, docs = WordGenerator(8), []
    items = [
        (item["item_id"], item["text"]) for item in read_sample(sample_dir, "benchmark")
    ]
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        words[len(words) // 2] = "changed"
        docs.append((item_id, " ".join([*gen.words(20), *words, *gen.words(20)])))
    without_radius = replace(EDIT_TOLERANT, radius=64)
    expected = {
        leak[0]
        for doc, item in zip(docs, items)
        for leak in brute_force_leaks([doc], [item], without_radius)
    }
    clean_docs = [(-i, gen.text(80)) for i in range(1, 30)]
    flagged = {
        leak[0]
        for leak in collect_leaks(spark, docs + clean_docs, items, EDIT_TOLERANT)
    }
    assert flagged <= expected and len(flagged) >= 0.95 * len(items)


def test_sharding_large_benchmark_reduces_comparisons_without_missing_leaks(
    spark, monkeypatch
):
    # The items are synthetic and all share the same question prefix.
    gen = WordGenerator(9)
    original_fn = decontamination._sharing_a_block
    pair_counts = []
    items = [
        (i, f"which of the following is true of {gen.text(13)}") for i in range(1500)
    ]
    docs = [(i, f"{gen.text(5)} {text} {gen.text(5)}") for i, text in items[:30]]

    def record_pair_count(*args):
        pairs = original_fn(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(decontamination, "_sharing_a_block", record_pair_count)
    for config in (MatchConfig(), MatchConfig(shard_items=len(items))):
        assert collect_leaks(spark, docs, items, config) == sort_rows(
            (n, 1.0, n, 5, 20) for n, _ in docs
        )
    assert pair_counts[0] < pair_counts[1] / 20, pair_counts
