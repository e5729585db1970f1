"""Test per-source targets, exponentially tilted sampling rates and their rounding to copy counts."""

import math
from collections import Counter, defaultdict

import pytest

from logtally.llm import queries
from logtally.llm.mixing import (
    MixConfig,
    mix_documents,
    weights_by_name,
    plan_mix,
    cyclic_weights,
)
from tests.llm.support import WordGenerator, make_docs_df, read_sample
from tests.support import rows

SCHEMA = "doc_id bigint, text string, source string"
MIX = MixConfig(cyclic_weights([5, 2, 1]), volume=1.5)


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets = {}
    while True:
        share = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 2 * sizes[name]
            for name in weights
            if share * weights[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | {name: share * weight for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def check_plan(plan, docs):
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (i, len((t or "").split())) for i, t, _ in docs
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size for row in source_rows if 1e-9 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


@pytest.fixture(scope="module")
def docs():
    rng = WordGenerator(7)
    sources = ["hot"] * 4 + ["", "B", "a", "\uffff", "\U0001f600", None]
    docs = [
        (doc_id, "w \t" * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for doc_id in range(600)
    ]
    edge_cases = [
        (None, "no id", "a"),
        (700, None, "a"),
        (701, "", "only empty"),
        (702, "w " * 20_000, "hot"),
    ]
    return [*docs, *edge_cases, docs[0], (703, "alone", "single")]


def test_tilted_rates_meet_source_targets(spark, docs, either_route):
    check_plan(plan_mix(make_docs_df(spark, docs, SCHEMA), MIX).collect(), docs)


def test_mix_matches_plan_regardless_of_partitioning(spark, docs):
    docs_df = make_docs_df(spark, docs, SCHEMA)
    mixed_df = mix_documents(docs_df.repartition(7), MIX)
    expected = [
        (doc_id,)
        for doc_id, copies in rows(plan_mix(docs_df, MIX), "doc_id", "copies")
        for _ in range(copies)
    ]
    assert (mixed_df.columns, rows(mixed_df, "doc_id")) == (docs_df.columns, expected)


def test_splitting_large_last_bin_preserves_copy_counts(spark, docs, monkeypatch):
    docs_df = make_docs_df(spark, docs, SCHEMA)
    expected = rows(plan_mix(docs_df, MIX), "doc_id", "copies")
    monkeypatch.setattr("logtally.llm.mixing._TICKET_BINS", 4)
    monkeypatch.setattr("logtally.llm.mixing._SORTED_ROWS", 3)
    assert rows(plan_mix(docs_df, MIX), "doc_id", "copies") == expected


def test_named_weights_with_uniform_rate_per_source(spark):
    docs = [
        (3 * size + index, "w " * size, source)
        for size in range(1, 30)
        for index, source in enumerate("abc")
    ]
    config = MixConfig(
        weights_by_name({"a": 5, "b": 1, "absent": 9}), max_copies=4, tilt_by_size=False
    )
    rates = rows(
        plan_mix(make_docs_df(spark, docs, SCHEMA), config)
        .select("source", "rate")
        .distinct()
    )
    assert rates == [("a", pytest.approx(2.5)), ("b", pytest.approx(0.5)), ("c", 0)]


def test_empty_table_and_null_text(spark):
    assert rows(plan_mix(make_docs_df(spark, [], SCHEMA), MIX)) == []
    assert rows(plan_mix(make_docs_df(spark, [(1, None, None)], SCHEMA), MIX)) == [
        (1, None, 0, 0, 0.0, 0.0, 0)
    ]


def test_sample_corpus(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    check_plan(
        plan,
        [
            (doc["doc_id"], doc["text"], doc["source"])
            for doc in read_sample(sample_dir, "documents")
        ],
    )
    assert all(row.taken == row.copies * row.size for row in plan)
