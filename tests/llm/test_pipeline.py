"""Test the pipeline end to end on a synthetic corpus that contains a known case for each stage."""

import pytest

import corpus_pipeline
from logtally.llm.token_files import read_token_files
from logtally.sources.tables import write_table
from tests.llm.support import (
    WordGenerator,
    make_docs_df,
    with_clashing_columns,
    write_corpus,
)
from tests.support import get_broadcast_row_counts, recorded_plans, rows

TOXIC = set(range(0, 200, 10))
COPIES = {300, 301, 401}
LEAKS = {302}


@pytest.fixture
def corpus_dir(tmp_path):
    gen = WordGenerator(21)
    vocabulary = gen.words(200)
    benchmark_text = gen.text(25)
    texts = {doc_id: " ".join(gen.choices(vocabulary, k=60)) for doc_id in range(200)}
    texts |= {doc_id: f"{texts[doc_id]} stupid idiot scum" for doc_id in TOXIC}
    texts[7] = " ".join(gen.choices(vocabulary, k=50_000))
    texts |= {
        300: texts[3],
        301: texts[7].upper() + " more",
        302: f"{gen.text(99)} {benchmark_text}",
        400: None,
        401: "",
    }
    texts[None] = gen.text(9)
    docs = [
        (doc_id, text, None, gen.choice(["a", "b", None]), None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(120)]
    return write_corpus(
        tmp_path,
        documents=[*docs, docs[1]],
        labels=labels,
        benchmark=[(1, benchmark_text), (None, None)],
    )


def ids_of(docs):
    return [doc_id for (doc_id,) in rows(docs, "doc_id")]


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    stage_dfs = [
        with_clashing_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_table(stage(spark, stage_dfs[-1], corpus_dir), f"{corpus_dir}/{name}")
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    raw, non_toxic, deduplicated, decontaminated, mixed, tokenized = map(
        ids_of, stage_dfs
    )
    assert set(raw) - set(non_toxic) == TOXIC
    assert set(non_toxic) - set(deduplicated) == COPIES and len(deduplicated) == len(
        set(deduplicated)
    )
    assert set(deduplicated) - set(decontaminated) == LEAKS
    assert set(mixed) < set(decontaminated) and len(mixed) > len(set(mixed))
    assert tokenized == mixed


def test_empty_corpus_produces_empty_token_files(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path), output_dir)) == []
    assert rows(read_token_files(spark, output_dir)) == []


def test_near_duplicate_stage_broadcasts_fewer_rows_than_document_count(spark):
    gen = WordGenerator(22)
    texts = [gen.text(21) for _ in range(300)]
    with recorded_plans(spark) as recorded_dfs:
        deduplicated_df = corpus_pipeline.remove_near_duplicates(
            spark, make_docs_df(spark, enumerate(texts + texts[:5])), ""
        )
    assert ids_of(deduplicated_df) == list(range(300))
    assert recorded_dfs and all(
        n_rows < 300 for df in recorded_dfs for n_rows in get_broadcast_row_counts(df)
    )
