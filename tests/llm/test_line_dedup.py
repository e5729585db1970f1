"""Test winnowing-based deduplication against a brute-force lookup of every run of lines and words."""

import math
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import DataFrameWriter

from logtally.llm import queries
from logtally.llm.line_dedup import (
    MIN_CHARS,
    MIN_LINES,
    MIN_WORDS,
    MIN_WRAPPED_LINES,
    remove_repeated_passages,
    remove_repeated_runs,
)
from logtally.llm.text_units import WORDS, RunThreshold
from logtally.llm.windows import winnow
from tests.llm.support import WordGenerator, make_docs_df, read_sample, write_corpus
from tests.support import make_df, recorded_plans, rows


def find_duplicate_lines(line_lists, min_lines, min_chars, min_docs=math.inf):
    """Yield the indices of the duplicate lines in each document.

    Runs longer than ``min_lines`` need no lookup, since they are made up of repeated runs of that length.
    """
    seen = set()
    doc_freq = Counter(
        run for lines in line_lists for run in {(line.strip(),) for line in lines}
    )
    for lines in line_lists:
        removed = set()
        non_blank = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + min_lines, len(non_blank)) + 1):
                indices, run = zip(*non_blank[start:end])
                meets_threshold = (
                    len(run) >= min_lines
                    or sum(map(len, run)) >= min_chars
                    or doc_freq[run] >= min_docs
                )
                if meets_threshold and run in seen:
                    removed.update(range(indices[0], indices[-1] + 1))
                seen.add(run)
        yield removed


def find_duplicate_words(word_lists, min_words):
    seen = set()
    for words in word_lists:
        removed = set()
        for start in range(len(words) - min_words + 1):
            run = tuple(words[start : start + min_words])
            if run in seen:
                removed.update(range(start, start + min_words))
            seen.add(run)
        yield removed


def without(parts, removed):
    return [part for index, part in enumerate(parts) if index not in removed]


def brute_force_line_dedup(docs, min_lines, min_chars, min_docs=math.inf):
    ids, line_lists = zip(
        *((doc_id, text.split("\n")) for doc_id, text in sorted(docs))
    )
    results = zip(
        ids,
        line_lists,
        find_duplicate_lines(line_lists, min_lines, min_chars, min_docs),
    )
    return [
        (doc_id, "\n".join(without(lines, removed)), len(lines), len(removed))
        for doc_id, lines, removed in results
    ]


def brute_force_passage_dedup(
    docs,
    min_lines,
    min_chars,
    min_wrapped_lines,
    min_words=MIN_WORDS,
    min_docs=math.inf,
):
    """Apply the line, clause and word rules independently to the original texts and remove all matched characters."""
    texts = [text for _, text in sorted(docs)]
    lines = [[f"{line}\n" for line in text.split("\n")] for text in texts]
    clauses = [
        re.split(r"(?<=[\n。、，！？])|(?<=[.,;:!?] )|(?=\n)", text) for text in texts
    ]
    offsets_per_doc = [set() for _ in texts]
    for part_lists, thresholds in (
        (lines, (min_lines, min_chars, min_docs)),
        (clauses, (min_wrapped_lines, min_chars)),
    ):
        for offsets, parts, removed in zip(
            offsets_per_doc, part_lists, find_duplicate_lines(part_lists, *thresholds)
        ):
            starts = list(accumulate(map(len, parts), initial=0))
            offsets.update(
                *(range(starts[index], starts[index + 1]) for index in removed)
            )
    seen = set()
    for offsets, text in zip(offsets_per_doc, texts):
        matches = list(
            re.finditer(r"(?a)[^\s。、，！？]*[。、，！？]|\S+[^\S\r\n]?", text)
        )
        words = [match[0].strip() for match in matches]
        for start in range(len(matches) - min_words + 1):
            if (run := tuple(words[start : start + min_words])) in seen:
                offsets.update(
                    range(matches[start].start(), matches[start + min_words - 1].end())
                )
            seen.add(run)
    cleaned_texts = [
        "".join(without(f"{text}\n", offsets)).removesuffix("\n")
        for text, offsets in zip(texts, offsets_per_doc)
    ]
    line_results = brute_force_line_dedup(docs, min_lines, min_chars, min_docs)
    return [
        (row[0], cleaned, *row[2:], len(text) - len(cleaned))
        for row, text, cleaned in zip(line_results, texts, cleaned_texts)
    ]


def make_random_docs():
    rng = WordGenerator(4)
    lines = [
        *"abcdefg",
        "",
        " ",
        "a\r",
        "\té ",
        "a long line",
        "a very, very long line",
        "medium",
    ]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(40))))
        for doc_id in rng.sample(range(-99, 99), 70)
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 99), (3, 99), (5, 20)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_chars):
    cleaned_df = remove_repeated_runs(
        make_docs_df(spark, make_random_docs()), min_lines, min_chars
    )
    assert rows(cleaned_df.drop("removed_runs")) == brute_force_line_dedup(
        make_random_docs(), min_lines, min_chars
    )


def test_line_dedup_matches_brute_force_with_salted_joins(spark, as_if_large):
    cleaned_df = remove_repeated_runs(make_docs_df(spark, make_random_docs()), 4, 17)
    assert rows(cleaned_df.drop("removed_runs")) == brute_force_line_dedup(
        make_random_docs(), 4, 17
    )


def test_line_dedup_handles_edge_case_rows(spark):
    docs = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, None),
        (3, ""),
        (4, "x\na\n\nb\nc\ny"),
        (None, "a\nb\nc"),
    ]
    docs.append((5, "\n".join(["again"] * 50_000)))
    assert rows(remove_repeated_runs(make_docs_df(spark, docs))) == [
        (None, "", 3, 3, [{"first": 0, "last": 2, "n": 3}]),
        *[(1, "a\nb\nc", 3, 0, [])] * 2,
        (2, None, 0, 0, []),
        (3, "", 1, 0, []),
        (4, "x\ny", 6, 4, [{"first": 1, "last": 4, "n": 4}]),
        (5, "again", 50_000, 49_999, [{"first": 1, "last": 49_999, "n": 49_999}]),
    ]


def test_passage_dedup_matches_brute_force(spark, either_route):
    rng = WordGenerator(5)
    clauses = ["a, ", "b. ", "3.14 ", "語。", "\n", "\n\n", "so it goes; "]
    clauses.append("a clause that is long enough to be telling! ")
    docs = [
        (doc_id, "".join(rng.choices(clauses, k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    cleaned_df = remove_repeated_passages(make_docs_df(spark, docs), 3, 90, 6)
    assert rows(
        cleaned_df.drop("removed_runs", "removed_passages")
    ) == brute_force_passage_dedup(docs, 3, 90, 6)


def test_removes_inline_passage_and_handles_edge_case_rows(spark):
    gen = WordGenerator(6)
    passage = "".join(f"{gen.text(11)}. " for _ in range(5))
    original = f"First, {passage}And on."
    duplicate = f"Then, {passage.strip()}\nThe end."
    unique = gen.text(60)
    docs = [
        (1, original),
        (2, duplicate),
        (2, duplicate),
        (3, unique),
        (4, None),
        (5, ""),
        (6, "no, " * 50_000),
    ]
    docs.append((None, f"Last: {passage}Done."))
    assert rows(
        remove_repeated_passages(make_docs_df(spark, docs)),
        "doc_id",
        "text",
        "removed_passages",
    ) == [
        (None, "Last: Done.", 1),
        (1, original, 0),
        *[(2, "Then, \nThe end.", 1)] * 2,
        (3, unique, 0),
        (4, None, 0),
        (5, "", 0),
        (6, "no, ", 1),
    ]


def test_removes_51_word_repeats_at_any_offset_but_keeps_50_word_repeats(spark):
    gen = WordGenerator(7)
    unpunctuated = gen.text(51)
    too_short = gen.text(50)
    mid_clause = f"{gen.text(22)}, {gen.text(10)}. {gen.text(22)}"
    multiline = f"{gen.text(5)}\n{gen.text(45)}\n{gen.text(5)}"
    passages = [unpunctuated, too_short, mid_clause, multiline]
    docs = [
        (index, f"first{index} {passage} end{index}")
        for index, passage in enumerate(passages)
    ]
    docs += [
        (10 + index, f" a \ufdd1-b {passage} c")
        for index, passage in enumerate(passages)
    ]
    docs.append((20, "rewrapped " + unpunctuated.replace(" ", "\n  ", 7) + "\nd"))
    assert rows(
        remove_repeated_passages(make_docs_df(spark, docs)),
        "doc_id",
        "text",
        "removed_passages",
    ) == [
        *[(*doc, 0) for doc in docs[:4]],
        (10, " a \ufdd1-b c", 1),
        (*docs[5], 0),
        (12, " a \ufdd1-b c", 1),
        (13, " a \ufdd1-b c", 1),
        (20, "rewrapped \nd", 1),
    ]


def test_word_dedup_matches_51_word_brute_force(spark, either_route):
    gen = WordGenerator(8)
    source = [
        word + gen.choice([""] * 20 + [",", "."]) for word in gen.words(300)
    ] + gen.words(3) * 40
    word_lists = [[] for _ in range(40)]
    for words in word_lists * 3:
        start = gen.randrange(len(source))
        words += source[start : start + gen.randint(40, 90)] + gen.words(
            gen.randrange(3)
        )
    expected = list(map(without, word_lists, find_duplicate_words(word_lists, 51)))
    docs_df = make_docs_df(spark, enumerate(map(" ".join, word_lists)))
    cleaned_df = remove_repeated_passages(
        docs_df, min_chars=10_000, min_wrapped_lines=99
    )
    assert (
        [text.split() for _, text in rows(cleaned_df, "doc_id", "text")]
        == expected
        != word_lists
    )


def test_removes_overlapping_line_clause_and_word_repeats(spark):
    rng = WordGenerator(9)
    clauses = [
        "a, ",
        "b. ",
        "3.14 ",
        "語。",
        "\n",
        " \n\n",
        "so it goes; ",
        "a clause that is long enough! ",
    ]
    docs = [
        (doc_id, "".join(rng.choices(clauses, k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    cleaned_df = remove_repeated_passages(make_docs_df(spark, docs), 2, 70, 4, 11)
    assert rows(
        cleaned_df.drop("removed_runs", "removed_passages")
    ) == brute_force_passage_dedup(docs, 2, 70, 4, 11)


def test_deduplicates_short_line_found_in_20_distinct_documents(
    spark, tmp_path, either_route
):
    docs = [(doc_id, f"Menu\nown {doc_id}\nThanks.") for doc_id in range(19)]
    docs += [docs[-1], (19, " Menu\r\nYes.\nown\nMenu\nYes.")]
    cleaned_df = queries.repeated_lines(
        spark,
        write_corpus(tmp_path, documents=[(*doc, "en", "web", 0) for doc in docs]),
    )
    assert rows(cleaned_df, "doc_id", "text", "removed_lines") == [
        (*docs[0], 0),
        *[(doc_id, f"own {doc_id}\nThanks.", 1) for doc_id in [*range(1, 19), 18]],
        (19, "Yes.\nown\nYes.", 2),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_runs, remove_repeated_passages])
def test_empty_table(spark, remove):
    assert rows(remove(make_docs_df(spark, []))) == []


def test_sample_corpus(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_sample(sample_dir, "documents")
    ]
    cleaned_df = queries.repeated_lines(spark, sample_dir).drop(
        "removed_runs", "removed_passages"
    )
    expected = brute_force_passage_dedup(
        docs, MIN_LINES, MIN_CHARS, MIN_WRAPPED_LINES, min_docs=queries.BOILERPLATE_DOCS
    )
    assert rows(cleaned_df) == expected


def test_removes_passage_spanning_boilerplate_line_and_preserves_remaining_text(spark):
    gen = WordGenerator(10)
    passage = (
        f"{gen.text(9)[:45]}.\nA line that many documents hold.\n{gen.text(9)[:45]}. "
    )
    docs = [
        (0, "A line that many documents hold."),
        (1, f"One, {passage}End"),
        (2, f"\ufdd0 \x80, {passage}\ufdd1"),
    ]
    cleaned_df = remove_repeated_passages(
        make_docs_df(spark, docs), min_chars=110, boilerplate_docs=3
    )
    assert rows(cleaned_df, "doc_id", "text")[2] == (2, "\ufdd0 \x80, \ufdd1")


def test_query_plans_contain_no_python_udfs(spark, monkeypatch):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    docs_df = spark.sql(
        r"SELECT id AS doc_id, concat('a\nb\nc\nown ', id) AS text FROM range(2)"
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    with recorded_plans(spark) as checkpointed_dfs:
        cleaned_df = remove_repeated_passages(docs_df, boilerplate_docs=20)
    assert rows(cleaned_df, "doc_id", "text") == [(0, "a\nb\nc\nown 0"), (1, "own 1")]
    plans = "".join(
        str(df._jdf.queryExecution().optimizedPlan())
        for df in [*written_dfs, *checkpointed_dfs, cleaned_df]
    )
    assert written_dfs and not re.findall(
        "EvalPython|InArrow|InPandas|PythonUDF", plans
    )


def test_mixed_whitespace_and_punctuation_match_brute_force(spark):
    rng = WordGenerator(11)
    fragments = [
        "a,\t",
        "b. ",
        "é ",
        "語、",
        "！",
        "「文」 ",
        "c\r\n",
        "\x0b\n",
        "d\x0c",
        "e?  ",
        "a rather long clause: ",
    ]
    passages = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 12))) for _ in range(25)
    ]
    docs = [
        (doc_id, "".join(rng.choices(passages, k=rng.randrange(6))))
        for doc_id in range(60)
    ]
    cleaned_df = remove_repeated_passages(make_docs_df(spark, docs), 2, 40, 5, 8)
    assert rows(
        cleaned_df.drop("removed_runs", "removed_passages")
    ) == brute_force_passage_dedup(docs, 2, 40, 5, 8)


def test_invalid_utf8_bytes_are_distinguished_and_preserved(spark):
    # These invalid byte sequences are synthetic test data.
    texts = [
        b"caf\xe9\nb\nc",
        b"caf\xe8\nb\nc",
        b"\xff\xe3\x80 own\ncaf\xe9\nb\nc\n\xfe",
    ]
    docs_df = make_df(spark, "doc_id bigint, text binary", enumerate(texts)).selectExpr(
        "doc_id", "string(text) AS text"
    )
    cleaned_df = remove_repeated_passages(docs_df).selectExpr(
        "doc_id", "binary(text)", "removed_chars"
    )
    assert rows(cleaned_df) == [
        (0, texts[0], 0),
        (1, texts[1], 0),
        (2, b"\xff\xe3\x80 own\n\xfe", 9),
    ]


def test_winnowing_single_repeated_word_covers_all_windows_with_few_contexts(spark):
    hashes_df = spark.sql(
        "SELECT array_repeat(7L, 5000) AS hashes, CAST(NULL AS array<int>) AS lengths"
    )
    contexts = rows(winnow(hashes_df, RunThreshold(WORDS, MIN_WORDS)), "start", "end")
    assert {
        offset
        for start, end in contexts
        for offset in range(start, end - MIN_WORDS + 1)
    } == set(range(4950))
    assert len(contexts) < 200


@pytest.mark.parametrize("min_words", [3, MIN_WORDS])
def test_consecutive_word_repeats_match_brute_force(spark, min_words):
    rng = WordGenerator(12)
    word_runs = [
        word * n_repeats
        for word in ("a ", "b ", "c, ")
        for n_repeats in (1, 2, 3, 9, 33, 90)
    ]
    texts = ["".join(rng.choices(word_runs, k=9)) for _ in range(40)]
    docs = list(enumerate([*texts, "just " * min_words, "beyond " * (min_words + 1)]))
    cleaned_df = remove_repeated_passages(
        make_docs_df(spark, docs), 3, 200, 16, min_words
    )
    assert rows(
        cleaned_df.drop("removed_runs", "removed_passages")
    ) == brute_force_passage_dedup(docs, 3, 200, 16, min_words)
