"""Test token alignment against a reference that encodes each full text and matches token boundaries."""

import hashlib
import json
import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logtally.llm import queries
from logtally.llm.aligner import Aligner
from logtally.llm.perfect_hash import MISSING, PerfectHash
from logtally.llm.token_alignment import (
    align_documents,
    count_links,
    load_aligner,
    parse_groups,
)
from tests.llm.support import (
    WordGenerator,
    make_docs_df,
    sort_rows,
    read_sample,
    write_corpus,
)
from tests.support import make_df, rows

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "\n",
        "a",
        " a",
        "a ",
        "a  b   c",
        "a\n\n b \nc",
        "it's we'll 'S",
        "tab\tend.\r\nnext",
    ),
    *(
        "<|endoftext|>",
        "<s> </s><unk> <0x41>",
        "lower\N{LOWER ONE EIGHTH BLOCK}block",
        "nul\x00byte",
        "12 345.6",
    ),
    *(
        "a\xa0 \xa0b　 \n  c\x85 ",
        "天是蓝的。 草是绿的",
        "😀 👩‍👩‍👧 é é",
        "x" * 3000,
        " " * 70 + "far",
    ),
]


class ReferenceAligner:
    def __init__(self, path_a, path_b):
        self.a = Tokenizer.from_file(path_a)
        self.b = SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 32
        ]
        remapped = [byte for byte in range(256) if byte not in printable]
        self.byte_of = {chr(byte): byte for byte in printable} | {
            chr(256 + n): byte for n, byte in enumerate(remapped)
        }

    def groups(self, text):
        if not text:
            return []
        encoding = self.a.encode(f" {text}", add_special_tokens=False)
        ids_b = self.b.encode(text)
        bytes_a = [bytes(map(self.byte_of.get, token)) for token in encoding.tokens]
        bytes_b = [
            (
                bytes([int(piece[1:-1], 16)])
                if self.b.is_byte(token)
                else piece.replace("▁", " ").encode()
            )
            for token, piece in zip(ids_b, map(self.b.id_to_piece, ids_b))
        ]
        if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            return []
        ids_a = encoding.ids
        ends_b = {end: n for n, end in enumerate(accumulate(map(len, bytes_b)), 1)}
        boundaries = [
            (n, ends_b[end])
            for n, end in enumerate(accumulate(map(len, bytes_a)), 1)
            if end in ends_b
        ]
        return [
            (ids_a[a0:a1], ids_b[b0:b1])
            for (a0, b0), (a1, b1) in zip([(0, 0), *boundaries], boundaries)
        ]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, token_ids)) for token_ids in group)
        for group in groups
    )


def extract_links(groups):
    return [(a[-1], b[-1]) for a, b in groups]


def brute_force_alignment(reference_aligner, docs):
    aligned = [(doc_id, reference_aligner.groups(text)) for doc_id, text in docs]
    counts = Counter(link for _, groups in aligned for link in extract_links(groups))
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return sort_rows(
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            sum(counts[link] == max_counts[link[1]] for link in extract_links(groups)),
            sum(counts[link] for link in extract_links(groups)),
            (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups in aligned
    )


@pytest.fixture(scope="module")
def files():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in queries.ALIGNED_TOKENIZERS
    ]


@pytest.fixture(scope="module")
def plain(files):
    return ReferenceAligner(*files)


@pytest.fixture(scope="module")
def aligner(files):
    return load_aligner(*files)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 5000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(n_keys):
    keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, 2 * n_keys + 10)
    known_keys = keys[:n_keys]
    unknown_keys = keys[n_keys:]
    perfect_hash = PerfectHash(np.concatenate([known_keys, known_keys[::-1]]))
    assert sorted(perfect_hash.slots(known_keys)) == list(range(n_keys))
    assert (
        perfect_hash.keys[perfect_hash.slots(known_keys)].tolist()
        == known_keys.tolist()
    )
    assert set(perfect_hash.slots(unknown_keys)) == {MISSING}


@pytest.mark.parametrize("by_word", [True, False])
def test_per_word_and_full_text_alignment_match_reference(
    files, plain, monkeypatch, by_word
):
    monkeypatch.setattr("logtally.llm.aligner.PORTION_BYTES", 3000)
    monkeypatch.setattr("logtally.llm.aligner.REMEMBERED_WORDS", 500)
    tokenizer_config = json.loads(Path(files[0]).read_text())
    if not by_word:
        tokenizer_config["normalizer"] = {"type": "Sequence", "normalizers": []}
    aligner = Aligner(json.dumps(tokenizer_config), Path(files[1]).read_bytes())
    assert aligner.by_word == by_word

    rng = random.Random(11)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    alphabet = [
        *whitespace,
        *"      \n\n\n\r",
        *"the'sl.;1é¿“あ中😀᠎​﻿\x7f",
        "<s>",
        "tion",
        "'ll",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(3000)]
    batches = aligner.align(pa.array([text and f" {text}" for text in texts]))
    actual = [groups for batch in batches for groups in batch.groups().to_pylist()]
    assert actual == [format_groups(plain.groups(text)) for text in texts]


def test_edge_case_rows_match_brute_force(spark, plain, tmp_path):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a tie"),
        (3, "a tie"),
        (None, "no id"),
        (99, WordGenerator(11).text(60_000)),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[(*doc, None, None, None) for doc in docs]
    )
    assert rows(queries.token_alignments(spark, corpus_dir)) == brute_force_alignment(
        plain, docs
    )


def test_sample_corpus_matches_brute_force(spark, plain, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_sample(sample_dir, "documents")
    ]
    assert rows(queries.token_alignments(spark, sample_dir)) == brute_force_alignment(
        plain, docs
    )


def test_multi_level_tree_aggregation_gives_exact_counts(
    spark, plain, aligner, monkeypatch
):
    monkeypatch.setattr("logtally.llm.token_alignment.FAN_IN", 2)
    docs = [(doc_id, WordGenerator(doc_id % 20).text(30)) for doc_id in range(50)]
    counts = Counter(
        link for _, text in docs for link in extract_links(plain.groups(text))
    )
    expected = [
        (a, b, n, n == max(m for pair, m in counts.items() if pair[1] == b))
        for (a, b), n in counts.items()
    ]
    assert rows(
        count_links(make_docs_df(spark, docs).repartition(9), aligner).as_table(spark)
    ) == sorted(expected)


def test_aligns_unseen_documents_and_parses_groups(spark, plain, aligner):
    counts = count_links(make_docs_df(spark, [(1, "hello hello")]), aligner)
    unseen_df = make_df(
        spark,
        "doc_id bigint, text binary",
        [(1, b"hello world"), (2, b"broken \xff"), (3, None)],
    )
    aligned_df = align_documents(
        unseen_df.withColumn("text", col("text").cast("string")), aligner, counts
    )
    actual = (
        aligned_df.select("link_counts", "n_best", parse_groups(col("groups")))
        .orderBy("doc_id")
        .collect()
    )
    assert actual == [
        ([2, 0], 1, plain.groups("hello world")),
        ([], 0, []),
        ([], 0, []),
    ]


def test_empty_table(spark, tmp_path):
    assert rows(queries.token_alignments(spark, write_corpus(tmp_path))) == []
