"""Test token file encoding, writing and reading against direct tokenizer output."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from logtally.llm import queries, stream_vbyte
from logtally.llm.token_files import read_token_files, write_token_files
from logtally.llm.tokenization import Encoder
from tests.llm.support import WordGenerator, make_docs_df, read_sample
from tests.support import rows

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def test_stream_vbyte_encodes_known_values():
    values = [1, 256, 2**16, 2**32 - 1, 255]
    assert stream_vbyte.encode(values) == (
        bytes([0b11100100, 0]),
        bytes([1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 255]),
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 32).flatmap(lambda n_bits: st.integers(0, 2**n_bits - 1)))
)
def test_stream_vbyte_round_trip(values):
    assert (
        stream_vbyte.decode(*stream_vbyte.encode(values), len(values)).tolist()
        == values
    )


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr("logtally.llm.tokenization.REMEMBERED_WORDS", 50)
    monkeypatch.setattr("logtally.llm.tokenization._PORTION_BYTES", 999)
    rng = WordGenerator(19)
    fragments = [
        *"ab1.,' \t\n\r\x0b\x1c\x00\x85\xa0\u2003\u0301éΣİ漢\U0001f600",
        "'s",
        "<|endoftext|>",
        "The",
        "  ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    latin_chars = [*map(chr, range(0x300)), *punctuation * 5]
    texts += [
        "".join(rng.choices(latin_chars, k=rng.randrange(5))) for _ in range(20_000)
    ]
    encoder = Encoder(
        Path(get_tokenizer_path(WORD_TOKENIZER)).read_text(), 2, by_word=True
    )
    encoded = [
        np.frombuffer(ids, encoder.id_type).tolist()
        for ids in encoder.encode(pa.array(texts))
    ]
    assert encoded == reference_token_ids(WORD_TOKENIZER, texts)

    with pytest.raises(ValueError, match="depends on white space"):
        Encoder(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(), 2, by_word=True)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_writes_all_rows_in_doc_id_order(spark, tmp_path, as_if_large, name):
    gen = WordGenerator(20)
    docs = [(doc_id, gen.text(gen.randrange(30))) for doc_id in range(-40, 40, 2)]
    docs += [
        (50, None),
        (51, ""),
        (52, "twice"),
        (52, "twice"),
        (2**62, gen.text(60_000)),
        (None, "no id"),
    ]
    docs_df = make_docs_df(spark, gen.sample(docs, len(docs)))
    manifest = write_token_files(
        docs_df,
        str(tmp_path),
        get_tokenizer_path(name),
        2,
        by_word=name == WORD_TOKENIZER,
    )

    expected_ids = reference_token_ids(name, [text or "" for _, text in docs])
    starts = accumulate(map(len, expected_ids), initial=0)
    expected_rows = [
        (start, doc[0], np.array(ids, "<u4").tobytes())
        for start, doc, ids in zip(starts, docs, expected_ids)
    ]
    assert (
        rows(read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids")
        == expected_rows
    )
    counts = Counter(token for ids in expected_ids for token in ids)
    assert manifest["id_by_rank"] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert len(manifest["shards"]) > 1
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*.tokens"))
        < 2 * counts.total()
    )


def test_rejects_existing_output_and_truncated_shard(spark, tmp_path):
    write_args = (
        make_docs_df(spark, [(1, "some words")]),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    [shard] = write_token_files(*write_args)["shards"]
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)
    (tmp_path / shard["name"]).write_bytes(b"")
    with pytest.raises(PythonException, match="does not hold the tokens"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert (
        write_token_files(
            make_docs_df(spark, []),
            str(tmp_path),
            get_tokenizer_path(WORD_TOKENIZER),
            2,
        )["shards"]
        == []
    )
    assert rows(read_token_files(spark, str(tmp_path))) == []


def test_sample_corpus(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            (doc["doc_id"], doc["text"]) for doc in read_sample(sample_dir, "documents")
        )
    )
    encoded = reference_token_ids(WORD_TOKENIZER, list(texts))
    sizes = list(map(len, encoded))
    checksums = [zlib.crc32(np.array(tokens, "<u4")) for tokens in encoded]
    assert rows(queries.token_digests(spark, sample_dir)) == list(
        zip(doc_ids, accumulate([0, *sizes]), sizes, checksums)
    )
