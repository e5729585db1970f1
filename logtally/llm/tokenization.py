"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

REMEMBERED_WORDS = 1_000_000

_PORTION_BYTES = 4 * 2**20
_TEXT_BATCH_SIZE = 256
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PROBE_TEXT = "It's  a\ttest,\r\nİ ΟΔΟΣ 12 \u0301e\x0b“x”\x0c \n\nend. "


class _WordEncoder:
    """Encode individual words, skipping normalization and pre-tokenization where possible.

    Those steps dominate tokenizer run time, but few words need them. The tokenizer is probed once to find
    the Latin letters it normalizes independently without splitting on them, and the punctuation it splits
    from the end of a word. Words made up of those characters go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        normalized_letters = {
            letter: "".join(self._pieces(letter)) for letter in _LATIN_LETTERS
        }
        self._letters = {
            letter
            for letter in normalized_letters
            if self._pieces(f"a{letter}a") == [f"a{normalized_letters[letter]}a"]
        }
        self._spelling = str.maketrans(normalized_letters)
        self._endings = {
            char: self._in_full(char)
            for char in punctuation
            if self._pieces(f"a{char}") == ["a", char]
        }
        if any(
            self._letters.issuperset(token.content[:-1])
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            self._letters.clear()  # Disable the fast path: an added token could match inside a word

    def __call__(self, words: list[str]) -> list[list[int]]:
        model, encoded = self._tokenizer.model, []
        for word in words:
            suffix_ids = self._endings.get(word[-1:], [])
            stem = word[:-1] if suffix_ids else word
            if self._letters.issuperset(stem):
                encoded.append(
                    [
                        token.id
                        for token in model.tokenize(stem.translate(self._spelling))
                    ]
                    + suffix_ids
                )
            else:
                encoded.append(self._in_full(word))
        return encoded

    def _in_full(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class Encoder:
    """Tokenizer wrapper that appends ``end_id`` to every text and packs the ids as little-endian ``id_type``.

    Many tokenizers discard whitespace and never merge across it. For those, ``by_word`` produces the same ids
    several times faster by encoding each distinct word once. For other tokenizers it raises ``ValueError``.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        self._word_encoder = _WordEncoder(self._tokenizer) if by_word else None
        self._words = pa.array([], pa.string())
        self._word_ids = self._encode_each(self._words, self._whole_texts)
        if by_word and self._whole_texts([_PROBE_TEXT]) != [
            list(chain(*self._word_encoder(_PROBE_TEXT.split())))
        ]:
            raise ValueError(
                "this tokenizer depends on white space, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed ids of each text. Texts must not be null. Memory is bounded by a few MB or the longest text."""
        cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        chunk_bounds = [
            0,
            *np.flatnonzero(np.diff(cumulative_bytes // _PORTION_BYTES)) + 1,
            len(texts),
        ]
        packed_end_id = np.array([self._end_id], self.id_type).tobytes()
        for chunk_start, chunk_end in zip(chunk_bounds, chunk_bounds[1:]):
            chunk = texts[chunk_start:chunk_end].cast(pa.string())
            if self._word_encoder:
                encoded = self._encode_by_word(chunk)
            else:
                encoded = self._encode_each(chunk, self._whole_texts)
            ids, offsets = encoded.values.to_numpy(), encoded.offsets.to_pylist()
            yield from (
                ids[start:stop].tobytes() + packed_end_id
                for start, stop in zip(offsets, offsets[1:])
            )

    def _whole_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_each(
        self, texts: pa.Array, encode_batch: Callable[[list[str]], list[list[int]]]
    ) -> pa.ListArray:
        ids, lengths = [np.empty(0, self.id_type)], [0]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            encoded = encode_batch(
                texts[start : start + _TEXT_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), self.id_type))
            lengths.extend(map(len, encoded))
        return pa.ListArray.from_arrays(np.cumsum(lengths), np.concatenate(ids))

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the ids of each word, caching the first ``REMEMBERED_WORDS`` words. Frequent words tend to appear early."""
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_each(new_words, self._word_encoder)]
        )
        self._words = pa.concat_arrays([self._words, new_words])[:REMEMBERED_WORDS]
        self._word_ids = word_ids[:REMEMBERED_WORDS]
        return word_ids.take(cache_indices)


class PickleByValue:
    """Wrapper that unpickles as the wrapped object even where its class is not installed, unlike a plain broadcast."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def encode_packed_ids(spark: SparkSession, encoder: Encoder, text: Column) -> Column:
    """Encode the full text as packed token ids. Null is treated as empty, and invalid UTF-8 as replacement characters."""
    # Workers reuse broadcast values, so the encoder's word cache persists across tasks.
    broadcast_encoder = spark.sparkContext.broadcast(PickleByValue(encoder))

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each task has one core, so extra threads only add overhead
        return pa.array(broadcast_encoder.value.encode(texts), pa.binary())

    return encode(make_valid_utf8(coalesce(text, lit(""))))
