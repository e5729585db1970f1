"""Token alignment between two tokenizers over a batch of texts.

A is a byte-level tokenizer from the ``tokenizers`` library and B is a SentencePiece model. B prepends a
space to every text, so both are aligned on the bytes of the space-prefixed text. Byte offsets where both
have a token boundary split the tokens into *groups*. A *link* is the pair of tokens that end a group,
packed into one integer with A's id in the high bits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_BITS = 32
REMEMBERED_WORDS = 400_000
PORTION_BYTES = 2 * 2**20

_MAX_CACHED_WORD_BYTES = 40
_WORD_BATCH_SIZE = 4096
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_PROBE_TEXT = "  It's  a\ttest,\r\nİ ﬁ ２ é\x0b\xa0 \n\nend. "

# Bytes that a byte-level vocabulary maps to themselves. All other bytes map to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class AlignedBatch(NamedTuple):
    """A dictionary-encoded batch of aligned texts.

    ``occurrences`` holds indices into the distinct ``words``, and ``offsets`` marks the text boundaries in it.
    Each word has token counts ``n_a`` and ``n_b``, its ``links``, and its ``groups`` formatted as a string.
    """

    words: pa.StructArray
    occurrences: np.ndarray
    offsets: np.ndarray

    @property
    def links(self) -> np.ndarray:
        """The links of all distinct words, flattened in word order."""
        return self.words.field("links").values.to_numpy()

    def link_frequencies(self) -> np.ndarray:
        """Return the frequency of the word that each entry in :attr:`links` belongs to."""
        frequencies = np.bincount(self.occurrences, minlength=len(self.words))
        return np.repeat(frequencies, np.diff(self.words.field("links").offsets))

    def totals(self, field: str) -> np.ndarray:
        """Sum a numeric word-level field for each text."""
        return segment_sums(
            self.words.field(field).to_numpy()[self.occurrences], self.offsets
        )

    def along_links(self, values: np.ndarray) -> pa.ListArray:
        """Gather ``values``, one per entry in :attr:`links`, into an ordered list for each text."""
        per_word = pa.ListArray.from_arrays(
            self.words.field("links").offsets, values
        ).take(self.occurrences)
        return pa.ListArray.from_arrays(
            per_word.offsets.take(self.offsets), per_word.values
        )

    def groups(self) -> pa.Array:
        """Return each text's groups formatted as ``a1,a2|b1;a3|b2,b3``."""
        per_word = pa.ListArray.from_arrays(
            self.offsets, self.words.field("groups").take(self.occurrences)
        )
        return pc.binary_join(per_word, ";")


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(_lengths_to_offsets(values)[offsets])


def _lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Aligner:
    """Aligns two tokenizers, loaded from their file contents. Both treat special token strings as plain text.

    If neither tokenizer can merge a word with trailing whitespace, each distinct word is aligned only once,
    which is many times faster and yields the same tokens. Otherwise each text is treated as a single word.
    """

    def __init__(self, tokenizer_json_a: str, model_proto_b: bytes) -> None:
        self._files = tokenizer_json_a, model_proto_b
        self._a = Tokenizer.from_str(tokenizer_json_a)
        self._b = SentencePieceProcessor(model_proto=model_proto_b)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._bytes_a, self._bytes_b = _get_byte_level_vocab(self._a), _pieces(self._b)
        self.by_word = self._keep_words_apart()
        self._words = pa.array([], pa.string())
        self._alignments = self._align_words(self._words)

    def __reduce__(self) -> tuple:
        return Aligner, self._files

    def align(self, prefixed_texts: pa.Array) -> Iterator[AlignedBatch]:
        """Align space-prefixed texts in chunks of a few MB.

        A text yields no tokens if it is empty, or if either tokenizer fails to round-trip its bytes.
        """
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each task has one core, so extra threads only spin
        chunk_ids = (
            _lengths_to_offsets(pc.binary_length(prefixed_texts).to_numpy())[1:]
            // PORTION_BYTES
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(prefixed_texts)]
        ):
            words, offsets = self._cut_into_words(
                prefixed_texts[start:end].cast(pa.string())
            )
            encoded = words.dictionary_encode()
            alignments = self._look_up(encoded.dictionary)
            occurrences = encoded.indices.to_numpy()
            is_valid_word = alignments.field("n_a").to_numpy() > 0
            if not is_valid_word.all():
                is_valid_text = segment_sums(~is_valid_word[occurrences], offsets) == 0
                n_words = np.diff(offsets)
                occurrences = occurrences[np.repeat(is_valid_text, n_words)]
                offsets = _lengths_to_offsets(n_words * is_valid_text)
            yield AlignedBatch(alignments, occurrences, offsets)

    def _keep_words_apart(self) -> bool:
        pre_tokenizer = self._a.pre_tokenizer
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._a.normalizer is None
            and all(
                token.special for token in self._a.get_added_tokens_decoder().values()
            )
            and not any(
                b" " in piece.lstrip(b" ") or b"\n" in piece != b"\n"
                for piece in self._bytes_b.to_pylist()
            )
            and b"".join(self._bytes_b.take(self._b.encode(_PROBE_TEXT)).to_pylist())
            == f" {_PROBE_TEXT}".encode()
        )

    def _cut_into_words(
        self, texts: pa.StringArray
    ) -> tuple[pa.StringArray, np.ndarray]:
        """Split before each space or newline that follows a visible character. Return words and per-text offsets."""
        if not self.by_word:
            return texts, np.arange(len(texts) + 1)
        text_offsets = np.frombuffer(texts.buffers()[1], np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
            data[:-1] > ord(" ")
        )
        # In UTF-8, all non-ASCII whitespace has a leading byte of C2 or E1 to E3.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        is_boundary[text_offsets - text_offsets[0]] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(word_offsets, text_offsets - text_offsets[0])

    def _look_up(self, distinct_words: pa.Array) -> pa.StructArray:
        """Return each word's alignment. Caching the first ``REMEMBERED_WORDS`` short words covers the frequent ones."""
        positions = pc.index_in(self._words, distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(distinct_words)) == 0
        )
        new_words = distinct_words.take(miss_indices)
        new_alignments = self._align_words(new_words)
        alignments = pa.concat_arrays(
            [self._alignments.filter(positions.is_valid()), new_alignments]
        )
        if free_slots := REMEMBERED_WORDS - len(self._words):
            cacheable = np.flatnonzero(
                pc.binary_length(new_words).to_numpy() <= _MAX_CACHED_WORD_BYTES
            )[:free_slots]
            self._words = pa.concat_arrays([self._words, new_words.take(cacheable)])
            self._alignments = pa.concat_arrays(
                [self._alignments, new_alignments.take(cacheable)]
            )
        return alignments.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _align_words(self, words: pa.Array) -> pa.StructArray:
        starts = range(0, len(words) or 1, _WORD_BATCH_SIZE)
        return pa.concat_arrays(
            [
                self._align_some(words[start : start + _WORD_BATCH_SIZE])
                for start in starts
            ]
        )

    def _align_some(self, words: pa.Array) -> pa.StructArray:
        ids_a, ids_b = self._encode(words.to_numpy(zero_copy_only=False).tolist())
        round_trips = pc.and_(
            _tokens_match_words(ids_a, self._bytes_a, words),
            _tokens_match_words(ids_b, self._bytes_b, words),
        )
        ids_a, ids_b = (
            pc.if_else(round_trips, ids, pa.scalar([], ids.type))
            for ids in (ids_a, ids_b)
        )

        # Both sides now decode to the same bytes, so offsets can accumulate across words.
        ends_a = _token_end_offsets(ids_a, self._bytes_a)
        ends_b = _token_end_offsets(ids_b, self._bytes_b)
        _, bounds_a, bounds_b = np.intersect1d(
            ends_a, ends_b, assume_unique=True, return_indices=True
        )
        last_a = ids_a.values.to_numpy()[bounds_a[1:] - 1]
        last_b = ids_b.values.to_numpy()[bounds_b[1:] - 1]
        groups = pc.binary_join_element_wise(
            _format_id_groups(ids_a, bounds_a), _format_id_groups(ids_b, bounds_b), "|"
        )
        word_offsets = np.searchsorted(bounds_a, ids_a.offsets)
        fields = {
            "n_a": ids_a.value_lengths(),
            "n_b": ids_b.value_lengths(),
            "links": pa.ListArray.from_arrays(word_offsets, last_a << ID_BITS | last_b),
            "groups": pc.binary_join(
                pa.ListArray.from_arrays(word_offsets, groups), ";"
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    def _encode(self, words: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        ids_a = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(words, add_special_tokens=False)
        ]
        if self.by_word:
            # Prepend a newline so that the prefix space added by B does not merge with the word.
            n_leading = len(self._b.encode("\n"))
            ids_b = [
                ids[n_leading:]
                for ids in self._b.encode(
                    [f"\n{word}" for word in words], num_threads=1
                )
            ]
        else:
            ids_b = self._b.encode([word[1:] for word in words], num_threads=1)
        return _to_list_array(ids_a), _to_list_array(ids_b)


def _get_byte_level_vocab(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes of each byte-level token, indexed by token id."""
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {0x100 + index: byte for index, byte in enumerate(unprintable)}
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return pa.array(
        [
            token.translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        ],
        pa.binary(),
    )


def _pieces(model: SentencePieceProcessor) -> pa.Array:
    """Return the bytes of each SentencePiece token, indexed by token id."""

    def get_piece_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )

    return pa.array(map(get_piece_bytes, range(model.get_piece_size())), pa.binary())


def _to_list_array(ids: list[list[int]]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        _lengths_to_offsets(list(map(len, ids))),
        np.fromiter(chain.from_iterable(ids), np.int64),
    )


def _tokens_match_words(
    ids: pa.ListArray, token_bytes: pa.Array, words: pa.Array
) -> pa.Array:
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)), b""
    )
    return pc.equal(decoded, words.cast(pa.binary()))


def _token_end_offsets(ids: pa.ListArray, token_bytes: pa.Array) -> np.ndarray:
    return _lengths_to_offsets(
        pc.binary_length(token_bytes).take(ids.values).to_numpy()
    )


def _format_id_groups(ids: pa.ListArray, boundaries: np.ndarray) -> pa.Array:
    """Format the ids between consecutive boundaries as comma-separated strings."""
    return pc.binary_join(
        pa.ListArray.from_arrays(boundaries, ids.values.cast(pa.string())), ","
    )
