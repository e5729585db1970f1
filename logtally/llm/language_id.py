"""Language identification with a byte-level recurrent network.

Each text is split into windows that cover all of its bytes. The network in :mod:`logtally.llm.gru`
predicts language probabilities per byte, which are mean-pooled over the whole document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_position,
    arrow_udf,
    col,
    lit,
    map_from_arrays,
    when,
)

from logtally.llm import gru
from logtally.llm.corpus import uniform_hash
from logtally.llm.text import each_value, to_utf8_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_LANGUAGES = 2000

_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
_LETTER_PATTERN = 0.03  # initial learning rate
_HAS_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """Network weights and the language for each label index."""

    languages: list[str]
    network: gru.GruWeights


def train_language_model(
    docs: DataFrame,
    max_examples: int = 8000,
    n_units: int = 16,
    n_steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with a null language or no letters.

    The network is fitted on at most ``max_examples`` distinct texts, balanced across languages where there
    is enough data. The full texts are collected to the driver, and windows are sampled at random offsets.
    For a given seed, the sample depends only on the texts and their languages. With no usable rows, as
    with empty input, the model's only language is ``und``.
    """
    examples = _sample_texts(docs, max_examples, seed)
    rng = np.random.default_rng(seed)
    network = gru.init_network(max(len(examples), 1), n_units, rng)
    if len(examples) > 1:
        learning_rates = np.linspace(_LETTER_PATTERN, 0, n_steps, endpoint=False)
        gru.train(
            network,
            _iter_training_batches(list(examples.values()), rng),
            learning_rates,
        )
    return LanguageModel(list(examples) or [UNDETERMINED], network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``probabilities`` for each row of ``docs`` (``doc_id``, ``text``).

    ``probabilities`` covers every language, which exposes mixed-language texts; ``score`` is its maximum.
    Ties are broken by language name. Texts that are null or have no letters get ``und`` with score 0. Long
    texts are processed in full, in batches of a few hundred windows. Empty input produces no rows.
    """

    @arrow_udf("array<double>")
    def predict_proba(texts: pa.Array) -> pa.Array:
        pooled = pooled_probabilities(model.network, each_value(texts), len(texts))
        return pa.array(list(pooled), pa.list_(pa.float64()))

    text = col("text")
    languages = lit(model.languages)
    max_prob = array_max("pooled")
    scored = docs.select(
        "doc_id",
        text.rlike(_HAS_LETTER).alias("has_letter"),
        predict_proba(to_utf8_bytes(text)).alias("pooled"),
    )
    language = when(
        col("has_letter"), languages[array_position("pooled", max_prob) - 1]
    ).otherwise(UNDETERMINED)
    return scored.select(
        "doc_id",
        language.alias("lang_pred"),
        when(language != UNDETERMINED, max_prob).otherwise(0.0).alias("score"),
        map_from_arrays(languages, "pooled").alias("probabilities"),
    )


def pooled_probabilities(
    network: gru.GruWeights, texts: Iterable[bytes], n_texts: int
) -> np.ndarray:
    """Return probabilities averaged over all bytes, with shape (text, label). Empty texts get zeros."""
    totals = np.zeros((n_texts, network.output.shape[1]))
    windows = (
        (text_index, text[start : start + WINDOW_BYTES])
        for text_index, text in enumerate(texts)
        for start in range(0, len(text), WINDOW_BYTES)
    )
    while batch := list(islice(windows, _INFERENCE_BATCH_SIZE)):
        text_indices, batch_windows = zip(*batch)
        symbols = _stack_windows(batch_windows)
        byte_probs = (
            gru.predict_positions(network, symbols)
            * (symbols != gru.PADDING)[:, None, :]
        )
        np.add.at(totals, list(text_indices), byte_probs.sum(axis=0).T)
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def _stack_windows(windows: Sequence[bytes]) -> np.ndarray:
    """Pad and stack windows into a symbol matrix of shape (position, window)."""
    padded = np.frombuffer(
        b"".join(window.ljust(WINDOW_BYTES) for window in windows), np.uint8
    )
    symbols = np.ascontiguousarray(padded.reshape(-1, WINDOW_BYTES).T, np.intp)
    symbols[
        np.arange(WINDOW_BYTES)[:, None] >= np.fromiter(map(len, windows), np.intp)
    ] = gru.PADDING
    return symbols


def _sample_texts(
    docs: DataFrame, max_examples: int, seed: int
) -> dict[str, list[bytes]]:
    """Collect a stratified sample of full texts, keyed by language in sorted order."""
    labelled = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_HAS_LETTER)
    )
    labelled = labelled.withColumn("draw", uniform_hash(lit(seed), "text"))
    lang_stats = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            "lang has more values than one network can learn from this many examples"
        )
    if not lang_stats:
        return {}

    quota = max_examples // len(lang_stats)
    cutoffs = [max(quota / n_texts, min_hash) for _, n_texts, min_hash in lang_stats]
    cutoff = map_from_arrays(lit([row.lang for row in lang_stats]), lit(cutoffs))[
        col("lang")
    ]
    sort_key = (col("draw") / cutoff).alias("turn")
    sample = labelled.filter(col("draw") <= cutoff).select(
        "lang", sort_key, to_utf8_bytes(col("text"))
    )

    examples: dict[str, list[bytes]] = {}
    for language, _, text in sorted(sample.distinct().collect()):
        examples.setdefault(language, []).append(bytes(text))
    return {language: texts[:quota] for language, texts in examples.items()}


def _iter_training_batches(
    examples: list[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows with uniformly sampled labels. A quarter are truncated to mimic a text's final window."""

    def sample_window(label: int) -> bytes:
        text = examples[label][rng.integers(len(examples[label]))]
        length = min(rng.integers(1, 4 * WINDOW_BYTES), WINDOW_BYTES, len(text))
        start = rng.integers(len(text) - length + 1)
        return text[start : start + length]

    while True:
        labels = rng.integers(len(examples), size=_TRAINING_BATCH_SIZE)
        yield _stack_windows([sample_window(label) for label in labels]), labels
