"""Test the language ID GRU against a reference implementation and finite differences, and check held-out accuracy."""

import zlib

import numpy as np
import pytest

from logtally.llm import gru, queries
from logtally.llm.language_id import (
    WINDOW_BYTES,
    LanguageModel,
    identify_languages,
    pooled_probabilities,
    train_language_model,
)
from tests.llm.support import WordGenerator, make_docs_df, read_sample
from tests.support import rows

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture
def network():
    return gru.GruWeights(
        *(
            4 * param.astype(float)
            for param in gru.init_network(3, 4, np.random.default_rng(0))
        )
    )


def reference_probabilities(network, text):
    """Compute mean class probabilities with the standard GRU equations, one byte and direction at a time."""
    byte_probs = []
    for start in range(0, len(text), WINDOW_BYTES):
        window = text[start : start + WINDOW_BYTES]
        symbols, logits = [*window, *[gru.PADDING] * (WINDOW_BYTES - len(window))], 0
        for direction, step in enumerate([1, -1]):
            inputs, weights, output, bias = (param[direction] for param in network)
            state, outputs = np.zeros(weights.shape[-1]), []
            for symbol in symbols[::step]:
                update, reset = (
                    1 / (1 + np.exp(-inputs[gate, symbol] - state @ weights[gate]))
                    for gate in (0, 1)
                )
                state = update * state + (1 - update) * np.tanh(
                    inputs[2, symbol] + reset * (state @ weights[2])
                )
                outputs.append(output @ state + bias[:, 0])
            logits = logits + np.array(outputs[::step])
        byte_probs += [
            exp_logits / exp_logits.sum()
            for exp_logits in np.exp(logits[: len(window)])
        ]
    return np.mean(byte_probs, axis=0)


def test_forward_pass_and_pooling_match_reference(network):
    texts = [
        b"a",
        "größer".encode(),
        bytes(range(WINDOW_BYTES)),
        WordGenerator(3).text(50).encode(),
    ]
    expected = np.array([reference_probabilities(network, text) for text in texts])
    assert pooled_probabilities(network, texts, len(texts)) == pytest.approx(expected)


def test_tie_resolves_to_first_language(spark, network):
    uniform_model = LanguageModel(
        ["aa", "bb", "cc"], gru.GruWeights(*map(np.zeros_like, network))
    )
    assert rows(
        identify_languages(make_docs_df(spark, [(1, "word")]), uniform_model),
        "lang_pred",
    ) == [("aa",)]


def test_training_samples_from_entire_long_text(spark):
    gen = WordGenerator(12)
    alphabets = {"one": ["abc", "def", "ghi"], "two": ["jkl", "mno", "pqr"]}
    train_docs = [
        (None, " ".join(gen.text(900, letters) for letters in alphabets[lang]), lang)
        for lang in alphabets
    ]
    model = train_language_model(make_docs_df(spark, train_docs, SCHEMA), n_steps=40)
    docs = enumerate(
        gen.text(20, letters) for letters in alphabets["one"] + alphabets["two"]
    )
    predictions_df = identify_languages(make_docs_df(spark, docs), model).filter(
        "score > 0.9"
    )
    assert rows(predictions_df, "doc_id", "lang_pred") == list(
        enumerate(["one"] * 3 + ["two"] * 3)
    )


def test_backpropagation_matches_finite_differences(network):
    symbols = np.array([[0, 1], [2, 1], [0, gru.PADDING], [1, gru.PADDING]])
    labels = np.array([2, 0])
    _, gradient = gru.loss_and_gradient(network, symbols, labels)
    rng = np.random.default_rng(1)
    for name, grad in gradient._asdict().items():
        delta = rng.normal(0, 1e-6, grad.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        loss_diff = (
            gru.loss_and_gradient(plus, symbols, labels)[0]
            - gru.loss_and_gradient(minus, symbols, labels)[0]
        )
        assert loss_diff / 2 == pytest.approx((grad * delta).sum(), rel=1e-5)


@pytest.mark.parametrize("changed", [0, 2])
def test_prediction_uses_left_and_right_context(network, changed):
    symbols = np.zeros((3, 2), int)
    symbols[changed, 1] = 7
    middle_probs = gru.predict_positions(network, symbols)[1]
    assert middle_probs.sum(axis=0) == pytest.approx(1)
    assert not np.allclose(middle_probs[:, 0], middle_probs[:, 1])


def test_distinguishes_languages_that_differ_only_in_letter_order(spark):
    gen = WordGenerator(10)

    def make_text(lang, n_words):
        return " ".join(lang * gen.randint(1, 3) for _ in range(n_words))

    train_docs = [
        (None, make_text(lang, 30), lang) for lang in ("abé", "éba") for _ in range(20)
    ]
    train_docs += [
        (1, None, "null text"),
        (2, "123", "no letter"),
        (3, "xyz", None),
        train_docs[0],
    ]
    model = train_language_model(make_docs_df(spark, train_docs, SCHEMA), n_steps=60)
    assert model.languages == ["abé", "éba"]

    mixed_language_text = f"{make_text('abé', 20_000)} {make_text('éba', 60_000)}"
    texts = [make_text("abé", 3), mixed_language_text, None, "", "12 ?!"]
    docs = [*enumerate(texts), (None, texts[0]), (None, texts[0])]
    result = rows(identify_languages(make_docs_df(spark, docs), model))
    assert [row[1] for row in result] == [
        "abé",
        "abé",
        "abé",
        "éba",
        "und",
        "und",
        "und",
    ]
    assert [row[2] for row in result] == pytest.approx(
        [1, 1, 1, 0.75, 0, 0, 0], abs=0.05
    )
    assert dict(result[3][3]) == pytest.approx({"abé": 0.25, "éba": 0.75}, abs=0.05)


def test_training_does_not_depend_on_ids_or_partitions(spark):
    gen = WordGenerator(11)
    docs = [
        (doc_id, gen.text(300, lang), lang)
        for doc_id, lang in enumerate(["abc", "xyz"] * 20)
    ]
    reordered = [(-doc_id, text, lang) for doc_id, text, lang in reversed(docs)]
    model_a, model_b = (
        train_language_model(make_docs_df(spark, data, SCHEMA), 10, n_steps=3)
        for data in (docs, reordered)
    )
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_empty_training_set(spark):
    model = train_language_model(make_docs_df(spark, [], SCHEMA))
    assert rows(identify_languages(make_docs_df(spark, []), model)) == []
    assert rows(
        identify_languages(make_docs_df(spark, [(1, "word")]), model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample(sample_dir, "documents")
    }
    result = rows(queries.languages(spark, sample_dir))
    assert [row[0] for row in result] == sorted(labels)
    assert all(
        0 <= row[3] <= 1 and row[1] == (zlib.crc32(b"%d" % row[0]) % 5 == 0)
        for row in result
    )
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang, _ in result if held_out]
        )
        >= 0.97
    )
