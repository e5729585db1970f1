"""Tests for URL rule matching, language model scores against a reference, and classification of unseen URLs."""

import math
from collections import Counter, defaultdict

import pytest

from logtally.llm import queries
from logtally.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, score_urls
from tests.llm.support import WordGenerator, make_docs_df, read_sample
from tests.support import make_df, rows

PAGES_SCHEMA = "page_id bigint, url string"


def reference_log_likelihood(training_urls, url, order):
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [
            (padded[start : start + order], padded[start + order])
            for start in range(len(text) + 1)
        ]

    next_char_counts = defaultdict(Counter)
    for context, char in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for offset in range(order + 1):
            next_char_counts[context[offset:]][char] += 1
    total = 0
    for context, char in extract_ngrams(url):
        prob = 1 / 256
        for counts in filter(
            None,
            (next_char_counts[context[offset:]] for offset in range(order, -1, -1)),
        ):
            prob = (counts[char] + len(counts) * prob) / (counts.total() + len(counts))
        total += math.log(prob)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/es/\n?y=http://a.com/": ("net", "/es/\n", "net/es/", BLOCK),
        "http://example.com?/en/": ("example.com", "", None),
        "http://É.com:80/": ("É.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    classified = rows(
        classify_urls(
            make_docs_df(spark, enumerate(cases), PAGES_SCHEMA), queries.URL_RULES
        )
    )
    assert [
        row[1 : len(expected) + 1] for row, expected in zip(classified, cases.values())
    ] == list(cases.values())
    assert {row[4] for row in classified} == {ALLOW, BLOCK}


def test_log_ratio_matches_reference(spark, either_route):
    generator = WordGenerator(8)
    url_labels = {
        f"http://{word}/é\U0001f600": generator.choice([ALLOW, BLOCK, None])
        for word in generator.words(60, "abc/")
    }
    url_labels |= {"": None, "never seen": None}
    allowed, blocked = (
        [url for url in url_labels if url_labels[url] == label]
        for label in (ALLOW, BLOCK)
    )
    scores = rows(
        score_urls(
            make_df(spark, "url string, label string", url_labels.items()), 3, 0.0
        ),
        "url",
        "log_ratio",
    )
    expected = {
        url: reference_log_likelihood(blocked, url, 3)
        - reference_log_likelihood(allowed, url, 3)
        for url in url_labels
    }
    assert dict(scores) == pytest.approx(expected)


def test_unmatched_urls_are_classified_like_similar_urls(spark):
    generator = WordGenerator(9)
    topics = {
        ALLOW: ["science", "library", "garden"],
        BLOCK: ["jackpot", "pills", "winbig"],
    }

    def make_url(verdict, domain):
        return f"http://{generator.text(1)}.{domain}/{'-'.join(generator.choices(topics[verdict], k=3))}"

    verdicts = generator.choices([ALLOW, BLOCK], k=100)
    unmatched_urls = [make_url(verdict, "example") for verdict in verdicts]
    matched_urls = [
        make_url(verdict, domain)
        for verdict, domain in ((ALLOW, "test"), (BLOCK, "invalid"))
        for _ in range(150)
    ]
    pages = [
        *enumerate(unmatched_urls + matched_urls),
        *[(None, "http://a.example/" + "pills-" * 20_000)] * 2,
    ]
    classified_df = classify_urls(
        make_docs_df(spark, pages, PAGES_SCHEMA),
        [UrlRule(ALLOW, "test", "/"), UrlRule(BLOCK, "invalid", "/")],
    )
    predictions = rows(
        classified_df.filter("rule IS NULL"), "page_id", "verdict", "block_probability"
    )
    assert [row[1] for row in predictions] == [BLOCK, BLOCK, *verdicts]
    assert (
        sum(abs(prob - (verdict == BLOCK)) for _, verdict, prob in predictions)
        / len(predictions)
        < 0.1
    )


def test_handles_empty_input_and_no_rules(spark):
    assert (
        rows(classify_urls(make_docs_df(spark, [], PAGES_SCHEMA), queries.URL_RULES))
        == []
    )
    assert rows(
        classify_urls(
            make_docs_df(spark, [(1, "http://a.example/")], PAGES_SCHEMA), []
        ),
        "verdict",
    ) == [(ALLOW,)]


def test_sample_corpus_has_one_verdict_per_page(spark, sample_dir):
    classified = rows(queries.url_verdicts(spark, sample_dir), "page_id", "verdict")
    assert [row[0] for row in classified] == sorted(
        page["page_id"] for page in read_sample(sample_dir, "pages")
    )
    assert {row[1] for row in classified} == {ALLOW, BLOCK}


@pytest.mark.parametrize("order", [1, -1])
def test_equal_length_rules_are_resolved_by_input_order(spark, order):
    rules = [UrlRule(BLOCK, "a.test", "/"), UrlRule(ALLOW, "test", "/b/")][::order]
    classified_df = classify_urls(
        make_docs_df(spark, [(1, "http://a.test/b/c")], PAGES_SCHEMA), rules
    )
    assert rows(classified_df, "rule", "verdict") == [
        (rules[0].host + rules[0].path, rules[0].verdict)
    ]


def test_labelled_examples_train_models_but_rules_take_precedence(spark):
    generator = WordGenerator(10)
    topics = {ALLOW: "library", BLOCK: "jackpot"}
    labelled_urls = [
        (f"http://{host}.test/{topics[verdict]}", verdict)
        for verdict in topics
        for host in generator.words(80)
    ]
    matched_url = "http://a.invalid/jackpot"
    examples_df = make_df(
        spark,
        "url string, verdict string",
        [*labelled_urls, (matched_url, BLOCK), (None, BLOCK), ("x", "unsure")],
    )
    pages_df = make_docs_df(
        spark,
        enumerate(
            ["http://b.example/jackpot", "http://b.example/library", matched_url]
        ),
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df, [UrlRule(ALLOW, "invalid", "/")], examples=examples_df
    )
    assert rows(classified_df, "page_id", "verdict") == [
        (0, BLOCK),
        (1, ALLOW),
        (2, ALLOW),
    ]
