"""Test the models against brute-force results, held-out data and synthetic patterns."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from logtally.functions.times import DAY, HOUR, WEEK
from logtally.models.forecast import fit_dictionary_growth, forecast_week
from logtally.models.returns import fit_return_model, predict_returns
from logtally.models.rhythms import cluster_daily_profiles
from logtally.models.spelling import group_spellings
from logtally.sources.tables import read_table
from tests.support import make_df, make_log_df, rows


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    common_prefix_len = next(
        (index for index, (x, y) in enumerate(zip(a, b)) if x != y), len(a)
    )
    return a[common_prefix_len + (len(a) == len(b)) :] == b[common_prefix_len + 1 :]


def brute_force_groups(hits):
    groups = {phrase: {phrase} for phrase in hits}
    for a, b in combinations(hits, 2):
        if groups[a] is not groups[b] and is_one_edit_apart(a, b):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            phrase,
            hits[phrase],
            min(group, key=lambda p: (-hits[p], p.encode())),
            len(group),
            sum(map(hits.get, group)),
        )
        for phrase, group in groups.items()
    )


def test_spelling_groups_match_brute_force(spark):
    rng = random.Random(8)
    alphabet = "abé\U0001f600 "
    phrases = {"a", "b", "ab", "xyzw", "xzyw", "q" * 64, "q" * 65, "q" * 67}
    for length in [3, 4, 5, 8, 9, 15, 16, 17, 31, 32, 33, 63, 64, 65, 1088, 1089] * 3:
        phrase = "".join(rng.choices(alphabet, k=length))
        for _ in range(12):
            edit_pos = rng.choice(
                [
                    0,
                    len(phrase),
                    len(phrase) - 1,
                    31,
                    32,
                    33,
                    *(rng.randrange(length) for _ in (1, 2)),
                ]
            )
            phrase = (
                phrase[:edit_pos]
                + rng.choice(["", *alphabet])
                + phrase[edit_pos + rng.randrange(2) :]
                or "a"
            )
            if rng.random() < 0.8:
                phrases.add(phrase)
    hits = {phrase: rng.randint(1, 3) for phrase in sorted(phrases)}
    grouped_df = group_spellings(
        make_df(spark, "phrase string, hits bigint", hits.items())
    )
    assert rows(grouped_df) == brute_force_groups(hits)


def test_forecast_is_robust_to_outages_spikes_and_outlier_dates(spark):
    def get_baseline_hits(hour):
        return (30 if hour % 24 >= 8 else 10) * (1 if hour // 24 % 7 < 2 else 2)

    hits_by_hour = {
        hour: get_baseline_hits(hour)
        for hour in range(6 * 168)
        if not 800 <= hour < 830
    } | {900: 5000, -90_000: 40}
    log_df = make_log_df(
        spark,
        [(hour * HOUR, "u") for hour, n in hits_by_hour.items() for _ in range(n)]
        + [(None, "u")],
    )
    for hour_s, predicted in rows(forecast_week(log_df, 6 * WEEK)):
        assert predicted == pytest.approx(get_baseline_hits(hour_s // HOUR), rel=0.1)


def test_forecast_uses_history_of_any_age(spark):
    log_df = make_log_df(spark, [(hour * HOUR, "u") for hour in range(168)] * 3)
    assert {predicted for _, predicted in rows(forecast_week(log_df, 30 * WEEK))} == {3}


def test_return_model_respects_training_weeks(spark):
    log_df = make_log_df(
        spark, [(-70 * DAY, "again"), (-62 * DAY, "again"), (-70 * DAY, "once")]
    )
    assert fit_return_model(log_df, 0) is None
    assert fit_return_model(log_df, 0, training_weeks=10) is not None


@pytest.mark.parametrize(
    "hits",
    [[(-1, "a")], [(-10 * DAY, ""), (None, "b")]],
    ids=["no examples", "one outcome"],
)
def test_return_model_handles_insufficient_training_data(spark, hits):
    [(_, recent_hits, came_back, probability)] = rows(
        predict_returns(make_log_df(spark, hits), 0)
    )
    assert (recent_hits, came_back) == (1, False)
    assert 0 <= probability <= 1


def test_rare_profiles_form_separate_clusters(spark):
    hour_by_url = {f"common {i}": 9 for i in range(60)} | {
        "": 0,
        "noon": 12,
        "night": -1,
    }
    log_df = make_log_df(
        spark,
        [(hour * HOUR, url) for url, hour in hour_by_url.items()] * 20
        + [(0, "too rare"), (None, "noon")],
    )
    clusters_df = (
        cluster_daily_profiles(log_df)
        .groupBy("cluster_no")
        .agg(collect_set("peak_hour"), F.sum("sq_distance"))
    )
    assert sorted(row[1:] for row in rows(clusters_df)) == [
        ([0], 0),
        ([9], 0),
        ([12], 0),
        ([23], 0),
    ]


def test_single_frequent_url_forms_one_cluster(spark):
    assert rows(cluster_daily_profiles(make_log_df(spark, [(HOUR, "only")] * 20))) == [
        ("only", 20, 1, 0, 0.0)
    ]


def test_dictionary_growth_fit_requires_two_days(spark):
    assert rows(fit_dictionary_growth(make_log_df(spark, [(1, "a"), (2, "b")]))) == [
        (1, None, None, None)
    ]


@pytest.fixture
def people():
    """Generate synthetic organic traffic: one hot URL, steady URLs, a spike lasting a few hours, and edge cases."""
    rng = random.Random(9)
    hits_by_url = {"busy": 6000, "": 80} | {
        f"steady {i}": rng.randint(10, 60) for i in range(40)
    }
    hits = [
        (rng.randrange(3 * DAY), url)
        for url, n in hits_by_url.items()
        for _ in range(n)
    ]
    return (
        hits
        + [(int(rng.gauss(1.5 * DAY, 2 * HOUR)), "fad") for _ in range(400)]
        + [(5, "twice")] * 2
    )


@pytest.fixture
def many_urls(spark, people):
    """Build a synthetic log with hundreds of rare URLs, some bursty, and one URL with 900 hits in a single second."""
    rng = random.Random(12)
    span_by_url = {f"rare {i}": rng.choice([60, HOUR, 3 * DAY]) for i in range(600)}
    rare_hits = [
        (rng.randrange(span), url)
        for url, span in span_by_url.items()
        for _ in range(rng.randint(1, 16))
    ]
    return make_log_df(spark, people + rare_hits + [(7, "flood")] * 900)
