"""Model tests on held-out days and on small inputs with known results."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from edgetally.models import ci_classifier, forecast, recommendations
from edgetally.models.agent_families import discover_families
from edgetally.models.inflation import corrected_downloads
from edgetally.models.segments import SHARE_COLUMNS, segment_clients
from edgetally.operators.downloads import resolved_downloads
from edgetally.operators.enrich import filter_valid_client, filter_valid_time
from edgetally.plans import models, packages
from edgetally.plans.defaults import CUTOFF, FORECAST_START
from edgetally.sources.tables import read_table
from tests.support import (
    bundler_agent,
    download,
    make_df,
    make_log_table,
    make_name_table,
    make_request,
    collect_rows,
)

BEFORE = "2025-01-19 23:59:59"
AFTER = "2025-01-20 00:00:00"


def make_resolved_downloads(spark, requests):
    edge_cases = [
        download("odd-1", timestamp="never"),
        download("not-in-the-table"),
        {},
    ]
    return resolved_downloads(
        make_log_table(spark, requests + edge_cases), make_name_table(spark)
    )


def noon(day):
    return f"{date(2025, 1, 1) + timedelta(days=day - 1)} 12:00:00"


def test_classifier_auc_on_held_out_runs(spark, large_data_dir):
    scores = models.ci_traffic_classifier(spark, large_data_dir).toArrow().to_pandas()
    num_positive = scores.is_ci.sum()
    num_negative = (~scores.is_ci).sum()
    concordant_pairs = (
        scores.score.rank()[scores.is_ci].sum() - num_positive * (num_positive + 1) / 2
    )
    assert concordant_pairs / (num_positive * num_negative) >= 0.7
    assert scores.score.between(0, 1).all() and scores.command_id.is_unique


def test_classifier_features_have_no_label_leakage(spark):
    ci_agent = bundler_agent(run=1, rest="install options/jobs ci/ci,other")
    non_ci_agent = bundler_agent(run=2, rest="install options/jobs")
    logs = [make_request(user_agent=ci_agent, client_ip="::1", request_bytes=9)]
    features_df = ci_classifier.extract_run_features(
        make_log_table(spark, [*logs, make_request(user_agent=non_ci_agent)])
    )
    (non_ci_label, non_ci_features), (ci_label, ci_features) = collect_rows(
        features_df, "is_ci", "traits"
    )
    assert (non_ci_label, ci_label, non_ci_features) == (False, True, ci_features)


@pytest.mark.parametrize(
    ("training", "score"), [([], 0.5), (["x ci/ci"], 1.0), (["x ci/"], 0.0)]
)
def test_classifier_with_empty_or_single_class_training_set(
    spark, tmp_path, training, score
):
    logs = [
        make_request(timestamp=BEFORE, user_agent=bundler_agent(rest=suffix))
        for suffix in training
    ]
    logs += [
        make_request(
            timestamp=AFTER, user_agent=bundler_agent(run=2), client_country=None
        ),
        {},
    ]
    scores_df = ci_classifier.classify_runs(
        make_log_table(spark, logs), CUTOFF, str(tmp_path)
    )
    assert collect_rows(scores_df) == [("0000000000000002", False, score)]


def test_forecast_beats_seasonal_naive_baseline(spark, large_data_dir):
    daily_counts = collect_rows(
        packages.gem_daily_downloads(spark, large_data_dir), "gem", "day", "downloads"
    )
    actual = Counter({(gem, day): count for gem, day, count in daily_counts})
    training_totals = Counter()
    for gem, day, count in daily_counts:
        training_totals[gem] += count * (day < FORECAST_START)
    horizon = [FORECAST_START + timedelta(days=offset) for offset in range(7)]
    expected = [
        (gem, day, actual[gem, day])
        for gem in training_totals
        if training_totals[gem] >= 20
        for day in horizon
    ]

    result = collect_rows(models.download_forecast(spark, large_data_dir))
    assert [row[:3] for row in result] == expected
    absolute_error = sum(abs(predicted - count) for *_, count, predicted in result)
    assert absolute_error < sum(
        abs(actual[gem, day - timedelta(days=7)] - n) for gem, day, n in expected
    )


def test_forecast_ignores_outliers_and_future_data(spark, tmp_path):
    logs = [
        download("steady-1", timestamp=noon(day))
        for day in range(6, 27)
        for _ in range(3)
    ]
    logs += [
        download("steady-1", timestamp=noon(day))
        for day in (25, 28)
        for _ in range(100)
    ]
    result_df = forecast.backtest(
        make_resolved_downloads(spark, logs), FORECAST_START, str(tmp_path)
    )
    assert [
        predicted for predicted, in collect_rows(result_df, "forecast")
    ] == pytest.approx([3] * 7, abs=0.5)
    metrics = spark.read.json(f"{tmp_path}/metrics").first()
    assert metrics.absolute_error < metrics.absolute_error_of_last_week


def test_recommendations_beat_popularity_baseline(spark, large_data_dir):
    tables = (
        read_table(spark, large_data_dir, name)
        for name in ("access_logs", "name_lengths")
    )
    interactions = collect_rows(
        filter_valid_client(filter_valid_time(resolved_downloads(*tables))),
        "client",
        "gem",
        "request_time",
    )
    train_gems = defaultdict(set)
    test_gems = defaultdict(set)
    for client, gem, request_time in interactions:
        (train_gems if request_time < CUTOFF else test_gems)[client].add(gem)
    client_counts = Counter(gem for gems in train_gems.values() for gem in gems)
    ranked_gems = sorted(client_counts, key=lambda gem: (-client_counts[gem], gem))
    baseline_hits = sum(
        gem in test_gems[client]
        for client, gems in train_gems.items()
        for gem in [gem for gem in ranked_gems[: len(gems) + 10] if gem not in gems][
            :10
        ]
    )

    result = collect_rows(models.related_gem_recommendations(spark, large_data_dir))
    assert [row[:2] for row in result] == [
        (client, n) for client in train_gems for n in range(1, 11)
    ]
    assert len({(client, gem) for client, _, gem, _ in result}) == len(result)
    for client, _, gem, hit in result:
        assert (
            gem in client_counts
            and gem not in train_gems[client]
            and hit == (gem in test_gems[client])
        )
    assert sum(hit for *_, hit in result) > baseline_hits


def test_recommendations_follow_rules_and_stop_when_candidates_are_exhausted(
    spark, tmp_path
):
    baskets = [["a", "b"], ["a", "b"], ["a"], ["top"], ["top"], ["top"], ["top"]]
    logs = [
        download(f"{gem}-1", client_ip=f"192.0.2.{n}", user_agent=bundler_agent(run=n))
        for n, basket in enumerate(baskets)
        for gem in basket
    ]
    logs += [
        download(name, client_ip="192.0.2.2", timestamp=AFTER)
        for name in ("b-1", "new-1")
    ]
    result_df = recommendations.backtest(
        make_resolved_downloads(spark, logs), CUTOFF, str(tmp_path)
    )
    recommended = collect_rows(
        result_df.where("client = '192.0.2.2'"), "position", "gem", "hit"
    )
    assert recommended == [(1, "b", True), (2, "top", False)]


def test_tiled_scoring_prunes_candidates_and_matches_brute_force_ranking(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "_RULES_PER_TILE", 600)
    monkeypatch.setattr(recommendations, "_OWNED_PER_TILE", 50)
    rng = np.random.default_rng(0)
    gems = [f"gem{n}" for n in range(45)]
    rule_weights = {
        (a, b): int(rng.integers(4)) for a in gems[5:] for b in gems[5:] if a != b
    }
    histories = {
        f"c{n:02}": rng.permutation(gems)[:n].tolist() for n in (*range(1, 12), 43, 45)
    }
    histories["no rule"] = gems[:2]
    expected = []
    for client, history in histories.items():
        scores = {
            b: sum(rule_weights.get((a, b), 0) for a in history)
            for b in gems
            if b not in history
        }
        top_gems = sorted(scores, key=scores.get, reverse=True)[:3]
        expected += [
            (client, position, gem) for position, gem in enumerate(top_gems, 1)
        ]

    pairs = [(client, gem) for client, history in histories.items() for gem in history]
    history_df = make_df(spark, "client string, gem string", pairs)
    popularity_df = make_df(
        spark, "popularity long, gem string", list(enumerate(gems, 1))
    )
    confidences = [(*pair, weight / 4) for pair, weight in rule_weights.items()]
    rules_df = make_df(
        spark, "gem string, related string, confidence double", confidences
    )
    assert (
        collect_rows(
            recommendations.recommend(history_df, popularity_df, rules_df, places=3)
        )
        == expected
    )
    candidates_df = recommendations._top_candidates_by_rules(
        history_df, popularity_df, rules_df, places=3
    )
    assert max(Counter(collect_rows(candidates_df, "client")).values()) == 3 * 3


def compute_inertia(points, labels):
    centroids = pd.DataFrame(points).groupby(labels).transform("mean").to_numpy()
    return ((points - centroids) ** 2).sum()


def lloyd_labels(points, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    for _ in range(30):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return labels


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    clients = models.client_segments(spark, data_dir).toArrow().to_pandas()
    points = clients[list(SHARE_COLUMNS)].to_numpy()
    best_inertia = min(
        compute_inertia(points, lloyd_labels(points, seed)) for seed in range(50)
    )
    assert set(clients.segment) == set(range(5))
    assert compute_inertia(points, clients.segment.to_numpy()) <= 1.5 * best_inertia


def test_fewer_distinct_feature_vectors_than_segments(spark, tmp_path):
    logs = [
        make_request(),
        make_request(client_ip="192.0.2.2"),
        download(
            "a-1",
            client_ip="192.0.2.3",
            user_agent=None,
            timestamp="2025-01-04 00:00:00",
        ),
        make_request(
            client_ip="192.0.2.3", user_agent=bundler_agent(rest="install ci/ci")
        ),
        make_request(client_ip=None),
    ]
    first, second, third = collect_rows(
        segment_clients(make_log_table(spark, logs), str(tmp_path))
    )
    assert first[1:] == second[1:] and first[1:5] == (0, 1, 0, 0)
    assert third[1:5] == (0.5,) * 4 and third[5] != first[5]
    assert collect_rows(spark.read.json(f"{tmp_path}/segments"), "clients") == [
        (1,),
        (2,),
    ]


def test_proposed_patterns_match_their_agent_families(spark):
    unknown_agents = {
        "curl": ["curl/7.58.0", "curl/8.1", "Curl/8.1 (x; y) lib+[z]"],
        "bundler": ["bundler/2.5.0 cut off (", "bundler/2.6.1 cut off ("],
        "": ["", " /", "/1.0\n\\"],
    }
    known_agents = [
        bundler_agent(),
        "Ruby, Gems 1.1.1",
        "RubyGems/3.5.0 java Ruby/3.1.0 (x)",
        None,
    ]
    agents = [
        *known_agents,
        *(
            agent
            for family_agents in unknown_agents.values()
            for agent in family_agents
        ),
    ]
    families_df = discover_families(
        make_log_table(spark, [make_request(user_agent=agent) for agent in agents])
    )
    patterns = collect_rows(families_df, "family", "pattern", "agents")
    assert Counter(family for family, *_ in patterns) == {
        "curl": 2,
        "bundler": 1,
        "": 3,
    }
    for family, pattern, count in patterns:
        regex = re.compile(pattern.removesuffix(r"\z"))
        assert count == sum(
            bool(regex.fullmatch(agent)) for agent in unknown_agents[family]
        )


def test_removes_each_inflation_type_but_keeps_sustained_growth(spark):
    def make_downloads(gem, day, count, ip_template="10.{}.0.1", **overrides):
        return [
            download(
                f"{gem}-1",
                timestamp=noon(day),
                client_ip=ip_template.format(n),
                **overrides,
            )
            for n in range(count)
        ]

    logs = [row for day in range(1, 16) for row in make_downloads("steady", day, 100)]
    logs += [row for day in range(8, 16) for row in make_downloads("rising", day, 60)]
    logs += make_downloads("scraped", 8, 60, user_agent="curl/8.1") + make_downloads(
        "looped", 8, 60, "10.0.0.1"
    )
    logs += make_downloads("farmed", 8, 60, "10.0.0.{}") + make_downloads(
        "hyped", 8, 60
    )
    result_df = corrected_downloads(
        make_resolved_downloads(spark, logs), make_log_table(spark, logs)
    )
    result_df = result_df.where("corrected_downloads < downloads")
    count_columns = (
        "automated",
        "repeated",
        "coordinated",
        "burst",
        "corrected_downloads",
    )
    assert collect_rows(result_df, "gem", *count_columns, "inflated") == [
        ("farmed", 0, 0, 57, 0, 3, True),
        ("hyped", 0, 0, 0, 60, 0, True),
        ("looped", 0, 59, 0, 0, 1, True),
        ("scraped", 60, 0, 0, 0, 0, True),
    ]


def test_download_patterns_distinguish_campaigns_from_organic_traffic(spark):
    def generate_traffic(gems, day, count, ip_template, fetch_index=True):
        for n in range(count):
            fields = {
                "timestamp": noon(day),
                "client_ip": ip_template.format(day=day, n=n),
            }
            fields["user_agent"] = bundler_agent(f"3.3.{n}", run=n)
            yield from (download(f"{gem}-1", **fields) for gem in gems)
            yield from [make_request(**fields)] * fetch_index

    logs = [*generate_traffic(["core", "viral"], 30, 300, "11.{day}.{n}.1")]
    logs += generate_traffic(["newest"], 30, 200, "12.{day}.{n}.1")
    for day in range(1, 31):
        logs += generate_traffic(["core", "target"], day, 20, "13.0.{n}.1")
        logs += generate_traffic(
            ["core", "internal"], day, 200 if day == 9 else 30, "198.51.100.1"
        )
        logs += generate_traffic(["core", "growing"], day, 3 * day, "14.{day}.{n}.1")
        logs += generate_traffic(["standalone"], day, 40, "15.{day}.{n}.1")
    for day in range(10, 17):
        logs += generate_traffic(["target"], day, 250, "16.{day}.{n}.1")
    for day in (1, 2):
        logs += generate_traffic(
            ["ring1", "ring2"], day, 50, "17.0.{n}.1", fetch_index=False
        )

    result_df = corrected_downloads(
        make_resolved_downloads(spark, logs), make_log_table(spark, logs)
    )
    columns = (
        "gem",
        "dayofmonth(day)",
        "coordinated",
        "burst",
        "corrected_downloads",
        "inflated",
    )
    assert collect_rows(
        result_df.where("corrected_downloads < downloads").selectExpr(*columns)
    ) == [
        ("newest", 30, 0, 200, 0, True),
        *((gem, day, 50, 0, 0, True) for gem in ("ring1", "ring2") for day in (1, 2)),
        *(("target", day, 250, 0, 20, True) for day in range(10, 17)),
    ]
