"""Evaluate the models on held-out weeks and check their computations against NumPy references."""

from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from airtally.models import anomalies, lapse, next_pack, spend, weekday_habits
from airtally.models.training import model_path, get_panel_period
from airtally.periods import Period
from airtally.queries import models, sql
from airtally.runtime import run_concurrently
from airtally.scopes import SINGLE_MARKET
from airtally.sources import catalog
from tests.support import (
    assert_same_rows,
    fail,
    frame,
    collect_sorted_rows,
    run_sql,
    write_input,
)

CUTOFF = date(2024, 4, 14)

GROUND_TRUTH_SQL = f"""
    SELECT p.msisdn,
        coalesce(min(age) FILTER (age BETWEEN 0 AND 83), 84) AS recency,
        coalesce(sum(amount) FILTER (age BETWEEN 0 AND 27), 0)::DOUBLE AS before,
        coalesce(sum(amount) FILTER (age BETWEEN -28 AND -1), 0)::DOUBLE AS after
    FROM ({sql.get_statement("active_population")}) p
    LEFT JOIN (SELECT *, DATE '{CUTOFF}' - day_key AS age FROM ({sql.get_statement("counted_topups")})) USING (msisdn)
    GROUP BY ALL
"""


@pytest.fixture
def sample(data_root):
    return f"{data_root}/sf0.01"


def join_ground_truth(result_df, data_dir, statement, keys=("msisdn",)):
    actual = result_df.toArrow().to_pandas()
    ground_truth = run_sql(data_dir, statement).to_pandas()
    merged = actual.merge(ground_truth, on=list(keys), validate="one_to_one")
    assert len(merged) == len(actual) == len(ground_truth)
    return merged


def auc(scores, labels):
    margins = np.subtract.outer(
        scores[labels].to_numpy(float), scores[~labels].to_numpy(float)
    )
    return np.mean((margins > 0) + (margins == 0) / 2)


def assert_risk_beats_baseline(risk, lapsed, recency):
    assert risk.between(0, 1).all()
    assert auc(risk, lapsed) > auc(recency, lapsed)
    assert np.mean((risk - lapsed) ** 2) < 0.8 * np.var(lapsed)


def test_risk_scores_beat_recency_baseline_on_four_week_holdout(spark, sample, target):
    scores = join_ground_truth(
        models.no_recharge_scores(spark, sample, output_dir=target.root),
        sample,
        GROUND_TRUTH_SQL,
    )
    assert_risk_beats_baseline(scores.risk, scores.after == 0, scores.recency)
    saved_model = LogisticRegressionModel.load(
        model_path(target.for_scope(SINGLE_MARKET), lapse.MODEL_NAME, CUTOFF)
    )
    assert saved_model.numFeatures == len(lapse.SCORING_TERMS)


def test_amount_forecast_beats_previous_four_weeks_baseline(spark, sample, target):
    forecast = join_ground_truth(
        models.recharge_amount_forecast(spark, sample, output_dir=target.root),
        sample,
        GROUND_TRUTH_SQL,
    )
    assert (
        np.allclose(forecast.past_amount, forecast.before)
        and forecast.predicted_amount.between(0, 1e17).all()
    )
    msle = (
        np.log1p(forecast[["predicted_amount", "before"]])
        .sub(np.log1p(forecast.after), axis=0)
        .pow(2)
        .mean()
    )
    assert msle.predicted_amount < 0.9 * msle.before
    saved_model = LinearRegressionModel.load(
        model_path(target.for_scope(SINGLE_MARKET), spend.MODEL_NAME, CUTOFF)
    )
    assert saved_model.numFeatures == len(spend.TERMS)


LAST_AND_NEXT_PACK_SQL = f"""
    SELECT msisdn,
        arg_max(family, (day_key, event_id)) FILTER (day_key <= DATE '{CUTOFF}') AS last_bought,
        arg_min(family, (day_key, event_id)) FILTER (day_key > DATE '{CUTOFF}') AS next_bought
    FROM (
        SELECT *, if(pack_type IN ('DATA', 'VOICE', 'VOICEDATA', 'VOICESMSDATA'), pack_type, 'OTHER') AS family
        FROM ({sql.get_statement("counted_packs")})
        WHERE day_key BETWEEN DATE '{CUTOFF}' - 83 AND DATE '{CUTOFF}' + 28
    )
    GROUP BY msisdn
    HAVING last_bought IS NOT NULL
"""


def test_next_pack_prediction_beats_last_purchase_baseline(spark, sample, target):
    predictions = join_ground_truth(
        models.next_pack_type(spark, sample, output_dir=target.root),
        sample,
        LAST_AND_NEXT_PACK_SQL,
    )
    assert (predictions.last_type == predictions.last_bought).all()
    assert (predictions.predicted_type == predictions.next_bought).sum() > (
        predictions.last_type == predictions.next_bought
    ).sum()
    saved_model = LogisticRegressionModel.load(
        model_path(target.for_scope(SINGLE_MARKET), next_pack.MODEL_NAME, CUTOFF)
    )
    assert saved_model.numClasses == 5


@pytest.mark.parametrize(
    "query",
    [models.no_recharge_scores, models.recharge_amount_forecast, models.next_pack_type],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, data_root, tmp_path, query
):
    full_data_dir = f"{data_root}/sf0.001"
    for spec in (*catalog.EVENT_TABLES, catalog.SNAPSHOTS):
        date_col = "day_key" if spec in catalog.EVENT_TABLES else "snapshot_date"
        history = run_sql(
            full_data_dir,
            f"SELECT * FROM {spec.name} WHERE ({date_col} > DATE '{CUTOFF}') IS NOT TRUE",
        )
        pq.write_table(history, tmp_path / f"{spec.name}.parquet")
    assert_same_rows(
        *run_concurrently(
            spark,
            lambda: query(spark, str(tmp_path)),
            lambda: query(spark, full_data_dir),
        )
    )


def test_market_without_history_gets_predictions(spark, source):
    write_input(source.root, catalog.SNAPSHOTS, "1 A - - true 2024-04-14")
    write_input(source.root, catalog.TOPUPS, "1 1 A 2024-04-10 5 - 2024-04-11")
    write_input(
        source.root, catalog.PACK_PURCHASES, "1 1 A 2024-04-10 sms 5 - 2024-04-11"
    )
    for spec in (catalog.ADJUSTMENTS, catalog.LOW_BALANCE):
        write_input(source.root, spec, "")
    assert collect_sorted_rows(models.no_recharge_scores(spark, source.root)) == [
        ("A", 0.5)
    ]
    forecast = models.recharge_amount_forecast(spark, source.root)
    assert collect_sorted_rows(
        forecast.where("predicted_amount BETWEEN 0 AND 100"), "past_amount"
    ) == [(5,)]
    assert collect_sorted_rows(
        models.next_pack_type(spark, source.root).dropna(), "last_type"
    ) == [("OTHER",)]
    assert models.no_recharge_logistic_fit(spark, source.root).isEmpty()


@pytest.mark.parametrize("data_set", ["sample", "awkward_dir"])
def test_explainable_fit_minimizes_regularized_log_loss(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    history = run_sql(data_dir, sql.get_statement("no_recharge_history")).to_pandas()
    terms = {
        "intercept": np.ones(len(history)),
        "recency_days": history.recency_days / 84,
    }
    terms |= {
        name: np.log1p(history[name]) for name in ("count_x1", "count_x2", "count_x3")
    }
    x = np.column_stack(list(terms.values()))
    y = history.no_recharge.to_numpy(float)
    penalty = np.diag([0, 0.01, 0.01, 0.01, 0.01])
    coefficients = np.zeros(len(terms))
    for _ in range(30):
        risk = 1 / (1 + np.exp(-x @ coefficients))
        hessian = (x.T * risk * (1 - risk)) @ x / len(y) + penalty
        coefficients -= np.linalg.solve(
            hessian, x.T @ (risk - y) / len(y) + penalty @ coefficients
        )
    fitted = dict(collect_sorted_rows(models.no_recharge_logistic_fit(spark, data_dir)))
    assert fitted == pytest.approx(dict(zip(terms, coefficients)), rel=1e-3)


def test_backtest_deciles_and_stored_metrics(spark, sample, target):
    sundays = "'2024-03-24', '2024-04-07', '2024-04-21'"
    holdout_sql = f"SELECT * FROM ({sql.get_statement('no_recharge_history')}) WHERE domingo IN ({sundays})"
    result = models.no_recharge_backtest(spark, sample, output_dir=target.root)
    scores = join_ground_truth(
        result, sample, holdout_sql, ("domingo", "msisdn", "no_recharge")
    )
    warehouse = target.for_scope(SINGLE_MARKET)
    metrics = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            warehouse.read(lapse.BACKTEST_METRICS_TABLE), "domingo", "auc", "mse"
        )
    }
    lift = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            warehouse.read(lapse.BACKTEST_LIFT_TABLE), "domingo", "decile", "lift"
        )
    }
    assert len(metrics) == 3 and len(lift) == 30
    for sunday, week in scores.sort_values(
        ["risk", "msisdn"], ascending=[False, True]
    ).groupby("domingo"):
        assert_risk_beats_baseline(week.risk, week.no_recharge, week.recency_days)
        assert list(week.decile) == [
            1 + 10 * position // len(week) for position in range(len(week))
        ]
        mse = np.mean((week.risk - week.no_recharge) ** 2)
        assert metrics[sunday] == pytest.approx((auc(week.risk, week.no_recharge), mse))
        for decile, rate in week.groupby("decile").no_recharge.mean().items():
            assert lift[sunday, decile] == pytest.approx(rate / week.no_recharge.mean())


def test_reasons_are_top_feature_contributions(spark):
    rng = np.random.default_rng(2)
    feature_names = list(lapse.SCORING_TERMS)
    values = rng.integers(0, 80, (300, len(feature_names)))
    schema = f"msisdn STRING, no_recharge BOOLEAN, {', '.join(f'{name} BIGINT' for name in feature_names)}"
    features_df = frame(
        spark,
        schema,
        [
            (str(i), bool(row[0] > row[1]), *row.tolist())
            for i, row in enumerate(values)
        ],
    )
    model = lapse.train(features_df, lapse.SCORING_TERMS)

    x = np.column_stack([values[:, 0] / 84, np.log1p(values[:, 1:])])
    contributions = (x - x.mean(axis=0)) * model.coefficients.toArray()
    high_risk_indices = np.flatnonzero(
        1 / (1 + np.exp(-x @ model.coefficients.toArray() - model.intercept)) >= 0.7
    )
    expected = {
        (str(i), rank, feature_names[feature_index]): contributions[i, feature_index]
        for i in high_risk_indices
        for rank, feature_index in enumerate(np.argsort(-contributions[i])[:3], start=1)
        if contributions[i, feature_index] > 0
    }
    reasons = collect_sorted_rows(
        lapse.explain_risk_scores(features_df, model, min_risk=0.7),
        "msisdn",
        "place",
        "feature",
        "contribution",
    )
    assert len(expected) > 100 and {
        row[:3]: row[3] for row in reasons
    } == pytest.approx(expected)


def test_reasons_reuse_scoring_model_and_cover_all_high_risk_subscribers(
    spark, sample, target, monkeypatch
):
    scores = models.no_recharge_scores(spark, sample, output_dir=target.root)
    monkeypatch.setattr(lapse, "train", fail)
    reasons = models.no_recharge_reasons(spark, sample, output_dir=target.root)
    assert_same_rows(
        reasons.where("place = 1").select("msisdn", "risk"), scores.where("risk >= 0.5")
    )


@pytest.mark.parametrize("data_set", ["sample", "awkward_dir"])
def test_weekday_clusters_converge_and_are_no_worse_than_peak_day_baseline(
    spark, request, target, data_set
):
    data_dir = request.getfixturevalue(data_set)
    shares_sql = ", ".join(
        f"sum(if(dia = {weekday}, cantidad, 0)) / sum(cantidad)"
        for weekday in range(1, 8)
    )
    valid_rows_sql = f"({sql.get_statement('filter_lookback')}) WHERE msisdn IS NOT NULL AND dia BETWEEN 1 AND 7 AND cantidad > 0"
    result = models.recharge_pattern_clusters(spark, data_dir, output_dir=target.root)
    assignments = join_ground_truth(
        result,
        data_dir,
        f"SELECT msisdn, [{shares_sql}] AS profile FROM {valid_rows_sql} GROUP BY msisdn",
    )
    profiles = np.stack(assignments.profile)
    centroids = np.stack(
        [profiles[assignments.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.cluster],
    )
    assert np.mean(assignments.distance - distances.min(axis=1) > 0.001) <= 0.01
    peak_day_groups = np.array([0, 0, 1, 1, 2, 3, 3])[profiles.argmax(axis=1)]
    assert (
        assignments.distance.sum()
        <= sum(
            profiles[peak_day_groups == group].var(axis=0).sum()
            for group in peak_day_groups
        )
        + 1e-9
    )
    stored_centroids = collect_sorted_rows(
        target.for_scope(SINGLE_MARKET).read(weekday_habits.HABITS_TABLE)
    )
    assert np.allclose([row[2:] for row in stored_centroids], centroids)


@pytest.mark.parametrize(
    "mondays, clusters",
    [([1, 0.9, 0.8, 0.7, 0.7], 4), ([1, 1, 0.9], 2), ([0.9] * 3, 1), ([], 0)],
)
def test_cluster_count_matches_distinct_profile_count(spark, mondays, clusters):
    shares = frame(spark, "monday DOUBLE", [(monday,) for monday in mondays])
    profiles = shares.selectExpr("array(monday, 1 - monday, 0, 0, 0, 0, 0) AS profile")
    result = collect_sorted_rows(
        weekday_habits.cluster_profiles(profiles), "cluster", "distance"
    )
    assert len({cluster for cluster, _ in result}) == clusters
    assert [distance for _, distance in result] == pytest.approx([0] * len(mondays))


def test_injected_anomaly_ranks_first_and_steady_reseller_does_not(spark):
    rng = np.random.default_rng(4)
    rows = []
    for sunday in Period.ending(CUTOFF, 140).sundays():
        for msisdn, volume in [("reseller", 400), *[(str(i), 3) for i in range(40)]]:
            recharges = 1 + int(rng.poisson(volume))
            packs = int(rng.poisson(volume / 3))
            credit = 900 if (msisdn, sunday) == ("7", CUTOFF) else 0
            rows.append(
                (
                    None,
                    sunday,
                    msisdn,
                    recharges,
                    5 * recharges,
                    packs,
                    2 * packs,
                    credit,
                    0,
                    1,
                )
            )
    measures_ddl = ", ".join(f"{name} DOUBLE" for name in anomalies.MEASURES)
    schema = f"lnofbsn_id INT, domingo DATE, msisdn STRING, {measures_ddl}"
    weekly_top_rows = (
        anomalies.rank_weeks(anomalies.score_weeks(frame(spark, schema, rows)))
        .where("place = 1")
        .collect()
    )
    top_row = max(weekly_top_rows, key=lambda row: row.score)
    assert (top_row.msisdn, top_row.domingo, top_row.cause) == (
        "7",
        CUTOFF,
        "credit_amount",
    )
    assert len(weekly_top_rows) == 20 and "reseller" not in {
        row.msisdn for row in weekly_top_rows
    }


def test_unusual_weeks_are_ranked_and_report_actual_recharge_counts(spark, awkward_dir):
    counts_sql = f"SELECT lnofbsn_id, msisdn, domingo, count(*) FROM ({sql.get_statement('observed_topups')}) GROUP BY ALL"
    recharge_counts = {
        row[:3]: row[3] for row in collect_sorted_rows(run_sql(awkward_dir, counts_sql))
    }
    ranked = (
        models.unusual_subscriber_weeks(spark, awkward_dir)
        .orderBy("domingo", "place")
        .collect()
    )
    rows_per_week = Counter(row.domingo for row in ranked)
    assert len(rows_per_week) == 28 and [row.place for row in ranked] == [
        n + 1 for size in rows_per_week.values() for n in range(size)
    ]
    assert recharge_counts.keys() <= {
        (row.lnofbsn_id, row.msisdn, row.domingo) for row in ranked
    }
    assert all(
        previous.score >= current.score
        for previous, current in zip(ranked, ranked[1:])
        if current.place > 1
    )
    assert all(
        row.recharge_count
        == recharge_counts.get((row.lnofbsn_id, row.msisdn, row.domingo), 0)
        for row in ranked
    )


def test_flags_every_anomaly_when_many_occur_in_one_week(spark):
    rows = [
        (
            1,
            sunday,
            str(i),
            3 + i % 2,
            15,
            1,
            2,
            900 * (i < 30 and sunday == CUTOFF),
            0,
            1,
        )
        for sunday in Period.ending(CUTOFF, 140).sundays()
        for i in range(200)
    ]
    schema = f"lnofbsn_id INT, domingo DATE, msisdn STRING, {' DOUBLE, '.join(anomalies.MEASURES)} DOUBLE"
    ranked = anomalies.rank_weeks(
        anomalies.score_weeks(frame(spark, schema, rows))
    ).collect()
    assert len(ranked) == len(rows)
    assert {(row.domingo, row.msisdn) for row in ranked if row.unusual} == {
        (CUTOFF, str(n)) for n in range(30)
    }


def test_panel_period_covers_all_complete_weeks_for_any_history_length():
    assert get_panel_period(date(2023, 11, 6), CUTOFF) == Period(
        date(2024, 1, 28), CUTOFF
    )
    assert get_panel_period(date(2023, 11, 7), CUTOFF) == Period(
        date(2024, 2, 4), CUTOFF
    )
    assert get_panel_period(date(2021, 1, 4), CUTOFF) == Period(
        date(2021, 3, 28), CUTOFF
    )
    assert get_panel_period(date(2024, 3, 1), CUTOFF) == Period(
        date(2024, 3, 17), CUTOFF
    )


def test_clustering_raises_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(weekday_habits, "MAX_PASSES", 2)
    monkeypatch.setattr(weekday_habits, "SETTLED_SHARE", -1)
    with pytest.raises(RuntimeError, match="not settled after 2 passes"):
        models.recharge_pattern_clusters(spark, awkward_dir)
