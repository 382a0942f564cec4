"""Validate the models against brute-force results or a simple baseline on held-out data."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from dealflow.catalog import expand_sql
from dealflow.models import ConvergenceError
from dealflow.models.calibration import query_calibrate_icp_score
from dealflow.models.deal_win import (
    predict_deal_win,
    query_predict_deal_win,
    score_deals,
)
from dealflow.models.forecast_range import (
    FORECAST_QUANTILES,
    forecast_arr_range,
    query_forecast_arr_range,
)
from dealflow.models.lead_score import (
    predict_icp_score,
    query_predict_icp_score,
    score_companies,
)
from dealflow.models.price_response import (
    price_elasticity_fit,
    query_price_elasticity_fit,
)
from dealflow.models.sales_cycle import query_predict_days_to_close
from dealflow.models.segments import query_segment_accounts, segment_accounts
from dealflow.sources.tables import read_warehouse
from tests.support import account, make_deal, rows_of, run_sql, sample_folder, table


def run_sql_to_pandas(folder, sql):
    return run_sql(folder, expand_sql(sql)).to_pandas()


@pytest.fixture
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(params=["sample", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_calibration_matches_isotonic_regression(spark, folder):
    sql = "SELECT icp_score, count(*), count(*) FILTER (is_won) FROM ${joined_deals} WHERE is_decided GROUP BY ALL"
    points = rows_of(run_sql(folder, expand_sql(sql)))
    cum_closed, cum_won = (
        np.cumsum([0, *(point[column] for point in points)]) for column in (1, 2)
    )
    # Max-min formula for isotonic regression: fit[i] = max over start <= i of min over end >= i of mean(start..end).
    fit = np.zeros(len(points))
    for start in range(len(points)):
        means = (cum_won[start + 1 :] - cum_won[start]) / (
            cum_closed[start + 1 :] - cum_closed[start]
        )
        fit[start:] = np.maximum(fit[start:], np.minimum.accumulate(means[::-1])[::-1])
    expected = [
        (*point, pytest.approx(rate, abs=1e-10))
        for point, rate in zip(points, fit, strict=True)
    ]
    assert rows_of(query_calibrate_icp_score(spark, folder)) == expected


def test_gradient_is_zero_at_fitted_price_coefficients(spark, folder):
    deals_pdf = run_sql_to_pandas(
        folder,
        """SELECT contract_tier, is_won, 1 AS one, ln(arr_value) AS price, icp_score / 100 AS fit
           FROM ${joined_deals} WHERE is_decided AND arr_value > 0""",
    )
    fits = rows_of(query_price_elasticity_fit(spark, folder))
    for (*counts, a, b, c), (tier, tier_pdf) in zip(
        fits, deals_pdf.groupby("contract_tier"), strict=True
    ):
        features = tier_pdf[["one", "price", "fit"]].to_numpy(float)
        residuals = tier_pdf.is_won.to_numpy() - 1 / (1 + np.exp(-features @ [a, b, c]))
        assert counts == [tier, len(tier_pdf), tier_pdf.is_won.sum()]
        assert residuals @ features == pytest.approx([0, 0, 0], abs=1e-7)


def test_price_coefficients_are_null_without_unique_finite_mle(spark):
    corners = [(100, 10), (400, 10), (100, 30), (400, 30)]
    wins_and_losses = {
        "crossed": ([corners[0], corners[3]], corners[1:3]),
        "barely mixed": ([*corners[:2], (200, 21)], [*corners[2:], (200, 20)]),
        "only wins": (corners, []),
        "separable": (corners[:2], corners[2:]),
        "touching": ([*corners[:2], (200, 20)], [*corners[2:], (200, 20)]),
        "one price": (corners[::2], corners[::2]),
        "one point": (corners[:1], corners[:1]),
        "collinear": ([corners[0], corners[3]], [(200, 20)]),
    }
    cases = [
        {
            "contract_tier": tier,
            "deal_stage": stage,
            "arr_value": price,
            "account_id": score,
        }
        for tier, outcome_groups in wins_and_losses.items()
        for stage, points in zip(
            ("Closed Won", "Closed Lost"), outcome_groups, strict=True
        )
        for price, score in points
    ]
    accounts_df = table(
        spark,
        "accounts",
        [account(score, icp_score=score) for score in (10, 20, 21, 30)],
    )
    fits_df = price_elasticity_fit(
        accounts_df,
        table(spark, "deals", [make_deal(i, **case) for i, case in enumerate(cases)]),
    )
    assert fits_df.count() == len(wins_and_losses)
    assert rows_of(fits_df.dropna(), "contract_tier") == [
        ("barely mixed",),
        ("crossed",),
    ]


@pytest.mark.parametrize("price", [10, 1_000_000])
def test_price_fit_is_accurate_for_prices_one_cent_apart(spark, price):
    # For both scores, the win odds are 1 at the lower price and 2 at the higher price.
    outcomes = [
        (f"{price}.00", "Won"),
        (f"{price}.00", "Lost"),
        *[(f"{price}.01", "Won")] * 2,
        (f"{price}.01", "Lost"),
    ]
    deals = [
        make_deal(score + i, score, arr_value=value, deal_stage=f"Closed {outcome}")
        for score in (10, 20)
        for i, (value, outcome) in enumerate(outcomes)
    ]
    accounts_df = table(
        spark, "accounts", [account(score, icp_score=score) for score in (10, 20)]
    )
    fit = price_elasticity_fit(accounts_df, table(spark, "deals", deals)).first()
    price_coef = np.log(2) / np.log1p(0.01 / price)
    assert fit[3:] == pytest.approx(
        (-price_coef * np.log(price), price_coef, 0), rel=1e-5, abs=1e-6
    )


def test_win_model_beats_score_band_baseline_and_can_be_reloaded(spark, sample, target):
    accounts_df, deals_df = read_warehouse(spark, sample)
    predictions_df = predict_deal_win(accounts_df, deals_df, target)
    source_pdf = run_sql_to_pandas(
        sample,
        "SELECT *, is_decided AND close_date < '2026-04-01' IS TRUE AS trains FROM ${joined_deals}",
    )
    scored_pdf = predictions_df.toPandas().merge(source_pdf, on="deal_id")
    test_pdf = scored_pdf[scored_pdf.deal_set == "test"]

    def log_loss(probability):
        return -np.log(np.where(test_pdf.is_won, probability, 1 - probability)).mean()

    band_rates = source_pdf[source_pdf.trains].groupby("icp_band").is_won.mean()
    assert sorted(scored_pdf.deal_id) == sorted(source_pdf.deal_id[~source_pdf.trains])
    assert (test_pdf.won == test_pdf.is_won).all() and (
        scored_pdf.won.notna() == scored_pdf.is_decided
    ).all()
    assert (
        log_loss(test_pdf.predicted_probability)
        < log_loss(test_pdf.icp_band.map(band_rates)) - 0.01
    )

    rescored_df = score_deals(PipelineModel.load(target), accounts_df, deals_df).join(
        predictions_df, "deal_id", "left_semi"
    )
    assert rows_of(rescored_df, "deal_id", "predicted_probability") == rows_of(
        predictions_df, "deal_id", "predicted_probability"
    )


@pytest.mark.parametrize(
    ("stage", "chance"), [("Closed Won", 1.0), ("Closed Lost", 0.0), ("Proposal", None)]
)
def test_win_model_handles_single_class_or_empty_training_set(
    spark, target, stage, chance
):
    deals = [
        make_deal(1, deal_stage=stage, close_date=date(2026, 2, 1)),
        make_deal(2, deal_stage="Discovery"),
    ]
    predictions_df = predict_deal_win(
        table(spark, "accounts", [account(1)]), table(spark, "deals", deals), target
    )
    assert rows_of(predictions_df)[-1] == (2, "open", None, chance)


def test_cycle_model_beats_tier_median_baseline(spark, sample):
    source_pdf = run_sql_to_pandas(
        sample,
        "SELECT *, close_date < '2026-04-01' IS TRUE AS trains FROM ${joined_deals}",
    )
    source_pdf = source_pdf[~(source_pdf.cycle < 0)]
    scored_pdf = (
        query_predict_days_to_close(spark, sample)
        .toPandas()
        .merge(source_pdf, on="deal_id", how="left")
    )
    test_pdf = scored_pdf[scored_pdf.deal_set == "test"]
    medians = test_pdf.contract_tier.map(
        source_pdf[source_pdf.trains].groupby("contract_tier").cycle.median()
    )
    assert sorted(scored_pdf.deal_id) == sorted(source_pdf.deal_id[~source_pdf.trains])
    assert (test_pdf.actual_days == test_pdf.cycle).all()
    assert (test_pdf.predicted_days - test_pdf.cycle).abs().mean() < (
        medians - test_pdf.cycle
    ).abs().mean()


def test_score_model_beats_company_size_baseline_and_handles_unseen_industries(
    spark, sample, target
):
    source_pdf = run_sql_to_pandas(
        sample,
        "SELECT *, account_created_at < '2026-04-01' AS trains FROM ${account_rows}",
    )
    source_pdf["score"] = source_pdf.icp_score.astype(float)
    test_pdf = (
        predict_icp_score(read_warehouse(spark, sample)[0], target)
        .toPandas()
        .merge(source_pdf, on="lead_id")
    )
    means = test_pdf.company_size_bracket.map(
        source_pdf[source_pdf.trains].groupby("company_size_bracket").score.mean()
    )
    assert sorted(test_pdf.lead_id) == sorted(source_pdf.lead_id[~source_pdf.trains])
    assert ((test_pdf.predicted_score - test_pdf.score) ** 2).mean() < 0.9 * (
        (means - test_pdf.score) ** 2
    ).mean()

    unseen_industry_df = table(
        spark, "accounts", [account(1, industry="Asteroid Mining")]
    )
    prediction = score_companies(PipelineModel.load(target), unseen_industry_df).first()
    assert (
        50 <= prediction.predicted_score < 75
        and prediction.predicted_routing == "NURTURE"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (query_predict_deal_win, "predicted_probability", 1),
        (query_predict_days_to_close, "predicted_days", 366),
        (query_predict_icp_score, "predicted_score", 100),
    ],
)
def test_predictions_stay_in_range_on_edge_cases(
    spark, awkward_folder, query, column, highest
):
    values = rows_of(query(spark, awkward_folder), column)
    assert values and all(0 <= value <= highest for (value,) in values)


def test_segments_converge_and_beat_rule_based_baseline(spark, folder):
    source_pdf = run_sql_to_pandas(
        folder,
        "FROM ${account_rows} JOIN (SELECT lead_id, won_arr FROM ${account_summary}) USING (lead_id)",
    )
    segments_pdf = (
        query_segment_accounts(spark, folder)
        .toPandas()
        .merge(source_pdf, on=["lead_id", "won_arr"])
    )
    features = (
        segments_pdf[["employee_count", "icp_score", "won_arr"]]
        .astype(float)
        .clip(lower=0)
    )
    features[["employee_count", "won_arr"]] = np.log1p(
        features[["employee_count", "won_arr"]]
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(groups):
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(segments_pdf.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert len(segments_pdf) == len(source_pdf) and list(centroids.index) == list(
        range(6)
    )
    assert (nearest_centroid == segments_pdf.segment).mean() >= 0.99
    assert compute_inertia(segments_pdf.segment) <= compute_inertia(
        [segments_pdf.icp_band, segments_pdf.won_arr > 0]
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 6])
def test_segment_count_is_capped_by_distinct_points(spark, distinct_points):
    accounts = [
        account(lead_id, employee_count=1 + lead_id % distinct_points)
        for lead_id in range(30)
    ]
    segments = rows_of(
        segment_accounts(table(spark, "accounts", accounts), table(spark, "deals", []))
    )
    assert len({segment for *_, segment in segments}) == distinct_points
    assert (
        len({(lead_id % distinct_points, segment) for lead_id, _, segment in segments})
        == distinct_points
    )


def test_forecast_scenarios_approximate_exact_quantiles(spark):
    rng = random.Random(4)
    deals_by_tier = {
        "one giant": [(5000, 0.3), *((rng.randint(1, 9), 0.5) for _ in range(50))],
        "crowd and giant": [
            (2000, 0.89),
            *((rng.randint(1, 3), rng.choice([0.3, 0.6])) for _ in range(9000)),
        ],
        "long shots": [(rng.randint(1, 5), 0.002) for _ in range(600)],
        "certain": [(70, 1), (5, 1.5), (900, 0), (0, 0.5)],
    }
    cases = [
        {
            "contract_tier": tier,
            "deal_stage": "Proposal",
            "arr_value": price,
            "win_probability": probability,
        }
        for tier, tier_deals in deals_by_tier.items()
        for price, probability in tier_deals
    ]
    deals_df = table(
        spark, "deals", [make_deal(i, **case) for i, case in enumerate(cases)]
    )
    forecast = rows_of(forecast_arr_range(deals_df))
    deals_by_tier[None] = [
        deal for tier_deals in deals_by_tier.values() for deal in tier_deals
    ]

    assert len(forecast) == len(deals_by_tier)
    for tier, count, mean, stddev, *estimates in forecast:
        pmf = np.ones(1)
        for price, probability in deals_by_tier[tier]:
            pmf = np.pad(pmf, (0, price)) * (1 - min(probability, 1)) + np.pad(
                pmf, (price, 0)
            ) * min(probability, 1)
        arr_values = np.arange(len(pmf))
        assert (count, mean) == (
            len(deals_by_tier[tier]),
            pytest.approx(arr_values @ pmf),
        )
        assert stddev == pytest.approx(np.sqrt((arr_values - mean) ** 2 @ pmf))
        for quantile, estimate in zip(
            FORECAST_QUANTILES.values(), estimates, strict=True
        ):
            low, high = np.searchsorted(
                pmf.cumsum(), [quantile - 0.02, quantile + 0.02]
            )
            assert low - 1 <= estimate <= high + 1
    assert rows_of(forecast_arr_range(deals_df.repartition(5))) == forecast


@pytest.mark.usefixtures("as_if_large")
def test_forecast_moments_match_sql_on_edge_cases(spark, awkward_folder):
    query = """SELECT contract_tier, count(*), sum(a * p), sqrt(sum(a * a * p * (1 - p)))
               FROM (SELECT *, arr_value::DOUBLE AS a, least(greatest(win_probability, 0), 1) AS p FROM ${deal_rows})
               WHERE NOT is_decided GROUP BY ROLLUP (contract_tier)"""
    forecast = rows_of(query_forecast_arr_range(spark, awkward_folder))
    expected = [
        (*row[:2], *map(pytest.approx, row[2:]))
        for row in rows_of(run_sql(awkward_folder, expand_sql(query)))
    ]
    assert [row[:4] for row in forecast] == expected
    assert all(row[4] <= row[5] <= row[6] for row in forecast)


def test_fits_raise_convergence_error_at_max_iterations(spark):
    warehouse = read_warehouse(spark, sample_folder("sf0.001"))
    with pytest.raises(ConvergenceError, match="after 1 steps"):
        price_elasticity_fit(*warehouse, max_steps=1)
    with pytest.raises(ConvergenceError, match="after 1 passes"):
        segment_accounts(*warehouse, tolerance=0, max_passes=1)
