"""Accuracy, data leakage and determinism tests for models, approximate aggregates and samples."""

import math

import numpy as np
import pytest

from lotledger.models import appraisal
from lotledger.models.segments import PROFILE_FEATURES
from lotledger.plans import estimates, tax_base
from lotledger.plans import terms_sql as sql
from lotledger.sources.snapshots import read_snapshot
from tests.awkward import generate_edge_case_rows
from tests.brute_force.terms import group_by, values
from tests.support import Tables, assert_same_rows, collect_rows, tuples

MODELS = {
    estimates.mass_appraisal_model: "predicted_total",
    estimates.market_value_model: "predicted_market",
    estimates.delinquency_model: "risk",
    estimates.assessment_forecast: "forecast_amount",
    estimates.block_segments: "segment",
}
KNOWN_COLUMNS = {
    estimates.mass_appraisal_model: f"SELECT {sql.KEY}, assessed_total FROM {sql.VALUED_LOTS}",
    estimates.market_value_model: f"""
        SELECT {sql.KEY}, if(market_m2 > 0, market_m2, NULL) AS observed_market
        FROM {sql.LATEST_DETAILS} WHERE fiscal_m2 > 0""",
    estimates.delinquency_model: f"""
        SELECT {sql.KEY}, bool_or(status <> 'settled') AS is_unpaid FROM {sql.TYPED_LEDGER}
        WHERE due_date = '2025-04-30' AND status <> 'incomplete' GROUP BY ALL""",
    estimates.assessment_forecast: f"""
        SELECT {sql.KEY}, arg_max(amount, period) FILTER (tax_year < 2025) AS last_amount,
               max(amount) FILTER (tax_year = 2025 AND semester = 1) AS actual_amount
        FROM {sql.CERTIFIED_TOTALS} GROUP BY ALL HAVING last_amount IS NOT NULL""",
    estimates.block_segments: f"""
        SELECT commune_code, block, count(*) AS n_lots, avg(ln(assessed_total)) AS mean_log_total,
               avg(if(use_code = 'H', 1, 0)) AS home_share,
               avg(if(location_code = 'R', 1, 0)) AS rural_share
        FROM {sql.VALUED_LOTS} GROUP BY ALL""",
}


def run_model(spark, job, tables, output_dir=None):
    """Run a model, check its known columns and prediction range, and return a pandas DataFrame."""
    result = job(spark, tables.folder, output_dir).toArrow()
    assert_same_rows(
        result.drop_columns(MODELS[job]).to_pylist(), tables.query(KNOWN_COLUMNS[job])
    )
    assert all(
        0 <= prediction < math.inf for prediction in result[MODELS[job]].to_pylist()
    )
    return result.to_pandas().sort_values(result.column_names[:3], ignore_index=True)


def log_error(predicted, actual):
    return np.log(predicted.astype(float) / actual.astype(float)).abs().dropna()


@pytest.mark.parametrize("job", MODELS)
def test_model_accepts_empty_tables(spark, empty, job):
    assert run_model(spark, job, empty).empty


def test_appraisal_outperforms_constant_baseline_and_scores_unseen_lots(
    spark, sample, tmp_path
):
    lots = run_model(spark, estimates.mass_appraisal_model, sample, tmp_path)
    model_rmse = math.sqrt(
        (log_error(lots.predicted_total, lots.assessed_total) ** 2).mean()
    )
    baseline_rmse = np.log(lots.assessed_total).std(ddof=0)
    assert model_rmse <= 0.6 * baseline_rmse
    metrics = read_snapshot(spark, f"{tmp_path}/errors").first()
    assert (metrics.model_rms_error, metrics.baseline_rms_error) == pytest.approx(
        (model_rmse, baseline_rmse)
    )

    unseen_df = spark.sql(
        "SELECT -1L commune_code, 1L block, 1L lot, 1L assessed_total, '?' use_code, "
        "string(NULL) location_code"
    )
    predicted = (
        appraisal.appraise(unseen_df, f"{tmp_path}/model").first().predicted_total
    )
    assert (
        lots.assessed_total.quantile(0.25)
        < predicted
        < lots.assessed_total.quantile(0.75)
    )


def test_market_value_model_outperforms_national_ratio_baseline(spark, sample):
    fiscal = sample.arrow(
        f"SELECT {sql.KEY}, fiscal_m2::DOUBLE fiscal FROM {sql.LATEST_DETAILS}"
    )
    lots = (
        run_model(spark, estimates.market_value_model, sample)
        .merge(fiscal.to_pandas())
        .dropna()
    )
    baseline = lots.fiscal * (lots.observed_market.astype(float) / lots.fiscal).median()
    error = log_error(lots.predicted_market, lots.observed_market).median()
    assert error <= 0.8 * log_error(baseline, lots.observed_market).median()


def test_delinquency_model_meets_auc_threshold(spark, sample, tmp_path):
    scores = run_model(spark, estimates.delinquency_model, sample, tmp_path)
    n_unpaid = scores.is_unpaid.sum()
    n_paid = (~scores.is_unpaid).sum()
    auc = (scores.risk.rank()[scores.is_unpaid].mean() - (n_unpaid + 1) / 2) / n_paid
    assert auc >= (0.75 if len(scores) >= 5000 else 0.65)
    metrics = read_snapshot(spark, f"{tmp_path}/accuracy").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)


def test_forecast_outperforms_last_value_baseline(spark, sample):
    lots = run_model(spark, estimates.assessment_forecast, sample)
    error = log_error(lots.forecast_amount, lots.actual_amount).median()
    assert error <= 0.7 * log_error(lots.last_amount, lots.actual_amount).median()


def test_segments_have_low_within_cluster_variance(spark, sample, tmp_path):
    blocks = run_model(spark, estimates.block_segments, sample, tmp_path)
    features = blocks[PROFILE_FEATURES].assign(n_lots=np.log(blocks.n_lots))
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(blocks.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.35 * (scaled**2).sum().sum()
    sizes = dict(
        tuples(read_snapshot(spark, f"{tmp_path}/segments"), "segment", "n_blocks")
    )
    assert sizes == blocks.segment.value_counts().to_dict()
    assert set(sizes) == set(range(8))


def test_single_block_is_assigned_a_segment(spark, tmp_path):
    rows = [
        row
        for row in generate_edge_case_rows()["roll_snapshots"]
        if row.get("block") == 1
    ]
    tables = Tables.write(
        tmp_path, roll_snapshots=[row | {"commune_code": 1} for row in rows]
    )
    assert list(run_model(spark, estimates.block_segments, tables).segment) == [0]


def is_probe(row) -> bool:
    return (row.get("commune_code"), row.get("block"), row.get("lot")) == (15108, 1, 1)


@pytest.mark.parametrize(
    ("job", "table", "amounts"),
    [
        (
            estimates.mass_appraisal_model,
            "roll_snapshots",
            ["assessed_total", "quarterly_tax"],
        ),
        (estimates.market_value_model, "property_details", ["market_m2_text"]),
    ],
)
def test_lot_amounts_do_not_leak_into_own_prediction(
    spark, tmp_path, job, table, amounts
):
    def predict_with_amount(amount):
        overrides = dict.fromkeys(
            amounts, amount if table == "roll_snapshots" else str(amount)
        )
        probe = overrides | {"fiscal_m2_text": "100"}
        rows = [
            row | probe if is_probe(row) else row
            for row in generate_edge_case_rows()[table]
        ]
        result = run_model(
            spark, job, Tables.write(tmp_path / str(amount), **{table: rows})
        )
        return result.set_index(["commune_code", "block", "lot"])[MODELS[job]]

    has_changed = (predict_with_amount(1) / predict_with_amount(10**9) - 1).abs() > 1e-9
    assert not has_changed[15108, 1, 1]
    assert has_changed.any()


def test_later_instalments_do_not_leak_into_risk_scores(spark, awkward, tmp_path):
    rows = generate_edge_case_rows()
    for row in rows["movements"]:
        if "2025" in (row["due_text"] or "") and (row["balance_text"] or "").strip():
            row["balance_text"] = "0"
    paid = run_model(spark, estimates.delinquency_model, Tables.write(tmp_path, **rows))
    assert not paid.is_unpaid.any()
    assert np.allclose(
        paid.risk, run_model(spark, estimates.delinquency_model, awkward).risk
    )


def test_target_period_does_not_leak_into_forecast(spark, awkward, tmp_path):
    holdout_sql = (
        f"SELECT file_name FROM {sql.CERTIFICATE_STATEMENTS} WHERE tax_year >= 2025"
    )
    pages = awkward.query(
        f"FROM certificate_pages WHERE file_name NOT IN ({holdout_sql})"
    )
    job = estimates.assessment_forecast
    history_only = run_model(
        spark, job, Tables.write(tmp_path, certificate_pages=pages)
    )
    assert np.allclose(
        history_only.forecast_amount, run_model(spark, job, awkward).forecast_amount
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_key_counts_are_within_five_percent(spark, tables):
    expected_rows = tables.query(
        f"""
        SELECT coalesce(commune_code::VARCHAR, 'all') AS scope, count(*) AS n_rows,
               count(DISTINCT ({sql.KEY})) AS approx_properties,
               count(DISTINCT (commune_code, {sql.normalize_address("address")}))
                   FILTER (NOT {sql.blank("address")}) AS approx_addresses
        FROM roll_snapshots WHERE {sql.HAS_VALID_KEY_AND_PERIOD} GROUP BY ROLLUP (commune_code) ORDER BY scope"""
    )
    actual_rows = collect_rows(
        tax_base.approx_key_counts(spark, tables.folder).orderBy("scope")
    )
    for actual, expected in zip(actual_rows, expected_rows, strict=True):
        for column in ("scope", "n_rows"):
            assert actual.pop(column) == expected.pop(column)
        assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, tables):
    expected_rows = tables.query(f"""
        SELECT {sql.PERIOD}, coalesce(commune_code::VARCHAR, 'all') AS scope,
               count(*) AS n_properties, list(assessed_total) AS totals
        FROM {sql.DEDUPLICATED_SNAPSHOTS} WHERE assessed_total > 0
        GROUP BY {sql.PERIOD}, ROLLUP (commune_code) ORDER BY ALL""")
    df = tax_base.approx_value_quantiles(spark, tables.folder)
    for actual, expected in zip(
        collect_rows(df.orderBy(*df.columns)), expected_rows, strict=True
    ):
        totals = np.array(expected.pop("totals"))
        assert expected.items() <= actual.items()
        for percentile in (10, 50, 90, 99):
            estimate = actual[f"p{percentile}"]
            assert estimate in totals
            assert (totals < estimate).mean() <= percentile / 100 + 0.005
            assert (totals <= estimate).mean() >= percentile / 100 - 0.005


def test_stratified_sample_is_proportional_and_unbiased(spark, tables):
    strata_cols = ["commune_code", "use_code"]
    strata = group_by(
        tables.query(f"FROM {sql.CURRENT_ROLL} ORDER BY block, lot"), strata_cols
    )
    sampled = group_by(
        collect_rows(tax_base.portal_check_sample(spark, tables.folder)), strata_cols
    )
    assert sampled.keys() == strata.keys()
    offsets = []
    for stratum, lots in strata.items():
        keys = [values(lot) for lot in lots]
        assert len(group_by(sampled[stratum])) == math.ceil(len(lots) / 50)
        assert sum(row["weight"] for row in sampled[stratum]) == pytest.approx(
            len(lots)
        )
        offsets += [
            (keys.index(values(row)) + 0.5) / len(lots) - 0.5
            for row in sampled[stratum]
        ]
    assert abs(sum(offsets)) <= 1.5 * math.sqrt(len(offsets))


def test_sample_depends_on_seed_but_not_row_order(spark, awkward, tmp_path):
    def draw_sample(tables, seed):
        return set(
            tax_base.portal_check_sample(spark, tables.folder, seed=seed).collect()
        )

    reversed_tables = Tables.write(
        tmp_path, roll_lines=awkward.rows("roll_lines")[::-1]
    )
    assert (
        draw_sample(awkward, seed=1)
        == draw_sample(reversed_tables, seed=1)
        != draw_sample(awkward, seed=2)
    )
