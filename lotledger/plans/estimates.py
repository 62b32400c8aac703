"""Jobs that train models, score every property, and write evaluation metrics."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from lotledger.domain import DELIVERED_PERIOD, LOT_KEY, STORED_PERIOD, Period
from lotledger.models import appraisal, delinquency, forecast, repeat_index, segments
from lotledger.operators.arrears import payment_record
from lotledger.operators.ledger import latest_statements
from lotledger.operators.valuation import latest_land_values
from lotledger.plans import inputs
from lotledger.session import checkpointed, run_concurrently, resolve_output_folder
from lotledger.sources.snapshots import publish, write_snapshot
from lotledger.sources.tables import read_table


def mass_appraisal_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = STORED_PERIOD,
    outlier_scale: float = appraisal.APPRAISAL_MODEL.outlier_scale,
) -> DataFrame:
    """Estimate each property's assessment from other properties with the same use and location.

    Writes the ``model``, the ``predictions``, and their ``errors`` against a constant baseline.
    """
    output_root = resolve_output_folder(spark, output_dir)
    lots = checkpointed(
        inputs.read_stored_lots(spark, input_dir, period, ["use_code", "location_code"])
    )
    model = replace(appraisal.APPRAISAL_MODEL, outlier_scale=outlier_scale)
    model.train(appraisal.appraisal_examples(lots), f"{output_root}/model")
    predictions = write_snapshot(
        appraisal.appraise(lots, f"{output_root}/model"), f"{output_root}/predictions"
    )
    write_snapshot(appraisal.appraisal_errors(predictions), f"{output_root}/errors")
    return predictions


def market_value_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    outlier_scale: float = appraisal.MARKET_VALUE_MODEL.outlier_scale,
) -> DataFrame:
    """Estimate the market land value per square metre, including where the portal has none.

    Writes the ``model``, the ``predictions``, and ``errors`` against a national-ratio baseline.
    """
    output_root = resolve_output_folder(spark, output_dir)
    details = read_table(spark, input_dir, "property_details")
    land_values = checkpointed(latest_land_values(details, ["area_code", "land_use"]))
    examples = appraisal.market_examples(land_values)
    replace(appraisal.MARKET_VALUE_MODEL, outlier_scale=outlier_scale).train(
        examples, f"{output_root}/model"
    )
    estimates = appraisal.estimate_market(examples, f"{output_root}/model")
    predictions = write_snapshot(estimates, f"{output_root}/predictions")
    write_snapshot(appraisal.market_errors(predictions), f"{output_root}/errors")
    return predictions.drop("fiscal_m2")


def delinquency_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    due_date: date = date(2025, 4, 30),
) -> DataFrame:
    """Score each property's non-payment risk for ``due_date`` from prior years and roll features.

    Writes the ``model``, the ``scores``, and their ``accuracy`` (AUC) against actual outcomes.
    """
    output_root = resolve_output_folder(spark, output_dir)
    statements = latest_statements(read_table(spark, input_dir, "movements"))
    payment_history = checkpointed(payment_record(statements))
    payment_features = delinquency.payment_history_features(
        payment_history.filter(year("due_date") < due_date.year)
    )
    outcomes = payment_history.filter(col("due_date") == due_date).drop("due_date")
    roll_features = delinquency.roll_features(
        read_table(spark, input_dir, "roll_snapshots")
    )
    examples = checkpointed(
        payment_features.join(outcomes, LOT_KEY, "full").join(
            roll_features, LOT_KEY, "left"
        )
    )
    model = delinquency.train(examples)

    def score_and_evaluate() -> DataFrame:
        predictions = delinquency.score(examples.dropna(subset="is_unpaid"), model)
        scores = write_snapshot(
            predictions.select(*LOT_KEY, "is_unpaid", "risk"), f"{output_root}/scores"
        )
        write_snapshot(delinquency.area_under_curve(scores), f"{output_root}/accuracy")
        return scores

    scores, _ = run_concurrently(
        spark,
        score_and_evaluate,
        lambda: publish(spark, f"{output_root}/model", model.save),
    )
    return scores


def assessment_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    target: Period = DELIVERED_PERIOD,
    prior_steps: float = forecast.PRIOR_STEPS,
    damping: float = forecast.DAMPING,
) -> DataFrame:
    """Forecast each property's assessment for the ``target`` period from earlier certificates.

    Writes the ``forecasts``, and their ``errors`` against a last-value-carried-forward baseline.
    """
    output_root = resolve_output_folder(spark, output_dir)
    totals = checkpointed(inputs.read_certified_totals(spark, input_dir))
    estimates = forecast.forecast_totals(totals, target, prior_steps, damping)
    forecasts = write_snapshot(estimates, f"{output_root}/forecasts")
    write_snapshot(forecast.forecast_errors(forecasts), f"{output_root}/errors")
    return forecasts


def repeat_assessment_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit each commune's assessment index, robust to gaps and changes in the property mix."""
    return repeat_index.fit_commune_indexes(
        inputs.read_certified_totals(spark, input_dir)
    )


def block_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_segments: int = 8,
    seed: int = 0,
    period: Period = STORED_PERIOD,
) -> DataFrame:
    """Cluster blocks into neighbourhood segments. Writes each segment's profile to ``segments``."""
    lots = inputs.read_stored_lots(
        spark, input_dir, period, ["use_code", "location_code"]
    )
    blocks = segments.segment_blocks(segments.block_profiles(lots), n_segments, seed)
    path = f"{resolve_output_folder(spark, output_dir)}/segments"
    write_snapshot(segments.describe_segments(blocks), path)
    return blocks
