"""Out-of-fold estimates of a property's assessed value and its land's market value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exp, log, percentile_approx, when

from lotledger.domain import LOT_KEY
from lotledger.functions.numbers import safe_divide
from lotledger.functions.text import trimmed
from lotledger.models.accuracy import compute_log_errors
from lotledger.models.effects import EffectsModel

APPRAISAL_MODEL = EffectsModel(
    kind_levels=["use_code", "location_code"],
    place_levels=["commune_code", "block"],
    outlier_scale=2.5,
)
MARKET_VALUE_MODEL = EffectsModel(
    kind_levels=["land_use"],
    place_levels=["commune_code", "area_code"],
    outlier_scale=0.75,
)


def appraisal_examples(lots: DataFrame) -> DataFrame:
    """Add the log of each lot's assessed total as ``target``."""
    return lots.withColumn("target", log("assessed_total"))


def appraise(lots: DataFrame, model_path: str) -> DataFrame:
    """Compute each lot's ``predicted_total`` using the saved appraisal model."""
    scored = APPRAISAL_MODEL.score(lots, model_path)
    return scored.select(
        *LOT_KEY, "assessed_total", exp("estimate").alias("predicted_total")
    )


def appraisal_errors(predictions: DataFrame) -> DataFrame:
    """Compute log errors for the appraisal model and a constant geometric-mean baseline."""
    baseline = predictions.agg(exp(avg(log("assessed_total")))).scalar()
    return compute_log_errors(
        predictions, "assessed_total", col("predicted_total"), baseline
    )


def market_examples(land_values: DataFrame) -> DataFrame:
    """Select properties with a positive fiscal land value and add log(market / fiscal) as ``target``."""
    observed = when(col("market_m2") > 0, col("market_m2"))
    return land_values.filter(col("fiscal_m2") > 0).select(
        *LOT_KEY,
        "fiscal_m2",
        trimmed("area_code").alias("area_code"),
        trimmed("land_use").alias("land_use"),
        observed.alias("observed_market"),
        log(safe_divide(observed, "fiscal_m2")).alias("target"),
    )


def estimate_market(examples: DataFrame, model_path: str) -> DataFrame:
    """Compute ``predicted_market`` per square metre, in indexed units, using the saved model."""
    predicted = (col("fiscal_m2") * exp("estimate")).alias("predicted_market")
    scored = MARKET_VALUE_MODEL.score(examples, model_path)
    return scored.select(*LOT_KEY, "fiscal_m2", "observed_market", predicted)


def market_errors(predictions: DataFrame) -> DataFrame:
    """Compute log errors for the model and a baseline using the national median market-to-fiscal ratio."""
    median_ratio = predictions.agg(
        percentile_approx(safe_divide("observed_market", "fiscal_m2"), 0.5)
    ).scalar()
    baseline = col("fiscal_m2") * median_ratio
    return compute_log_errors(
        predictions, "observed_market", col("predicted_market"), baseline
    )
