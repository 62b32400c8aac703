"""Log-scale error metrics for predictions of positive amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, percentile_approx, sqrt


def compute_log_errors(
    df: DataFrame, actual_col: str, prediction: Column, baseline: Column
) -> DataFrame:
    """Return one row with the RMS and median absolute log errors of the model and the baseline."""
    errors = {
        "model": log(prediction / col(actual_col)),
        "baseline": log(baseline / col(actual_col)),
    }
    errors_df = df.filter(col(actual_col) > 0).withColumns(errors)
    return errors_df.agg(
        count("*").alias("n_scored"),
        *[sqrt(avg(F.pow(name, 2))).alias(f"{name}_rms_error") for name in errors],
        *[
            percentile_approx(F.abs(name), 0.5).alias(f"{name}_median_error")
            for name in errors
        ],
    )
