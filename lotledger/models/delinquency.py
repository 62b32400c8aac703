"""Predict the risk that a property's instalment goes unpaid."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    log,
    log1p,
    max_by,
    struct,
    try_divide,
    when,
)

from lotledger.domain import LOT_KEY, PERIOD_KEY
from lotledger.operators.roll import filter_valid_rows
from lotledger.operators.rows import latest

HISTORY_FEATURES = ["log_dates", "unpaid_share", "recent_unpaid_share", "last_unpaid"]
ROLL_FEATURES = ["on_roll", "log_total", "is_home", "is_vacant", "is_rural"]
FEATURES = HISTORY_FEATURES + ROLL_FEATURES
# Half-life of the exponential decay that weights due dates in recent_unpaid_share.
_HALF_LIFE_DAYS = 365


def roll_features(snapshots: DataFrame) -> DataFrame:
    """Build features from each property's latest valid roll record."""
    source_cols = ["assessed_total", "use_code", "location_code"]
    valid_df = filter_valid_rows(snapshots).select(
        *LOT_KEY, *PERIOD_KEY, "row_id", *source_cols
    )
    return latest(valid_df, LOT_KEY, [*PERIOD_KEY, "row_id"]).select(
        *LOT_KEY,
        lit(1.0).alias("on_roll"),
        log("assessed_total").alias("log_total"),
        (col("use_code") == "H").cast("double").alias("is_home"),
        (col("use_code") == "W").cast("double").alias("is_vacant"),
        (col("location_code") == "R").cast("double").alias("is_rural"),
    )


def payment_history_features(payment_history: DataFrame) -> DataFrame:
    """Aggregate each property's payment features ``before`` and ``after`` its latest due date.

    ``before`` excludes that date and is used for training, with the date's outcome as ``label``.
    ``after`` includes it and is used to score the next due date.
    """
    age_days = datediff(
        F.max("due_date").over(Window.partitionBy(*LOT_KEY)), "due_date"
    )
    is_unpaid = col("is_unpaid").cast("double")

    def aggregate_features(condition: Column) -> Column:
        weight = when(condition, F.pow(0.5, col("age") / _HALF_LIFE_DAYS))
        return struct(
            log1p(count_if(condition)).alias("log_dates"),
            avg(when(condition, is_unpaid)).alias("unpaid_share"),
            try_divide(F.sum(weight * is_unpaid), F.sum(weight)).alias(
                "recent_unpaid_share"
            ),
            max_by(is_unpaid, when(condition, col("due_date"))).alias("last_unpaid"),
        )

    return (
        payment_history.withColumn("age", age_days)
        .groupBy(*LOT_KEY)
        .agg(
            aggregate_features(col("age") > 0).alias("before"),
            aggregate_features(lit(True)).alias("after"),
        )
        .withColumn("label", col("after.last_unpaid"))
    )


def train(profiles: DataFrame) -> PipelineModel:
    """Fit a logistic regression on payment history and roll features.

    If either class is absent from the training data, a classifier cannot be fitted. In that case,
    return a model that predicts a constant risk given by Laplace's rule of succession.
    """
    examples = profiles.filter(isnotnull("label")).select(
        "label", "before.*", *ROLL_FEATURES
    )
    n_examples, n_unpaid = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if n_unpaid in (0, n_examples):
        risk = (n_unpaid + 1) / (n_examples + 2)
        constant_predictor = SQLTransformer(
            statement=f"SELECT *, double({risk}) AS risk FROM __THIS__"
        )
        return PipelineModel([constant_predictor])
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(examples.fillna(0.0))


def score(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each property's ``risk``, filling missing payment history and roll features with zero."""
    scored = model.transform(profiles.select("*", "after.*").fillna(0.0, FEATURES))
    if "probability" in scored.columns:
        scored = scored.withColumn("risk", vector_to_array(col("probability"))[1])
    return scored.select(*profiles.columns, "risk")


def area_under_curve(scored: DataFrame) -> DataFrame:
    """Return one row with the area under the ROC curve, which is null unless both classes occur."""
    labelled = scored.select("risk", col("is_unpaid").cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = None if labelled.isEmpty() else evaluator.evaluate(labelled)
    return labelled.agg(
        count("*").alias("n_scored"),
        when(F.min("label") < F.max("label"), lit(auc).cast("double")).alias(
            "area_under_roc"
        ),
    )
