"""Statistical models of departure delay.

The per-carrier line is ordinary least squares in closed form from
population covariance and variance, both mergeable aggregates.  The
classifier is a Spark ML logistic regression over one-hot categorical
features; its fitting is distributed (``treeAggregate`` over partitions),
and the categorical vocabularies it builds are bounded by the dimension
tables (carriers, airports, aircraft types, hours), not by flight volume.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import clock_hour, type_label
from flightdeck.plans.delays import with_delay


def delay_by_hour_linear_fit(flights: DataFrame) -> DataFrame:
    """Per carrier: least-squares line of departure delay on scheduled hour.

    slope = cov(x, y) / var(x) and intercept = mean(y) - slope * mean(x);
    both null when the carrier has fewer than two rows or a single hour (the
    variance of equal hours is not exactly 0 once partial sums are merged).
    """
    timed = with_delay(
        flights.where(F.col("carrier_code").isNotNull()),
        ["carrier_code", clock_hour("scheduled_departure").cast("double").alias("x")],
    ).withColumn("y", F.col("delay").cast("double"))
    stats = timed.groupBy("carrier_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        (F.min("x") < F.max("x")).alias("varies"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    slope = F.when(F.col("varies"), F.col("cxy") / F.col("vx"))
    return stats.select(
        "carrier_code",
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


CATEGORICAL = ["carrier_code", "origin", "destination", "hour", "month", "weekday", "aircraft_type"]
LATE_MINUTES = 15


def late_departure_features(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """One row per timed departure: categorical features and ``label`` (1 if >= 15 min late).

    The aircraft type comes from the tail number; a tail registered twice
    takes its smallest label, so no flight is counted twice.
    """
    types = (
        aircraft.where(F.col("manufacturer").isNotNull() & F.col("model").isNotNull())
        .groupBy("tail_number")
        .agg(F.min(type_label()).alias("aircraft_type"))
    )
    timed = with_delay(
        flights,
        [
            "flight_id",
            "carrier_code",
            "origin",
            "destination",
            "tail_number",
            clock_hour("scheduled_departure").cast("string").alias("hour"),
            F.month("flight_date").cast("string").alias("month"),
            F.dayofweek("flight_date").cast("string").alias("weekday"),
        ],
    )
    rows = timed.join(types, "tail_number", "left")
    filled = [
        F.when(F.col(c).isNull(), "unknown").when(F.col(c) == "", "empty").otherwise(F.col(c)).alias(c)
        for c in CATEGORICAL
    ]
    return rows.select(
        "flight_id", *filled, (F.col("delay") >= LATE_MINUTES).cast("double").alias("label")
    )


def late_departure_model_stages(reg_param: float = 0.1, max_iter: int = 30) -> Pipeline:
    """Index all categories in one pass, one-hot encode them, then fit a logistic regression."""
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train_late_departure_classifier(
    features: DataFrame, test_share: float = 0.2, seed: int = 7
) -> tuple[PipelineModel, DataFrame]:
    """Fit on a random split and return the model and its held-out predictions.

    Held-out rows come back as (flight_id, late, probability_late, predicted_late).
    """
    train, test = features.randomSplit([1.0 - test_share, test_share], seed=seed)
    model = late_departure_model_stages().fit(train)
    scored = model.transform(test).select(
        "flight_id",
        F.col("label").cast("int").alias("late"),
        vector_to_array(F.col("probability"))[1].alias("probability_late"),
        F.col("prediction").cast("int").alias("predicted_late"),
    )
    return model, scored

