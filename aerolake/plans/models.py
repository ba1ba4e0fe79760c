"""Learned and extrapolated figures: delay probability and monthly volume forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.parsing import hour_of_clock
from aerolake.specs import CLEAN_NAMES

DELAY_THRESHOLD = 15
CATEGORICAL = ("carrier_code", "origin", "dest", "month", "weekday", "dep_hour")
NUMERIC = ("distance_d", "air_time_d")


def delay_features(flights: DataFrame) -> DataFrame:
    """Clean flights with the label and calendar/clock features derived from them."""
    return flights.withColumns(
        {
            "delayed": F.col("dep_delay") >= DELAY_THRESHOLD,
            "label": (F.col("dep_delay") >= DELAY_THRESHOLD).cast("double"),
            "month": F.month("flight_date").cast("string"),
            "weekday": F.weekday("flight_date").cast("string"),
            "dep_hour": hour_of_clock("dep_time").cast("string"),
            "distance_d": F.log1p(F.col("distance").cast("double")),
            "air_time_d": F.log1p(F.greatest(F.col("air_time"), F.lit(0)).cast("double")),
        }
    )


def delay_model(reg_param: float = 0.001, max_iter: int = 60) -> Pipeline:
    """One-hot categorical features plus log distance and air time into a logistic regression."""
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC),
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def training_rows(past: DataFrame) -> DataFrame:
    """The label and features of ``past`` flights, in partitions of limited size.

    Each optimizer step reads whole partitions of feature vectors, which are many
    times larger than the stored flights, so the partitions of the scan are too large.
    """
    return delay_features(past).select("label", *CATEGORICAL, *NUMERIC).hint("rebalance", *CATEGORICAL)


def predict_delay(past: DataFrame, scored: DataFrame, model_path: str) -> DataFrame:
    """Train on ``past`` flights, store the model at ``model_path`` and score the ``scored`` ones.

    Scoring uses the stored model as loaded back: a freshly fitted model keeps a
    training summary that refers to the session, which need not be serializable.
    """
    # The fit makes several passes (category counts, then optimizer steps), so the
    # training rows are kept in executor memory, spilling to disk, for its duration.
    train = training_rows(past).persist(StorageLevel.MEMORY_AND_DISK)
    delay_model().fit(train).write().overwrite().save(model_path)
    train.unpersist()
    model = PipelineModel.load(model_path)
    return model.transform(delay_features(scored)).select(
        *CLEAN_NAMES, "delayed", vector_to_array("probability")[1].alias("probability")
    )


def forecast_monthly(flights: DataFrame, horizon: int = 12) -> DataFrame:
    """Seasonal forecast of each carrier's monthly flights after the data ends.

    forecast(carrier, month) = the carrier's level x the seasonal index of the
    calendar month. The seasonal index of a calendar month is the mean, over
    complete calendar years, of that month's flights (all carriers) over the
    year's mean month; pooling carriers keeps it steady for small carriers. The
    level is the carrier's mean seasonally adjusted monthly flights over the
    last twelve months of data, counted from its first month in that window,
    so a carrier that stopped flying gets 0 and a new one is not diluted.
    Only the last month of data comes back as a scalar; all other work is
    grouped per carrier or per month, which stays small however many flights
    there are.
    """
    monthly = (
        flights.groupBy("carrier_code", F.trunc("flight_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("flights"))
        .checkpoint()
    )
    last = monthly.agg(F.max("month")).first()[0]
    last_lit = F.lit(last)
    totals = monthly.groupBy("month").agg(F.sum("flights").alias("total"))
    years = totals.groupBy(F.year("month").alias("year")).agg(
        F.avg("total").alias("mean_month"), F.count(F.lit(1)).alias("months")
    )
    season = (
        totals.join(years.filter(F.col("months") == 12), F.year("month") == F.col("year"))
        .groupBy(F.month("month").alias("calendar_month"))
        .agg(F.avg(F.col("total") / F.col("mean_month")).alias("season_index"))
    )
    index = F.coalesce(F.col("season_index"), F.lit(1.0))
    recent = F.col("month") > F.add_months(last_lit, -12)
    level = (
        monthly.join(season, F.month("month") == F.col("calendar_month"), "left")
        .groupBy("carrier_code")
        .agg(
            F.sum(F.when(recent, F.col("flights") / index)).alias("adjusted"),
            F.min(F.when(recent, F.col("month"))).alias("first_recent"),
        )
        .select(
            "carrier_code",
            F.coalesce(
                F.col("adjusted") / (F.months_between(last_lit, F.col("first_recent")) + 1),
                F.lit(0.0),
            ).alias("level"),
        )
    )
    steps = level.select(
        "carrier_code", "level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).select("carrier_code", "level", F.add_months(last_lit, F.col("step")).alias("forecast_month"))
    return steps.join(season, F.month("forecast_month") == F.col("calendar_month"), "left").select(
        "carrier_code", "forecast_month", (F.col("level") * index).alias("forecast_flights")
    )
