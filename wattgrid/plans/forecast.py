"""Day-ahead forecast of hourly system load from its own history and the calendar.

Features of an hour t are the load 24 and 168 hours earlier (found with
equi-joins on shifted instants, not windows), the naive forecast (168 hours
earlier, else 24), and the mean load of t's Pacific hour of day over the
training hours.  A linear regression (Spark ML) is fitted on the training
hours; where a feature is missing the forecast falls back to the naive value,
then to the hour-of-day mean, then to the training mean, so it is never null.  The
regression is used only when, fitted on the earlier 80% of the training hours,
it beats the naive forecast on the later 20%; otherwise the naive forecast is
the model.

The last tenth of hours (rounded up) is held out.  No forecast rests on a value
that is less than 24 hours older than the first hour to forecast, be it in a
mean or in the fit of the model; only the lags look closer, 24 hours back at
least.
"""

from __future__ import annotations

import json
import math
import os
from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions import to_pacific
from wattgrid.operators.ranking import global_positions
from wattgrid.plans.analytics import current_series_values

KEY = "INTERVAL_END_GMT"
FEATURES = ("naive", "lag24", "lag168", "hod_mean")


def hourly_load(load_rows: DataFrame) -> DataFrame:
    """Current system load per UTC interval end, nulls dropped."""
    cur = current_series_values(load_rows, None, None, ("LOAD",)).where(F.col("value").isNotNull())
    return cur.groupBy(KEY).agg(F.max("value").alias("load"))


def _lag(hours: DataFrame, h: int, name: str) -> DataFrame:
    return hours.select(F.timestamp_add("HOUR", F.lit(h), F.col(KEY)).alias(KEY), F.col("load").alias(name))


def split_holdout(hours: DataFrame, fraction: float = 0.1) -> tuple[DataFrame, int, int]:
    """Rank hours by time; the last ceil(fraction * n) are the test hours."""
    n = hours.count()
    k = math.ceil(n * fraction)
    ranked = global_positions(hours, [F.col(KEY).asc()])
    return ranked.withColumn("is_test", F.col("pos") > F.lit(n - k)), n, k


def known_before(hours: DataFrame, start: datetime | None) -> DataFrame:
    """The hours whose values are known a day ahead of ``start``; all without a start."""
    if start is None:
        return hours
    return hours.where(F.col(KEY) <= F.lit((start - timedelta(hours=24)).isoformat(" ")).cast("timestamp_ntz"))


def with_features(hours: DataFrame, start: datetime | None) -> DataFrame:
    """FEATURES of every hour, for forecasts from ``start`` on; the means are over hours known by then."""
    known = known_before(hours, start)
    hod = F.hour(to_pacific(KEY)).alias("hod")
    profile = known.groupBy(hod).agg(F.avg("load").alias("hod_mean"))
    return (hours.join(_lag(hours, 24, "lag24"), KEY, "left")
            .join(_lag(hours, 168, "lag168"), KEY, "left")
            .withColumn("hod", hod)
            .join(F.broadcast(profile), "hod", "left")
            .withColumn("overall", known.agg(F.avg("load")).scalar())
            .withColumn("naive", F.coalesce("lag168", "lag24")))


def load_forecast_day_ahead(spark: SparkSession, load_rows: DataFrame, model_dir: str) -> DataFrame:
    """Forecast the held-out last tenth of hours; saves the model, its training span and the errors.

    Only without a single training hour that has all features (a span of less
    than about a week) is there no model to save.
    """
    hours = hourly_load(load_rows)
    ranked, n, k = split_holdout(hours)
    ranked = ranked.persist()
    cut = int((n - k) * 0.8)
    starts = {r["pos"]: r[KEY] for r in ranked.where(F.col("pos").isin(cut + 1, n - k + 1)).select("pos", KEY).collect()}
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    fallback = F.coalesce("naive", "hod_mean", "overall")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="skip")
    regression = LinearRegression(featuresCol="features", labelCol="load", regParam=0.1, elasticNetParam=0.0)

    # Model selection on training hours only: fit on the earlier 80%, compare with the naive
    # forecast on the later 20%; keep the regression only where it beats the naive forecast.
    trial = with_features(ranked, starts.get(cut + 1)).where(~F.col("is_test") & complete)
    early = known_before(trial, starts.get(cut + 1))
    late = known_before(trial.where(F.col("pos") > cut), starts.get(n - k + 1))
    use_model = False
    if not early.isEmpty():
        check = regression.fit(assembler.transform(early)).transform(assembler.transform(late)).agg(
            F.avg(F.abs(F.col("prediction") - F.col("load"))).alias("m"),
            F.avg(F.abs(F.col("naive") - F.col("load"))).alias("b")).first()
        use_model = check["m"] is not None and check["m"] < check["b"]
    featured = with_features(ranked, starts.get(n - k + 1))
    train = known_before(ranked.where(~F.col("is_test")), starts.get(n - k + 1))
    fit_rows, model = known_before(featured.where(~F.col("is_test") & complete), starts.get(n - k + 1)), None
    if not fit_rows.isEmpty():
        model = regression.fit(assembler.transform(fit_rows))
        model.write().overwrite().save(os.path.join(model_dir, "model"))
    if use_model:
        scored = model.transform(assembler.transform(featured.where(F.col("is_test") & complete)))
        predicted = scored.select(KEY, F.col("prediction").alias("_model"))
    else:
        predicted = featured.where(F.lit(False)).select(KEY, F.lit(None).cast("double").alias("_model"))
    test = featured.where(F.col("is_test")).join(predicted, KEY, "left")
    result = test.select(KEY, F.col("load").alias("actual"),
                         F.coalesce("_model", fallback).alias("forecast"), "naive")
    result.write.mode("overwrite").parquet(os.path.join(model_dir, "test_forecasts"))
    saved = spark.read.parquet(os.path.join(model_dir, "test_forecasts"))
    metrics = saved.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("test_mae"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae")).first()
    span = train.agg(F.min(KEY).alias("lo"), F.max(KEY).alias("hi")).first()
    report = {
        "hours": n, "test_hours": k, "train_start": str(span["lo"]), "train_end": str(span["hi"]),
        "features": list(FEATURES), "fitted": model is not None, "model_used": use_model,
        "test_mae": metrics["test_mae"], "naive_mae": metrics["naive_mae"],
    }
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("overwrite").text(
        os.path.join(model_dir, "report"))
    ranked.unpersist()
    return saved.select(KEY, "actual", "forecast")
