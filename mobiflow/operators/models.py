"""Models over the hourly station fact: regression, emptiness risk, forecasts and usage clusters.

Features are built with DataFrame operations; fitting uses Spark ML, so
training data stays distributed and only model coefficients reach the driver.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.functions.times import ntz, to_local

WEATHER_TERMS = ["temperature_2m", "precipitation", "windspeed_10m"]


def ols(rows: DataFrame, target: str, terms: list[str]) -> DataFrame:
    """Ordinary least squares with intercept: one row per term with coefficient, row count and R²."""
    data = rows.select(target, *terms).dropna()
    assembled = VectorAssembler(inputCols=terms, outputCol="features").transform(data)
    model = LinearRegression(
        featuresCol="features", labelCol=target, solver="normal", regParam=0.0, standardization=False
    ).fit(assembled)
    summary = model.summary
    coefs = [("intercept", float(model.intercept))] + [(t, float(c)) for t, c in zip(terms, model.coefficients)]
    spark = rows.sparkSession
    return spark.createDataFrame(
        [(t, c, int(summary.numInstances), float(summary.r2)) for t, c in coefs],
        "term string, coefficient double, n_rows bigint, r2 double",
    )


def mean_weather(rows: DataFrame) -> dict[str, float]:
    """Mean of each weather term over ``rows``, to stand in where it is not known (0 if it never is)."""
    means = rows.agg(*[F.avg(c).alias(c) for c in WEATHER_TERMS]).first()
    return {c: means[c] or 0.0 for c in WEATHER_TERMS}


def station_hour_features(fact: DataFrame, weather: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per station-hour: time, calendar and weather features, the current empty share, and
    whether the station has an empty report in the next UTC hour (the label).

    ``weather`` is what was known of an hour's weather before it began, as a
    prediction has no more than that. The label is NULL where the next hour has no reports, as after
    a station's last one.
    """
    w = Window.partitionBy("station_id").orderBy("last_reported_hourly_utc")
    next_hour = F.col("last_reported_hourly_utc") + F.expr("INTERVAL 1 HOUR")
    reported = F.lead("last_reported_hourly_utc").over(w) == next_hour
    rows = fact.select(
        "station_id",
        "last_reported_hourly_utc",
        "last_reported_date_cet",
        "last_reported_hour_cet",
        "pct_time_empty",
        "avg_num_bikes_available",
        next_hour.alias("next_hour"),
        F.when(reported, F.lead("pct_time_empty").over(w)).alias("next_empty"),
    )
    cal = calendar.select(
        F.col("date_of_day").alias("last_reported_date_cet"),
        F.col("is_holiday").cast("double").alias("is_holiday"),
        F.col("is_weekend").cast("double").alias("is_weekend"),
    )
    wx = weather.select(F.col("timestamp_utc").alias("next_hour"), *WEATHER_TERMS)
    hour = F.col("last_reported_hour_cet")
    return (
        rows.join(cal, "last_reported_date_cet", "left")
        .join(wx, "next_hour", "left")
        .fillna(0.0, subset=["is_holiday", "is_weekend"])
        .withColumns(
            {
                "hour_sin": F.sin(2 * 3.141592653589793 * (hour + 1) / 24),
                "hour_cos": F.cos(2 * 3.141592653589793 * (hour + 1) / 24),
                "label": (F.col("next_empty") > 0).cast("double"),
            }
        )
    )


RISK_FEATURES = ["pct_time_empty", "avg_num_bikes_available", "hour_sin", "hour_cos", "is_holiday", "is_weekend", *WEATHER_TERMS]


def empty_risk(features: DataFrame, split_at: datetime) -> tuple[DataFrame, float]:
    """Train on station-hours before ``split_at``, score every station-hour.

    Returns the scored rows and the area under the ROC curve on the held-out
    hours from ``split_at`` on. Hours whose next hour is not known are scored
    as well, with a NULL ``was_empty``, but neither trained on nor evaluated.
    Hours whose reports count no bikes have a NULL probability. Unknown weather
    is taken to be the mean of the training hours.
    """
    counted = F.col("pct_time_empty").isNotNull() & F.col("avg_num_bikes_available").isNotNull()
    usable = counted & F.col("label").isNotNull()
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    before_split = usable & (F.col("last_reported_hourly_utc") < ntz(split_at))
    features = features.fillna(mean_weather(features.where(before_split)))
    train = features.where(before_split)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(features)
    held_out = scored.where(usable & (F.col("last_reported_hourly_utc") >= ntz(split_at)))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held_out)
    out = scored.select(
        "station_id",
        F.col("next_hour").alias("hour_utc"),
        F.when(counted, vector_to_array("probability")[1]).alias("empty_probability"),
        F.when(counted, F.col("prediction") == 1.0).alias("predicted_empty"),
        (F.col("label") == 1.0).alias("was_empty"),
        (F.col("last_reported_hourly_utc") >= ntz(split_at)).alias("held_out"),
    )
    return out, auc


def hourly_profile(fact: DataFrame) -> DataFrame:
    """Per station, local hour and weekday/weekend: mean bikes and empty share."""
    kind = day_kind("last_reported_date_cet").alias("day_kind")
    return fact.groupBy("station_id", kind, F.col("last_reported_hour_cet").alias("hour_cet")).agg(
        F.avg("avg_num_bikes_available").alias("mean_bikes"), F.avg("pct_time_empty").alias("mean_empty")
    )


def day_kind(day: Column | str) -> Column:
    return F.when(F.weekday(day) >= 5, "weekend").otherwise("weekday")


SLOT = ["station_id", "day_kind", "hour_cet"]


def forecast_bikes(history: DataFrame, weather: DataFrame, targets: DataFrame) -> DataFrame:
    """Forecast mean bikes for ``targets``, rows of ``station_id`` and ``hour_utc``.

    A linear model on the station's usual bikes and empty share at that local hour and
    kind of day, and on the hour's forecast weather. A training hour is left out of its
    own station's means, so that the model learns from what it can know. Hours without
    a usual level take the station's overall mean, new stations that of all stations at
    that hour, or of all hours; without any history the forecast is 0. Unknown weather
    is taken to be the mean of the training hours. Every target row gets a forecast.
    """
    known = history.dropna(subset=["avg_num_bikes_available", "pct_time_empty"]).select(
        "station_id",
        F.col("last_reported_hourly_utc").alias("hour_utc"),
        day_kind("last_reported_date_cet").alias("day_kind"),
        F.col("last_reported_hour_cet").alias("hour_cet"),
        F.col("avg_num_bikes_available").alias("bikes"),
        F.col("pct_time_empty").alias("empty"),
    )
    slots = known.groupBy(*SLOT).agg(
        F.count(F.lit(1)).alias("n"), F.sum("bikes").alias("sum_bikes"), F.sum("empty").alias("sum_empty")
    ).checkpoint()

    def means(keys: list[str], suffix: str) -> DataFrame:
        return slots.groupBy(*keys).agg(
            *[(F.sum(f"sum_{c}") / F.sum("n")).alias(f"{c}_{suffix}") for c in ("bikes", "empty")]
        )

    weather = weather.select(F.col("time").alias("hour_utc"), *WEATHER_TERMS)
    others = F.col("n") - 1
    train = known.join(slots.where("n > 1"), SLOT).join(weather, "hour_utc", "left").select(
        "bikes",
        ((F.col("sum_bikes") - F.col("bikes")) / others).alias("mean_bikes"),
        ((F.col("sum_empty") - F.col("empty")) / others).alias("mean_empty"),
        *WEATHER_TERMS,
    ).checkpoint()
    usual_weather = mean_weather(train)

    local = to_local("hour_utc")
    rows = targets.select("station_id", "hour_utc", F.hour(local).alias("hour_cet"), day_kind(F.to_date(local)).alias("day_kind"))
    for keys, suffix in ((SLOT, "slot"), (["station_id"], "station"), (SLOT[1:], "hour"), ([], "all")):
        found = means(keys, suffix)
        rows = rows.join(found, keys, "left") if keys else rows.join(F.broadcast(found), how="left")

    def usual(column: str) -> Column:
        levels = [f"{column}_{suffix}" for suffix in ("slot", "station", "hour", "all")]
        return F.coalesce(*levels, F.lit(0.0)).alias(f"mean_{column}")

    rows = rows.join(weather, "hour_utc", "left").select("station_id", "hour_utc", usual("bikes"), usual("empty"), *WEATHER_TERMS)
    if train.isEmpty():
        forecast = rows.withColumn("prediction", F.col("mean_bikes"))
    else:
        assembler = VectorAssembler(inputCols=["mean_bikes", "mean_empty", *WEATHER_TERMS], outputCol="features")
        model = LinearRegression(featuresCol="features", labelCol="bikes", regParam=0.01).fit(
            assembler.transform(train.fillna(usual_weather))
        )
        forecast = model.transform(assembler.transform(rows.fillna(usual_weather)))
    return forecast.select(
        "station_id",
        "hour_utc",
        to_local("hour_utc").alias("hour_cet"),
        F.greatest("prediction", F.lit(0.0)).alias("forecast_bikes"),
        F.col("mean_bikes").alias("profile_bikes"),
    )


def usage_clusters(profile: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Cluster stations by their typical day (weekday and weekend, 24 hours each).

    Each station's vector is its mean empty share and its bikes relative to
    its own daily mean, per hour and day kind. Clusters are labelled by when
    bikes are plentiful: before the working day (residential), during it
    (commuter destination), or at weekends (leisure).

    The profile is stored first, as the vectors, the fit and the labels each read it.
    """
    profile = profile.checkpoint()
    keys = [(d, h) for d in ("weekday", "weekend") for h in range(24)]
    station_mean = profile.groupBy("station_id").agg(F.avg("mean_bikes").alias("station_mean"))
    rel = profile.join(station_mean, "station_id").withColumn(
        "rel_bikes", F.when(F.col("station_mean") > 0, F.col("mean_bikes") / F.col("station_mean")).otherwise(0.0)
    )
    slot = F.concat(F.col("day_kind"), F.lit("_"), F.col("hour_cet").cast("string"))
    wide = rel.withColumn("slot", slot).groupBy("station_id").pivot("slot", [f"{d}_{h}" for d, h in keys]).agg(
        F.first("rel_bikes").alias("b"), F.first("mean_empty").alias("e")
    )
    feats = [c for c in wide.columns if c != "station_id"]
    wide = wide.fillna(0.0, subset=feats)
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(wide)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    assigned = model.transform(assembled).select(
        "station_id",
        "cluster",
        F.col("weekday_7_b").alias("weekday_morning_bikes"),
        F.col("weekday_14_b").alias("weekday_midday_bikes"),
        F.col("weekend_14_b").alias("weekend_midday_bikes"),
    )
    centres = assigned.groupBy("cluster").agg(
        F.avg("weekday_morning_bikes").alias("m"), F.avg("weekday_midday_bikes").alias("d"), F.avg("weekend_midday_bikes").alias("w")
    )
    label = (
        F.when((F.col("w") >= F.col("m")) & (F.col("w") >= F.col("d")), "leisure")
        .when(F.col("m") >= F.col("d"), "residential")
        .otherwise("commuter")
    )
    return assigned.join(centres.select("cluster", label.alias("usage_profile")), "cluster").select(
        "station_id", F.col("cluster").cast("int"), "usage_profile",
        "weekday_morning_bikes", "weekday_midday_bikes", "weekend_midday_bikes",
    )


def next_day_start(fact: DataFrame) -> datetime:
    """Start (UTC) of the day after the last fact hour (a one-value scan)."""
    last = fact.agg(F.max("last_reported_hourly_utc").alias("m")).first()["m"]
    return datetime(last.year, last.month, last.day) + timedelta(days=1)
