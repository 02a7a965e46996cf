"""Model jobs: exact least squares, held-out skill of the risk model, cluster assignment."""

import numpy as np
from pyspark.sql import functions as F

from mobiflow.operators.models import usage_clusters
from mobiflow.plans import inputs, models
from mobiflow.plans.weather import build_fct_hourly_weather


def test_regression_matches_numpy_least_squares(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    weather = build_fct_hourly_weather(spark, root).select(
        F.col("timestamp_utc").alias("last_reported_hourly_utc"), "temperature_2m", "precipitation", "windspeed_10m"
    )
    rows = (
        inputs.station_fact(spark, root)
        .join(weather, "last_reported_hourly_utc")
        .select("pct_time_empty", "temperature_2m", "precipitation", "windspeed_10m")
        .dropna()
        .toPandas()
    )
    x = np.column_stack([np.ones(len(rows)), rows[["temperature_2m", "precipitation", "windspeed_10m"]].to_numpy()])
    y = rows["pct_time_empty"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r["term"]: r for r in models.occupancy_weather_regression(spark, root).collect()}
    np.testing.assert_allclose(
        [got[t]["coefficient"] for t in ["intercept", "temperature_2m", "precipitation", "windspeed_10m"]],
        beta, rtol=1e-6, atol=1e-9,
    )
    assert got["intercept"]["n_rows"] == len(rows)
    np.testing.assert_allclose(got["intercept"]["r2"], r2, rtol=1e-6)


def test_risk_model_beats_chance_on_held_out_week(spark, data_dir):
    _, auc = models.empty_risk_scores(spark, f"{data_dir}/sf0.01")
    assert auc > 0.6


def test_risk_is_scored_for_hours_not_reported_yet(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fact = inputs.station_fact(spark, root).select("station_id", "last_reported_hourly_utc").toPandas()
    hours = set(zip(fact["station_id"], fact["last_reported_hourly_utc"]))
    scores = models.station_empty_risk_model(spark, root).toPandas()
    hour = np.timedelta64(1, "h")
    assert sorted(zip(scores["station_id"], scores["hour_utc"])) == sorted((s, t + hour) for s, t in hours)
    unknown = scores[[k not in hours for k in zip(scores["station_id"], scores["hour_utc"])]]
    assert len(unknown) >= fact["station_id"].nunique()
    assert unknown["was_empty"].isna().all()
    assert unknown["empty_probability"].notna().mean() > 0.99


def test_every_station_gets_one_cluster(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    clusters = models.station_usage_clusters(spark, root)
    stations = inputs.station_fact(spark, root).select("station_id").distinct().count()
    assert clusters.count() == stations == clusters.select("station_id").distinct().count()
    assert {r[0] for r in clusters.select("usage_profile").distinct().collect()} <= {"residential", "commuter", "leisure"}


def test_clustering_computes_the_profile_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(hour):
        computed.add(1)
        return abs(hour - 12.0)

    slots = spark.range(12).selectExpr("cast(id as string) station_id", "id").crossJoin(spark.range(24).toDF("hour_cet"))
    bikes = F.udf(counted, "double")("hour_cet") + F.col("id") % 3
    profile = slots.select("station_id", F.lit("weekday").alias("day_kind"), "hour_cet", bikes.alias("mean_bikes"), F.lit(0.0).alias("mean_empty"))
    assert usage_clusters(profile).count() == 12
    assert computed.value == 12 * 24


def test_forecast_covers_next_day(spark, data_dir):
    fc = models.bikes_availability_forecast(spark, f"{data_dir}/sf0.01")
    assert fc.select("hour_utc").distinct().count() == 24
    assert fc.where(F.col("forecast_bikes") < 0).count() == 0
