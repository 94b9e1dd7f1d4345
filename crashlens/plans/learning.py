"""Learned models: injury risk of crashes and persons, monthly crash
forecasts, and spatial crash clusters.

Models are Spark ML pipelines trained on the cluster (feature encoding,
logistic regression and k-means all run as distributed jobs); scoring is a
``transform`` over the scored rows.  Only features known before the
outcome are used: never injured or killed counts, bodily injury or
emotional status.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.parse import hour_of_time
from crashlens.sources import storage

TRAIN_YEARS = (2012, 2021)
SCORE_YEARS = (2022, 2023)


#: Hashed features: free text has no bound on its values, so no list of them is kept.
HASHED_FEATURES = 1 << 14


def _categorical_pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    hasher = FeatureHasher(inputCols=categorical + numeric, outputCol="features", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[hasher, model])


def _fitted(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """The pipeline fitted on ``train``, as stored in the shared folder.

    A model just fitted holds a summary of its training with the whole session in
    it, which can't be sent to tasks once the session has observed a write.
    The stored model has no summary.
    """
    path = storage.scratch(train.sparkSession, "model")
    pipeline.fit(train).save(path)
    return PipelineModel.load(path)


def _fill(c: str):
    return F.coalesce(F.col(c), F.lit("(missing)"))


def crash_features(crashes: DataFrame) -> DataFrame:
    """Pre-crash features of typed crash rows: time, place, vehicle types and factors."""
    text = ["borough", "vhc_1_code", "vhc_2_code", "vhc_3_code", "vhc_4_code", "contr_f_vhc_1", "contr_f_vhc_2", "contr_f_vhc_3", "contr_f_vhc_4"]
    vehicles = sum(F.col(f"vhc_{i}_code").isNotNull().cast("int") for i in range(1, 5))
    return crashes.select(
        "collision_id",
        "year",
        "injured",
        *[_fill(c).alias(c) for c in text],
        F.coalesce(hour_of_time("crash_time").cast("string"), F.lit("(missing)")).alias("hour"),
        F.dayofweek("crash_date").cast("string").alias("weekday"),
        F.month("crash_date").cast("string").alias("month"),
        vehicles.cast("double").alias("vehicle_slots"),
    )


def scored_crashes(crashes: DataFrame) -> DataFrame:
    """Scored crash rows of 2022-2023 with their label, from a model fitted on 2012-2021."""
    features = crash_features(crashes.where(F.col("injured").isNotNull())).withColumn(
        "label", (F.col("injured") > 0).cast("double")
    )
    categorical = ["borough", "vhc_1_code", "vhc_2_code", "vhc_3_code", "vhc_4_code", "contr_f_vhc_1", "contr_f_vhc_2",
                   "contr_f_vhc_3", "contr_f_vhc_4", "hour", "weekday", "month"]
    train = features.where(F.col("year").between(*TRAIN_YEARS))
    score = features.where(F.col("year").between(*SCORE_YEARS))
    model = _fitted(_categorical_pipeline(categorical, ["vehicle_slots"], "label"), train)
    return model.transform(score).withColumn("probability", vector_to_array("probability")[1])


def injury_risk_classifier(crashes: DataFrame) -> DataFrame:
    """Chance that a crash injures someone, learned on 2012-2021, scored on 2022-2023."""
    return scored_crashes(crashes).select("collision_id", "year", "probability")


def person_features(persons: DataFrame) -> DataFrame:
    age = F.col("age")
    age_band = (
        F.when(age.isNull() | (age < 0) | (age > 110), "unknown")
        .otherwise((F.least(age, F.lit(90)) / 5).cast("int").cast("string"))
    )
    return persons.select(
        "unique_id",
        "year",
        "person_inj",
        *[_fill(c).alias(c) for c in ("person_type", "sex", "ejection", "safety_equip", "pos_in_vhc")],
        age_band.alias("age_band"),
        F.coalesce(hour_of_time("crash_time").cast("string"), F.lit("(missing)")).alias("hour"),
        F.dayofweek("crash_date").cast("string").alias("weekday"),
    )


def scored_persons(persons: DataFrame) -> DataFrame:
    """Scored person rows of 2022-2023 with their label, from a model fitted on 2012-2021."""
    features = person_features(persons).withColumn(
        "label", F.coalesce(F.col("person_inj").isin("Injured", "Killed").cast("double"), F.lit(0.0))
    )
    categorical = ["person_type", "sex", "ejection", "safety_equip", "pos_in_vhc", "age_band", "hour", "weekday"]
    train = features.where(F.col("year").between(*TRAIN_YEARS))
    score = features.where(F.col("year").between(*SCORE_YEARS))
    model = _fitted(_categorical_pipeline(categorical, [], "label"), train)
    return model.transform(score).withColumn("probability", vector_to_array("probability")[1])


def person_injury_classifier(persons: DataFrame) -> DataFrame:
    """Chance that a person is injured or killed, from pre-crash attributes only."""
    return scored_persons(persons).select("unique_id", "year", "probability")


def crash_count_forecast(crashes: DataFrame, target_year: int = 2022, history_years: int = 10, fading: float = 0.5) -> DataFrame:
    """Monthly crash forecasts per borough for ``target_year`` from earlier years.

    The forecast is a smoothed seasonal profile: for each borough and month,
    the mean count of that month over the last ``history_years`` years, each
    year weighing ``fading`` times the next one,
    rescaled so its yearly total follows the borough's level in the latest
    year.  Averaging several years damps the noise of a single year's month,
    which a plain same-month-last-year forecast carries in full.  Boroughs
    without rows in the latest year are not forecast.
    """
    last = target_year - 1
    first = last - history_years + 1
    monthly = (
        crashes.where(F.col("borough").isNotNull() & F.col("year").between(first, last))
        .groupBy("borough", "year", F.month("crash_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("faded", F.col("n") * F.pow(F.lit(fading), F.lit(last) - F.col("year")))
    )
    weights = sum(fading**age for age in range(history_years))
    active = monthly.where(F.col("year") == last).select("borough").distinct()
    per_month = monthly.groupBy("borough", "month").agg((F.sum("faded") / F.lit(weights)).alias("mean_n"))
    level = monthly.groupBy("borough").agg(
        F.sum(F.when(F.col("year") == last, F.col("n")).otherwise(0)).alias("last_total"),
        (F.sum("faded") / F.lit(weights)).alias("mean_total"),
    )
    scale = F.when(F.col("mean_total") > 0, F.col("last_total") / F.col("mean_total")).otherwise(F.lit(1.0))
    # Twelve calendar months per active borough: a fixed 12-row side, broadcast.
    all_months = monthly.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"), F.lit(1).alias("_k"))
    cells = active.withColumn("_k", F.lit(1)).join(F.broadcast(all_months), "_k").drop("_k")
    joined = cells.join(per_month, ["borough", "month"], "left").join(level, "borough", "left")
    forecast = F.greatest(F.lit(0.0), F.coalesce(F.col("mean_n"), F.lit(0.0)) * scale)
    return joined.select("borough", F.col("month").cast("int").alias("month"), forecast.cast("double").alias("forecast"))


def crash_hotspot_kmeans(crashes: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """k-means clusters of crash locations with their centres and sizes.

    Only plausible coordinates (inside the city's bounding box, not zero)
    are clustered; k-means|| initialisation and Lloyd iterations run as
    distributed jobs.
    """
    located = crashes.where(
        F.col("latitude").between(40.45, 41.0) & F.col("longitude").between(-74.3, -73.65)
    ).select("latitude", "longitude")
    assembled = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(located)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    sizes = model.transform(assembled).groupBy("cluster").agg(F.count(F.lit(1)).alias("crashes"))
    centres = model.clusterCenters()
    spark = crashes.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)], "cluster int, centre_latitude double, centre_longitude double"
    )
    ranked = centre_df.join(sizes, "cluster", "left").select(
        "cluster", "centre_latitude", "centre_longitude", F.coalesce(F.col("crashes"), F.lit(0)).cast("bigint").alias("crashes")
    )
    return ranked.withColumn("share", F.col("crashes") / F.sum("crashes").over(Window.partitionBy()))
