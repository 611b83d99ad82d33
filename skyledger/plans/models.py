"""Learned and statistical models over the flights: delay and cancellation risk,
arrival-delay regression, airport delay profiles, departure forecasts, and the
recovery of letter codes for numeric airport codes.

Models are Spark ML pipelines, trained with distributed aggregation over the
training rows; categorical codes are indexed (unseen codes get their own
bucket) and one-hot encoded. Every model trains on months 1 to 10 of 2015
and scores months 11 and 12, so the scores are held-out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_date
from skyledger.operators.picks import first_per_group
from skyledger.schema import CAUSE_DELAYS
from skyledger.session import new_work_folder
from skyledger.sources.tables import FlightTables

TRAIN_MONTHS = list(range(1, 11))
SCORE_MONTHS = [11, 12]
ID_COLUMNS = ["FLIGHT_NUMBER", "ORIGIN_AIRPORT", "MONTH", "DAY"]


def _schedule_features(df: DataFrame) -> DataFrame:
    """Features known before departure: scheduled hours, weekday, season and length."""
    return (df.withColumn("_dep_hour", (F.col("SCHEDULED_DEPARTURE") / 100).cast("int"))
            .withColumn("_arr_hour", (F.col("SCHEDULED_ARRIVAL") / 100).cast("int"))
            .withColumn("_dow", F.col("DAY_OF_WEEK").cast("string"))
            .withColumn("_day_of_year", F.dayofyear(flight_date()).cast("double"))
            .withColumn("_sched", F.col("SCHEDULED_TIME").cast("double"))
            .withColumn("_dist", F.col("DISTANCE").cast("double")))


def _categorical(columns: list[str]) -> tuple[list, list[str]]:
    stages, outputs = [], []
    for c in columns:
        idx, vec = f"{c}_idx", f"{c}_vec"
        stages += [StringIndexer(inputCol=c, outputCol=idx, handleInvalid="keep"),
                   OneHotEncoder(inputCol=idx, outputCol=vec, handleInvalid="keep")]
        outputs.append(vec)
    return stages, outputs


def _classifier(label: str, categorical: list[str], numeric: list[str]) -> Pipeline:
    stages, vectors = _categorical(categorical)
    assembler = VectorAssembler(inputCols=vectors + numeric, outputCol="features",
                                handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.001)
    return Pipeline(stages=stages + [assembler, model])


def arrival_delay_scores(flights: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Train on months 1-10 of 2015 whether a flight arrives 15+ minutes late; score 11-12.

    Only schedule-time features are used: carrier, origin, destination,
    scheduled departure and arrival hours, weekday, day of year, scheduled
    block time and distance.
    """
    rows = _schedule_features(flights.where((F.col("YEAR") == 2015)
                                            & F.col("ARRIVAL_DELAY").isNotNull())
                              .withColumn("_label", (F.col("ARRIVAL_DELAY") >= 15).cast("double")))
    rows = rows.withColumn("_dep_hour_s", F.col("_dep_hour").cast("string")).withColumn(
        "_arr_hour_s", F.col("_arr_hour").cast("string"))
    pipeline = _classifier("_label", ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
                                      "_dep_hour_s", "_arr_hour_s", "_dow"],
                           ["_day_of_year", "_sched", "_dist"])
    model = pipeline.fit(rows.where(F.col("MONTH").isin(TRAIN_MONTHS)))
    scored = model.transform(rows.where(F.col("MONTH").isin(SCORE_MONTHS)))
    out = scored.select(*ID_COLUMNS, "ARRIVAL_DELAY",
                        vector_to_array("probability")[1].alias("probability"), "_label")
    return model, out


def held_out_auc(scored: DataFrame, label: str = "_label", score: str = "probability") -> float:
    """Area under the ROC curve of ``score`` against ``label``."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored)


def arrival_delay_regression(flights: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Predict arrival delay of departed flights from departure delay, taxi-out and schedule."""
    needed = ["DEPARTURE_DELAY", "TAXI_OUT", "SCHEDULED_TIME", "DISTANCE", "ARRIVAL_DELAY"]
    rows = flights.where(F.col("YEAR") == 2015)
    for c in needed:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.withColumn("_target", F.col("ARRIVAL_DELAY").cast("double"))
    numeric = ["DEPARTURE_DELAY", "TAXI_OUT", "SCHEDULED_TIME", "DISTANCE"]
    rows = rows.select("*", *[F.col(c).cast("double").alias(f"_{c}") for c in numeric])
    stages, vectors = _categorical(["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"])
    assembler = VectorAssembler(inputCols=vectors + [f"_{c}" for c in numeric],
                                outputCol="features", handleInvalid="keep")
    reg = LinearRegression(featuresCol="features", labelCol="_target", regParam=0.0)
    model = Pipeline(stages=stages + [assembler, reg]).fit(rows.where(F.col("MONTH").isin(TRAIN_MONTHS)))
    scored = model.transform(rows.where(F.col("MONTH").isin(SCORE_MONTHS)))
    return model, scored.select(*ID_COLUMNS, "ARRIVAL_DELAY",
                                F.col("prediction").alias("predicted"))


def held_out_r2(scored: DataFrame) -> float:
    evaluator = RegressionEvaluator(predictionCol="predicted", labelCol="ARRIVAL_DELAY",
                                    metricName="r2")
    return evaluator.evaluate(scored.withColumn("ARRIVAL_DELAY", F.col("ARRIVAL_DELAY").cast("double")))


def cancellation_scores(flights: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Probability that a scheduled flight is cancelled, from schedule, carrier, airport, season."""
    rows = _schedule_features(flights.where(F.col("YEAR") == 2015)).withColumn(
        "_label", F.col("CANCELLED").cast("double"))
    rows = rows.withColumn("_dep_hour_s", F.col("_dep_hour").cast("string"))
    pipeline = _classifier("_label", ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
                                      "_dep_hour_s", "_dow"], ["_day_of_year", "_dist"])
    model = pipeline.fit(rows.where(F.col("MONTH").isin(TRAIN_MONTHS)))
    scored = model.transform(rows.where(F.col("MONTH").isin(SCORE_MONTHS)))
    return model, scored.select(*ID_COLUMNS, "CANCELLED",
                                vector_to_array("probability")[1].alias("probability"))


def airport_delay_profiles(flights: DataFrame) -> DataFrame:
    """Per origin code: each cause's share of cause minutes and mean departure delay by day part."""
    parts = {"night": (0, 6), "morning": (6, 12), "afternoon": (12, 18), "evening": (18, 25)}
    hour = (F.col("SCHEDULED_DEPARTURE") / 100).cast("int")
    rows = flights.where(F.col("ORIGIN_AIRPORT").isNotNull())
    aggs = [F.count(F.lit(1)).alias("flights"),
            F.avg("DEPARTURE_DELAY").alias("avg_departure_delay")]
    aggs += [F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(f"_m_{c}") for c in CAUSE_DELAYS]
    aggs += [F.avg(F.when((hour >= lo) & (hour < hi), F.col("DEPARTURE_DELAY"))).alias(f"delay_{p}")
             for p, (lo, hi) in parts.items()]
    prof = rows.groupBy(F.col("ORIGIN_AIRPORT").alias("airport")).agg(*aggs)
    total = sum((F.col(f"_m_{c}") for c in CAUSE_DELAYS[1:]), F.col(f"_m_{CAUSE_DELAYS[0]}"))
    prof = prof.select("airport", "flights", "avg_departure_delay",
                       *[F.coalesce(F.try_divide(F.col(f"_m_{c}"), total), F.lit(0.0))
                         .alias(f"share_{c.lower()}") for c in CAUSE_DELAYS],
                       *[F.coalesce(F.col(f"delay_{p}"), F.lit(0.0)).alias(f"delay_{p}")
                         for p in parts])
    return prof


def airport_delay_clusters(flights: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Airports grouped by k-means on standardized delay-cause and day-part delay profiles."""
    prof = airport_delay_profiles(flights)
    feats = [c for c in prof.columns if c.startswith("share_") or c.startswith("delay_")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)])
    model = pipeline.fit(prof)
    return model.transform(prof).select("airport", F.col("cluster").cast("int").alias("cluster"),
                                        "flights", "avg_departure_delay", *feats)


def daily_departures_forecast(flights: DataFrame, weeks: int = 8) -> DataFrame:
    """Forecast each origin's daily departures for the month after the data's last date.

    Seasonal-naive by weekday: the forecast for a day is the origin's mean
    departures on that weekday over the last ``weeks`` weeks of history (days
    without flights count as 0).
    """
    daily = (flights.where(F.col("ORIGIN_AIRPORT").isNotNull())
             .groupBy(F.col("ORIGIN_AIRPORT").alias("airport"), flight_date().alias("date"))
             .agg(F.count(F.lit(1)).alias("departures")))
    last = daily.agg(F.max("date")).first()[0]
    if last is None:
        return daily.select("airport", "date", F.lit(0.0).alias("forecast")).limit(0)
    last_date = F.lit(last)
    recent = (daily.where((F.col("date") > F.date_sub(last_date, weeks * 7))
                          & (F.col("date") <= last_date))
              .groupBy("airport", F.dayofweek("date").alias("_dow"))
              .agg(F.sum("departures").alias("_sum")))
    first_day = F.trunc(F.add_months(last_date, 1), "month")
    next_month = F.sequence(first_day, F.date_sub(F.add_months(first_day, 1), 1))
    grid = (daily.select("airport").distinct()
            .select("airport", F.explode(next_month).alias("date"))
            .withColumn("_dow", F.dayofweek("date")))
    return (grid.join(recent, ["airport", "_dow"], "left")
            .select("airport", "date",
                    (F.coalesce(F.col("_sum"), F.lit(0)) / F.lit(float(weeks))).alias("forecast")))


def numeric_airport_code_mapping(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Letter code for each numeric airport code, matched by the distances flown from and to it.

    An airport's set of route distances hardly changes when its code does. Each
    numeric code gets the letter code (known to airports) whose set overlaps
    most with its own: ``similarity`` is shared over combined distances, ties go
    to the smaller code. Only distinct (code, distance) pairs are joined, and
    their number is bounded by the airports' routes, not by the flights. A code
    with only a few flights can be mistaken; its similarity is then low.
    """
    ends = (flights.where(F.col("DISTANCE").isNotNull())
            .select("DISTANCE", F.explode(F.array("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")).alias("code"))
            .where(F.col("code").isNotNull()).distinct()
            .withColumn("numeric", F.col("code").rlike("^[0-9]+$")))
    sizes = ends.groupBy("code").agg(F.count(F.lit(1)).alias("size"))
    numeric = ends.where("numeric").select("DISTANCE", F.col("code").alias("numeric_code"))
    letters = (ends.where("NOT numeric").select("DISTANCE", F.col("code").alias("letter_code"))
               .join(airports.select(F.col("IATA_CODE").alias("letter_code")), "letter_code", "left_semi"))
    shared = (numeric.join(letters, "DISTANCE").groupBy("numeric_code", "letter_code")
              .agg(F.count(F.lit(1)).alias("shared_distances"))
              .join(sizes.select(F.col("code").alias("numeric_code"), F.col("size").alias("_own")), "numeric_code")
              .join(sizes.select(F.col("code").alias("letter_code"), F.col("size").alias("_other")), "letter_code")
              .withColumn("similarity", F.col("shared_distances")
                          / (F.col("_own") + F.col("_other") - F.col("shared_distances"))))
    return (first_per_group(shared.withColumn("_far", -F.col("similarity")), ["numeric_code"],
                            order=["_far", "letter_code"], output=["letter_code", "shared_distances", "similarity"]))


def with_letter_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with numeric airport codes replaced by letter codes; a code without a match stays."""
    mapping = numeric_airport_code_mapping(flights, airports)
    columns = flights.columns
    for end in ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"):
        flights = (flights.join(mapping.select(F.col("numeric_code").alias(end), F.col("letter_code").alias("_letters")),
                                end, "left")
                   .withColumn(end, F.coalesce("_letters", end)).drop("_letters"))
    return flights.select(*columns)


def run_arrival_delay_classifier(spark: SparkSession, folder: str) -> DataFrame:
    model, scored = arrival_delay_scores(FlightTables(spark, folder).flights)
    model.write().overwrite().save(new_work_folder(spark, "arrival_delay_classifier"))
    return scored.drop("_label")


def run_arrival_delay_regression(spark: SparkSession, folder: str) -> DataFrame:
    model, scored = arrival_delay_regression(FlightTables(spark, folder).flights)
    model.write().overwrite().save(new_work_folder(spark, "arrival_delay_regression"))
    return scored


def run_cancellation_classifier(spark: SparkSession, folder: str) -> DataFrame:
    model, scored = cancellation_scores(FlightTables(spark, folder).flights)
    model.write().overwrite().save(new_work_folder(spark, "cancellation_classifier"))
    return scored


def run_airport_delay_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return airport_delay_clusters(with_letter_codes(t.flights, t.airports))


def run_daily_departures_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return daily_departures_forecast(with_letter_codes(t.flights, t.airports))


def run_numeric_airport_code_mapping(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return numeric_airport_code_mapping(t.flights, t.airports)
