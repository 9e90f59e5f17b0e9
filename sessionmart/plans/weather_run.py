"""The hourly weather run from the service's answers to the stored series.

Each run asks for every location and repeats a request that the service turned
down for now, so a location has one answer for each attempt.  The run lands the one
answer that counts, or an entry that says that there was none, and loads the series
from what it landed.  A location that failed thus costs no other its reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators.weather import temperature_fields
from ..sources.weather_api import DEFAULT_ATTEMPTS, UNREACHABLE
from ..streaming import weather_load

STORED, NO_ANSWER = "stored", "unreachable"


def _run_hour() -> Column:
    """The clock hour of an answer, which a time window finds faster than calendar functions."""
    return F.window("fetched_at", "1 hour").getField("start")


def counting_answers(locations: DataFrame, answers: DataFrame, attempts: int = DEFAULT_ATTEMPTS) -> DataFrame:
    """One row in the form of a landed response for each location and hourly run.

    ``answers`` holds one row for each attempt.  A run took place in each hour with
    an answer from anywhere.  The first answer that is final counts, else the last
    one tried.  Without any, ``payload_id`` is null and ``fetched_at`` the run's hour.
    """
    answers = answers.withColumn("run_hour", _run_hour())
    # One element for each hour of the calendar, however many answers there are.
    hours = answers.agg(F.collect_set("run_hour")).scalar()
    requests = locations.select("location_id", F.explode(hours).alias("run_hour"))

    request = ["location_id", "run_hour"]
    in_order = Window.partitionBy(*request).orderBy("fetched_at", "payload_id")
    final = F.coalesce((F.col("status") != 429) & ~F.col("status").between(500, 599), F.lit(False))
    # One pass over a request's attempts, in which no response is copied or compared.
    counting = answers.select(
        "*", F.row_number().over(in_order).alias("attempt"), final.alias("final"),
        F.max(final).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("answered"),
        F.lead(F.lit(True)).over(in_order).alias("repeated"),
    ).where((F.col("attempt") <= attempts) & ~F.coalesce("answered", F.lit(False))
            & (F.col("final") | F.col("repeated").isNull() | (F.col("attempt") == attempts)))
    return requests.join(counting, request, "left").select(
        "payload_id", "location_id", F.coalesce("fetched_at", "run_hour").alias("fetched_at"),
        F.coalesce("status", F.lit(UNREACHABLE)).alias("status"),
        F.coalesce("payload", F.lit(NO_ANSWER)).alias("payload")).select(*S.WEATHER_PAYLOADS.names)


def outcomes(responses: DataFrame) -> DataFrame:
    """What became of each request: the stored temperature reading, or why there is none."""
    answered, usable = F.col("payload_id").isNotNull(), F.col("reason").isNull()
    return responses.select(
        "location_id", _run_hour().alias("run_hour"), "payload_id",
        F.when(answered, F.col("status")).alias("status"),
        F.when(~answered, NO_ANSWER).otherwise(F.coalesce("reason", F.lit(STORED))).alias("outcome"),
        *[F.when(answered & usable, value).alias(name) for name, value in temperature_fields().items()])


def run(spark: SparkSession, locations: DataFrame, answers: DataFrame, work: str) -> DataFrame:
    """Land the counting answers under ``work``, load both series and the rejects from
    them alone, and return the outcome of each request."""
    counting_answers(locations, answers).write.mode("overwrite").parquet(f"{work}/landed")
    weather_load.run_weather_load(spark, f"{work}/landed", f"{work}/series", f"{work}/checkpoint")
    return outcomes(weather_load.parsed_responses(spark, f"{work}/series"))
