"""Threshold alerts on weather readings.

A rule names a measure, a comparison and a threshold. Every reading is
checked against every rule and yields one alert per breached rule; a null
measure breaches nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    alert_type: str
    measure: str
    op: str  # one of '>', '>=', '<', '<='
    threshold: float


# Default rules: strong wind, heat, frost and thunderstorm weather codes.
DEFAULT_RULES = [
    Rule("high_wind", "windspeed", ">", 40.0),
    Rule("extreme_heat", "temperature", ">", 40.0),
    Rule("freezing", "temperature", "<", 0.0),
    Rule("thunderstorm", "weathercode", ">=", 95.0),
]

_OPS = {">": lambda a, b: a > b, ">=": lambda a, b: a >= b,
        "<": lambda a, b: a < b, "<=": lambda a, b: a <= b}


def weather_alerts(readings: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per reading and breached rule: ``id, city, alert_type,
    alert_message, triggered_value, threshold_value, event_timestamp``.

    The rules become an array of candidate structs per reading, exploded
    after dropping the ones not breached: one narrow pass, no join.
    """
    rules = rules or DEFAULT_RULES
    candidates = []
    for r in rules:
        value = F.col(r.measure).cast("double")
        breached = F.coalesce(_OPS[r.op](value, F.lit(r.threshold)), F.lit(False))
        message = F.format_string(f"{r.measure} %s {r.op} {r.threshold:g}",
                                  F.format_number(value, 1))
        candidates.append(F.when(breached, F.struct(
            F.lit(r.alert_type).alias("alert_type"), message.alias("alert_message"),
            value.alias("triggered_value"), F.lit(float(r.threshold)).alias("threshold_value"))))
    fired = F.filter(F.array(*candidates), lambda a: a.isNotNull())
    return (readings.select("id", "city", "event_timestamp", F.explode(fired).alias("_a"))
            .select("id", "city", "_a.alert_type", "_a.alert_message", "_a.triggered_value",
                    "_a.threshold_value", "event_timestamp"))


def alert_episodes(alerts: DataFrame, max_gap: timedelta = timedelta(hours=1),
                   rules: list[Rule] | None = None) -> DataFrame:
    """Join alerts of one city and type into episodes: each alert follows the one
    before by at most ``max_gap``. The peak is the smallest value for rules that
    warn of low ones, else the greatest.

    Episodes are first formed within each day and then joined over days, so a city
    with a large share of all alerts is spread over its days.
    """
    low = [rule.alert_type for rule in rules or DEFAULT_RULES if rule.op.startswith("<")]
    single = alerts.select(
        "city", "alert_type", F.to_date("event_timestamp").alias("day"), F.col("event_timestamp").alias("episode_start"),
        F.col("event_timestamp").alias("episode_end"), F.lit(1).alias("alerts"),
        F.when(F.col("alert_type").isin(low), -F.col("triggered_value")).otherwise(F.col("triggered_value")).alias("height"))
    daily = _joined(single, ["city", "alert_type", "day"], max_gap)
    return _joined(daily, ["city", "alert_type"], max_gap).select(
        "city", "alert_type", "episode_start", "episode_end", "alerts",
        F.when(F.col("alert_type").isin(low), -F.col("height")).otherwise(F.col("height")).alias("peak_value"))


def _joined(episodes: DataFrame, keys: list[str], max_gap: timedelta) -> DataFrame:
    """Join episodes of equal ``keys`` that are at most ``max_gap`` apart."""
    order = Window.partitionBy(*keys).orderBy("episode_start", "episode_end")
    apart = F.col("episode_start") > F.lag("episode_end").over(order) + F.lit(max_gap)
    numbered = (episodes.withColumn("_first", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("_nth", F.sum("_first").over(order)))  # equal times belong together
    return (numbered.groupBy(*keys, "_nth")
            .agg(F.min("episode_start").alias("episode_start"), F.max("episode_end").alias("episode_end"),
                 F.sum("alerts").alias("alerts"), F.max("height").alias("height")))
