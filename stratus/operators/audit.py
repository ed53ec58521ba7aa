"""Integrity audit of a star schema: broken references and repeated keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _repeated(facts: DataFrame, keys: Sequence[str], id_col: str, label: str) -> DataFrame:
    """Every fact row whose ``keys`` are shared with another row.

    Counted per key, then joined back; a key repeated many times does not
    materialise pairs.
    """
    counts = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (facts.join(counts.select(*keys), list(keys), "left_semi")
            .select(F.lit(label).alias("violation"), F.col(id_col).alias("fact_id")))


def integrity_violations(facts: DataFrame, id_col: str, grain: Sequence[str],
                         references: Mapping[str, tuple[str, DataFrame, str]],
                         row_checks: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per violation of a fact table: ``(violation, fact_id)``.

    ``references`` maps a label to ``(fact column, dimension, dimension
    column)``: a fact whose column has no match is reported under the label.
    Facts sharing ``grain`` are ``duplicate_grain``, repeated ids
    ``duplicate_fact_id``; ``row_checks`` maps labels to conditions a row
    must satisfy (a null result counts as a violation).
    """
    parts = []
    for label, (col, dim, dim_col) in references.items():
        keys = dim.select(F.col(dim_col).alias(col)).distinct()
        parts.append(facts.join(keys, [col], "left_anti")
                     .select(F.lit(label).alias("violation"), F.col(id_col).alias("fact_id")))
    parts.append(_repeated(facts, grain, id_col, "duplicate_grain"))
    parts.append(_repeated(facts, [id_col], id_col, "duplicate_fact_id"))
    for label, ok in (row_checks or {}).items():
        parts.append(facts.where(~F.coalesce(ok, F.lit(False)))
                     .select(F.lit(label).alias("violation"), F.col(id_col).alias("fact_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_integrity_violations(facts: DataFrame, dim_city: DataFrame,
                              dim_date: DataFrame) -> DataFrame:
    """Violations of the hourly weather facts: ``missing_city``,
    ``missing_date``, ``duplicate_grain``, ``duplicate_fact_id``, ``bad_hour``."""
    return integrity_violations(
        facts, "fact_id", ["city_id", "date_id", "hour"],
        {"missing_city": ("city_id", dim_city, "city_id"),
         "missing_date": ("date_id", dim_date, "date_id")},
        {"bad_hour": F.col("hour").between(0, 23)})


def flight_star_violations(facts: DataFrame, dim_airport: DataFrame,
                           dim_date: DataFrame) -> DataFrame:
    """Violations of the daily flight facts: ``missing_origin``,
    ``missing_destination``, ``missing_date``, ``duplicate_grain``,
    ``duplicate_fact_id`` and ``negative_count``."""
    return integrity_violations(
        facts, "fact_id", ["origin_airport_id", "destination_airport_id", "date_id", "airline"],
        {"missing_origin": ("origin_airport_id", dim_airport, "airport_id"),
         "missing_destination": ("destination_airport_id", dim_airport, "airport_id"),
         "missing_date": ("date_id", dim_date, "date_id")},
        {"negative_count": (F.col("scheduled_flights") >= 0) & (F.col("cancelled_flights") >= 0)})
