"""Named views for BI tools and ad-hoc SQL.

``register_views`` exposes the staging and warehouse tables of a folder and
the seven reporting views under their usual names in the session catalog,
so ``spark.sql("SELECT * FROM v_hourly_weather_summary")`` works.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from stratus.plans import flight_views, weather_views
from stratus.sources.schemas import TABLES
from stratus.sources.store import TableStore
from stratus.sources.tables import read_table

VIEWS = {
    "v_hourly_weather_summary": ("weather_raw", weather_views.hourly_weather_summary),
    "v_latest_weather_by_city": ("weather_raw", weather_views.latest_weather_by_city),
    "v_daily_climate_summary": ("weather_raw", weather_views.daily_climate_summary),
    "v_city_benchmarks": ("weather_raw", weather_views.city_benchmarks),
    "v_latest_flight_status": ("flight_raw", flight_views.latest_flight_status),
    "v_flight_route_summary": ("flight_raw", flight_views.flight_route_summary),
    "v_api_usage_summary": ("api_usage_tracker", flight_views.api_usage_summary),
}


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the tables present in ``tables_dir`` and the views over
    them as temporary views; returns the names registered."""
    names = []
    for table in TABLES:
        try:
            df = read_table(spark, tables_dir, table)
        except AnalysisException:
            continue
        df.createOrReplaceTempView(table)
        names.append(table)
    for view, (source, build) in VIEWS.items():
        if source in names:
            build(spark.table(source)).createOrReplaceTempView(view)
            names.append(view)
    return names


STAR_TABLES = ["dim_city", "dim_date", "dim_airport", "fact_weather_hourly", "fact_weather_daily",
               "fact_flight_daily"]


def register_warehouse(store: TableStore) -> list[str]:
    """Register a store's star tables and the reporting views over its staging
    tables, as they stand now; returns the names."""
    for table in STAR_TABLES:
        store.read(table).createOrReplaceTempView(table)
    for view, (source, build) in VIEWS.items():
        build(store.read(source)).createOrReplaceTempView(view)
    return [*STAR_TABLES, *VIEWS]
