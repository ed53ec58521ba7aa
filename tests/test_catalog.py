"""Views registered for SQL clients."""

from stratus.sources.catalog import register_views
from tests.conftest import scale_dir


def test_register_views_serves_sql(spark):
    names = register_views(spark, scale_dir("sf0.001"))
    assert "v_hourly_weather_summary" in names and "fact_weather_hourly" in names
    n = spark.sql("SELECT count(*) AS n FROM v_flight_route_summary").first().n
    direct = spark.sql("SELECT count(DISTINCT origin_iata, destination_iata) AS n FROM "
                       "(SELECT coalesce(origin_iata, '~') AS origin_iata, "
                       "coalesce(destination_iata, '~') AS destination_iata FROM flight_raw)")
    assert n == direct.first().n
