"""Explicit schemas of every table the jobs read or write; nothing is inferred."""

from __future__ import annotations


def _schema(ddl: str) -> str:
    return ddl


# DDL text of each table, usable with ``spark.read.schema`` and
# ``spark.createDataFrame``.
TABLES: dict[str, str] = {
    # configuration
    "tracked_cities": _schema("city STRING, latitude DOUBLE, longitude DOUBLE"),
    "tracked_routes": _schema("origin_iata STRING, destination_iata STRING"),
    # landed API responses
    "weather_responses": _schema(
        "response_id BIGINT, city STRING, kind STRING, fetched_at TIMESTAMP, "
        "http_status INT, body STRING"),
    "flight_responses": _schema(
        "response_id BIGINT, airport STRING, fetched_at TIMESTAMP, http_status INT, body STRING"),
    # message feeds
    "weather_feed": _schema("seq BIGINT, published_at TIMESTAMP, value STRING"),
    "flight_feed": _schema("seq BIGINT, published_at TIMESTAMP, value STRING"),
    # staging
    "weather_raw": _schema(
        "id BIGINT, city STRING, latitude DOUBLE, longitude DOUBLE, temperature DOUBLE, "
        "windspeed DOUBLE, winddirection DOUBLE, weathercode INT, "
        "event_timestamp TIMESTAMP, inserted_at TIMESTAMP"),
    "flight_raw": _schema(
        "id BIGINT, flight_number STRING, airline STRING, origin_iata STRING, "
        "destination_iata STRING, scheduled_departure TIMESTAMP, scheduled_arrival TIMESTAMP, "
        "status STRING, queried_airport STRING, fetched_at TIMESTAMP, inserted_at TIMESTAMP"),
    "api_usage_tracker": _schema(
        "id BIGINT, provider STRING, endpoint STRING, usage_date DATE, request_count BIGINT, "
        "unit_count BIGINT, updated_at TIMESTAMP"),
    "weather_aggregates": _schema(
        "city STRING, window_start TIMESTAMP, window_end TIMESTAMP, avg_temperature DOUBLE, "
        "max_windspeed DOUBLE, dominant_weathercode INT"),
    "weather_alerts": _schema(
        "id BIGINT, city STRING, alert_type STRING, alert_message STRING, "
        "triggered_value DOUBLE, threshold_value DOUBLE, event_timestamp TIMESTAMP"),
    # warehouse
    "dim_city": _schema("city_id BIGINT, city_name STRING, latitude DOUBLE, longitude DOUBLE"),
    "dim_date": _schema(
        "date_id BIGINT, full_date DATE, year INT, month INT, day INT, day_of_week INT, "
        "is_weekend BOOLEAN"),
    "dim_airport": _schema("airport_id BIGINT, iata_code STRING"),
    "fact_weather_hourly": _schema(
        "fact_id BIGINT, city_id BIGINT, date_id BIGINT, hour INT, avg_temperature DOUBLE, "
        "avg_windspeed DOUBLE, max_windspeed DOUBLE, dominant_weathercode INT, "
        "reading_count BIGINT"),
    "fact_weather_daily": _schema(
        "fact_id BIGINT, city_id BIGINT, date_id BIGINT, min_temperature DOUBLE, "
        "max_temperature DOUBLE, avg_temperature DOUBLE, avg_windspeed DOUBLE"),
    "fact_flight_daily": _schema(
        "fact_id BIGINT, origin_airport_id BIGINT, destination_airport_id BIGINT, "
        "date_id BIGINT, airline STRING, scheduled_flights BIGINT, cancelled_flights BIGINT"),
}

# Weather message (flat JSON on the weather topic).
WEATHER_MESSAGE_KEYS = ("city", "latitude", "longitude", "temperature", "windspeed",
                        "winddirection", "weathercode", "timestamp")
# Flight sighting message: nine string fields.
FLIGHT_MESSAGE_KEYS = ("flight_number", "airline", "origin_iata", "destination_iata",
                       "scheduled_departure", "scheduled_arrival", "status",
                       "queried_airport", "fetched_at")
# Length limits of the staging columns, in code points.
WEATHER_CITY_MAX = 50
FLIGHT_FIELD_MAX = {"flight_number": 20, "airline": 100, "origin_iata": 10,
                    "destination_iata": 10, "queried_airport": 10, "status": 30}

# Constant labels under which airport-board calls are metered.
USAGE_PROVIDER = "aerodatabox"
USAGE_ENDPOINT = "flights_by_airport"
