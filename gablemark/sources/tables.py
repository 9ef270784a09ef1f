"""Input table schemas and helpers for loading the tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablemark.sources import storage

_HOME_SCHEMA = (
    "square_feet bigint, bedrooms bigint, bathrooms double, age double, location string, "
    "price double"
)

SCHEMAS = {
    "homes": (
        f"home_id bigint, district_id bigint, {_HOME_SCHEMA}, sold_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "home_file_lines": (
        "file_id bigint, line_no bigint, line_text string, file_name string, "
        "received_at timestamp_ntz"
    ),
    "listings": (
        f"revision_id bigint, listing_id bigint, feed string, district_id bigint, {_HOME_SCHEMA}, "
        "remarks string, withdrawn boolean, updated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "price_requests": "request_id bigint, payload string, received_at timestamp_ntz",
    "valuations": (
        "valuation_id bigint, home_id bigint, model_name string, location string, actual double, "
        "predicted double, valued_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "saved_models": (
        "model_id bigint, model_name string, saved_at timestamp_ntz, intercept double, "
        "w_square_feet double, w_bedrooms double, w_bathrooms double, w_age double, "
        "w_sqft_per_room double, w_total_rooms double, w_bed_bath_ratio double, w_is_new double, "
        "w_location_rural double, w_location_suburbs double"
    ),
    "districts": "district_id bigint, district_name string, location string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` with its declared schema."""
    path = table_path(data_dir, name)
    storage.require_path(spark, path, f"Table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
