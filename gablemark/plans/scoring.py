"""Queries for scoring listings, files, requests and sales with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gablemark.functions.numeric import is_finite
from gablemark.jobs.prepare import build_processed_table
from gablemark.jobs.score import score_files, score_table, write_scores
from gablemark.jobs.train import train_model
from gablemark.models import scoring
from gablemark.models.catalog import backtest, get_latest_model
from gablemark.models.design import filter_trainable_rows
from gablemark.models.explanations import with_value_factors
from gablemark.models.linear import compute_total_moments, solve_least_squares
from gablemark.operators.listings import (
    REVISION_ORDER,
    get_top_discounts,
    get_current_listings,
)
from gablemark.operators.validation import split_by_validity
from gablemark.plans.results import QueryResult, model_query
from gablemark.settings import CANDIDATE_MODELS, HOME_COLUMNS, HOME_RULES
from gablemark.sources.files import repartition_small_input
from gablemark.sources.tables import load_table, table_path
from gablemark.sources.workspace import new_run_dir

PREDICTION_SCHEMA = "predicted_price double, prediction_confidence string"


@model_query(
    f"revision_id bigint, square_feet bigint, location string, {PREDICTION_SCHEMA}"
)
def score_listings_batch(spark: SparkSession, data_dir: str) -> QueryResult:
    """Train a gradient boosting model on all processed sales and write listing predictions.

    The model is saved and reloaded before scoring.
    """
    run_dir = new_run_dir(spark, "batch_scoring")
    processed_path = f"{run_dir}/processed"
    model_dir = f"{run_dir}/models"
    build_processed_table(spark, table_path(data_dir, "homes"), processed_path)
    model_path = train_model(
        spark, processed_path, model_dir, "GradientBoosting", hold_out=False
    )
    return score_table(spark, table_path(data_dir, "listings"), model_path, run_dir)


@model_query(
    f"home_id bigint, location string, price double, model_id bigint, {PREDICTION_SCHEMA}"
)
def score_processed_homes(spark: SparkSession, data_dir: str) -> QueryResult:
    """Score the processed table with the latest saved model, using its precomputed features."""
    model_id, model = get_latest_model(load_table(spark, data_dir, "saved_models"))
    run_dir = new_run_dir(spark, "processed_scoring")
    processed = build_processed_table(
        spark, table_path(data_dir, "homes"), f"{run_dir}/processed"
    )
    return write_scores(model, _with_model_id(processed, model_id), run_dir)


@model_query(
    f"revision_id bigint, listing_id bigint, model_id bigint, {PREDICTION_SCHEMA}"
)
def score_with_latest_model(spark: SparkSession, data_dir: str) -> QueryResult:
    """Score all listing rows with the latest saved model; unscorable rows get null predictions."""
    model_id, model = get_latest_model(load_table(spark, data_dir, "saved_models"))
    listings = load_table(spark, data_dir, "listings")
    return scoring.predict_all(model, _with_model_id(listings, model_id))


def _with_model_id(df: DataFrame, model_id: int) -> DataFrame:
    return df.withColumn("model_id", lit(model_id).cast("bigint"))


@model_query(f"file_id bigint, line_no bigint, {PREDICTION_SCHEMA}")
def score_home_files(spark: SparkSession, data_dir: str) -> QueryResult:
    """Score the input CSV files, rejecting any that are missing a required column."""
    _, model = get_latest_model(load_table(spark, data_dir, "saved_models"))
    lines_path = table_path(data_dir, "home_file_lines")
    return score_files(spark, lines_path, model, new_run_dir(spark, "file_scoring"))


@model_query(
    "request_id bigint, status string, missing_fields array<string>, predicted_price double"
)
def score_price_requests(spark: SparkSession, data_dir: str) -> QueryResult:
    """Return a predicted price or a failure reason for each distinct price request."""
    _, model = get_latest_model(load_table(spark, data_dir, "saved_models"))
    requests = load_table(spark, data_dir, "price_requests").select(
        "request_id", "payload"
    )
    distinct_requests = repartition_small_input(requests.distinct(), "request_id")
    return scoring.score_requests(model, distinct_requests, "request_id", "payload")


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's error metrics on all usable sales to support model selection."""
    return backtest(
        *(load_table(spark, data_dir, name) for name in ("saved_models", "homes"))
    )


def _load_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("listing_id", *REVISION_ORDER, "withdrawn", *HOME_COLUMNS)
    return get_current_listings(
        load_table(spark, data_dir, "listings").select(*columns)
    )


@model_query(
    "listing_id bigint, revision_id bigint, location string, price double, "
    "predicted_price double, discount double, rank_no int"
)
def undervalued_listings(spark: SparkSession, data_dir: str) -> QueryResult:
    """Return the top 100 valid current listings per location by discount to predicted price."""
    _, model = get_latest_model(load_table(spark, data_dir, "saved_models"))
    valid_listings, _ = split_by_validity(
        _load_current_listings(spark, data_dir), HOME_RULES
    )
    return get_top_discounts(
        scoring.predict_all(model, valid_listings.dropna(subset="price")), "location"
    )


@model_query(
    "revision_id bigint, location string, predicted_price double, price_low double, "
    "price_high double"
)
def prediction_intervals(spark: SparkSession, data_dir: str) -> QueryResult:
    """Compute a 90% prediction interval for each scorable revision from per-location errors."""
    _, model = get_latest_model(load_table(spark, data_dir, "saved_models"))
    homes, listings = (
        load_table(spark, data_dir, name) for name in ("homes", "listings")
    )
    predictions = scoring.predict_scorable(model, listings)
    revisions = predictions.select(
        "revision_id", "location", "predicted_price"
    ).distinct()
    return scoring.with_price_range(model, revisions, homes, "location")


@model_query(
    "listing_id bigint, revision_id bigint, location string, price double, "
    "predicted_price double, price_low double, price_high double, verdict string"
)
def asking_price_verdicts(spark: SparkSession, data_dir: str) -> QueryResult:
    """Classify each valid current listing's asking price as low, fair or high for buyers.

    Listings that fail validation or have a non-positive predicted price are excluded.
    """
    _, model = get_latest_model(load_table(spark, data_dir, "saved_models"))
    valid_listings, _ = split_by_validity(
        _load_current_listings(spark, data_dir).filter(is_finite("price")), HOME_RULES
    )
    predictions = scoring.predict_scorable(model, valid_listings).filter(
        "predicted_price > 0"
    )
    sales = load_table(spark, data_dir, "homes")
    return scoring.with_price_verdict(
        scoring.with_price_range(model, predictions, sales, "location")
    )


@model_query(
    "listing_id bigint, revision_id bigint, typical_price double, size_value double, "
    "rooms_value double, age_value double, location_value double, predicted_price double"
)
def listing_value_factors(spark: SparkSession, data_dir: str) -> QueryResult:
    """Break down each current listing's predicted price into feature contributions for sellers.

    Contributions are grouped into size, rooms, age and location.
    """
    moments = compute_total_moments(
        filter_trainable_rows(load_table(spark, data_dir, "homes"))
    )
    model = solve_least_squares(moments, alpha=CANDIDATE_MODELS["Ridge"].alpha)
    contributions = with_value_factors(
        _load_current_listings(spark, data_dir), model, moments
    )
    return model.predict(contributions, "predicted_price")
