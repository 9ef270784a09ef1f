"""Queries that backfill a streaming job from a stored table and return the job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablemark.models.catalog import get_latest_model
from gablemark.models.design import filter_trainable_rows
from gablemark.models.price_model import PriceModel
from gablemark.plans.results import QueryResult, model_query
from gablemark.settings import HOME_COLUMNS
from gablemark.sources.tables import load_table
from gablemark.sources.workspace import new_run_dir
from gablemark.streaming import listings, monitors
from gablemark.streaming.inputs import replay_table
from gablemark.streaming.refit import refit_ridge

SCORED_LISTING_SCHEMA = "listing_id bigint, revision_id bigint, location string, price double, predicted_price double"


def stream_ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listing revisions that pass validation, deduplicating redeliveries."""
    run_dir = new_run_dir(spark, "listing_ingest")
    job = listings.ingest_revisions(
        replay_table(spark, data_dir, "listings", run_dir), run_dir
    )
    return job.result().select(
        "revision_id", "listing_id", "feed", *HOME_COLUMNS, "withdrawn"
    )


def stream_validation_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation results by listing feed and month."""
    run_dir = new_run_dir(spark, "feed_monitor")
    revisions = replay_table(spark, data_dir, "listings", run_dir)
    return monitors.monitor_feeds(revisions, run_dir).result()


@model_query(
    "revision_id bigint, listing_id bigint, predicted_price double, prediction_confidence string"
)
def stream_score_listings(spark: SparkSession, data_dir: str) -> QueryResult:
    """Fit and save a ridge model on sales, then reload it to score streaming listing revisions."""
    run_dir = new_run_dir(spark, "listing_scoring")
    sales = filter_trainable_rows(load_table(spark, data_dir, "homes"))
    model_path = PriceModel.fit("Ridge", sales).save(spark, f"{run_dir}/models")
    revisions = replay_table(spark, data_dir, "listings", run_dir)
    return listings.score_revisions(
        revisions, PriceModel.load(spark, model_path), run_dir
    ).result()


@model_query(SCORED_LISTING_SCHEMA)
def upsert_listing_scores(spark: SparkSession, data_dir: str) -> QueryResult:
    """Return active listings with their predicted prices, upserted per micro-batch."""
    _, model = get_latest_model(load_table(spark, data_dir, "saved_models"))
    run_dir = new_run_dir(spark, "listing_prices")
    revisions = replay_table(spark, data_dir, "listings", run_dir)
    return listings.track_prices(revisions, model, run_dir).result()


@model_query(f"{SCORED_LISTING_SCHEMA}, deviation double")
def stream_review_queue(spark: SparkSession, data_dir: str) -> QueryResult:
    """Return current listings priced more than the review threshold away from the prediction."""
    _, model = get_latest_model(load_table(spark, data_dir, "saved_models"))
    run_dir = new_run_dir(spark, "review_queue")
    revisions = replay_table(spark, data_dir, "listings", run_dir)
    return listings.track_review_queue(revisions, model, run_dir).result()


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly bias, error metrics and review counts by model and location."""
    run_dir = new_run_dir(spark, "error_monitor")
    valuations = replay_table(spark, data_dir, "valuations", run_dir)
    return monitors.monitor_errors(valuations, run_dir).result()


def stream_refit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the ridge model after each micro-batch of sales and return the final coefficients."""
    run_dir = new_run_dir(spark, "ridge_refit")
    return refit_ridge(
        replay_table(spark, data_dir, "homes", run_dir), run_dir
    ).result()
