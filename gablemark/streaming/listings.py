"""Streaming jobs that ingest, score and track listing revisions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from gablemark.functions.numeric import finite_or_null
from gablemark.models.design import filter_unscorable_rows
from gablemark.models.price_model import PriceModel
from gablemark.models.scoring import predict_all, predict_scorable
from gablemark.operators.listings import LISTING_KEY, REVISION_ORDER
from gablemark.operators.missing import null_nans
from gablemark.operators.validation import split_by_validity
from gablemark.session import run_concurrently
from gablemark.settings import HOME_RULES, REVIEW_THRESHOLD, ValidationRules
from gablemark.sources.files import staged
from gablemark.sources.stored_tables import BatchTable, KeyedTable, SeenKeys
from gablemark.streaming.running import StreamJob, start


def ingest_revisions(
    revisions: DataFrame,
    output_dir: str,
    rules: ValidationRules = HOME_RULES,
    interval: str | None = None,
) -> StreamJob:
    """Deduplicate revisions into ``output_dir/revisions``, quarantining invalid rows with reasons.

    Duplicates can arrive arbitrarily late, so a watermark could never evict deduplication state.
    Seen IDs are persisted instead, partitioned by the week of ``received_at``. A duplicate keeps
    its original arrival time, so each batch reads only the weeks that it has rows from.
    """
    spark = revisions.sparkSession
    accepted = BatchTable(spark, f"{output_dir}/revisions")
    quarantine = BatchTable(spark, f"{output_dir}/quarantine")
    week = trunc(col("received_at").cast("date"), "week")
    seen_ids = SeenKeys(spark, f"{output_dir}/seen", "revision_id", week)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = staged(
            seen_ids.unseen(batch_df, batch_id).dropDuplicates(["revision_id"])
        )
        valid_df, invalid_df = split_by_validity(null_nans(new_df), rules)
        writes = zip(
            (accepted, quarantine, seen_ids),
            (valid_df, invalid_df, new_df),
            strict=True,
        )
        run_concurrently(
            spark, [partial(table.append, batch_id, df) for table, df in writes]
        )

    return StreamJob(
        start(revisions, output_dir, process_batch, interval), accepted.read
    )


def score_revisions(
    revisions: DataFrame,
    model: PriceModel,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Append scored revisions to ``output_dir/scored`` and unscorable ones to ``quarantine``."""
    spark = revisions.sparkSession
    scored = BatchTable(spark, f"{output_dir}/scored")
    quarantine = BatchTable(spark, f"{output_dir}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            [
                lambda: scored.append(batch_id, predict_scorable(model, batch_df)),
                lambda: quarantine.append(
                    batch_id, filter_unscorable_rows(batch_df, model.spec)
                ),
            ],
        )

    return StreamJob(start(revisions, output_dir, process_batch, interval), scored.read)


def open_listing_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table that keeps the latest revision of each listing, regardless of arrival order."""
    return KeyedTable(spark, path, LISTING_KEY, REVISION_ORDER, removed="removed")


def build_price_changes(model: PriceModel, revisions: DataFrame) -> DataFrame:
    """Build price change records for ``open_listing_table``, marking withdrawals as deletes."""
    return predict_all(model, revisions).select(
        *LISTING_KEY,
        *REVISION_ORDER,
        "location",
        finite_or_null("price").alias("price"),
        "predicted_price",
        col("withdrawn").alias("removed"),
    )


def build_review_changes(
    model: PriceModel, revisions: DataFrame, threshold: float
) -> DataFrame:
    """Build review queue change records, marking revisions that need no review as deletes."""
    deviation = col("price") - col("predicted_price")
    needs_review = ~col("removed") & (F.abs(deviation) > threshold)
    return build_price_changes(model, revisions).withColumns(
        {"deviation": deviation, "removed": ~needs_review.eqNullSafe(True)}
    )


def track_prices(
    revisions: DataFrame,
    model: PriceModel,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the active listings and their predicted prices in ``output_dir/listings``."""
    return _start_upsert_stream(
        build_price_changes(model, revisions), output_dir, "listings", interval
    )


def track_review_queue(
    revisions: DataFrame,
    model: PriceModel,
    output_dir: str,
    interval: str | None = None,
    threshold: float = REVIEW_THRESHOLD,
) -> StreamJob:
    """Maintain listings priced more than ``threshold`` off prediction in ``output_dir/queue``."""
    return _start_upsert_stream(
        build_review_changes(model, revisions, threshold), output_dir, "queue", interval
    )


def _start_upsert_stream(
    changes: DataFrame, output_dir: str, name: str, interval: str | None
) -> StreamJob:
    table = open_listing_table(changes.sparkSession, f"{output_dir}/{name}")
    query = start(
        changes, output_dir, lambda df, batch_id: table.merge(batch_id, df), interval
    )
    return StreamJob(query, table.read)
