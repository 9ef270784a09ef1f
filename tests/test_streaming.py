"""Tests that streaming jobs neither lose nor duplicate records across restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from gablemark.models.catalog import get_latest_model
from gablemark.models.price_model import PriceModel
from gablemark.models.scoring import predict_all
from gablemark.operators.listings import get_current_listings
from gablemark.plans import streams_sql
from gablemark.session import build_session
from gablemark.settings import Forest, Settings, TrainingSettings
from gablemark.sources.tables import load_table
from gablemark.streaming import listings, monitors, refit, running
from gablemark.streaming.inputs import read_stream, replay_table
from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    ridge,
    read_usable_homes,
    values,
)

PRICED_LISTING_COLUMNS = [
    "listing_id",
    "revision_id",
    "location",
    "price",
    "predicted_price",
]


@pytest.fixture
def model(spark, awkward_dir):
    return get_latest_model(load_table(spark, awkward_dir, "saved_models"))[1]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Return a helper that simulates a streaming job failure and restart.

    The job writes half a table, fails before committing the batch, then restarts with the rest.
    """

    def start_with_failure(stream, output_dir, store_batch, *options):
        def store_and_fail(batch_df, batch_id):
            store_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        return running.start(stream, output_dir, store_and_fail, *options)

    def run_with_restart(table_name, start_job):
        rows = awkward_tables.build_tables()[table_name]
        input_dir = tmp_path / "inbox"
        awkward_tables.write_rows(input_dir / "early.parquet", table_name, rows[::2])
        with monkeypatch.context() as patch:
            for module in (listings, monitors, refit):
                patch.setattr(module, "start", start_with_failure)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_job(read_stream(spark, str(input_dir), table_name)).result()
        awkward_tables.write_rows(input_dir / "late.parquet", table_name, rows[1::2])
        return start_job(read_stream(spark, str(input_dir), table_name)).result()

    return run_with_restart


def test_current_prices_match_sql_after_restart(
    awkward_dir, interrupted, model, output
):
    prices_df = interrupted(
        "listings", lambda df: listings.track_prices(df, model, output)
    )
    assert_matches_sql(
        prices_df.select(*PRICED_LISTING_COLUMNS),
        streams_sql.UPSERT_LISTING_SCORES,
        awkward_dir,
    )


def test_forest_streaming_predictions_match_batch(
    spark, awkward_dir, plain_sales, output
):
    settings = Settings(
        training=TrainingSettings(candidates={"Grove": Forest(3, max_depth=3)})
    )
    forest = PriceModel.fit("Grove", plain_sales, settings)
    stream = replay_table(spark, awkward_dir, "listings", output)
    streamed_df = listings.track_prices(stream, forest, output).result()
    batch_df = predict_all(
        forest, get_current_listings(load_table(spark, awkward_dir, "listings"))
    )
    price_dfs = (
        df.select("revision_id", "predicted_price") for df in (streamed_df, batch_df)
    )
    assert_same_rows(*(df.collect() for df in price_dfs))


def test_review_queue_matches_sql_after_restart(
    awkward_dir, interrupted, model, output
):
    queue_df = interrupted(
        "listings", lambda df: listings.track_review_queue(df, model, output)
    )
    entries_df = queue_df.select(*PRICED_LISTING_COLUMNS, "deviation")
    assert_matches_sql(entries_df, streams_sql.STREAM_REVIEW_QUEUE, awkward_dir)


def test_feed_validation_matches_sql_after_restart(awkward_dir, interrupted, output):
    validation_df = interrupted(
        "listings", lambda df: monitors.monitor_feeds(df, output)
    )
    assert_matches_sql(
        validation_df, streams_sql.STREAM_VALIDATION_MONITOR, awkward_dir
    )


def test_weekly_errors_match_sql_after_restart(awkward_dir, interrupted, output):
    metrics_df = interrupted(
        "valuations", lambda df: monitors.monitor_errors(df, output)
    )
    assert_matches_sql(metrics_df, streams_sql.STREAM_ERROR_MONITOR, awkward_dir)


def test_latest_refitted_model_includes_each_sale_exactly_once(
    spark, awkward_dir, interrupted, output
):
    homes = read_usable_homes(awkward_dir)
    coefficients_df = interrupted("homes", lambda df: refit.refit_ridge(df, output))
    assert set(values(coefficients_df, "n_rows")) == {len(homes)}
    saved_regressor = PriceModel.load(spark, f"{output}/models").regressor
    expected = list(ridge(homes, 1).coefficient)
    assert [*saved_regressor.coefficients, saved_regressor.intercept] == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("n_files", "batch_bytes"), [(1, 2**30), (4, 2**30), (4, 12_000)]
)
def test_replay_table_emits_all_rows_in_arrival_order(
    spark, awkward_dir, tmp_path, output, n_files, batch_bytes
):
    listings_df = load_table(spark, awkward_dir, "listings")
    batches = []
    listings_df.repartition(n_files).write.parquet(f"{tmp_path}/listings.parquet")
    stream = replay_table(
        spark, str(tmp_path), "listings", output, batch_bytes=batch_bytes
    )

    def record_arrival_times(batch_df, batch_id):
        batches.append(sorted(values(batch_df, "received_at")))

    running.start(stream, output, record_arrival_times).awaitTermination()
    assert sum(batches, []) == sorted(values(listings_df, "received_at"))
    assert len(batches) == 3 if batch_bytes == 2**30 else len(batches) > 3


def test_state_partitions_do_not_modify_session_config(
    spark, awkward_dir, output, monkeypatch
):
    stream = replay_table(spark, awkward_dir, "valuations", output)
    build_session(options={"spark.executor.memory": "3g"})
    monkeypatch.setattr(spark.conf, "set", None)
    job = monitors.monitor_errors(stream, output, state_partitions=2)
    assert job.result().sparkSession is spark
    assert job.query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
