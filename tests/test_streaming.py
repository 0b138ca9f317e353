"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from gridtally.sources.tables import SCHEMAS
from gridtally.streaming import aggregates
from gridtally.streaming.consumption import MonthlyReportJob
from tests.builders import (
    DEFAULT_PUBLISHED_AT,
    make_arrow_table,
    make_factor,
    make_reading,
    make_listing_entry,
)
from tests.comparing import assert_same_rows


class ManualInputStream:
    """A Parquet streaming source for one input table, fed manually by the test."""

    def __init__(self, spark, base_dir, table):
        self.table = table
        self.folder = base_dir / table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{file_index}.parquet"
        )


def restart_before_checkpoint_commit(job):
    """Write the next batch, crash before Spark commits the checkpoint, then restart the job."""
    original_store_batch = job.store_batch

    def store_and_crash(batch_df, batch_id):
        original_store_batch(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    job.store_batch = store_and_crash
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up()
    job.store_batch = original_store_batch
    job.catch_up()


def test_monthly_report_is_updated_after_each_batch(spark, tmp_path):
    readings = ManualInputStream(spark, tmp_path, "meter_readings")
    factors = ManualInputStream(spark, tmp_path, "loss_factors")
    job = MonthlyReportJob(readings.stream, factors.stream, str(tmp_path / "job"))

    def read_report():
        return {
            row.meter_id: (row.energy_or, row.factor_status)
            for row in job.read().collect()
        }

    readings.deliver(
        make_reading("0501", "a"),
        make_reading("0501", "e", "OA"),
        make_reading("0501", "idle"),
    )
    job.catch_up()
    assert read_report() == {
        "a": (None, "missing"),
        "e": (24.0, "exempt"),
        "idle": (None, "missing"),
    }

    readings.deliver(make_reading("0501", "a"), make_reading("0231", "a"))
    factors.deliver(
        make_factor("0502", "A", 2.0),
        make_factor("0502", "e", 4.0),
        make_factor("0502", None, 1.0),
    )
    restart_before_checkpoint_commit(job)
    assert read_report() == {
        "a": (24.0, "ok"),
        "e": (24.0, "exempt"),
        "idle": (None, "missing"),
    }
    assert {row.meter_id for row in job.facts.written_by(1).collect()} == {"a", "e"}

    readings.deliver(make_reading("0502", "e", None))
    factors.deliver(make_factor("0501", "A", 8.0))
    job.catch_up()
    assert read_report() == {
        "a": (24.0, "ok"),
        "e": (6.0, "ok"),
        "idle": (None, "missing"),
    }
    assert_same_rows(
        job.quarantine.read().select("reason", "copies"),
        [("reading_without_date", 1), ("factor_without_code", 1)],
    )


def test_catalog_summary_deduplicates_paths_across_batches_and_restarts(
    spark, tmp_path
):
    listing = ManualInputStream(spark, tmp_path, "file_listing")
    job = aggregates.catalog_summary(listing.stream, str(tmp_path / "job"))
    republished_at = datetime(2025, 1, 1)

    listing.deliver(make_listing_entry("aenc0502.TxF"), make_listing_entry("leeme.txt"))
    job.catch_up()
    listing.deliver(
        make_listing_entry("aenc0502.TxF", republished_at),
        make_listing_entry("aenc0501.TxF"),
    )
    restart_before_checkpoint_commit(job)

    summary_df = job.read().select("serial_range", "files", "last_published_at")
    assert_same_rows(summary_df, [("0501 - 0502", 2, republished_at)])


def test_catalog_summary_reads_a_batch_once_and_keeps_state_per_block(spark, tmp_path):
    listing = ManualInputStream(spark, tmp_path, "file_listing")
    job = aggregates.catalog_summary(listing.stream, str(tmp_path / "job"))
    daily_entries = [make_listing_entry(f"aenc05{day:02d}.TxF") for day in range(1, 32)]
    numbered_entries = [
        make_listing_entry(f"nota{serial:06d}.TxF") for serial in range(1000)
    ]
    listing.deliver(*daily_entries, *numbered_entries, *daily_entries)
    query = job.start()
    query.awaitTermination()

    (progress,) = query.recentProgress
    assert progress.numInputRows == 1062
    assert [state.numRowsTotal for state in progress.stateOperators] == [1 + 10]
    assert_same_rows(
        job.table.read().select("family", "serial_range", "files"),
        [("aenc", "0501 - 0531", 31), ("nota", "000000 - 000999", 1000)],
    )


def test_catalog_summary_recomputes_whole_families_with_irregular_serials(
    spark, tmp_path
):
    listing = ManualInputStream(spark, tmp_path, "file_listing")
    job = aggregates.catalog_summary(listing.stream, str(tmp_path / "job"))
    earlier_published_at = DEFAULT_PUBLISHED_AT - timedelta(days=400)

    def run_batch(*rows):
        listing.deliver(*rows)
        job.catch_up()
        return job.table.written_by(job.table.next_number() - 1).drop("agent", "period")

    assert run_batch(
        {"path": None}, {"path": ""}, make_listing_entry("aenc.TxF")
    ).isEmpty()
    expected_initial = [
        ("TxF", "aenc", "0501 - 5", 3, DEFAULT_PUBLISHED_AT),
        ("txf", "AENC", "1 - 1", 1, None),
    ]
    initial_entries = [
        make_listing_entry(f"aenc{serial}.TxF")
        for serial in ("0501", "0501", "0501_ñ", "5")
    ]
    assert_same_rows(
        run_batch(*initial_entries, make_listing_entry("AENC1.txf", None)),
        expected_initial,
    )
    expected_updated = [("TxF", "aenc", "05 - 5", 4, DEFAULT_PUBLISHED_AT)]
    late_entries = [
        make_listing_entry(f"aenc{serial}.TxF", earlier_published_at)
        for serial in ("05", "5")
    ]
    assert_same_rows(run_batch(*late_entries), expected_updated)
    assert_same_rows(
        job.read().drop("agent", "period"), expected_updated + expected_initial[1:]
    )


def test_complete_month_is_emitted_when_its_last_file_arrives(spark, tmp_path):
    listing = ManualInputStream(spark, tmp_path, "file_listing")
    job = aggregates.complete_months(listing.stream, str(tmp_path / "job"))
    one_day = timedelta(days=1)

    all_but_last = [make_listing_entry(f"aenc05{day:02d}.TxF") for day in range(1, 31)]
    listing.deliver(
        *all_but_last,
        make_listing_entry("aenc05r31.TxF"),
        make_listing_entry("tfroc0501.TxF"),
    )
    job.catch_up()
    assert job.read().isEmpty()

    # The second entry for the same file has an earlier timestamp, which moves `complete_at` back.
    for published_at in (
        DEFAULT_PUBLISHED_AT + 2 * one_day,
        DEFAULT_PUBLISHED_AT + one_day,
    ):
        listing.deliver(make_listing_entry("aenc0531.TxF", published_at))
        job.catch_up()
        assert_same_rows(
            job.read().select("started_at", "complete_at"),
            [(DEFAULT_PUBLISHED_AT, published_at)],
        )


def test_latest_factors_recover_from_a_crash_and_ignore_a_stale_snapshot(
    spark, tmp_path
):
    factors = ManualInputStream(spark, tmp_path, "loss_factors")
    job = aggregates.latest_factors(factors.stream, str(tmp_path / "job"))
    factors.deliver(
        make_factor("0502", "a", 2.0),
        make_factor("0502", "b", 2.0),
        make_factor("0502", "c", 2.0),
    )
    job.catch_up()
    factors.deliver(
        make_factor("0501", "a", 9.0),
        make_factor("0502", "b", 3.0),
        make_factor("0503", "c", None),
    )
    restart_before_checkpoint_commit(job)
    assert_same_rows(
        job.read().select("meter_code", "serial", "loss_factor"),
        [("a", "0502", 2.0), ("b", "0502", 3.0), ("c", "0503", None)],
    )


def test_daily_file_pairs_are_updated_across_a_crash(spark, tmp_path):
    listing = ManualInputStream(spark, tmp_path, "file_listing")
    job = aggregates.daily_file_pairs(listing.stream, str(tmp_path / "job"))
    listing.deliver(*(make_listing_entry(f"aenc050{day}.TxF") for day in (1, 2, 3)))
    job.catch_up()
    listing.deliver(
        make_listing_entry("tfroc0501.TxF", DEFAULT_PUBLISHED_AT - timedelta(hours=24)),
        make_listing_entry(
            "tfroc0502.TxF", DEFAULT_PUBLISHED_AT + timedelta(hours=24, seconds=1)
        ),
        make_listing_entry("aenc0502.TxF", DEFAULT_PUBLISHED_AT + timedelta(hours=24)),
        make_listing_entry("tfroc0504.TxF"),
    )
    restart_before_checkpoint_commit(job)
    assert_same_rows(
        job.read().select("serial", "status"),
        [
            ("0501", "paired"),
            ("0502", "late"),
            ("0503", "no_factors"),
            ("0504", "no_readings"),
        ],
    )
