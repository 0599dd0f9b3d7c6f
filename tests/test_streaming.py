"""Test streaming jobs across restarts and micro-batch replays."""

import os
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderkiln.operators import kpis
from orderkiln.runtime.session import session_settings
from orderkiln.schemas import FEED, FIXES, LINES, LONG, NUMBERED_DEAD_LETTERS, TEXT
from orderkiln.sources.lake import Lake
from orderkiln.sources.releases import ReleaseStore
from orderkiln.streaming import arrival, monitors, orders, snapshots, turnaround
from orderkiln.streaming.merged_table import MergedTable
from orderkiln.streaming.runner import read_parquet_stream
from tests.orders import (
    EARLIER,
    NOW,
    list_data_files,
    write_export_file,
    assign_row_ids,
    order,
)
from tests.support import arrow_table, collect_sorted


class LandingDirectory:
    """A streaming source directory that tests write to, one Parquet file at a time."""

    def __init__(self, spark, directory: Path, columns):
        directory.mkdir()
        self.folder = directory
        self.columns = columns
        self.rows_sent = 0
        self.stream = read_parquet_stream(spark, str(directory), columns)

    def send(self, *rows: dict) -> None:
        table = arrow_table(assign_row_ids(rows, self.rows_sent + 1), self.columns)
        pq.write_table(table, self.folder / "_draft")
        (self.folder / "_draft").rename(self.folder / f"{self.rows_sent}.parquet")
        self.rows_sent += len(rows)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "inbox", FEED)


def run_and_replay_last_batch(start_query, lake) -> None:
    """Run a query, delete its last checkpoint commit to simulate a crash, and restart it to replay that batch."""
    start_query().awaitTermination()
    (commits_dir,) = Path(lake.root, "checkpoints").glob("*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    replay_query = start_query()
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0].batchId == int(last_commit.name)


def test_files_are_ingested_atomically_and_exactly_once(spark, lake, tmp_path):
    landing_dir = tmp_path / "drop"
    start_query = partial(arrival.watch_folder, str(landing_dir), lake)
    write_export_file(landing_dir / "first day.csv", "A,01/01/2021", "A,02/01/2021")
    # This limit makes the query fail if file discovery reads file contents.
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        run_and_replay_last_batch(start_query, lake)
    write_export_file(landing_dir / "bad.csv", "B,01/01/2021", "C,31/02/2021")
    (landing_dir / "turned.csv").write_text("order_date,order_id\n03/01/2021,D\n")
    os.utime(landing_dir / "turned.csv", (1e9, 1e9))
    run_and_replay_last_batch(start_query, lake)
    files_before_restart = list_data_files(lake.root)
    start_query().awaitTermination()
    assert list_data_files(lake.root) == files_before_restart
    assert collect_sorted(arrival.arrival_report(lake)) == [
        ("bad.csv", "refused", 2, 0, None, None),
        ("first day.csv", "loaded", 2, 2, date(2021, 1, 1), date(2021, 1, 2)),
        ("turned.csv", "loaded", 1, 1, date(2021, 1, 3), date(2021, 1, 3)),
    ]
    assert [row.order_id for row in lake.bronze.read().orderBy("row_id").collect()] == [
        "A",
        "A",
        "D",
    ]


def test_routing_deduplicates_order_ids_across_batches(spark, lake, inbox):
    lake = Lake(spark, lake.root, trace={"row_id": LONG})
    start_query = partial(orders.route_orders, inbox.stream, lake)
    inbox.send(order("A"), order("B", brand=None), order(None))
    run_and_replay_last_batch(start_query, lake)
    inbox.send(order("A", row_id=0), order("B"), order(None), order("C"), order("C"))
    run_and_replay_last_batch(start_query, lake)
    assert collect_sorted(orders.routing_report(lake)) == [
        (0, "A", "dead_letters", "duplicate order_id", None),
        (1, "A", "silver", None, 100),
        (2, "B", "dead_letters", "missing brand", None),
        (3, None, "dead_letters", "missing order_id", None),
        (5, "B", "dead_letters", "duplicate order_id", None),
        (6, None, "dead_letters", "duplicate order_id", None),
        (7, "C", "silver", None, 100),
        (8, "C", "dead_letters", "duplicate order_id", None),
    ]


def test_gold_is_updated_after_every_batch(lake, inbox):
    start_query = partial(orders.maintain_gold, inbox.stream, lake)
    inbox.send(order("A"))
    run_and_replay_last_batch(start_query, lake)
    assert collect_sorted(lake.gold.read()[kpis.BRAND]) == [("Alpha", 100, 1, 1, 4)]
    inbox.send(order("A"), order("B", customer_rating="5", order_date="01/01/1999"))
    run_and_replay_last_batch(start_query, lake)
    assert collect_sorted(lake.gold.read()[kpis.BRAND]) == [("Alpha", 200, 2, 2, 4.5)]


def test_upsert_does_not_overwrite_newer_record_with_older(lake, inbox):
    start_query = partial(orders.maintain_latest_orders, inbox.stream, lake)
    inbox.send(order("A", arrived_at=NOW, country="New"), order("B"))
    run_and_replay_last_batch(start_query, lake)
    inbox.send(
        order("A", country="Old"),
        order("B", country=None),
        order("B", units_sold="two"),
    )
    run_and_replay_last_batch(start_query, lake)
    latest_df = orders.latest_orders_table(lake).read()
    assert collect_sorted(
        latest_df, "order_id", "row_id", "country", "sound_copies"
    ) == [("A", 1, "New", 2), ("B", 4, None, 2)]
    assert collect_sorted(lake.dead_letters.read(), "units_sold") == [("two",)]


def test_late_orders_are_counted_separately_in_their_order_week(lake, inbox):
    start_query = partial(monitors.maintain_weekly_sales, inbox.stream, lake)
    on_time_cutoff = datetime(2021, 3, 5, 23, 59) + timedelta(days=45)
    inbox.send(order("A", arrived_at=on_time_cutoff))
    run_and_replay_last_batch(start_query, lake)
    inbox.send(
        order("A"),
        order("B", arrived_at=on_time_cutoff + timedelta(minutes=1), units_sold="2"),
    )
    run_and_replay_last_batch(start_query, lake)
    assert collect_sorted(monitors.weekly_sales_table(lake).read()) == [
        (date(2021, 3, 1), "Online", 1, 100, 1, 200)
    ]


def test_polling_query_alerts_when_fault_rate_exceeds_ten_percent(lake, inbox):
    query = monitors.maintain_fault_rates(inbox.stream, lake, every="100 milliseconds")
    try:
        inbox.send(*[order("A")] * 9, order("B", units_sold=None))
        query.processAllAvailable()
        assert collect_sorted(
            monitors.fault_rates_table(lake).read(), "top_reason", "alert"
        ) == [("missing units_sold", False)]
        inbox.send(order("C", brand=None))
        query.processAllAvailable()
        assert collect_sorted(
            monitors.fault_rates_table(lake).read(), "top_reason", "alert"
        ) == [("missing brand", True)]
    finally:
        query.stop()


def test_last_valid_snapshot_is_retained(spark, lake, tmp_path):
    lake, line_source = Lake(
        spark, lake.root, trace={"file_name": TEXT}
    ), LandingDirectory(spark, tmp_path / "lines", LINES)

    def ingest_snapshot(file_name, *records):
        lines = ["order_id,brand,units_sold,base_price_usd,order_date", *records]
        file_metadata = {"file_name": file_name, "arrived_at": EARLIER}
        line_source.send(
            *[
                file_metadata
                | {"line_id": line_source.rows_sent + n, "line_text": line}
                for n, line in enumerate(lines)
            ]
        )
        run_and_replay_last_batch(
            partial(snapshots.follow_snapshots, line_source.stream, lake), lake
        )
        return (
            collect_sorted(snapshots.snapshot_report(lake)),
            lake.bronze.read().count(),
        )

    ingest_snapshot("1.csv", "A,Alpha,2,10,", "A,Alpha,1,10,")
    rejected_row = ("2.csv", "refused", 0, 0, None)
    assert ingest_snapshot("2.csv", "B,,1,10,soon") == (
        [("1.csv", "current", 1, 1, 20), rejected_row],
        2,
    )
    assert ingest_snapshot("3.csv") == (
        [
            ("1.csv", "replaced", 1, 0, None),
            rejected_row,
            ("3.csv", "current", 0, 0, None),
        ],
        0,
    )


@pytest.mark.parametrize("time", [EARLIER, datetime(1970, 1, 1)])
def test_stream_join_matches_when_fix_stream_is_far_ahead(spark, lake, tmp_path, time):
    dead_letters = LandingDirectory(spark, tmp_path / "letters", NUMBERED_DEAD_LETTERS)
    fixes = LandingDirectory(spark, tmp_path / "fixes", FIXES)
    start_query = partial(
        turnaround.match_fixes, dead_letters.stream, fixes.stream, lake
    )
    microsecond = timedelta(microseconds=1)
    week = timedelta(days=7)
    delays = [
        -microsecond,
        timedelta(0),
        timedelta(seconds=1.9),
        week,
        week + microsecond,
        week * 50,
    ]
    first, second = (
        {"letter_id": letter_id, "rejection_reason": "why", "rejected_at": time}
        for letter_id in (1, 2)
    )
    fixes.send(
        *[
            {"fix_id": fix_id, "letter_id": 1, "fixed_at": time + delay}
            for fix_id, delay in enumerate(delays)
        ]
    )
    start_query().awaitTermination()
    dead_letters.send(first, first)
    run_and_replay_last_batch(start_query, lake)
    dead_letters.send(first, second)
    start_query().awaitTermination()
    report_df = turnaround.turnaround_report(lake).select(
        "letter_id", "fix_id", "wait_seconds"
    )
    assert collect_sorted(report_df) == [
        (1, 1, 0),
        (1, 2, 1),
        (1, 3, 604800),
        (2, None, None),
    ]


def test_stream_join_matches_events_arriving_weeks_out_of_order(spark, lake, tmp_path):
    dead_letters = LandingDirectory(spark, tmp_path / "letters", NUMBERED_DEAD_LETTERS)
    fixes = LandingDirectory(spark, tmp_path / "fixes", FIXES)
    rejection_times = {1: EARLIER, 2: EARLIER, 3: NOW}
    for letter_ids, fixed_ids in [([1, 3], [2, 3]), ([2], [1])]:
        dead_letters.send(
            *[
                {
                    "letter_id": n,
                    "rejection_reason": "why",
                    "rejected_at": rejection_times[n],
                }
                for n in letter_ids
            ]
        )
        fixes.send(
            *[
                {
                    "fix_id": n,
                    "letter_id": n,
                    "fixed_at": rejection_times[n] + timedelta(days=2),
                }
                for n in fixed_ids
            ]
        )
        turnaround.match_fixes(
            dead_letters.stream, fixes.stream, lake
        ).awaitTermination()
    assert collect_sorted(turnaround.turnaround_report(lake)) == [
        (n, n, "why", 172_800) for n in rejection_times
    ]


def test_small_batches_do_not_rewrite_a_merged_table(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable(
        ReleaseStore(spark, str(tmp_path)), {"id": LONG, "n": LONG}, sum_by_id
    )
    batch_sizes = [100, 10, 10, 10, 10, 10]
    release_numbers = []
    for batch_id, size in enumerate(batch_sizes):
        table.merge(spark.range(size).withColumn("n", F.lit(1)), batch_id)
        release_numbers.append(table.releases.live().number)
        assert collect_sorted(table.read()) == [
            (key, 1 + batch_id * (key < 10)) for key in range(100)
        ]
    assert release_numbers == [1, 1, 1, 1, 2, 2]
