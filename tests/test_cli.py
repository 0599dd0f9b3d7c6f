"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from orderkiln.cli import main
from orderkiln.operators import kpis
from tests.orders import write_export_file, make_feed, order
from tests.support import collect_sorted


def test_load_merge_and_backfill_keep_gold_in_sync(lake, tmp_path, capsys):
    def run_command(command, *records):
        main(
            [
                *command.split(),
                "--source",
                write_export_file(tmp_path / "export.csv", *records),
                "--target",
                lake.root,
            ]
        )
        return collect_sorted(lake.gold.read()[kpis.MONTHLY], "year", kpis.REVENUE)

    initial_records = [
        "A,1/1/2021,Nova,10,0,1",
        "B,1/1/2022,Nova,20,0,1",
        '"made up to be broken',
    ]
    assert run_command("run --run-id 1 --reader by-line", *initial_records) == [
        (2021, 10),
        (2022, 20),
    ]
    assert json.loads(capsys.readouterr().out)["silver"] == 2
    assert lake.quarantine.read().count() == 1
    assert run_command("merge --run-id 2", "A,1/1/2021,Nova,15,0,1") == [
        (2021, 15),
        (2022, 20),
    ]
    assert run_command("merge --run-id 3", "Z,1/1/2021,Nova,99,0,1") == [
        (2021, 114),
        (2022, 20),
    ]
    main(["undo", "--run-id", "4", "--target", lake.root])
    assert collect_sorted(lake.gold.read()[kpis.MONTHLY], "year", kpis.REVENUE) == [
        (2021, 15),
        (2022, 20),
    ]
    with pytest.raises(SystemExit, match="export.csv has a bad value"):
        run_command("run --run-id 5", "A,tomorrow,Nova,15,0,1")
    backfill_command = "backfill --run-id 6 --year 2022"
    assert run_command(backfill_command, "C,1/1/2022,Nova,7,0,1") == [
        (2021, 15),
        (2022, 7),
    ]
    for stale_command in ("run --run-id 1", "merge --run-id 6"):
        with pytest.raises(ValueError, match="use a higher run id"):
            run_command(stale_command, *initial_records)
    main(["status", "--target", lake.root])
    assert "22.0000" in capsys.readouterr().out


def test_dead_letters_can_be_exported_corrected_and_recovered(spark, lake, tmp_path):
    source = write_export_file(
        tmp_path / "export.csv", "A,1/1/2021,Nova,10,0,two", "B,1/1/2021,,10,0,two"
    )
    main(["run", "--source", source, "--target", lake.root, "--run-id", "1"])
    main(["letters", "--target", lake.root, "--output", str(tmp_path / "letters")])
    exported = spark.read.csv(str(tmp_path / "letters"), header=True).collect()
    fixes = [
        f"{fix_id},{row.letter_id},units_sold,2,2026-02-03T09:30:00"
        for fix_id, row in enumerate(exported)
    ]
    (tmp_path / "fixes.csv").write_text(
        "\n".join(["fix_id,letter_id,column_name,new_value,fixed_at", *fixes])
    )
    for run_id in ("2", "3"):
        main(
            [
                "recover",
                "--source",
                str(tmp_path / "fixes.csv"),
                "--target",
                lake.root,
                "--run-id",
                run_id,
            ]
        )
        assert collect_sorted(lake.gold.read()[kpis.BRAND]) == [
            ("Nova", 20, 2, 1, None)
        ]
    assert collect_sorted(
        lake.dead_letters.read().where("run_id = 2"), "order_id", "units_sold"
    ) == [("B", "2")]


def test_run_can_read_but_not_overwrite_streamed_bronze(lake, tmp_path):
    source = write_export_file(
        tmp_path / "drop" / "export.csv", "A,1/1/2021,Nova,10,0,3"
    )
    main(["watch", "--source", str(tmp_path / "drop"), "--target", lake.root])
    main(["status", "--target", lake.root])
    main(["run", "--target", lake.root, "--run-id", "1"])
    assert collect_sorted(lake.gold.read()[kpis.BRAND]) == [("Nova", 30, 3, 1, None)]
    with pytest.raises(ValueError, match="written by the arrival stream"):
        main(["run", "--source", source, "--target", lake.root, "--run-id", "2"])


def test_streams_share_a_target_unless_they_write_the_same_table(spark, lake, tmp_path):
    make_feed(spark, order("A"), order("B", brand="N/A")).write.parquet(
        str(tmp_path / "orders")
    )
    path_args = ["--source", str(tmp_path / "orders"), "--target", lake.root]
    main(["stream", "route", *path_args])
    main(["stream", "gold", *path_args])
    with pytest.raises(ValueError, match="written by the routing stream"):
        main(["stream", "latest", *path_args])
    assert collect_sorted(lake.silver.read(), "order_id") == [("A",)]
    assert collect_sorted(lake.gold.read()[kpis.BRAND]) == [("Alpha", 100, 1, 1, 4)]


def test_query_writes_full_result(spark, small_data, tmp_path):
    main(
        [
            "query",
            "run_row_counts",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
