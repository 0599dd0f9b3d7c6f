"""Tests for CSV file and line parsing. The malformed and edge-case inputs are synthetic."""

import csv
import gzip
import itertools
import random

import pytest
from pyspark.sql import functions as F

from orderkiln.operators.constraints import KeyViolationError
from orderkiln.runtime.session import session_settings
from orderkiln.schemas import CORRUPT_RECORD_COLUMN, EXPORT, TEXT
from orderkiln.sources.csv_files import read_export, write_export
from orderkiln.sources.csv_lines import split_fields
from orderkiln.sources.dataset import read_feed, read_table
from tests.plain_csv import plain_records
from tests.support import make_df, collect_sorted


def test_export_round_trips_through_csv(spark, awkward_data, tmp_path):
    export_dir = str(tmp_path / "export")
    write_export(
        read_table(spark, awkward_data, "order_feed").select(*EXPORT).repartition(3),
        export_dir,
    )
    assert collect_sorted(read_export(spark, export_dir), *EXPORT) == collect_sorted(
        read_feed(spark, awkward_data), *EXPORT
    )


@pytest.mark.parametrize("split_size", ["128m", "4k"])
def test_control_character_combinations_round_trip(spark, tmp_path, split_size):
    texts = map("".join, itertools.product('",\n\r \\\x00\uffff', repeat=4))
    export_df = make_df(
        spark,
        EXPORT,
        [
            {"row_id": n, "file_name": "a", "color": text}
            for n, text in enumerate(texts)
        ],
    )
    write_export(export_df.coalesce(1), str(tmp_path / "export"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        assert collect_sorted(
            read_export(spark, str(tmp_path / "export")), *EXPORT
        ) == collect_sorted(export_df)


def test_large_multiline_file_is_split_across_partitions(spark, awkward_data, tmp_path):
    multiline_color = F.when(
        F.col("row_id") % 9 == 0, '\n"quoted",\n\n \nend\n'
    ).otherwise(F.col("color"))
    export_df = (
        read_feed(spark, awkward_data)
        .withColumn("color", multiline_color)
        .select(*EXPORT)
    )
    write_export(export_df.coalesce(1), str(tmp_path / "export"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        records = read_export(spark, str(tmp_path / "export"))
    assert records.select(F.spark_partition_id()).distinct().count() > 2
    assert collect_sorted(records, *EXPORT) == collect_sorted(export_df)


def test_splitting_preserves_row_order_and_headers_with_mixed_file_sizes(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("brand,order_id\nAlpha,first\n")
    lines = [
        "\ufefforder_id,brand",
        *[f'{n},"two\nlines"' for n in range(500)],
        "",
        "last",
    ]
    (tmp_path / "b.csv").write_bytes("\r\n".join(lines).encode())
    unsplit_rows = collect_sorted(read_export(spark, str(tmp_path)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        split_rows = collect_sorted(read_export(spark, str(tmp_path)))
    assert len(unsplit_rows) == 502
    assert split_rows == unsplit_rows


@pytest.mark.parametrize("split_size", ["128m", "7"])
def test_every_record_is_parsed_or_flagged_as_corrupt(spark, tmp_path, split_size):
    text = 'order_id,color\nA,Boot 6" high\nB,89,90\r\nC,"two\r\nlines"\r\nD,x\rE,y\rF,"lost\nG,"q"\nH\nI,"never\nJ,z\n'
    (tmp_path / "a.csv").write_bytes(text.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        records = read_export(spark, str(tmp_path))
    assert collect_sorted(
        records, "row_id", "order_id", "color", CORRUPT_RECORD_COLUMN
    ) == [
        (1, "A", 'Boot 6" high', None),
        (2, None, None, "B,89,90"),
        (3, "C", "two\r\nlines", None),
        (4, "D", "x", None),
        (5, "E", "y", None),
        (6, None, None, 'F,"lost\nG,"q"'),
        (7, "H", None, None),
        (8, None, None, 'I,"never\nJ,z'),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_parsing_random_input_matches_sequential_reader(
    spark, tmp_path, broadcast_limit
):
    rng = random.Random(1)
    tokens = [*'",,ab\n\n\r', '"' + "line\n" * 150]
    texts = [
        "brand,color,size\n" + "".join(rng.choices(tokens, [99] * 8 + [1], k=3000))
        for _ in range(2)
    ]
    for file_index, text in enumerate(texts):
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
    settings = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "11",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with session_settings(spark, settings):
        records = read_export(spark, str(tmp_path / "*.csv"))
    columns = "brand", "color", "size"
    assert collect_sorted(records, "row_id", CORRUPT_RECORD_COLUMN, *columns) == [
        (
            (n, record, None, None, None)
            if isinstance(record, str)
            else (n, None, *map(record.get, columns))
        )
        for n, record in enumerate(itertools.chain(*map(plain_records, texts)), 1)
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a [1]+%.csv").write_bytes(
        '\ufefforder_id,brand,color\r\nA,"Say ""hi"", ok",NA\r\nB\r\n'.encode()
    )
    (tmp_path / "b.csv").write_text(
        "\nBrand,color,brand,order_id,color\nno,Red,Beta,C,ignored\n"
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b'order_id,color\nD,"two\nlines"\n')
    )
    (tmp_path / "empty.csv").write_text("")
    assert collect_sorted(
        read_export(spark, str(tmp_path)),
        "row_id",
        "file_name",
        "order_id",
        "brand",
        "color",
    ) == [
        (1, "a [1]+%.csv", "A", 'Say "hi", ok', None),
        (2, "a [1]+%.csv", "B", None, None),
        (3, "b.csv", "C", "Beta", "Red"),
        (4, "c.csv.gz", "D", None, "two\nlines"),
    ]


def test_row_ids_follow_line_order_across_splits(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "order_id\n" + "".join(f"{n}\n" for n in range(1, 5001))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        records = read_export(spark, str(tmp_path), multiline=False)
    assert collect_sorted(records, "row_id", "order_id") == [
        (n, str(n)) for n in range(1, 5001)
    ]


@pytest.mark.parametrize("other_id", ["first", "1"])
def test_supplied_row_id_must_be_numeric_and_unique(spark, tmp_path, other_id):
    (tmp_path / "a.csv").write_text("row_id,order_id\n1,A\n")
    (tmp_path / "b.csv").write_text(f"row_id,order_id\n{other_id},B\n")
    with pytest.raises(KeyViolationError, match="row_id"):
        read_export(spark, str(tmp_path))


def test_split_fields_matches_python_strict_csv_reader(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a",', repeat=length)
    ]
    lines.append('"' + 'long "" text, ' * 5000 + '",' + "x," * 5000)

    def parse_strict(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    df = make_df(spark, {"line": TEXT}, [{"line": line} for line in lines])
    assert dict(df.select("line", split_fields(F.col("line"))).collect()) == {
        line: parse_strict(line) for line in lines
    }
