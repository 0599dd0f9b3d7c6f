"""Tests that wide rows are processed by JIT-compilable code in any session. The test order is synthetic."""

import pytest

from orderkiln.runtime.scratch import materialize
from orderkiln.runtime.session import compilable_stages, session_settings
from orderkiln.sources import csv_files
from tests.orders import write_export_file
from tests.support import collect_sorted

METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def without_limit(spark):
    with session_settings(spark, {METHOD_LIMIT_KEY: "8000"}):
        spark.conf.unset(METHOD_LIMIT_KEY)
        yield


def test_csv_parsing_temporarily_sets_huge_method_limit(
    spark, without_limit, tmp_path, monkeypatch
):
    observed_limits = set()

    def materialize_spy(df):
        observed_limits.add(spark.conf.get(METHOD_LIMIT_KEY))
        return materialize(df)

    monkeypatch.setattr(csv_files, "materialize", materialize_spy)
    records = csv_files.read_export(
        spark, write_export_file(tmp_path / "a.csv", "A1,05/03/2021,Nova")
    )
    assert collect_sorted(records, "order_id", "brand") == [("A1", "Nova")]
    assert (
        observed_limits == {"8000"} and spark.conf.get(METHOD_LIMIT_KEY, None) is None
    )


def test_existing_session_method_limit_is_preserved(spark):
    with session_settings(spark, {METHOD_LIMIT_KEY: "5000"}):
        with compilable_stages(spark):
            assert spark.conf.get(METHOD_LIMIT_KEY) == "5000"
        assert spark.conf.get(METHOD_LIMIT_KEY) == "5000"
