"""Test the range rule's boundary values and parsing cost, using synthetic edge cases."""

from pyspark.sql import functions as F

from orderkiln.operators.coercion import coerce_numeric
from orderkiln.operators.rules import DISCOUNT_RANGE
from orderkiln.schemas import TEXT
from tests.support import make_df, physical_plan


def test_range_rule_boundary_values(spark):
    in_range = ["0", "-0.004", "50", "100", "100.004"]
    out_of_range = ["-0.005", "100.005", "9" * 36, "-" + "9" * 36]
    expected = (
        dict.fromkeys(in_range, False)
        | dict.fromkeys(out_of_range, True)
        | dict.fromkeys([None, "abc"])
    )
    df = make_df(
        spark,
        {"discount_percent": TEXT},
        [{"discount_percent": text} for text in expected],
    )
    assert (
        dict(df.select("discount_percent", DISCOUNT_RANGE.broken(df)).collect())
        == expected
    )


def test_range_rule_parses_value_once(spark):
    df = spark.range(1).select(F.col("id").cast(TEXT).alias("discount_percent"))
    checked_df = df.select(DISCOUNT_RANGE.broken(df).alias("is_off"))
    assert (
        physical_plan(checked_df).count("RLIKE")
        == physical_plan(coerce_numeric(df)).count("RLIKE")
        > 0
    )
