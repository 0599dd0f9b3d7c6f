"""Test number, date and price handling against exact Python arithmetic, using synthetic edge cases."""

import decimal
import itertools
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderkiln.functions.dates import utc_timestamp_literal
from orderkiln.functions.naming import camel_case, snake_case
from orderkiln.functions.parsing import (
    MISSING_TOKENS,
    parse_day_first_date,
    parse_number,
    null_if_missing,
)
from orderkiln.operators.coercion import parse_source_date
from orderkiln.operators.enrichment import AMOUNT_COLUMNS, enrich
from orderkiln.schemas import INT, PERCENT, SILVER, TEXT
from tests.orders import make_feed, order
from tests.support import make_df, collect_sorted


def read(spark, expression, texts) -> dict:
    df = make_df(spark, {"text": TEXT}, [{"text": text} for text in texts])
    return dict(df.select("text", expression).collect())


def round_to_decimal(value: Decimal, scale: int, precision: int) -> Decimal | None:
    if abs(value) >= 10**precision:
        return None
    result = value.quantize(Decimal(10) ** -scale, decimal.ROUND_HALF_UP)
    return result if abs(result) < 10 ** (precision - scale) else None


def test_parse_number_matches_python_decimal_on_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("059.e-+ ", repeat=length)
    ]

    def expected(text):
        try:
            return round_to_decimal(Decimal(text), 2, 5)
        except decimal.InvalidOperation:
            return None

    assert read(spark, parse_number(F.col("text"), PERCENT), texts) == {
        text: expected(text) for text in texts
    }


def test_parse_number_handles_extreme_values_and_unsupported_formats(spark):
    zeros = [
        "0e100",
        "-0.0E99999999999",
        "1e-99999",
        "1e-999999999",
        "1e-99999999999999999999",
        "0" * 4000,
    ]
    invalid = ["1e2147483647", "1e99999999999", "9" * 4000, "2147483647.5"]
    invalid += ["1_0", "95d", "NaN", "２", "1\n", "\t1", "0..e1"]
    expected = (
        dict.fromkeys(zeros, 0)
        | dict.fromkeys(invalid)
        | {"2.5": 3, "-2.5": -3, "1e0000000002": 100}
    )
    assert read(spark, parse_number(F.col("text"), INT), expected) == expected


def test_date_parsing_accepts_only_valid_day_first_dates(spark):
    invalid = [
        "31/02/2021",
        "29/02/1900",
        "2021-03-05",
        "05/03/21",
        "5/13/2021",
        "1/1/0999",
    ]
    expected = dict.fromkeys([*invalid, "5/3/2021 ", "5/3/2021\n"]) | {
        "5/3/2021": date(2021, 3, 5),
        "29/02/2000": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    assert read(spark, parse_day_first_date(F.col("text")), expected) == expected


def test_strict_date_parsing_allows_null_and_raises_on_malformed_input(spark):
    assert collect_sorted(
        parse_source_date(make_feed(spark, order("A", order_date=None))), "order_date"
    ) == [(None,)]
    with pytest.raises(Exception, match="malformed date in order_date: 31/02/2021"):
        parse_source_date(
            make_feed(spark, order("A", order_date="31/02/2021"))
        ).collect()


def test_missing_tokens_match_exactly(spark):
    non_missing = [" ", " NA", "na", "NONE", "N/A,NA"]
    expected = dict.fromkeys(MISSING_TOKENS) | dict(zip(non_missing, non_missing))
    assert read(spark, null_if_missing("text"), expected) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.decimals("-99999999999.9999", "99999999999.9999", places=4)
            | st.decimals(0, 300, places=4),
            st.decimals("-999.99", "999.99", places=2),
            st.integers(-(2**31), 2**31 - 1) | st.integers(1, 400),
        ),
        min_size=40,
        max_size=80,
    )
)
def test_amounts_are_exact_and_rounded_once(spark, cases):
    cases = [(Decimal("19.9999"), Decimal("33.33"), 300), *cases]
    orders = [
        order("A", base_price_usd=str(p), discount_percent=str(d), units_sold=str(u))
        for p, d, u in cases
    ]
    with decimal.localcontext(prec=60):
        expected = [
            (
                row_id,
                *(
                    round_to_decimal(amount, 4, 15)
                    for amount in (
                        p * (1 - d / 100),
                        p * (1 - d / 100) * u,
                        p * d / 100,
                    )
                ),
            )
            for row_id, (p, d, u) in enumerate(cases, 1)
        ]
    assert (
        collect_sorted(enrich(make_feed(spark, *orders)), "row_id", *AMOUNT_COLUMNS)
        == expected
    )


def test_column_name_case_conversion_round_trips():
    assert camel_case("price_USD") == "priceUsd"
    assert [snake_case(camel_case(name)) for name in SILVER] == list(SILVER)


def test_timezone_aware_timestamp_is_converted_to_utc(spark):
    run_time = datetime(2026, 2, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(utc_timestamp_literal(run_time)).first()[
        0
    ] == datetime(2026, 2, 1)
