"""Expressions that parse missing values, numbers and dates from raw strings without raising on bad input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Missing-value markers found in exports, matched exactly. The first is the empty string.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MANTISSA = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_ZERO_WITH_EXPONENT = r"[0.]++[eE]"
_DAY_FIRST_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}\z"


def _build_number_pattern(unsigned_pattern: str) -> str:
    return rf"\A *+[+-]?+(?:{unsigned_pattern}) *+\z"


_NUMBER_PATTERN = _build_number_pattern(_MANTISSA + r"(?:[eE][+-]?+[0-9]++)?+")

# Spark's decimal cast treats '0e99' as an overflow and tries to expand '1e-999999999' in full. Map
# such values to zero before casting, and treat any other exponent of six or more digits as an overflow.
_CASTABLE_PATTERN = _build_number_pattern(
    rf"(?!{_ZERO_WITH_EXPONENT}){_MANTISSA}(?:[eE][+-]?+0*[0-9]{{1,5}})?"
)
_EFFECTIVE_ZERO_PATTERN = _build_number_pattern(
    rf"(?={_ZERO_WITH_EXPONENT}){_MANTISSA}[eE][+-]?+[0-9]++|{_MANTISSA}[eE]-0*+[0-9]{{6,}}"
)


def null_if_missing(column_name: str) -> Column:
    """Replace missing-value tokens in a column with null, leaving other values unchanged.

    Written as SQL because `Column.isin` makes one JVM call per token, which adds up over many columns.
    """
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return F.expr(
        f"CASE WHEN `{column_name}` NOT IN ({tokens}) THEN `{column_name}` END"
    )


def is_number(text: Column) -> Column:
    """Check whether `text` is a decimal number in ASCII digits, with optional sign, exponent and spaces."""
    return text.rlike(_NUMBER_PATTERN)


def round_and_cast(value: Column, dtype: DataType) -> Column:
    """Cast to a decimal or integer type, rounding half away from zero. Return null on overflow."""
    if isinstance(dtype, DecimalType):
        return value.try_cast(dtype)
    return value.try_cast("decimal(19,0)").try_cast(dtype)


def parse_number(text: Column, dtype: DataType) -> Column:
    """Parse a number exactly, then round and cast it to `dtype`. Return null for invalid input."""
    return round_and_cast(
        F.when(text.rlike(_CASTABLE_PATTERN), text).when(
            text.rlike(_EFFECTIVE_ZERO_PATTERN), "0"
        ),
        dtype,
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a day/month/year date such as '5/3/2021'. Return null for other formats and invalid dates."""
    day, day_and_month, year = (
        F.substring_index(text, "/", count) for count in (1, 2, -1)
    )
    iso_date = F.concat_ws("-", year, F.substring_index(day_and_month, "/", -1), day)
    return F.when(text.rlike(_DAY_FIRST_DATE), iso_date).try_cast("date")


def is_malformed_date(text: Column) -> Column:
    """Check whether `text` fails to parse as a day-first date. Nulls count as missing, not malformed."""
    return text.isNotNull() & parse_day_first_date(text).isNull()
