"""Explicit schemas for every layer. The library never uses schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

Columns = dict[str, DataType]

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
UTC_TIME = TimestampNTZType()
MONEY = DecimalType(15, 4)
TOTAL_MONEY = DecimalType(20, 4)
PERCENT = DecimalType(5, 2)
RATING = DecimalType(3, 2)
MEAN_UNITS = DecimalType(10, 4)

# Order export columns and their declared types, in file order.
SOURCE: Columns = {
    "order_id": VarcharType(255),
    "order_date": DATE,
    "brand": VarcharType(255),
    "model_name": VarcharType(255),
    "category": VarcharType(255),
    "gender": VarcharType(50),
    "size": DecimalType(5, 2),
    "color": VarcharType(50),
    "base_price_usd": MONEY,
    "discount_percent": PERCENT,
    "final_price_usd": MONEY,
    "units_sold": INT,
    "revenue_usd": MONEY,
    "payment_method": VarcharType(50),
    "sales_channel": VarcharType(50),
    "country": VarcharType(100),
    "customer_income_level": VarcharType(50),
    "customer_rating": RATING,
}
SOURCE_TEXT: Columns = dict.fromkeys(SOURCE, TEXT)
ORDER_DETAILS = [name for name in SOURCE if name != "order_id"]

# Types used to parse numeric columns. The discount is wider than declared, so an extreme value
# is rejected as out of range instead of overflowing to null and passing as no discount.
NUMBERS: Columns = {
    name: data_type
    for name, data_type in SOURCE.items()
    if isinstance(data_type, (DecimalType, IntegerType))
} | {"discount_percent": DecimalType(38, 2)}

# Values allowed by the data dictionary. Validation does not enforce them; audits report violations.
DOCUMENTED_VALUES = {
    "category": ("Running", "Lifestyle", "Basketball", "Training", "Gym"),
    "gender": ("Men", "Women", "Unisex"),
    "payment_method": ("Card", "Cash", "Wallet", "Bank Transfer"),
    "sales_channel": ("Retail Store", "Online"),
    "customer_income_level": ("Low", "Medium", "High"),
}
DOCUMENTED_RANGES = {
    "discount_percent": (0, 30),
    "units_sold": (1, 4),
    "customer_rating": (3, 5),
}

# The order id that a point-of-sale terminal sends while it is offline.
PLACEHOLDER_ORDER_ID = "ORD-00000000000"

EXPORT: Columns = {"row_id": LONG, "file_name": TEXT, **SOURCE_TEXT}
FEED: Columns = {
    "row_id": LONG,
    "file_name": TEXT,
    "arrived_at": UTC_TIME,
    **SOURCE_TEXT,
}
LINES: Columns = {
    "line_id": LONG,
    "file_name": TEXT,
    "arrived_at": UTC_TIME,
    "line_text": TEXT,
}
EXPORT_LINES: Columns = {"line_id": LONG, "line_text": TEXT}
FILE_REPORT: Columns = {
    "file_name": TEXT,
    "status": TEXT,
    "rows_in_file": LONG,
    "bad_rows": LONG,
    "first_bad_row_id": LONG,
    "broken_records": LONG,
}
# The column where readers store the raw text of malformed records.
CORRUPT_RECORD_COLUMN = "broken_record"

BRONZE: Columns = EXPORT | {"order_date": DATE, "ingestion_timestamp": UTC_TIME}
TYPED_BRONZE: Columns = BRONZE | SOURCE
BRONZE_BATCH: Columns = {"row_id": LONG, **SOURCE, "ingestion_timestamp": UTC_TIME}

SILVER: Columns = {
    **SOURCE,
    "year": INT,
    "month": VarcharType(20),
    "day_of_week": VarcharType(20),
    "discount_amount": MONEY,
    "validation_timestamp": UTC_TIME,
}

DEAD_LETTERS: Columns = {
    "run_id": LONG,
    **SOURCE_TEXT,
    "rejection_reason": TEXT,
    "rejected_at": UTC_TIME,
}
NUMBERED_DEAD_LETTERS: Columns = {"letter_id": LONG, **DEAD_LETTERS}
FIXES: Columns = {
    "fix_id": LONG,
    "letter_id": LONG,
    "column_name": TEXT,
    "new_value": TEXT,
    "fixed_at": UTC_TIME,
}


def to_storage_type(declared_type: DataType) -> DataType:
    """Convert a declared type to its DataFrame type, replacing varchar with an unbounded string."""
    return TEXT if isinstance(declared_type, VarcharType) else declared_type


def to_struct_type(columns: Columns) -> StructType:
    """Build a DataFrame schema from the declared columns."""
    return StructType(
        [
            StructField(name, to_storage_type(data_type))
            for name, data_type in columns.items()
        ]
    )
