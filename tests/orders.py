"""Order data and builders for hand-written test cases. All orders and their data quality issues are synthetic."""

import random
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderkiln.operators.enrichment import build_silver_rows
from orderkiln.schemas import FEED
from tests.support import make_df

EARLIER = datetime(2026, 1, 1)
NOW = datetime(2026, 2, 1)

VALID_ORDER = {
    "file_name": "a.csv",
    "arrived_at": EARLIER,
    "order_date": "05/03/2021",
    "brand": "Alpha",
    "model_name": "Racer",
    "base_price_usd": "100",
    "discount_percent": "0",
    "units_sold": "1",
    "sales_channel": "Online",
    "country": "Avalon",
    "customer_rating": "4",
}

# Twenty rows that cover every rejection reason and every pricing edge case.
EDGE_EXPORT = """\
order_id,order_date,brand,base_price_usd,discount_percent,units_sold,sales_channel,country,customer_rating
A1,05/03/2021,Nova,100,10,2,Online,USA,4.5
A1,06/03/2021,Pika,80,0,1,Online,UK,4.0
A2,07/03/2021,,80,0,1,Online,UK,4.0
A2,07/03/2021,Pika,80,0,1,Online,UK,4.0
,08/03/2021,Pika,80,0,1,Online,UK,4.0
,09/03/2021,Pika,80,0,1,Online,UK,4.0
A3,10/03/2021,Pika,80,0,,Online,UK,4.0
A4,10/03/2021,Pika,80,0,two,Online,UK,4.0
A5,10/03/2021,Pika,,0,1,Online,UK,4.0
A6,10/03/2021,Pika,80,-1,1,Online,UK,4.0
A7,10/03/2021,Pika,80,100.01,1,Online,UK,4.0
A8,15/01/2021,Pika,80,100,1,Retail Store,UK,3.0
A9,5/4/2021,Nova,60,,3,Retail Store,India,
A10,29/02/2020,Aster,50,0,-1,Online,USA,
A11,31/12/2021,Pika,19.99,33.33,3,Online,UK,4.1
A12,10/03/2021,,80,150,1,Online,UK,4.0
A13,10/03/2021,NA,80,0,1,Online,UK,4.0
A14,20/03/2021,Nova,50.01,7.25,2,Online,USA,3.8
A15,21/04/2021,Pika,40,abc,1,Retail Store,India,5.0
A16,10/03/2021,Pika,80,1000,1,Online,UK,4.0
"""


def order(order_id: str | None, **changes) -> dict:
    """Return an unparsed order with valid defaults, overridden by `changes`."""
    return VALID_ORDER | {"order_id": order_id} | changes


def make_incompressible_texts(count: int) -> list[str]:
    """Generate long strings that compress poorly, so shuffling their rows is visible in shuffle metrics."""
    return [random.Random(seed).randbytes(1000).hex() for seed in range(count)]


def assign_row_ids(orders: tuple[dict, ...] | list[dict], start: int = 1) -> list[dict]:
    """Return the orders with sequential row ids, preserving any existing `row_id`."""
    return [{"row_id": row_id} | values for row_id, values in enumerate(orders, start)]


def make_feed(spark: SparkSession, *orders: dict) -> DataFrame:
    """Build a DataFrame of the orders with the export feed schema."""
    return make_df(spark, FEED, assign_row_ids(orders))


def silver(spark: SparkSession, *orders: dict) -> DataFrame:
    """Build silver rows from the orders, as if loaded by an earlier run."""
    return build_silver_rows(make_feed(spark, *orders), EARLIER)


def write_export_file(path: Path, *records: str) -> str:
    """Write a CSV file with the header of `EDGE_EXPORT` and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([EDGE_EXPORT.splitlines()[0], *records, ""]))
    return str(path)


def list_data_files(directory: str) -> set[Path]:
    """List the Parquet files under a directory recursively. File names change when the data is rewritten."""
    return set(Path(directory).rglob("*.parquet"))
