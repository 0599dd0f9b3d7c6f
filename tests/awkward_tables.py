"""Small test tables covering edge cases. All rows, including corrupted text, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import DecimalType, DoubleType

from orderkiln import schemas
from orderkiln.operators.rules import ORDER_RULES
from orderkiln.sources.dataset import TABLES
from tests.support import arrow_table

WAREHOUSE = {
    name: (
        DoubleType()
        if isinstance(dtype, DecimalType)
        else schemas.LONG if dtype == schemas.INT else dtype
    )
    for name, dtype in schemas.SILVER.items()
}

TYPICAL_TEXT = {
    "brand": ["Alpha", "Alpha", "Beta", "Élan"],
    "model_name": ["Racer", "Racer", "Racor", "racer ", "Trail, Wide"],
    "category": ["Running", "Gym"],
    "gender": ["Men", "Women"],
    "color": ["Red", 'Off "Chalk"'],
    "payment_method": ["Card", "Cash", "Bank Transfer"],
    "sales_channel": ["Online", "Retail Store"],
    "country": ["Avalon", "Borea"],
    "customer_income_level": ["Low", "High"],
}
EDGE_CASE_TEXT = [
    *[
        None,
        None,
        "",
        " ",
        "NA",
        "null",
        " NA",
        "alpha",
        "Alpha ",
        "Alpha\u00a0",
        "E\u0301lan",
        "ＡＬＰＨＡ",
        "👟",
        "￮",
    ],
    *[
        '"',
        '""',
        '"a"b',
        "a,b",
        "back\\",
        "#1",
        "two\nlines",
        "cr\r\nlf",
        "tab\there",
        "\ufeffmark",
        "x" * 50,
    ],
]
EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        "NaN",
        "two",
        "$120",
        "89,90",
        "1_0",
        "95d",
        "Infinity",
        "0x2",
        "２",
        "1\n",
        "\t1",
    ],
    *[
        "0",
        "-0",
        "2.5",
        "-2.5",
        "2.",
        ".5",
        "+2",
        " 3 ",
        "007",
        "1e2",
        "5E-1",
        "1e-30",
        "1e50",
        "100.004",
        "100.005",
    ],
    *[
        "-0.004",
        "-0.005",
        "9.995",
        "999.995",
        "1000",
        "2147483647",
        "2147483647.5",
        "-2147483648",
        "99999999999.9999",
    ],
    *["99999999999.99995", "19.99995", "33.33", ".", "-", "1e", "e1"],
]
EDGE_CASE_DATES = [
    None,
    "",
    "N/A",
    "5/3/2024",
    "29/02/2024",
    "01/01/1000",
    "10/10/1582",
    "31/12/9000",
]
MALFORMED_DATES = [
    "31/02/2021",
    "2021-03-05",
    "05/03/21",
    " 05/03/2021",
    "01/01/0999",
    "0/1/2021",
    "05/03/2021\n",
]
FILE_NAMES = ["a.csv", "b b.csv", "NA", "", "dir/ü=1%.csv", "_hidden", "A.csv"]
START = datetime(2024, 3, 9, 23, 30)


class TableGenerator:
    """Generate rows for each table from a single seeded random number generator."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, typical: list, edge_cases: list, edge_case_rate: float = 0.1):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical
        )

    def order_id(self) -> str | None:
        typical = [f"O{self.random.randrange(400)}"] * 2 + [
            schemas.PLACEHOLDER_ORDER_ID
        ]
        return self.pick(typical, [*EDGE_CASE_TEXT, "o1", "O1 "])

    def day(self) -> date:
        return date(2023, 11, 1) + timedelta(
            days=self.random.randrange(70) * self.random.choice([1, 7])
        )

    def time(self) -> datetime:
        return START + timedelta(
            hours=84 * self.random.randrange(12),
            microseconds=self.random.choice([0, 0, 1, -1]),
        )

    def text_order(
        self, edge_case_rate: float = 0.1, dates: list = EDGE_CASE_DATES
    ) -> dict:
        order = {
            name: self.pick(values, [*EDGE_CASE_TEXT, "y" * 256], edge_case_rate)
            for name, values in TYPICAL_TEXT.items()
        }
        order |= {
            name: self.pick(["1", "2", "4"], EDGE_CASE_NUMBERS, edge_case_rate)
            for name in schemas.NUMBERS
        }
        return order | {
            "order_id": self.order_id(),
            "order_date": self.pick([f"{self.day():%d/%m/%Y}"], dates),
        }

    def typed_order(self) -> dict:
        def pick_decimal(typical: str, edge_cases: str) -> Decimal | None:
            text = self.pick(typical.split(), [*edge_cases.split(), None])
            return text and Decimal(text)

        amounts = ("80 100 19.9999 50.01", "0 -5 0.0001 900 99999999999.9999")
        return {
            name: self.pick(values, EDGE_CASE_TEXT)
            for name, values in TYPICAL_TEXT.items()
        } | {
            "order_id": self.order_id(),
            "order_date": self.pick(
                [self.day()],
                [None, date(2024, 11, 15), date(2025, 1, 15), date(1500, 3, 1)],
            ),
            "size": pick_decimal("8 9.5 10", "-1 999.99"),
            "base_price_usd": pick_decimal(*amounts),
            "discount_percent": pick_decimal(
                "0 10 7.25 20 30 33.33", "-0.01 10.01 100 100.01 999.99"
            ),
            "final_price_usd": pick_decimal(*amounts),
            "units_sold": self.pick([1, 2, 3], [None, 0, -1, 300, 2**31 - 1, -(2**31)]),
            "revenue_usd": pick_decimal(*amounts),
            "customer_rating": pick_decimal("3 4.05 4.1 5", "0 -9.99 9.99"),
        }

    def order_feed(self) -> list[dict]:
        rows = []
        for row_id in self.random.sample(range(-50, 5000), 700):
            file_name = self.random.choice(FILE_NAMES)
            dates = MALFORMED_DATES if file_name == "A.csv" else EDGE_CASE_DATES
            order = self.text_order(0 if file_name == "a.csv" else 0.12, dates) | {
                "file_name": file_name
            }
            if rows and self.random.random() < 0.2:
                order = self.random.choice(rows) | self.random.choice(
                    [{}, {"order_id": self.order_id()}]
                )
            rows.append(order | {"row_id": row_id, "arrived_at": self.time()})
        return rows

    def csv_lines(self) -> list[dict]:
        def get_columns_except(*excluded: str) -> list[str]:
            return [name for name in schemas.SOURCE if name not in excluded]

        def format_field(value: str | None) -> str:
            text = (value or "").replace("\n", " ")
            needs_quotes = (
                "," in text or text.startswith('"') or self.random.random() < 0.1
            )
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        headers = [
            get_columns_except(),
            get_columns_except()[::-1],
            get_columns_except("brand", "discount_percent"),
            get_columns_except("order_id", "base_price_usd", "final_price_usd"),
            get_columns_except("units_sold"),
            ["Brand", "", *get_columns_except("brand"), "size", "Brand"],
            get_columns_except("order_date"),
        ]
        files = {
            "only header": [",".join(get_columns_except())],
            "blank": ["", "\r"],
            "broken header": ['"order_id,brand', "O1,Alpha"],
            "bad date": ["order_id,order_date", "O1,2021-03-05"],
        }
        for file_index, (name, header) in enumerate(zip(FILE_NAMES, headers)):
            records = [
                ",".join(map(format_field, map(self.text_order().get, header)))
                for _ in range(40)
            ]
            malformed = [
                "",
                "\r",
                "\r\r",
                " ",
                ",",
                '"open',
                '"a"b,c',
                'a"b,c',
                records[0] + ",",
                records[1][:20],
            ]
            lines = (
                [""] * (file_index % 2)
                + [
                    "\ufeff" * (file_index % 3 == 0)
                    + ",".join(map(format_field, header))
                ]
                + records
                + malformed
            )
            files[name] = [line + "\r" * (file_index == 1) for line in lines]
        # Files are interleaved: line n of every file comes before line n + 1 of any file.
        return [
            {
                "line_id": line_index * 100 + file_index,
                "file_name": name,
                "arrived_at": START
                + timedelta(days=min(file_index, 8), seconds=line_index % 3),
                "line_text": line,
            }
            for file_index, (name, lines) in enumerate(files.items())
            for line_index, line in enumerate(lines)
        ]

    def silver_orders(self) -> list[dict]:
        orders = {
            order["order_id"]: order
            for order in (self.typed_order() for _ in range(900))
        }
        orders.pop(None, None)
        for order in orders.values():
            day = self.pick([order["order_date"]], [None, self.day()])
            order.update(
                year=day and day.year,
                month=self.pick([day and f"{day:%B}"], [None, "march"]),
            )
            order.update(
                day_of_week=day and f"{day:%A}",
                discount_amount=order["final_price_usd"],
            )
            order["validation_timestamp"] = self.pick(
                [START], [None, datetime(2026, 2, 1)]
            )
        return list(orders.values())

    def warehouse_orders(self, silver: list[dict]) -> list[dict]:
        overrides = [
            {"order_id": None},
            {"order_id": "gone"},
            {"brand": None},
            {"color": "any"},
            {"units_sold": 2**40},
        ]
        overrides += [
            {"revenue_usd": value}
            for value in (None, float("nan"), float("inf"), 80.00004, 80.00006)
        ]
        return [
            {
                name: float(value) if isinstance(value, Decimal) else value
                for name, value in order.items()
            }
            | self.pick([{}], overrides, 0.3)
            for order in self.random.choices(silver, k=len(silver))
        ]

    def dead_letters(self) -> list[dict]:
        order_ids = [
            self.pick([self.order_id()], ["N1", "N2", "N3"], 0.3) for _ in range(150)
        ]
        orders = [self.text_order() | {"order_id": order_id} for order_id in order_ids]
        letters = [
            self.random.choice(orders)
            | {
                "letter_id": letter_id,
                "run_id": self.random.choice([2, 3, 10]),
                "rejection_reason": self.pick(
                    [rule.reason for rule in ORDER_RULES[:2]],
                    ["", "Missing brand"],
                    0.02,
                ),
                "rejected_at": self.time(),
            }
            for letter_id in range(300)
        ]
        return letters + self.random.choices(letters, k=30) + letters[:1] * 100

    def reject_fixes(self) -> list[dict]:
        columns = [
            self.pick(list(schemas.SOURCE), [None, "Brand", "letter_id"])
            for _ in range(600)
        ]
        return [
            {
                "fix_id": fix_id,
                "letter_id": self.pick(
                    [0, *self.random.sample(range(300), 2)], [None, 999]
                ),
                "column_name": column,
                "new_value": self.text_order(0.3).get(column),
                "fixed_at": self.time(),
            }
            for fix_id, column in enumerate(columns)
        ]

    def all(self) -> dict[str, list[dict]]:
        silver = self.silver_orders()
        bronze = [
            self.typed_order() | {"row_id": row_id}
            for row_id in self.random.sample(range(9000), 500)
        ]
        return {
            "order_feed": self.order_feed(),
            "csv_lines": self.csv_lines(),
            "bronze_orders": bronze,
            "silver_orders": silver,
            "warehouse_orders": self.warehouse_orders(silver),
            "dead_letters": self.dead_letters(),
            "reject_fixes": self.reject_fixes(),
        }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables as Parquet to `data_dir` and return its path. Omitted tables are written empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), columns or WAREHOUSE),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
