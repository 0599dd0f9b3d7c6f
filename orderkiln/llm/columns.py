"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates an expression at every reference, even once per element inside a lambda.
    """
    return F.get(F.transform(F.array(value), body), 0)


def hash_bucket(n_buckets: int | Column, *keys: Column | str) -> Column:
    """Assign each row to one of `n_buckets` evenly distributed buckets by hashing its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
