"""Expressions for column-level row comparison."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_flagged_names(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose flag is true, in the given order."""
    return F.concat_ws(",", *[F.when(flag, name) for name, flag in flags.items()])


def fingerprint(*columns: Column | str) -> Column:
    """Return a SHA-256 digest to shuffle instead of the full values. Nulls and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))
