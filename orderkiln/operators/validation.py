"""Applying ordered quality rules. All rules are evaluated in one pass over the rows."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.functions.dates import utc_timestamp_literal
from orderkiln.operators.bitsets import positions_fit_bitset
from orderkiln.operators.dedup import (
    IS_DUPLICATE,
    get_first_positions,
    flag_duplicates_by_join,
    flag_duplicates_by_bitset,
    flag_duplicates,
)
from orderkiln.operators.rules import ORDER_RULES, ROW_LEVEL_RULES, Rule
from orderkiln.runtime.scratch import materialize

REASON_COLUMN = "rejection_reason"

_SPLIT_COLUMN = "split_side"


class ValidationResult(NamedTuple):
    """Every input row is in exactly one of the two, with its values as received."""

    valid: DataFrame
    rejected: DataFrame


def first_failed_rule(rows: DataFrame, rules: Sequence[Rule]) -> Column:
    """The number, from 1, of the first rule that a row breaks; null if it breaks none."""
    number = F.when(F.lit(False), 0)
    for place, rule in enumerate(rules, 1):
        if rule.column in rows.columns:
            number = number.when(rule.broken(rows), place)
    return number


def reason_for_rule(number: Column, rules: Sequence[Rule]) -> Column:
    """The reason of the rule with that number."""
    return F.get(F.lit([rule.reason for rule in rules]), number - 1)


def tag_rejected(rows: DataFrame, rules: Sequence[Rule] = ROW_LEVEL_RULES) -> DataFrame:
    """Add `rejection_reason`: that of the first rule broken, null for rows that pass."""
    return rows.withColumn(
        REASON_COLUMN, reason_for_rule(first_failed_rule(rows, rules), rules)
    ).drop(IS_DUPLICATE)


def tag_orders(
    rows: DataFrame, position: str = "row_id", within: Sequence[str] = ()
) -> DataFrame:
    """Tag rows under all seven order rules, looking for copies among rows equal in `within`.

    A copy is rejected even when the first row of its order is rejected too.
    """
    return tag_rejected(
        flag_duplicates(rows, [*within, "order_id"], position), ORDER_RULES
    )


def split_tagged(tagged: DataFrame, at: datetime) -> ValidationResult:
    """Separate tagged rows, stamping the rejected ones with the time of the run."""
    passed = F.col(REASON_COLUMN).isNull()
    return ValidationResult(
        tagged.where(passed).drop(REASON_COLUMN),
        tagged.where(~passed).withColumn("rejected_at", utc_timestamp_literal(at)),
    )


def materialize_split(tagged: DataFrame, at: datetime) -> ValidationResult:
    """Like `split_tagged`, but each row is computed and written once, to the folder of its side."""
    stored = materialize(
        tagged.withColumn(
            _SPLIT_COLUMN, F.nvl2(REASON_COLUMN, F.lit("rejected"), F.lit("valid"))
        ),
        _SPLIT_COLUMN,
    )
    valid, rejected = (
        stored.where(F.col(_SPLIT_COLUMN) == side).drop(_SPLIT_COLUMN)
        for side in ValidationResult._fields
    )
    return ValidationResult(
        split_tagged(valid, at).valid, split_tagged(rejected, at).rejected
    )


def split_stored_rows(
    rows: DataFrame, at: datetime, firsts: DataFrame | None = None
) -> ValidationResult:
    """`validate_split` of stored rows, for jobs that read both sides. Copies are looked for only once.

    `firsts` has the `row_id` of every row that is no copy, if more than these rows decide that. Both
    sides read the rows where they are, unless their ids are too many or too scattered for a bit set.
    """
    firsts = (
        get_first_positions(rows, ["order_id"], "row_id") if firsts is None else firsts
    )
    if positions_fit_bitset(rows, "row_id"):
        return split_tagged(
            tag_rejected(
                flag_duplicates_by_bitset(rows, firsts, "row_id"), ORDER_RULES
            ),
            at,
        )
    return materialize_split(
        tag_rejected(flag_duplicates_by_join(rows, firsts, "row_id"), ORDER_RULES), at
    )


def validate_split(
    rows: DataFrame, at: datetime, position: str = "row_id"
) -> ValidationResult:
    """Split orders into valid rows and rejected rows, each of these with one reason."""
    return split_tagged(tag_orders(rows, position), at)


def filter_by_row_rules(rows: DataFrame) -> DataFrame:
    """The rows whose own values break no rule, copies included."""
    return rows.where(first_failed_rule(rows, ROW_LEVEL_RULES).isNull())


def filter_valid_rows(rows: DataFrame, position: str = "row_id") -> DataFrame:
    """The valid side of `validate_split` alone, which need not shuffle the faulty rows."""
    return filter_by_row_rules(rows).join(
        get_first_positions(rows, ["order_id"], position), position, "left_semi"
    )


def union_rejected(rows: DataFrame, position: str = "row_id") -> DataFrame:
    """The rejects of every rule applied on its own: one row per input row and rule broken."""
    numbers = [
        F.when(rule.broken(rows), place)
        for place, rule in enumerate(ORDER_RULES, 1)
        if rule.column in rows.columns
    ]
    checked = flag_duplicates(rows, position=position).select(
        position, F.array_compact(F.array(*numbers)).alias("broken")
    )
    # An inner explode would be preceded by an inferred filter that evaluates every rule again.
    faults = checked.select(
        position, F.posexplode_outer("broken").alias("place", "rule_number")
    )
    number = F.col("rule_number")
    return faults.where(number.isNotNull()).select(
        position,
        number,
        reason_for_rule(number, ORDER_RULES).alias(REASON_COLUMN),
        (F.col("place") == 0).alias("is_first"),
    )


def run_row_counts(rows: DataFrame, position: str = "row_id") -> DataFrame:
    """Account for orders step by step: read, removed by each rule, rejected and valid.

    Only the first row of an id can break any rule but the first, so one aggregate per id suffices.
    """
    orders = rows.groupBy("order_id").agg(
        F.count("*").alias("copies"),
        F.min_by(first_failed_rule(rows, ROW_LEVEL_RULES), position).alias("fault"),
    )
    read = F.zeroifnull(F.sum("copies"))
    faults = [
        F.count_if(F.col("fault") == number)
        for number, _ in enumerate(ROW_LEVEL_RULES, 1)
    ]
    counts = orders.agg(
        read.alias("read"),
        (read - F.count_if(F.col("fault").isNull())).alias("rejected"),
        F.array(read - F.count("*"), *faults).alias("by_rule"),
    )
    left = F.col("read")
    steps = [("read", left, left)]
    for place, rule in enumerate(ORDER_RULES):
        removed = F.col("by_rule")[place]
        left = left - removed
        steps.append((rule.reason, removed, left))
    steps += [("rejected", F.col("rejected"), left), ("valid", left, left)]
    lines = [
        F.struct(
            F.lit(label).alias("label"),
            count.alias("row_count"),
            remaining.alias("rows_left"),
        )
        for label, count, remaining in steps
    ]
    numbered = counts.select(F.posexplode(F.array(*lines)).alias("step_number", "line"))
    return numbered.select("step_number", "line.*")
