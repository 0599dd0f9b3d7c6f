"""Set membership tests that broadcast a bitset to avoid shuffling wide rows.

A bitset is a materialized table of blocks of 64-bit words. It is built by an aggregation and then
broadcast. Its size is capped at about `MAX_BYTES`, regardless of the row count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.runtime.scratch import materialize
from orderkiln.runtime.session import get_conf_bytes

MAX_BYTES = 32 * 2**20

_BLOCK_SHIFT = 4
_BLOCK_WORDS = 2**_BLOCK_SHIFT
_WORD_SHIFT = 6
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MAY_MATCH = "_may_match"


class BloomFilter:
    """A Bloom filter over a column, for pre-filtering an exact join. Null is treated as a regular value.

    The false positive rate is about 0.5%, and rises once the filter reaches `MAX_BYTES`.
    """

    def __init__(self, keys_df: DataFrame, name: str):
        self._kind = keys_df.schema[name].dataType
        self._blocks = None
        if _is_broadcast_enabled(keys_df):
            self._words = min(keys_df.count() // _KEYS_PER_WORD + 1, MAX_BYTES // 8)
            self._blocks = _build_bitset_blocks(keys_df, *self._place(name))

    def narrow(self, rows: DataFrame, name: str) -> DataFrame:
        """Return the rows whose value in column `name` matches a key, plus any false positives."""
        return self._tested(rows, name).where(_MAY_MATCH).drop(_MAY_MATCH)

    def strangers(self, rows: DataFrame, name: str) -> DataFrame:
        """Return the rows that definitely match no key. This is the complement of `narrow`."""
        return self._tested(rows, name).where(~F.col(_MAY_MATCH)).drop(_MAY_MATCH)

    def _tested(self, rows: DataFrame, name: str) -> DataFrame:
        if self._blocks is None:
            return rows.withColumn(_MAY_MATCH, F.lit(True))
        return _flag_bitset_matches(rows, self._blocks, *self._place(name), _MAY_MATCH)

    def _place(self, name: str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(F.col(name).cast(self._kind))
        masks = [
            _bit_mask(F.shiftright(key_hash, _WORD_SHIFT * n))
            for n in range(_BITS_PER_KEY)
        ]
        word_index = (
            F.shiftrightunsigned(key_hash, _WORD_SHIFT * _BITS_PER_KEY) % self._words
        )
        return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def positions_fit_bitset(rows: DataFrame, position: str) -> bool:
    """Return whether an integer column's bitset is small enough for `flag_positions` and broadcast is enabled."""
    block_count = F.approx_count_distinct(
        F.shiftright(position, _WORD_SHIFT + _BLOCK_SHIFT)
    )
    return (
        _is_broadcast_enabled(rows)
        and rows.agg(block_count).first()[0] * _BLOCK_WORDS * 8 <= MAX_BYTES
    )


def flag_positions(
    rows: DataFrame, chosen: DataFrame, position: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true exactly where a row's position appears in `chosen`. Nulls never match."""
    bit_location = F.shiftright(position, _WORD_SHIFT), _bit_mask(F.col(position))
    return _flag_bitset_matches(
        rows, _build_bitset_blocks(chosen, *bit_location), *bit_location, flag_col
    )


def _is_broadcast_enabled(rows: DataFrame) -> bool:
    return (
        get_conf_bytes(rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold") >= 0
    )


def _bit_mask(number: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )


def _block_and_slot(word_index: Column) -> tuple[Column, Column]:
    return F.shiftright(word_index, _BLOCK_SHIFT), word_index.bitwiseAND(
        _BLOCK_WORDS - 1
    ).cast("int")


def _build_bitset_blocks(
    rows: DataFrame, word_index: Column, mask: Column
) -> DataFrame:
    """Build the bitset blocks by ORing each row's `mask` into the word at `word_index`."""
    masks_df = rows.select(*_block_and_slot(word_index), mask).toDF(
        "_block", "slot", "bits"
    )
    words_sql = ", ".join(
        f"bit_or(if(slot = {slot}, bits, 0L))" for slot in range(_BLOCK_WORDS)
    )
    return materialize(
        masks_df.groupBy("_block").agg(F.expr(f"array({words_sql}) AS _words"))
    )


def _flag_bitset_matches(
    rows: DataFrame,
    blocks_df: DataFrame,
    word_index: Column,
    mask: Column,
    flag_col: str,
) -> DataFrame:
    block, slot = _block_and_slot(word_index)
    missing_bits = F.bitwise_not(F.get("_words", slot)).bitwiseAND(mask)
    joined_df = rows.join(F.broadcast(blocks_df), block == F.col("_block"), "left")
    return joined_df.withColumn(flag_col, missing_bits.eqNullSafe(0)).drop(
        "_block", "_words"
    )
