"""Character shingling, Jaccard similarity and MinHash LSH banding for lines, using DataFrame operations.

Signatures are computed with explodes and aggregations, which benefit from Spark codegen. Shingle sets
are arrays of 64-bit hashes, so the array functions can use hash tables without boxing each element.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.llm.columns import let
from orderkiln.operators.lookup import disable_broadcast

_CODE_POINT_BYTES = 4
# Lines with more characters per bin than this rarely have empty bins. Affects performance only, not the signature.
_DENSE_CHARS = 6
_BIN_MIN_HASH_SQL = "bigint(min(hash) FILTER (WHERE bin = {n}))"


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection."""

    threshold: float = 0.8
    shingle_chars: int = 8
    band_rows: int = 4
    recall: float = 0.99
    """Probability that a pair exactly at the threshold shares a band. It rises quickly above the threshold."""

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.shingle_chars, self.band_rows) > 0
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        """The minimum number of bands needed to reach the target recall."""
        miss_probability = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_probability))
            if miss_probability
            else 1
        )

    def band_keys(self, lines: DataFrame) -> DataFrame:
        """Return the `distinct_lines` with `line` replaced by its LSH `buckets`, one per band.

        The signature is a one-permutation MinHash (Shrivastava and Li, 2014): each shingle is hashed
        once and assigned to a bin, and each bin keeps its minimum hash. Empty bins are densified with
        the minimum over all shingles under a bin-specific permutation, so a single shingle does not
        dominate every band of a short line. These extra permutations are only computed for empty bins.

        All steps are keyed on `id`, so they share one shuffle, and each signature is computed once per distinct line.
        """
        deduplicated = distinct_lines(lines)
        binned = deduplicated.join(disable_broadcast(self._binned(deduplicated)), "id")
        densified = F.when(F.col("is_full"), F.col("bins")).otherwise(
            self._filled(F.col("bins"), F.col("line"))
        )
        bins = [F.get("bins", n) for n in range(self.bands * self.band_rows)]
        keys = [
            F.xxhash64(F.lit(band), *bins[band :: self.bands])
            for band in range(self.bands)
        ]
        return (
            binned.withColumn("bins", densified)
            .withColumn("buckets", F.array(*keys))
            .drop("line", "bins", "is_full")
        )

    def _binned(self, lines: DataFrame) -> DataFrame:
        """Return `id`, `bins` (the minimum hash per bin, null if empty) and `is_full` (no bin is empty)."""
        n_bins = self.bands * self.band_rows
        encoded = lines.select(
            "id", _encode_code_points(F.col("line")).alias("code_points")
        )
        starts = encoded.select(
            "*", F.explode(self._starts(F.col("code_points"))).alias("start")
        )
        hashed = starts.select(
            "id",
            F.hash(self._shingle_at(F.col("code_points"), F.col("start"))).alias(
                "hash"
            ),
        )
        min_hash_exprs = [_BIN_MIN_HASH_SQL.format(n=n) for n in range(n_bins)]
        bins = F.array(*map(F.expr, min_hash_exprs)).alias("bins")
        is_full = F.expr(
            " AND ".join(f"{expr} IS NOT NULL" for expr in min_hash_exprs)
        ).alias("is_full")
        # Equivalent to pmod, but avoids its branch on the sign and a null check in every aggregate.
        bin_index = F.coalesce(
            (F.col("hash").cast("long") + n_bins * 2**31) % n_bins, F.lit(0)
        )
        return hashed.withColumn("bin", bin_index).groupBy("id").agg(bins, is_full)

    def _filled(self, bins: Column, line: Column) -> Column:
        """Fill each empty bin with the line's minimum shingle hash under a bin-specific permutation."""

        def compute_min_hash(hashes: Column, seed: Column) -> Column:
            return F.array_min(
                F.transform(
                    hashes,
                    lambda value: F.shiftrightunsigned(F.xxhash64(seed, value), 1),
                )
            )

        shingle_hashes = self._hashes(line, F.hash)
        is_repetitive = F.length(line) > _DENSE_CHARS * self.bands * self.band_rows
        return let(
            F.when(is_repetitive, F.array_distinct(shingle_hashes)).otherwise(
                shingle_hashes
            ),
            lambda hashes: F.transform(
                bins,
                lambda min_hash, i: F.coalesce(min_hash, compute_min_hash(hashes, i)),
            ),
        )

    def shingles(self, line: Column) -> Column:
        """Return a line's shingle hashes, including duplicates. A line below the shingle size yields one shingle."""
        return self._hashes(line, F.xxhash64)

    def _hashes(self, line: Column, hash_fn: Callable[[Column], Column]) -> Column:
        def hash_shingles(encoded: Column) -> Column:
            return F.transform(
                self._starts(encoded),
                lambda start: hash_fn(self._shingle_at(encoded, start)),
            )

        return let(_encode_code_points(line), hash_shingles)

    def allows(self, total_size: Column, diff_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their total size and symmetric difference size."""
        num, denom = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        return total_size.cast("long") * (denom - num) >= diff_size.cast("long") * (
            denom + num
        )

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Replace `line` and `other_line` with an `is_similar` flag based on their exact Jaccard similarity."""
        shingles = self.shingles(F.col("line"))
        other_shingles = self.shingles(F.col("other_line"))
        # The empty string is never a shingle, so its position in the union gives the size of the first set.
        sentinel = F.xxhash64(F.lit(b""))
        union = F.array_distinct(F.concat(shingles, F.array(sentinel), "second"))
        with_sets = pairs.withColumn(
            "second", F.array_distinct(other_shingles)
        ).withColumn("joined", union)
        total_size = F.array_position("joined", sentinel) - 1 + F.size("second")
        union_size = F.size("joined") - 1
        compared = with_sets.withColumn(
            "is_similar", self.allows(total_size, 2 * union_size - total_size)
        )
        return compared.drop("line", "other_line", "second", "joined")

    def _starts(self, encoded: Column) -> Column:
        last_start = F.greatest(
            F.length(encoded) - (_CODE_POINT_BYTES * self.shingle_chars - 1), F.lit(1)
        )
        return F.sequence(F.lit(1), last_start, F.lit(_CODE_POINT_BYTES))

    def _shingle_at(self, encoded: Column, start: Column) -> Column:
        return F.substring(encoded, start, _CODE_POINT_BYTES * self.shingle_chars)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate on the non-null line `id`, keeping the row that sorts first by the other columns, in column order."""
    other_cols = [name for name in lines.columns if name != "id"]
    return (
        lines.groupBy("id")
        .agg(F.min(F.struct(*other_cols)).alias("first"))
        .select("id", "first.*")
    )


def _encode_code_points(line: Column) -> Column:
    """Encode as fixed-width UTF-32 so shingles can be sliced without scanning from the start of the line."""
    return F.encode(line, "UTF-32")
