"""Exact and near-duplicate line removal using only DataFrame operations.

Distinct lines are bucketed with MinHash LSH. Only the connected components matter, so a bucket is
never expanded into all its pairs. Each line is first verified against its hub, the best-connected line
it shares a bucket with, which resolves a near-duplicate cluster with one comparison per line. Lines in
the same bucket that remain unconnected are then compared, so every candidate edge is covered.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.llm.columns import let
from orderkiln.llm.minhash import LineSimilarityConfig, distinct_lines
from orderkiln.llm.pairs import tiled_join
from orderkiln.llm.tables import materialise
from orderkiln.llm.union_find import find_component_roots
from orderkiln.operators.bitsets import BloomFilter
from orderkiln.operators.lookup import disable_broadcast

_WHITESPACE = " \t\x0b\x0c\r"
_POSITION_COLUMNS = ("doc_id", "row_key", "line_no")
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(32)]


def dedup_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Deduplicate the lines of `text` across all rows, keeping the first line of each near-duplicate cluster.

    Lines are split on line feeds and trimmed for comparison; line and shingle equality is based on
    64-bit hashes. The first line is chosen by `doc_id` (nulls first), then by line number. Blank lines
    are always kept, and null and empty texts are unchanged. Rows with the same `doc_id` and `text`
    count as one document and get the same result.

    Adds or replaces `n_lines_kept` and `n_lines_removed`, both of which exclude blank lines.
    No rows are dropped, and all other columns pass through.
    """
    lines = _explode_lines(docs)
    signatures = materialise(config.band_keys(lines))
    members = _get_bucket_members(signatures)
    connectivity = materialise(members.groupBy("id").agg(F.sum("count").alias("reach")))

    # Few lines share a bucket, so re-reading those is cheaper than materialising the text of every line.
    candidates = materialise(
        distinct_lines(BloomFilter(connectivity, "id").narrow(lines, "id")).join(
            connectivity, "id"
        )
    )
    representatives = (
        candidates.join(
            find_component_roots(_find_verified_edges(candidates, members, config)),
            "id",
            "left",
        )
        .groupBy(F.coalesce("root", "id"))
        .agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("first"))
    )
    singletons = signatures.join(connectivity, "id", "left_anti")
    return _filter_lines(
        docs,
        representatives.select("first.*").union(singletons.select(*_POSITION_COLUMNS)),
    )


def _row_key(doc_id_col: str = "doc_id", text_col: str = "text") -> Column:
    return F.xxhash64(doc_id_col, text_col)


def _trim_line(line: Column) -> Column:
    """Trim whitespace. Few lines need it, so run a much cheaper check on the first and last bytes beforehand."""
    needs_trim = [
        F.substring(line.cast("binary"), pos, 1) <= F.lit(b" ") for pos in (1, -1)
    ]
    return F.when(
        needs_trim[0] | needs_trim[1], F.btrim(line, F.lit(_WHITESPACE))
    ).otherwise(line)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its position, trimmed text and hash `id`."""
    keyed = docs.select("doc_id", _row_key().alias("row_key"), "text")
    lines = keyed.select(
        "doc_id",
        "row_key",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    non_blank = lines.withColumn("line", _trim_line(F.col("line"))).where(
        F.col("line") != ""
    )
    return non_blank.withColumn("id", F.xxhash64("line"))


def _filter_lines(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Rewrite each text to keep only blank lines and the lines at the given positions."""
    kept_line_nos = F.coalesce("line_nos", F.array().cast("array<int>"))

    def rewrite_doc(lines: Column) -> Column:
        blank_line_nos = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_trim_line(line) == "", i))
        )
        return let(
            F.sort_array(F.concat(kept_line_nos, blank_line_nos)),
            lambda line_nos: F.col("doc")
            .withField(
                "text", F.array_join(F.transform(line_nos, lambda i: lines[i]), "\n")
            )
            .withField("n_lines_kept", F.size(kept_line_nos).cast("long"))
            .withField(
                "n_lines_removed",
                F.zeroifnull(F.array_size(lines) - F.array_size(line_nos)).cast("long"),
            ),
        )

    line_nos_by_doc = positions.groupBy("doc_id", "row_key").agg(
        F.collect_list("line_no").alias("line_nos")
    )
    condition = [
        F.col("doc.doc_id").eqNullSafe(F.col("doc_id")),
        _row_key("doc.doc_id", "doc.text") == F.col("row_key"),
    ]
    joined = docs.select(F.struct("*").alias("doc")).join(
        disable_broadcast(line_nos_by_doc), condition, "left"
    )
    return joined.select(
        F.inline(F.transform(F.array(F.split("doc.text", "\n")), rewrite_doc))
    )


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return `id`, `bucket` and the bucket's distinct line `count` for buckets with more than one line."""
    exploded = signatures.select("id", F.explode_outer("buckets").alias("bucket"))
    shared_buckets = materialise(
        exploded.groupBy("bucket").count().where(F.col("count") > 1)
    )
    return materialise(
        BloomFilter(shared_buckets, "bucket")
        .narrow(exploded, "bucket")
        .join(shared_buckets, "bucket")
    )


def _find_verified_edges(
    candidates: DataFrame, members: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return verified edges that form the same connected components as all similar pairs within buckets."""
    lines = candidates.select("id", "line")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        other_lines = lines.toDF("other", "other_line")
        line_pairs = pairs.join(disable_broadcast(other_lines), "other").join(
            disable_broadcast(lines), "id"
        )
        return materialise(config.compare(line_pairs))

    hub_pairs = verify_pairs(_assign_hubs(members, candidates.select("id", "reach")))
    remaining_pairs = verify_pairs(
        _find_remaining_candidate_pairs(members, hub_pairs, lines, config)
    )
    return (
        hub_pairs.unionByName(remaining_pairs).where("is_similar").select("id", "other")
    )


def _assign_hubs(members: DataFrame, connectivity: DataFrame) -> DataFrame:
    """Pair each line with its hub (`other`): the line in any of its buckets with the largest total bucket size."""
    bucket_hubs = materialise(
        members.join(connectivity, "id")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "id")).alias("hub"))
    )
    line_hubs = (
        members.join(bucket_hubs, "bucket")
        .groupBy("id")
        .agg(F.max("hub")["id"].alias("other"))
    )
    return line_hubs.where(F.col("id") != F.col("other"))


def _find_remaining_candidate_pairs(
    members: DataFrame,
    hub_pairs: DataFrame,
    lines: DataFrame,
    config: LineSimilarityConfig,
) -> DataFrame:
    """Return same-bucket pairs that are not connected through a hub and that pass the bitmap filter.

    Lines assigned to a bucket's leader hub are never compared with each other, so a large near-duplicate
    cluster costs its size times the number of lines outside it. The leader is the hub of a line sampled
    by hash, which most likely belongs to the largest cluster; any choice yields the same pairs.
    """
    hub = F.when(F.col("is_similar"), F.col("other")).otherwise(F.col("id"))
    with_hubs = members.join(hub_pairs, "id", "left").withColumn("hub", hub)
    is_hub_pair = F.min_by("other", "id").eqNullSafe(F.max("id")) | F.max_by(
        "other", "id"
    ).eqNullSafe(F.min("id"))
    was_compared = (F.count("*") == 2) & is_hub_pair
    is_unresolved = (F.min("hub") != F.max("hub")) & ~was_compared
    leader = F.max_by("hub", F.struct(F.col("hub") != F.col("id"), "id"))
    unresolved_buckets = (
        with_hubs.groupBy("bucket")
        .agg(is_unresolved.alias("is_open"), leader.alias("leader"))
        .where("is_open")
    )
    buckets = F.collect_list(
        F.struct("bucket", (F.col("hub") == F.col("leader")).alias("leads"))
    ).alias("buckets")
    unresolved_lines = materialise(
        with_hubs.join(materialise(unresolved_buckets), "bucket")
        .groupBy("id", "hub")
        .agg(buckets)
    )
    bitmaps = materialise(
        unresolved_lines.join(
            _build_bitmaps(lines.join(unresolved_lines, "id", "left_semi"), config),
            "id",
        )
    )
    bitmaps = bitmaps.select("*", F.inline_outer("buckets")).withColumn(
        "buckets", F.col("buckets.bucket")
    )

    # Non-nullable words and bit counts summed as doubles avoid per-word null and overflow checks in the join.
    bitmaps = bitmaps.withColumns(
        {word: F.coalesce(word, F.lit(0)) for word in _BITMAP_COLUMNS}
    )
    hamming_distances = [
        F.bit_count(F.col(f"a.{word}").bitwiseXOR(F.col(f"b.{word}"))).cast("double")
        for word in _BITMAP_COLUMNS
    ]
    is_cross_hub = F.col("b.leads") | (F.col("a.hub") < F.col("b.hub"))
    may_be_similar = config.allows(
        F.col("a.size") + F.col("b.size"), reduce(operator.add, hamming_distances)
    )
    is_first_shared_bucket = F.col("a.bucket") == F.array_min(
        F.array_intersect("a.buckets", "b.buckets")
    )
    pairs = tiled_join(
        bitmaps.where(~F.col("leads")),
        bitmaps,
        "bucket",
        is_cross_hub & may_be_similar & is_first_shared_bucket,
    )
    return pairs.select("a.id", F.col("b.id").alias("other"))


def _build_bitmaps(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Build an XOR bitmap of each line's shingle set.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on
    the size of the sets' symmetric difference.
    """
    # A separate column lets codegen build the set. A non-outer explode would recompute it for an inferred filter.
    shingle_sets = lines.select(
        "id", F.array_distinct(config.shingles(F.col("line"))).alias("shingles")
    )
    shingles = shingle_sets.select("id", F.explode_outer("shingles").alias("shingle"))
    bit_positions = shingles.select(
        "id", F.pmod("shingle", F.lit(64 * len(_BITMAP_COLUMNS))).alias("bit")
    )
    bitmap_words = [
        F.expr(
            f"coalesce(bit_xor(shiftleft(1L, bit & 63)) FILTER (WHERE shiftright(bit, 6) = {n}), 0) AS {name}"
        )
        for n, name in enumerate(_BITMAP_COLUMNS)
    ]
    return bit_positions.groupBy("id").agg(F.count("*").alias("size"), *bitmap_words)
