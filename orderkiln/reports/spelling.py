"""Detection of spelling variants that split a brand, country, channel or model across KPI groups."""

from hashlib import blake2b
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.functions.comparison import fingerprint, concat_flagged_names
from orderkiln.functions.measures import money_total
from orderkiln.operators import kpis
from orderkiln.operators.components import components_by_shared_key
from orderkiln.operators.lookup import join_lookup
from orderkiln.runtime.scratch import materialize
from orderkiln.schemas import TEXT

DIMENSIONS = ("brand", "country", "sales_channel")


def _normalize_spelling(spelling: Column) -> Column:
    """Apply NFKC, lowercase, and collapse and trim whitespace. Spark has no built-in Unicode normalization."""

    @F.pandas_udf(TEXT)
    def normalize_text(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFKC").str.lower()

    return F.trim(F.regexp_replace(normalize_text(spelling), r"[ \t\r\n]+", " "))


def _most_frequent_spelling(spelling_column: str, count_column: str) -> Column:
    return F.min_by(spelling_column, F.struct(-F.col(count_column), spelling_column))


def dimension_spelling_variants(
    silver: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS
) -> DataFrame:
    """Map variants that differ only in Unicode form, case or whitespace to a canonical spelling.

    Normalization runs on the distinct spellings rather than on every order.
    """
    totals = silver.groupBy(*dimensions).agg(
        F.count("*").alias("orders"), money_total().alias("revenue_usd")
    )
    spellings = materialize(
        totals.unpivot(
            ["orders", "revenue_usd"], list(dimensions), "column_name", "spelling"
        )
        .where(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(
            F.sum("orders").alias("total_orders"),
            money_total().alias("total_revenue_usd"),
        )
        .withColumn("folded", _normalize_spelling(F.col("spelling")))
    )
    variant_groups = spellings.groupBy("column_name", "folded").agg(
        _most_frequent_spelling("spelling", "total_orders").alias("canonical_spelling"),
        F.count("*").alias("spellings"),
    )
    variants = join_lookup(
        spellings,
        variant_groups.where(F.col("spellings") > 1),
        ["column_name", "folded"],
    )
    return variants.select(
        "column_name",
        "spelling",
        "canonical_spelling",
        "total_orders",
        "total_revenue_usd",
    )


def canonical_totals(silver: DataFrame) -> DataFrame:
    """Return the gold table totals with spelling variants merged, ready for `publish_gold`.

    Totals are additive, so they are canonicalized and re-aggregated instead of the individual orders.
    """
    spelling_lookup = dimension_spelling_variants(silver).select(
        "column_name", "spelling", "canonical_spelling"
    )
    # At most one of these dimension columns is non-null in each totals row.
    totals = kpis.aggregate_kpi_totals(silver).withColumns(
        {
            "column_name": concat_flagged_names(
                {name: F.col(name).isNotNull() for name in DIMENSIONS}
            ),
            "spelling": F.coalesce(*DIMENSIONS),
        }
    )
    canonicalized = join_lookup(
        totals, spelling_lookup, ["column_name", "spelling"], "left"
    ).withColumns(
        {
            name: F.when(
                F.col(name).isNotNull(), F.coalesce("canonical_spelling", name)
            )
            for name in DIMENSIONS
        }
    )
    return kpis.merge_totals(canonicalized)


def one_edit_keys(names: DataFrame) -> DataFrame:
    """Generate keys that two `name`s of a `brand` share if and only if their edit distance is at most 1.

    A key is the prefix and suffix around a wildcard, which either replaces a character or is
    inserted between two. A shared key implies a substitution or insertion at that position, so
    no candidate pairs need to be generated or verified. Prefixes and suffixes are hashed
    incrementally, which keeps the cost linear in the length of the name.
    """

    @F.udf("array<binary>", useArrow=True)
    def generate_keys(brand, name):
        def extend_hash(digest, text):
            return blake2b(digest + text.encode(), digest_size=16).digest()

        prefix_hashes = list(
            accumulate(name, extend_hash, initial=extend_hash(b"", brand))
        )
        suffix_hashes = list(accumulate(reversed(name), extend_hash, initial=b""))[::-1]
        return [
            prefix + suffix
            for offset in (0, 1)
            for prefix, suffix in zip(prefix_hashes, suffix_hashes[offset:])
        ]

    return names.select("node", F.explode(generate_keys("brand", "name")).alias("key"))


def model_name_clusters(silver: DataFrame) -> DataFrame:
    """Cluster each brand's model names into connected components and pick a canonical name for each.

    Two names are linked if their edit distance is at most 1 after lowercasing and trimming.
    """
    spellings = materialize(
        silver.dropna(subset=["brand", "model_name"])
        .groupBy("brand", "model_name")
        .agg(F.count("*").alias("orders"))
        .withColumn("name", F.lower(F.trim("model_name")))
        .withColumn("node", fingerprint("brand", "name"))
    )
    components = components_by_shared_key(
        one_edit_keys(spellings.select("node", "brand", "name").distinct())
    )
    members = join_lookup(spellings, components, ["node"], "left").withColumn(
        "cluster", F.coalesce("component", "node")
    )
    clusters = members.groupBy("cluster").agg(
        _most_frequent_spelling("model_name", "orders").alias("canonical_name"),
        F.count("*").alias("cluster_names"),
        F.sum("orders").alias("cluster_orders"),
    )
    return join_lookup(members, clusters, ["cluster"]).select(
        "brand", "model_name", *clusters.columns[1:]
    )
