"""Five-stage pipeline from raw documents to packed training sequences, materialised as Parquet after each stage.

Every stage takes the session, the previous stage's output, and the data directory containing the
labels and the benchmark. Null and empty texts pass all filters and are packed as a single
end-of-document token. Empty input produces empty output, and the filters preserve any extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderkiln.llm.decontamination import drop_contaminated
from orderkiln.llm.jaccard_join import drop_near_duplicates
from orderkiln.llm.line_dedup import dedup_lines
from orderkiln.llm.packing import pack_pieces
from orderkiln.llm.queries import (
    TOXICITY,
    read_corpus_table,
    toxicity_model,
    build_training_pieces,
)
from orderkiln.llm.tables import materialise
from orderkiln.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents flagged by the toxicity classifier."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY.threshold)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate near-identical lines, update `n_chars`, and drop documents whose lines were all removed."""
    deduped_df = dedup_lines(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("rest")
        )
    )
    retained_df = deduped_df.where(
        (F.col("n_lines_kept") > 0) | (F.col("n_lines_removed") == 0)
    )
    row = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.coalesce(F.length("text"), "rest.n_chars"))
    return retained_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the pieces, with their token ids, into training sequences."""
    return pack_pieces(build_training_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_copied_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
