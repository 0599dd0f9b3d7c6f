"""Queries that apply the corpus operators to the `documents`, `labels` and `benchmark` tables in a data directory."""

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderkiln.llm.decontamination import find_leaks
from orderkiln.llm.jaccard_join import jaccard_groups
from orderkiln.llm.licenses import scan_licenses
from orderkiln.llm.line_dedup import dedup_lines
from orderkiln.llm.packing import PackingConfig, pack_pieces
from orderkiln.llm.pii import find_pii
from orderkiln.llm.pii_labelers import KINDS
from orderkiln.llm.quality_classifier import fit_quality_model, score_quality
from orderkiln.llm.quality_rules import fit_log_ratios, apply_quality_rules
from orderkiln.llm.tokenization import tokenize_pieces
from orderkiln.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from orderkiln.operators.lookup import broadcast_if_small, disable_broadcast

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


class ClassificationTask(NamedTuple):
    """The label column, held-out fold and decision threshold of a binary classification task."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether a row's `doc_id` is in the fold excluded from training."""
        return (
            F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.folds
            == self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return `doc_id` and `label` for documents outside the held-out fold."""
        labels = read_corpus_table(spark, data_dir, "labels").where(~self.is_held_out())
        return labels.select("doc_id", F.col(self.label).alias("label"))

    def predictions(self, scored_docs: DataFrame) -> DataFrame:
        """Apply the decision threshold and return `doc_id`, `held_out`, `score` and `predicted`."""
        predicted = (F.col("score") >= self.threshold).cast("int").alias("predicted")
        return scored_docs.select(
            "doc_id", self.is_held_out().alias("held_out"), "score", predicted
        )


TOXICITY = ClassificationTask("toxic", folds=3, held_out_fold=1, threshold=0.7)
QUALITY = ClassificationTask("quality", folds=5, held_out_fold=0, threshold=0.3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels outside the held-out fold."""
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir), TOXICITY.training_labels(spark, data_dir)
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with an `ids_crc32` checksum. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT, PackingConfig().max_tokens
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return jaccard_groups(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction."""
    return TOXICITY.predictions(
        score_toxicity(
            read_corpus_table(spark, data_dir), toxicity_model(spark, data_dir)
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, keeping the first occurrence."""
    return dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and verdict, using documents labelled high quality as the trusted set."""
    docs = read_corpus_table(spark, data_dir)
    trusted_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )
    log_ratios = fit_log_ratios(
        docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi"), docs
    )
    return apply_quality_rules(docs, log_ratios).select("doc_id", "verdict.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts and a digest of the `is_certain` spans, plus a list of all spans."""
    docs = read_corpus_table(spark, data_dir)
    is_certain = F.col("is_certain")
    label = F.concat_ws(":", "kind", "start", "end").alias("label")
    span = F.struct("start", F.array_position(F.lit(list(KINDS)), F.col("kind")), label)
    count_columns = {f"n_{kind}": kind for kind in ("email", "ip", "card", "phone")}

    def concat_span_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    pii_summary = (
        find_pii(docs)
        .groupBy("doc_id")
        .agg(
            *[
                F.count_if(is_certain & (F.col("kind") == kind)).alias(name)
                for name, kind in count_columns.items()
            ],
            concat_span_labels(F.when(is_certain, span)).alias("certain"),
            concat_span_labels(span).alias("spans"),
        )
    )
    return (
        docs.select("doc_id")
        .join(disable_broadcast(pii_summary), "doc_id", "left")
        .fillna(dict.fromkeys(count_columns, 0) | {"certain": "", "spans": ""})
        .select(
            "doc_id",
            *count_columns,
            F.sha2("certain", 256).alias("base_sha256"),
            "spans",
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return the position of each piece."""
    return pack_pieces(
        build_training_pieces(read_corpus_table(spark, data_dir)).drop("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_quality_model(docs, QUALITY.training_labels(spark, data_dir))
    return QUALITY.predictions(
        score_quality(docs, model).select("doc_id", "quality.score")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count, and best match with its span."""
    docs = read_corpus_table(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    best_match = F.max(F.struct("similarity", "item_id", "start", "end")).alias("best")
    leak_summary = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match
    )
    return (
        docs.select("doc_id")
        .join(disable_broadcast(leak_summary), "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "best.*",
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and their most restrictive category."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id", "license_scan.*"
    )
