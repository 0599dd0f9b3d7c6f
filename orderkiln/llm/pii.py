"""PII detection using weak supervision, with no manually labelled data.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. The
label model converts the votes to probabilistic labels used to train a logistic span classifier. The
classifier also uses span shape and neighbouring words, so it generalises to spans where the labelers
abstain or disagree. All text and span processing uses DataFrame functions; only vote pattern counts
and a bounded sample of feature rows are collected to the driver for fitting.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderkiln.llm.columns import let, hash_bucket
from orderkiln.llm.label_model import fit_label_model
from orderkiln.llm.pii_labelers import (
    FINDERS,
    KINDS,
    SpanFinder,
    Labeler,
    default_labelers,
)
from orderkiln.llm.tables import materialise
from orderkiln.llm.training import Parameters, minimise_with_adam, sigmoid

_CONTEXT_CHARS = 40
_FEATURE_BUCKETS, _N_FEATURES = 2048, 5
_FEATURE_L2, _VOTE_L2 = 1.0, 0.02
_STEPS, _RATE = 200, 0.2


class SpanClassifier(NamedTuple):
    """Logistic regression weights for votes and hashed features, plus each labeler's estimated accuracy."""

    vote_weights: np.ndarray
    feature_weights: np.ndarray
    accuracies: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a row from `find_candidate_spans` is PII."""
        weights_array = _double_array_literal(self.feature_weights)
        terms = F.concat(
            F.zip_with(
                "votes",
                _double_array_literal(self.vote_weights),
                lambda vote, weight: vote * weight,
            ),
            F.transform("features", lambda bucket: weights_array[bucket]),
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def find_pii(
    docs: DataFrame,
    labelers: Sequence[Labeler] | None = None,
    threshold: float = 0.5,
    max_examples: int = 50_000,
) -> DataFrame:
    """Detect PII spans in the full `text` of each document.

    Each output row has `doc_id`, `kind`, `start` and exclusive `end` in code points, the `span` text,
    the classifier's `probability`, and `is_certain`, which flags a well-formed email address, IP
    address, card or international phone number. Spans with `is_certain` are always returned. Others
    must score at least `threshold` and must not be nested in another span. The classifier is fitted
    on at most `max_examples` spans.

    Null and empty texts produce no spans, and a null `doc_id` is preserved. Rows are deduplicated
    on `doc_id` and `text`. Other columns are ignored.
    """
    labelers = labelers or default_labelers()
    candidates = materialise(find_candidate_spans(docs, labelers))
    scored = candidates.withColumn(
        "probability",
        fit_span_classifier(candidates, labelers, max_examples).probability(),
    )
    span_window = Window.partitionBy("doc_id", "row_key").orderBy(
        "start", F.desc("end"), F.desc("is_certain"), "kind"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        scored.where(F.col("is_certain") | (F.col("probability") >= threshold))
        .withColumn("is_new", F.coalesce(F.col("end") > max_previous_end, F.lit(True)))
        .where(F.col("is_certain") | F.col("is_new"))
        .select("doc_id", "kind", "start", "end", "span", "probability", "is_certain")
    )


def find_candidate_spans(docs: DataFrame, labelers: Sequence[Labeler]) -> DataFrame:
    """Return each finder's leftmost non-overlapping matches that pass validation, with `votes` and `features`."""
    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("row_key"),
        "text",
        F.col("text").rlike("[0-9]").alias("digit"),
        F.col("text").contains("@").alias("at_sign"),
    )
    finder_results = texts.select(
        "doc_id",
        "row_key",
        F.posexplode(F.array(*map(_search, FINDERS))).alias("finder", "found"),
    )
    matches = finder_results.select(
        "*", F.posexplode("found.spans").alias("number", "span")
    )
    gap_before, gap_after = (
        F.get("found.gaps", F.col("number") + offset) for offset in (0, 1)
    )
    matches = matches.select(
        *["doc_id", "row_key", "finder", "number", "span"],
        (F.length(gap_before) + F.length("span")).alias("advance"),
        F.right(gap_before, F.lit(_CONTEXT_CHARS)).alias("before"),
        F.left(gap_after, F.lit(_CONTEXT_CHARS)).alias("after"),
    ).distinct()

    span = F.col("span")
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "row_key", "finder").orderBy("number")
    )
    return (
        matches.withColumns(
            {
                "end": end,
                "kind": _select_by_finder([F.lit(finder.kind) for finder in FINDERS]),
            }
        )
        .where(_select_by_finder([finder.is_candidate(span) for finder in FINDERS]))
        .select(
            *["doc_id", "row_key", "kind", "span", "end"],
            (F.col("end") - F.length(span)).alias("start"),
            _select_by_finder([finder.is_certain(span) for finder in FINDERS]).alias(
                "is_certain"
            ),
            F.array(*[labeler.vote for labeler in labelers]).alias("votes"),
            _build_hashed_features().alias("features"),
        )
    )


def fit_span_classifier(
    candidates: DataFrame, labelers: Sequence[Labeler], max_examples: int
) -> SpanClassifier:
    """Fit the label model on all candidates, then the classifier on a sample of those with at least one vote.

    A PII kind with n labelers has at most 3 ** n vote patterns, regardless of corpus size.
    """

    def extract_kinds_and_votes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return pc.index_in(table["kind"], pa.array(KINDS)).to_numpy(), _to_matrix(
            table["votes"], len(labelers)
        )

    vote_patterns = (
        candidates.groupBy("kind", "votes")
        .count()
        .withColumn("rank", F.xxhash64("kind", "votes"))
    )
    vote_patterns = vote_patterns.toArrow().sort_by("rank")
    label_model = fit_label_model(
        *extract_kinds_and_votes(vote_patterns),
        vote_patterns["count"].to_numpy(),
        len(KINDS),
    )

    labelled = (
        candidates.where(F.exists("votes", lambda vote: vote != 0))
        .select("kind", "votes", "features")
        .distinct()
    )
    examples = (
        labelled.orderBy(F.xxhash64("votes", "features")).limit(max_examples).toArrow()
    )
    (kinds, votes), features = extract_kinds_and_votes(examples), _to_matrix(
        examples["features"], _N_FEATURES
    )
    targets, votes = label_model.posterior(kinds, votes), votes.astype(float)

    def compute_gradients(weights: Parameters) -> Parameters:
        """Compute gradients both with and without the votes; otherwise the feature weights would not be learned."""
        feature_logits = weights["features"][features].sum(axis=1)
        errors = sigmoid(feature_logits + votes @ weights["votes"]) - targets
        combined_errors = np.repeat(
            errors + sigmoid(feature_logits) - targets, _N_FEATURES
        )
        return {
            "votes": errors @ votes + _VOTE_L2 * weights["votes"],
            "features": np.bincount(features.ravel(), combined_errors, _FEATURE_BUCKETS)
            + _FEATURE_L2 * weights["features"],
        }

    initial_weights = {
        "votes": np.zeros(len(labelers)),
        "features": np.zeros(_FEATURE_BUCKETS),
    }
    fitted_weights = minimise_with_adam(
        initial_weights, compute_gradients, _STEPS, _RATE
    )
    accuracies = dict(
        zip((labeler.name for labeler in labelers), label_model.accuracies.tolist())
    )
    return SpanClassifier(
        fitted_weights["votes"], fitted_weights["features"], accuracies
    )


def _search(finder: SpanFinder) -> Column:
    """Return the regex matches and the gaps between them (used to compute offsets), or null if nothing matches."""
    spans = F.regexp_extract_all("text", F.lit(finder.pattern), 0)
    gaps = F.split("text", finder.pattern).alias("gaps")
    result = let(
        spans,
        lambda spans: F.when(F.size(spans) > 0, F.struct(spans.alias("spans"), gaps)),
    )
    return F.when(F.col(finder.needs), result) if finder.needs else result


def _select_by_finder(values: Sequence[Column]) -> Column:
    return F.coalesce(
        *[F.when(F.col("finder") == index, value) for index, value in enumerate(values)]
    )


def _build_hashed_features() -> Column:
    """Hash the PII kind, alone and crossed with the span's shape, first word and neighbouring words, into buckets."""
    shape = F.regexp_replace(F.regexp_replace("span", r"\p{L}+", "a"), "[0-9]+", "9")
    word_pattern = r"[\p{L}0-9]+"
    words = [
        F.lower(F.regexp_extract(text, word_pattern, 0))
        for text in ("span", F.reverse("before"), "after")
    ]
    values = [F.lit(""), shape, *words]
    return F.array(
        *[
            hash_bucket(_FEATURE_BUCKETS, F.lit(i), "kind", value).cast("int")
            for i, value in enumerate(values)
        ]
    )


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        lists.combine_chunks().flatten().to_numpy().astype(np.int64).reshape(-1, width)
    )


def _double_array_literal(values: np.ndarray) -> Column:
    """Build a constant array from a single string literal to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(repr, values.tolist()))), ",").cast(
        "array<double>"
    )
