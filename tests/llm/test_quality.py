"""Test the quality rules and the attention classifier. All texts, including low-quality ones, are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderkiln.llm import attention
from orderkiln.llm.quality_classifier import fit_quality_model, score_quality
from orderkiln.llm.quality_rules import fit_log_ratios, apply_quality_rules
from orderkiln.llm.queries import quality_scores, quality_verdicts, read_corpus_table
from orderkiln.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import TextGenerator, make_documents, make_labels
from tests.support import collect_sorted


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r")]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a a a ", "é#", "🙂 ", "\n", "\r", "\xa0"])).map(
            "".join
        )
    )
)
def test_text_statistics_match_reference(texts):
    actual = zip(*compute_text_statistics(pa.array(texts, pa.string())).values())
    assert list(actual) == [reference_statistics(text or "") for text in texts]


def test_log_ratio_matches_unhashed_multinomial_reference(spark):
    def extract_ngrams(text):
        words = text.split()
        return [*words, *zip(words, words[1:])]

    trusted_texts = ["a b a c"] * 5
    num_buckets = 1 << 12
    raw_texts = [*trusted_texts, "x y x b"]
    trusted_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (trusted_texts, raw_texts)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return np.log(
            (trusted_counts[ngram] + num_buckets * raw_prob)
            / (trusted_counts.total() + num_buckets)
            / raw_prob
        )

    docs = make_documents(spark, raw_texts)
    result = apply_quality_rules(
        docs, fit_log_ratios(make_documents(spark, trusted_texts), docs, num_buckets)
    )
    expected = [
        np.mean([log_ratio(ngram) for ngram in extract_ngrams(text)])
        for text in raw_texts
    ]
    assert [
        ratio for _, ratio in collect_sorted(result, "doc_id", "verdict.log_ratio")
    ] == pytest.approx(expected)


def test_rule_thresholds_and_edge_cases_without_trusted_texts(spark):
    def make_distinct_words(num_words):
        return " ".join(f"w{n}" for n in range(num_words))

    repetition_template = "a b c d e {} a b c d e"
    texts = [
        None,
        "",
        make_distinct_words(9),
        make_distinct_words(10),
        repetition_template.format(make_distinct_words(40)),
        repetition_template.format(make_distinct_words(39)),
    ]
    docs = make_documents(
        spark, [*texts, *[make_distinct_words(400_000)] * 2], [*range(6), None, None]
    )
    empty_docs = make_documents(spark, [])
    log_ratios = fit_log_ratios(empty_docs, docs)
    verdicts = collect_sorted(
        apply_quality_rules(docs, log_ratios), "doc_id", "verdict.kept"
    )
    assert [doc_id for doc_id, is_kept in verdicts if is_kept] == [None, None, 3, 4]
    assert apply_quality_rules(empty_docs, log_ratios).collect() == []


def test_rules_keep_high_quality_and_drop_low_quality_documents(spark, medium_data):
    verdicts_df = quality_verdicts(spark, medium_data).join(
        read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted(verdicts_df.where("NOT base_failed"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = attention.init_network(4, 3, rng)
    network = {
        name: rng.normal(size=values.shape) for name, values in initial_network.items()
    }
    instances = rng.normal(size=(7, 4))
    bounds = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])

    def compute_loss(name, perturbation):
        scores = attention.forward(
            network | {name: network[name] + perturbation}, instances, bounds
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in attention.compute_gradients(
        network, instances, bounds, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    generator = TextGenerator()

    def make_text(num_passages, corrupted_index=None):
        return " ".join(
            generator.text(64).replace(" ", "$$$ " if n == corrupted_index else " ")
            for n in range(num_passages)
        )

    texts = [
        *(make_text(8) for _ in range(60)),
        *(make_text(8, generator.randrange(8)) for _ in range(60)),
        None,
    ]
    model = fit_quality_model(
        make_documents(spark, texts), make_labels(spark, [1] * 60 + [0] * 60 + [None])
    )
    held_out_docs = make_documents(
        spark,
        [
            make_text(30),
            make_text(30, corrupted_index=29),
            None,
            "",
            "",
            make_text(1000),
        ],
        [0, 1, 2, 3, 3, None],
    )
    long_row, clean_row, corrupted_row, *empty_rows = collect_sorted(
        score_quality(held_out_docs, model),
        "doc_id",
        "quality.score",
        "quality.attention",
    )
    assert (
        min(clean_row[1], long_row[1]) > 0.9
        and corrupted_row[1] < 0.1
        and len(long_row[2]) == 1000
    )
    assert corrupted_row[2][29] > 0.5 and sum(corrupted_row[2]) == pytest.approx(1)
    assert all(0 <= score <= 1 and weights == [1] for _, score, weights in empty_rows)


def test_scores_default_to_half_without_labels(spark):
    model = fit_quality_model(make_documents(spark, []), make_labels(spark, []))
    assert model.assess(pa.array([None, ""], pa.string())).field(
        "score"
    ).to_pylist() == [0.5, 0.5]
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, medium_data):
    scored_df = quality_scores(spark, medium_data).join(
        read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    outcomes = collect_sorted(scored_df.where("held_out"), "quality", "predicted")
    assert np.mean([label == predicted for label, predicted in outcomes]) > 0.97
