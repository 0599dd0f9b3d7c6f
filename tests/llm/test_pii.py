"""Test PII detection. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from orderkiln.llm.label_model import fit_label_model
from orderkiln.llm.pii import find_candidate_spans, find_pii
from orderkiln.llm.pii_labelers import default_labelers
from orderkiln.llm.queries import personal_data
from tests.llm.corpus import make_documents
from tests.support import physical_plan, collect_sorted


def extract_digits(span):
    return [int(character) for character in span if character.isdigit()]


def is_card(span):
    luhn_terms = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(extract_digits(span)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_summary(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)
    )
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_high_confidence_spans_match_regex_reference(spark, tmp_path):
    fragments = [
        *" -.@+(é🙂\n",
        "a",
        "b@c.de",
        "1.2",
        "0255",
        "256",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 555",
        "0000",
    ]
    rng = random.Random(0)
    texts = [None, "", *("".join(rng.choices(fragments, k=25)) for _ in range(500))]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted(personal_data(spark, str(tmp_path)).drop("spans"))
    assert actual == [
        (doc_id, *reference_summary(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.55])
    true_labels = rng.choice([1, -1], 20_000, p=[0.4, 0.6])
    votes = (
        true_labels[:, None]
        * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(np.zeros(len(counts), int), patterns, counts, 1)
    assert [*model.accuracies, *model.shares] == pytest.approx(
        [*accuracies, 0.4], abs=0.03
    )
    predictions = np.sign(model.posterior(np.zeros(len(true_labels), int), votes) - 0.5)
    assert (
        np.mean(predictions == true_labels)
        > np.mean(np.sign(votes.sum(axis=1) - 0.5) == true_labels) + 0.04
    )


def test_classifier_adds_spans_supported_by_labeler_votes(spark):
    spans_by_text = {
        "Dear Maria Okonkwo, welcome": [("person", "Maria Okonkwo")],
        "call (212) 555-0147 today": [("phone", "(212) 555-0147")],
        "call +1 (212) 555-0147": [("phone", "+1 (212) 555-0147")],
        "SSN: 123-45-6789": [("national_id", "123-45-6789")],
        'token = "a1b2c3d4e5f6a7b8c9d0e1f2"': [("secret", "a1b2c3d4e5f6a7b8c9d0e1f2")],
        "visa card 4111 1111 1111 1112": [("card", "4111 1111 1111 1112")],
        "in New York under the Public License. Buy Buy": [],
        "invoice 987654321012345, order 000-12-3456, see chapter_about_version_2": [],
    }
    expected = [
        (doc_id, *span)
        for doc_id, spans in enumerate(spans_by_text.values())
        for span in spans
    ]
    assert (
        collect_sorted(
            find_pii(make_documents(spark, spans_by_text)), "doc_id", "kind", "span"
        )
        == expected
    )


def test_classifier_predicts_when_all_labelers_abstain(spark):
    weakly_labeled_texts = [
        f"{prefix} 555-01{n:02}"
        for n in range(30)
        for prefix in (f"ring ({200 + n})", f"lot {100 + n}")
    ]
    spans_df = find_pii(
        make_documents(
            spark, ["ring 777 555-0100", "lot 777 555-0100", *weakly_labeled_texts]
        )
    )
    assert collect_sorted(spans_df.where("doc_id < 2"), "doc_id") == [(0,)]


def test_handles_long_repetitive_text_and_edge_case_rows(spark):
    texts = [
        "a" * 300_000 + " x@y.zz",
        "1" * 300_000,
        "1-" * 100_000,
        "p@q.rr " * 5000,
        *["x@y.zz"] * 3,
    ]
    docs = make_documents(spark, texts, [0, 1, 2, 3, 4, 4, None])
    expected = [(None, 0), (0, 300_001), *((3, 7 * n) for n in range(5000)), (4, 0)]
    assert collect_sorted(find_pii(docs), "doc_id", "start") == expected
    assert find_pii(make_documents(spark, [])).collect() == []
    assert "Python" not in physical_plan(find_candidate_spans(docs, default_labelers()))
