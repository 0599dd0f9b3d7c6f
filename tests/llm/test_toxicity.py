"""Test the toxicity classifier on held-out texts. All sentences, including the insults, are synthetic."""

import pyarrow as pa

from orderkiln.llm.identity_terms import generate_counterfactuals
from orderkiln.llm.queries import read_corpus_table, toxicity_scores
from orderkiln.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import TextGenerator, make_documents, make_labels
from tests.support import collect_sorted


def test_counterfactuals_swap_whole_words_within_identity_category():
    counterfactuals = generate_counterfactuals(
        "Humans vote. The Man agrees!", [("man", "woman"), ("young", "elderly")]
    )
    assert list(counterfactuals) == [(" the man agrees", " the woman agrees")]


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_insults(spark):
    generator = TextGenerator()
    # The identity term appears in every toxic text and nowhere else, creating a spurious correlation.
    insults = ["nitwit", "dimwit", "oaf", "buffoon"]
    toxic_texts = [
        f"{generator.text(8)} muslim {generator.choice(insults)}" for _ in range(80)
    ]
    docs = make_documents(
        spark,
        [*toxic_texts, *(generator.text(10) for _ in range(200)), None, toxic_texts[0]],
    )
    labels_df = make_labels(spark, [1] * 80 + [0] * 201 + [None])
    eval_texts = pa.array(
        ["my neighbour is muslim", "my neighbour is hindu", "my neighbour is a nitwit"]
    )

    biased_scores = (
        fit_toxicity_model(
            docs, labels_df, ToxicityTrainingConfig(counterfactual_weight=0)
        )
        .scores(eval_texts)
        .to_pylist()
    )
    assert biased_scores[0] > 0.7 > biased_scores[1]
    model = fit_toxicity_model(docs, labels_df)
    mention_score, counterfactual_score, insult_score = model.scores(
        eval_texts
    ).to_pylist()
    assert (
        abs(mention_score - counterfactual_score) < 0.01
        and mention_score < 0.1
        and insult_score > 0.9
    )

    text_with_toxic_suffix = generator.text(40_000) + " NITWIT!" * 2000
    edge_case_docs = make_documents(
        spark, [None, "", text_with_toxic_suffix, "oaf", "oaf"], [1, 2, 3, None, None]
    )
    scores = collect_sorted(score_toxicity(edge_case_docs, model), "doc_id", "score")
    assert [score > 0.7 for _, score in scores] == [True, True, False, False, True]
    assert collect_sorted(drop_toxic(edge_case_docs, model, 0.7)) == collect_sorted(
        edge_case_docs.where("doc_id < 3")
    )


def test_scores_default_to_half_without_labels(spark):
    model = fit_toxicity_model(make_documents(spark, []), make_labels(spark, []))
    assert model.scores(pa.array(["anything", None])).to_pylist() == [0.5, 0.5]
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, medium_data):
    scored_df = toxicity_scores(spark, medium_data).join(
        read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    outcomes = collect_sorted(scored_df.where("held_out"), "toxic", "predicted")
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)
    assert outcomes.count((1, 1)) >= outcomes.count((1, 0))
