"""Tests for the Jaccard join against a brute-force pairwise comparison, using synthetic text."""

import itertools

import pytest

from orderkiln.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from tests.llm.corpus import TextGenerator, make_documents, lowest_reachable
from tests.support import collect_sorted


def brute_force(texts, threshold_percent, shingle_size):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = itertools.combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    roots = lowest_reachable(range(len(shingles)), edges)
    return [
        (n, len(shingles[n]), roots[n], sum(n in edge for edge in edges))
        for n in range(len(shingles))
    ]


@pytest.mark.parametrize(
    ("percent", "size", "division"),
    [(75, 5, {}), (75, 5, {"hot_documents": 3, "block_tokens": 400}), (50, 1, {})],
)
def test_groups_match_brute_force_regardless_of_partitioning(
    spark, percent, size, division
):
    generator = TextGenerator()
    edit_chain = [generator.text(120)]
    long_text = generator.text(30_000)
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    near_duplicates = [
        generator.edited(edit_chain[0], generator.randint(0, 4)) for _ in range(120)
    ]
    suffixes = [" ".join(edit_chain[5].split()[offset:]) for offset in range(0, 60, 4)]
    threshold_pair = ["a b c d e f g", "a b c d e f g h"]
    edge_cases = [
        None,
        "",
        " \n",
        "",
        "Two words",
        "two\tWORDS",
        "É",
        "é",
        "a\xa0b",
        long_text,
        generator.edited(long_text, 500),
    ]
    texts = [
        *edit_chain,
        *near_duplicates,
        *suffixes,
        *threshold_pair,
        *edge_cases,
        *(generator.text(40) for _ in range(30)),
    ]
    generator.shuffle(texts)
    groups = jaccard_groups(
        make_documents(spark, texts), percent / 100, size, **division
    )
    assert collect_sorted(groups) == brute_force(texts, percent, size)


def test_keeps_one_document_per_group_with_all_its_rows_and_columns(spark):
    docs = make_documents(
        spark, ["same", "same", "same", "other", "same", None], [5, 5, 7, 8, None, 9]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id") == [(None,), (5,), (5,), (8,), (9,)]


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(make_documents(spark, [])).collect() == []
