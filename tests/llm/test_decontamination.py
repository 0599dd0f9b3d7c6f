"""Tests for benchmark contamination detection, using synthetic items and documents."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderkiln.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from orderkiln.llm.queries import benchmark_leaks, read_corpus_table
from orderkiln.llm.simhash import HammingIndex, iter_window_fingerprints
from tests.llm.corpus import TextGenerator, make_documents
from tests.support import collect_sorted


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def best_similarity(item, text):
    def get_trigram_weights(words):
        trigrams = zip(words, words[1:], words[2:])
        return Counter(
            {
                trigram: n * sum(len(word) - 2 for word in trigram)
                for trigram, n in Counter(trigrams).items()
            }
        )

    item_weights = get_trigram_weights(item.split())
    words = text.split()
    passage_weights = (
        get_trigram_weights(words[start:end])
        for start, end in combinations(range(len(words) + 1), 2)
    )
    return max(
        (item_weights & weights).total() / (item_weights | weights).total()
        for weights in passage_weights
    )


def test_sliding_window_fingerprints_match_naive_computation():
    rng = np.random.default_rng(0)
    window_sizes = [1, 7, 2048, 9001]
    hashes = rng.integers(2**64, size=9000, dtype=np.uint64)
    weights = rng.integers(1, 9, 9000)
    signed_weights = weights[:, None] * np.where(
        hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1, 1, -1
    )
    for size, actual in zip(
        window_sizes, iter_window_fingerprints(hashes, weights, window_sizes)
    ):
        totals = [
            signed_weights[start : start + size].sum(axis=0)
            for start in range(0, 9001 - size, 97)
        ]
        assert actual[::97].tolist() == [
            sum(1 << bit for bit in range(64) if total[bit] > 0) for total in totals
        ]


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=50, dtype=np.uint64).repeat(2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, replace=False))
        for n in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert HammingIndex(fingerprints, radius).search(queries) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_items=25)]
)
def test_detects_exact_and_edited_items_without_false_positives(spark, search):
    generator = TextGenerator()
    items = [generator.text(num_words) for num_words in range(20, 60)]
    reformatted = [item.upper().replace(" ", ", ") for item in items]
    exact = [
        f"Naïve 🙂 {generator.text(n)}: {item}! {generator.text(30)}"
        for n, item in enumerate(reformatted)
    ]
    edited = [
        f"{generator.text(50)} {generator.edited(item, 1)} {generator.text(50)}"
        for item in items
    ]
    reordered = [" ".join(sorted(item.split())) for item in items]
    texts = [*exact, *edited, *reordered, *(generator.text(300) for _ in range(50))]
    leaks = {
        row.doc_id: row
        for row in find_leaks(
            make_documents(spark, texts), make_benchmark(spark, items), search
        ).collect()
    }
    for n, item in enumerate(reformatted):
        assert (leaks[n].similarity, texts[n][leaks[n].start : leaks[n].end]) == (
            1,
            item,
        )
    assert all(
        row.item_id == doc_id % 40 and doc_id < 80 for doc_id, row in leaks.items()
    )
    assert len(leaks) >= 78


@pytest.mark.parametrize(("vocabulary", "least"), [(500, 0.5), (500, 0.3), (3, 0.5)])
def test_leaks_match_brute_force_search(spark, vocabulary, least):
    generator = TextGenerator(vocabulary=vocabulary)
    items = [generator.text(num_words) for num_words in (9, 16, 23, 30)]
    texts = [
        f"{generator.text(4)} {generator.edited(item, num_edits)} {generator.text(4)}"
        for item in items
        for num_edits in range(6)
    ]
    for words in map(str.split, items):
        texts += [
            " ".join(words[: len(words) * 4 // 5]),
            " ".join([*words[:5], generator.text(4), *words[5:]]),
        ]
    scored = [
        (doc_id, item_id, best_similarity(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    leaks = find_leaks(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        LeakSearchConfig(min_similarity=least),
    )
    actual = collect_sorted(
        leaks.where(leaks.similarity >= least), "doc_id", "item_id", "similarity"
    )
    assert actual == [row for row in scored if row[2] >= least]


def test_flags_quoted_ngrams_and_lines_only_when_long_enough(spark):
    generator = TextGenerator()
    lines = [generator.text(num_words) for num_words in (40, 8, 7)]
    ngram = lines[0].split()[5:18]
    quotes = [" ".join(ngram), lines[1], " ".join(ngram[:-1]), lines[2]]
    texts = [
        *(f"{generator.text(30)} {quote} {generator.text(30)}" for quote in quotes),
        " ".join(ngram[:-1]),
        ngram[-1],
    ]
    leaks = find_leaks(
        make_documents(spark, texts).coalesce(1),
        make_benchmark(spark, ["\n".join(lines)]),
    ).collect()
    assert {
        row.doc_id: texts[row.doc_id][row.start : row.end] for row in leaks
    } == dict(enumerate(quotes[:2]))
    assert all(0 < row.similarity < 0.5 for row in leaks)


def test_detects_excerpt_of_long_item_even_without_long_exact_match(spark):
    generator = TextGenerator()
    items = [generator.text(300) for _ in range(20)]
    excerpts = [item.split()[30:270] for item in items]
    edited_excerpts = [
        " 0 ".join(" ".join(words[n : n + 12]) for n in range(0, 240, 12))
        for words in excerpts
    ]
    quotes = [*map(" ".join, excerpts), *edited_excerpts]
    texts = [
        f"{generator.text(60)} 1 {quote} 1 {generator.text(60)}" for quote in quotes
    ]
    leaks = (
        find_leaks(make_documents(spark, texts), make_benchmark(spark, items))
        .where("similarity >= 0.5")
        .collect()
    )
    actual = sorted(
        (row.doc_id, row.item_id, texts[row.doc_id][row.start : row.end])
        for row in leaks
    )
    assert actual == [(n, n % 20, quote) for n, quote in enumerate(quotes)]


def test_handles_edge_case_rows(spark):
    generator = TextGenerator()
    item = generator.text(16)
    long_item = generator.text(3000)
    items = make_benchmark(
        spark, [item, item, None, "", "yes", long_item], [1, 1, 2, 3, 4, None]
    )
    halves = " ".join(item.split()[:8]), " ".join(item.split()[8:])
    texts = [
        None,
        "",
        "yes",
        *halves,
        f"{generator.text(100_000)} {item} {item}",
        item,
        item,
        long_item,
    ]
    docs = make_documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 6, None])
    # The first half has longer words and is a leak on its own. Its match must not extend into the next document.
    first_score, second_score = (best_similarity(item, half) for half in halves)
    assert second_score < 0.5 <= first_score < 1
    expected = [(None, None, 1), (3, 1, first_score), (5, 1, 1), (6, 1, 1), (6, 1, 1)]
    assert (
        collect_sorted(find_leaks(docs, items), "doc_id", "item_id", "similarity")
        == expected
    )
    assert collect_sorted(drop_contaminated(docs, items)) == collect_sorted(
        docs.where("doc_id IN (0, 1, 2, 4)")
    )
    assert (
        find_leaks(docs, make_benchmark(spark, [])).collect()
        == find_leaks(make_documents(spark, []), items).collect()
        == []
    )


def test_benchmark_leaks_query_matches_substring_search(spark, medium_data):
    items = [
        row.text.lower()
        for row in read_corpus_table(spark, medium_data, "benchmark").collect()
    ]
    docs = collect_sorted(read_corpus_table(spark, medium_data), "doc_id", "text")
    expected = [
        (doc_id, any(item in text.lower() for item in items)) for doc_id, text in docs
    ]
    assert (
        collect_sorted(benchmark_leaks(spark, medium_data), "doc_id", "contaminated")
        == expected
    )
