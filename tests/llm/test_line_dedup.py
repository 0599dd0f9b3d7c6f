"""Test fuzzy line deduplication against a brute-force pairwise comparison. All texts are synthetic."""

import itertools
import string

from pyspark.sql import functions as F

from orderkiln.llm.line_dedup import dedup_lines
from orderkiln.llm.minhash import LineSimilarityConfig
from orderkiln.llm.tables import materialise
from orderkiln.schemas import LONG, TEXT
from tests.costs import recorded_stages, shuffled_rows
from tests.llm.corpus import TextGenerator, make_documents, lowest_reachable
from tests.support import make_df, physical_plan, collect_sorted


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def similarity(a, b):
    return len(a & b) / len(a | b)


def get_lsh_buckets(spark, lines):
    lines_df = make_df(
        spark,
        {"id": LONG, "line": TEXT},
        [{"id": n, "line": line} for n, line in enumerate(lines)],
    )
    return [
        set(keys)
        for _, keys in collect_sorted(LineSimilarityConfig().band_keys(lines_df))
    ]


def test_keeps_first_line_of_each_connected_component(spark):
    generator = TextGenerator()
    edit_chain = [generator.text(60) + " naïve 🙂"]
    long_line = generator.text(8_000)
    for _ in range(10):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    near_duplicates = [
        generator.edited(edit_chain[0], generator.randint(0, 6)) for _ in range(100)
    ]
    lines = [
        *edit_chain,
        *near_duplicates,
        long_line,
        generator.edited(long_line, 50),
        *["ok"] * 5,
        *(generator.text(10) for _ in range(41)),
    ]
    generator.shuffle(lines)
    shingle_sets = list(map(shingles, lines))
    buckets = get_lsh_buckets(spark, lines)
    similar_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(lines)), 2)
        if similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    edges = [(a, b) for a, b in similar_pairs if buckets[a] & buckets[b]]
    assert len(edges) >= 0.98 * len(similar_pairs)

    roots = lowest_reachable(range(len(lines)), edges)
    line_ids_by_doc = [range(n, n + 3) for n in range(0, len(lines), 3)]
    result = dedup_lines(
        make_documents(
            spark,
            ["\n".join(lines[n] for n in line_ids) for line_ids in line_ids_by_doc],
        )
    )
    expected = [
        "\n".join(lines[n] for n in line_ids if roots[n] == n)
        for line_ids in line_ids_by_doc
    ]
    assert collect_sorted(result, "doc_id", "text") == list(enumerate(expected))
    assert "Python" not in physical_plan(result)


def test_banding_matches_pairs_just_above_threshold_but_not_unrelated_lines(spark):
    generator = TextGenerator(vocabulary=5000)
    pairs = [
        (line, generator.edited(line, size // 20))
        for size in (20, 40, 100) * 300
        for line in [generator.text(size)]
    ]
    pairs = [pair for pair in pairs if 0.8 <= similarity(*map(shingles, pair)) <= 0.85]
    buckets = get_lsh_buckets(spark, [line for pair in pairs for line in pair])
    assert len(pairs) > 400
    assert sum(bool(a & b) for a, b in zip(buckets[::2], buckets[1::2])) >= 0.985 * len(
        pairs
    )
    assert not any(a & b for a, b in zip(buckets[1::2], buckets[2::2]))


def test_banding_maintains_recall_on_short_and_repetitive_lines(spark):
    generator, pairs_per_case = TextGenerator(), 2000

    def random_letters(count):
        return "".join(generator.choices(string.ascii_letters, k=count))

    sizes = [12, 17, 22, 27, 37, 62, 242]
    pairs = [
        (line, line[: size - (size - 7) // 5])
        for size in sizes
        for line in map(random_letters, [size] * pairs_per_case)
    ]
    pairs += [
        (pattern * 40 + "!?", pattern * 40)
        for pattern in map(random_letters, [8] * pairs_per_case)
    ]
    assert {similarity(*map(shingles, pair)) for pair in pairs} == {0.8}
    buckets = get_lsh_buckets(spark, [line for pair in pairs for line in pair])
    assert len(buckets) == 2 * len(pairs)
    shares_bucket = [bool(a & b) for a, b in zip(buckets[::2], buckets[1::2])]
    recalls = [
        sum(shares_bucket[start : start + pairs_per_case]) / pairs_per_case
        for start in range(0, len(shares_bucket), pairs_per_case)
    ]
    assert min(recalls) >= 0.985, recalls


def test_band_keys_scans_input_once_and_shuffles_each_distinct_line_once(
    spark, as_if_large
):
    generator = TextGenerator()
    lines = [generator.text(size) for size in range(1, 101)]
    rows = [{"id": n, "line": line} for n, line in enumerate(lines)] * 5
    lines_df = materialise(make_df(spark, {"id": LONG, "line": TEXT}, rows).coalesce(1))
    with recorded_stages(spark) as stages:
        band_key_rows = LineSimilarityConfig().band_keys(lines_df).collect()
    assert sorted(row.id for row in band_key_rows) == list(range(len(lines)))
    assert sum(stage.inputRecords() for stage in stages) == len(rows)
    assert shuffled_rows(stages) == len(lines)


def test_signature_matches_reference_minhash(spark):
    generator = TextGenerator()
    lines = [
        "",
        "ok",
        "naïve 🙂 漢字 line",
        "=" * 3000,
        generator.text(9) * 60,
        *map(generator.text, range(1, 200, 3)),
    ]
    rows = [
        {"id": n, "shingle": shingle}
        for n, line in enumerate(lines)
        for shingle in shingles(line)
    ]
    hashed_df = make_df(spark, {"id": LONG, "shingle": TEXT}, rows).withColumn(
        "h", F.hash(F.encode("shingle", "UTF-32"))
    )
    min_hash_sql = "coalesce(min(h) FILTER (WHERE pmod(h, 36) = {0}), min(shiftrightunsigned(xxhash64({0}, h), 1)))"
    band_keys = [
        F.xxhash64(
            F.lit(band), *[F.expr(min_hash_sql.format(n)) for n in range(band, 36, 9)]
        )
        for band in range(9)
    ]
    assert get_lsh_buckets(spark, lines) == [
        set(expected_keys)
        for _, expected_keys in collect_sorted(
            hashed_df.groupBy("id").agg(F.array(*band_keys))
        )
    ]


def test_verification_is_exact_at_threshold_and_with_repeated_shingles(spark):
    letters = "abcdefghijklmnopqrstuvwxyzäöü🙂漢字"
    lines = [letters[-size:] for size in (1, 7, 8, 11, 12, 26, 27, 32)] + [
        "ab" * 5,
        "ab" * 500,
        "\0",
        "\0" * 9,
    ]
    pairs = list(itertools.product(lines, repeat=2))
    rows = [{"id": n, "line": a, "other_line": b} for n, (a, b) in enumerate(pairs)]
    result = LineSimilarityConfig().compare(
        make_df(spark, {"id": LONG, "line": TEXT, "other_line": TEXT}, rows)
    )
    exact_similarities = [similarity(shingles(a), shingles(b)) for a, b in pairs]
    assert {0.76, 0.8} <= set(exact_similarities)
    assert collect_sorted(result) == [
        (n, value >= 0.8) for n, value in enumerate(exact_similarities)
    ]


def test_handles_nulls_blank_lines_and_duplicate_ids(spark):
    texts = [
        "copy\n\n  copy\r\nown\n",
        None,
        "",
        "twice",
        "twice",
        "copy\nfirst",
        "first",
        "same id",
    ]
    docs = make_documents(spark, texts, [1, 2, 3, 4, 4, 5, None, 4])
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_lines_kept", "n_lines_removed"]
    assert collect_sorted(
        result, "doc_id", "text", "n_lines_kept", "n_lines_removed"
    ) == [
        (None, "first", 1, 0),
        (1, "copy\n\nown\n", 2, 1),
        (2, None, 0, 0),
        (3, "", 0, 0),
        (4, "same id", 1, 0),
        (4, "twice", 1, 0),
        (4, "twice", 1, 0),
        (5, "", 0, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
