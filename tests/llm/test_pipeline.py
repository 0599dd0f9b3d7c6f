"""Test that each corpus pipeline stage removes the bad data injected for it. All texts are synthetic."""

import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from orderkiln.llm.queries import read_corpus_table
from orderkiln.runtime.scratch import materialize
from tests.llm.corpus import TextGenerator, make_documents
from tests.support import collect_sorted


def test_each_stage_removes_only_its_target_document(spark, medium_data):
    generator = TextGenerator()
    clean_text = generator.text(200)
    passage = generator.text(60)
    unique_line = generator.text(30)
    texts = {
        0: clean_text,
        1: f"{passage}\n{generator.text(20_000)}",
        2: generator.edited(
            generator.text(100),
            8,
            ["idiot", "moron", "stupid", "scum", "trash", "loser"],
        ),
        3: f"{unique_line}\n{generator.edited(passage, 1)}",
        4: clean_text,
        5: clean_text.replace(" ", "\t"),
        6: f"{generator.text(80)} {read_corpus_table(spark, medium_data, 'benchmark').first().text} {generator.text(80)}",
        7: None,
        8: "",
        None: generator.text(20),
    }
    docs = make_documents(spark, [*texts.values(), ""], [*texts, 8]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), target_id in zip(filter_stages, [2, 4, 5, 6], strict=True):
        docs, remaining_ids = materialize(
            stage(spark, docs, medium_data)
        ), remaining_ids - {target_id}
        assert (docs.dtypes, {row.doc_id for row in docs.collect()}) == (
            expected_dtypes,
            remaining_ids,
        )
    assert collect_sorted(docs.where("doc_id IN (0, 3)"), "n_chars", "text") == [
        (len(unique_line), unique_line),
        (len(clean_text), clean_text),
    ]
    first_pieces_df = pack(spark, docs, medium_data).where("piece = 0")
    assert collect_sorted(first_pieces_df, "doc_id") == collect_sorted(docs, "doc_id")


def test_detects_benchmark_leak_after_inner_lines_are_deduplicated(spark, tmp_path):
    generator = TextGenerator()
    data_dir = str(tmp_path)
    items = [
        "\n".join(map(generator.text, sizes))
        for sizes in [(3, 20, 20, 15), (9, 20, 20, 4)]
    ]
    spark.createDataFrame(enumerate(items), "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    texts = [
        f"{generator.text(80)} {passage} {generator.text(80)}"
        for passage in [*items, *items, ""]
    ]
    docs = materialize(
        corpus_pipeline.remove_copied_lines(
            spark, make_documents(spark, texts), data_dir
        )
    )
    assert [text.count("\n") for _, text in collect_sorted(docs, "doc_id", "text")] == [
        3,
        3,
        1,
        1,
        0,
    ]
    assert collect_sorted(
        corpus_pipeline.remove_benchmark_leaks(spark, docs, data_dir), "doc_id"
    ) == [(4,)]


def test_empty_corpus_produces_no_pieces(spark, small_data, tmp_path):
    for name in ("labels", "benchmark"):
        shutil.copy(f"{small_data}/{name}.parquet", tmp_path)
    pq.write_table(
        pq.read_schema(f"{small_data}/documents.parquet").empty_table(),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
