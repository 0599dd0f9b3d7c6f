"""Test that streaming file ingestion shuffles ids rather than full rows. All orders are synthetic."""

from orderkiln.streaming.arrival import follow_folder
from tests.costs import shuffled_bytes, get_stage_metrics
from tests.orders import NOW, make_incompressible_texts, write_export_file
from tests.support import collect_sorted


def test_deduplicates_across_files_without_shuffling_full_rows(spark, lake, tmp_path):
    ratings = make_incompressible_texts(500)
    stages = []
    for batch in range(2):
        order_ids = ["", *[f"A{n + 400 * batch}" for n in range(499)]]
        records = [
            f"{order_id},05/03/2021,Nova,100,10,2,Online,USA,{rating}"
            for order_id, rating in zip(order_ids, ratings)
        ]
        write_export_file(tmp_path / "inbox" / f"{batch}.csv", *records)
        query = follow_folder(str(tmp_path / "inbox"), lake, at=NOW)
        query.awaitTermination()
        stages += get_stage_metrics(spark, str(query.runId))
    assert lake.silver.read().count() == 899
    reason_counts_df = lake.dead_letters.read().groupBy("rejection_reason").count()
    assert collect_sorted(reason_counts_df) == [
        ("duplicate order_id", 100),
        ("missing order_id", 1),
    ]
    assert 0 < shuffled_bytes(stages) < sum(map(len, ratings)) / 5
