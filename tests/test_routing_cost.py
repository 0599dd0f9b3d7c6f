"""Test that stream routing shuffles IDs rather than full rows, using synthetic orders."""

from orderkiln.schemas import FEED
from orderkiln.streaming.orders import route_orders
from orderkiln.streaming.runner import read_parquet_stream
from tests.costs import shuffled_bytes, get_stage_metrics
from tests.orders import NOW, make_incompressible_texts, make_feed, order


def test_routing_does_not_shuffle_full_rows(spark, lake, tmp_path):
    brands = make_incompressible_texts(500)
    input_path = str(tmp_path / "inbox")
    make_feed(
        spark, *[order(f"A{n % 400}", brand=brand) for n, brand in enumerate(brands)]
    ).write.parquet(input_path)
    query = route_orders(read_parquet_stream(spark, input_path, FEED), lake, at=NOW)
    query.awaitTermination()
    assert (
        0
        < shuffled_bytes(get_stage_metrics(spark, str(query.runId)))
        < sum(map(len, brands)) / 10
    )
    assert (lake.silver.read().count(), lake.dead_letters.read().count()) == (400, 100)
