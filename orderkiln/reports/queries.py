"""Report entry points that query the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderkiln.operators import kpis
from orderkiln.operators.enrichment import build_silver_rows
from orderkiln.operators.validation import filter_valid_rows
from orderkiln.reports import (
    assortment,
    deliveries,
    duplicates,
    quality,
    reconciliation,
    rejects,
    sketches,
    spelling,
    trends,
)
from orderkiln.runtime.scratch import materialize
from orderkiln.sources.csv_lines import parse_lines
from orderkiln.sources.dataset import RUN_TIME, read_feed, read_silver, read_table
from orderkiln.sources.lake import Lake


def monthly_brand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, year-to-date revenue and growth rates per brand."""
    return trends.monthly_brand_growth(read_silver(spark, data_dir))


def rolling_brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per brand and country with rolling 7-day and 28-day totals."""
    return trends.rolling_brand_revenue(read_silver(spark, data_dir))


def weekday_channel_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue per sales channel and day of week."""
    return trends.weekday_channel_pattern(read_silver(spark, data_dir))


def daily_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's daily order count with the same weekday in the previous eight weeks."""
    return trends.daily_order_anomalies(read_silver(spark, data_dir))


def late_order_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving orders restated earlier months' sales, by arrival month."""
    return trends.late_order_restatements(read_feed(spark, data_dir))


def brand_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's market share, rank and prior-year share per country and year."""
    return assortment.brand_market_share(read_silver(spark, data_dir))


def top_models_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten models by revenue per country and year."""
    return assortment.top_models_by_country(read_silver(spark, data_dir))


def model_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify models as A, B or C by cumulative revenue share."""
    return assortment.model_abc_classes(read_silver(spark, data_dir))


def discount_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and discount cost per brand and discount band."""
    return assortment.discount_band_performance(read_silver(spark, data_dir))


def size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shoe size's share of units per brand, category and gender."""
    return assortment.size_curve(read_silver(spark, data_dir))


def payment_mix_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down orders by payment method per country, channel and income level."""
    return assortment.payment_mix_by_segment(read_silver(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact order revenue percentiles per brand."""
    return assortment.order_value_percentiles(read_silver(spark, data_dir))


def list_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose list price is an outlier relative to the model's median for that year."""
    return assortment.list_price_outliers(read_silver(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: missing values, distinct values, lengths and most frequent value."""
    return quality.column_profile(read_feed(spark, data_dir))


def dictionary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver values that violate the data dictionary."""
    return quality.dictionary_violations(read_silver(spark, data_dir))


def price_recalculation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose source price or revenue differs from the recomputed value."""
    return quality.price_recalculation_audit(
        read_table(spark, data_dir, "bronze_orders")
    )


def reject_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files, countries, channels, payment methods and categories where rejections concentrate."""
    return quality.reject_hotspots(read_feed(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's drift from the expected schema."""
    return deliveries.header_drift(
        parse_lines(read_table(spark, data_dir, "csv_lines"))
    )


def clean_with_absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each delivered file using only the rules and calculations its columns support."""
    return deliveries.clean_by_own_header(
        parse_lines(read_table(spark, data_dir, "csv_lines"))
    )


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated order id and the columns with conflicting values."""
    return duplicates.duplicate_order_conflicts(read_feed(spark, data_dir))


def orders_lost_to_bad_first_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders excluded from silver even though a later duplicate is valid."""
    return duplicates.orders_lost_to_bad_first_copy(read_feed(spark, data_dir))


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group order ids that represent the same order resent under different ids."""
    return duplicates.linked_order_groups(read_feed(spark, data_dir))


def dimension_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand, country and channel spelling variants with the revenue for each."""
    return spelling.dimension_spelling_variants(read_silver(spark, data_dir))


def model_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each brand's misspelled model names and pick a canonical name per cluster."""
    return spelling.model_name_clusters(read_silver(spark, data_dir))


def dead_letter_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected row counts per run and rejection reason."""
    return rejects.reason_trend(read_table(spark, data_dir, "dead_letters"))


def dead_letter_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected orders missing from silver, with their age and reported revenue."""
    return rejects.backlog(
        read_table(spark, data_dir, "dead_letters"), read_silver(spark, data_dir)
    )


def dead_letter_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to fifty dead letters per rejection reason."""
    return rejects.review_sample(read_table(spark, data_dir, "dead_letters"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order revenue per country and year."""
    return sketches.order_value_quantiles(read_silver(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which values of each export column appear in at least 1% of rows."""
    return sketches.frequent_values(read_feed(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order ids per arrival month, per year and overall from stored sketches."""
    sketch_table = Lake.scratch(spark).table(
        "monthly_id_sketches", sketches.MONTHLY_ID_SKETCHES
    )
    sketch_table.replace(sketches.monthly_id_sketches(read_feed(spark, data_dir)))
    return sketches.distinct_orders_by_period(sketch_table.read())


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each file's drift from the baseline distribution of brands, countries and other values."""
    return quality.delivery_drift(read_feed(spark, data_dir))


def reject_fix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each manual fix is applied, with the reason if it is not."""
    return rejects.fix_audit(
        read_table(spark, data_dir, "dead_letters"),
        read_table(spark, data_dir, "reject_fixes"),
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export's reported revenue to gold revenue, step by step."""
    return reconciliation.revenue_bridge(read_feed(spark, data_dir))


def offline_till_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue dropped for sharing the placeholder id, per year and country."""
    return reconciliation.offline_till_losses(read_feed(spark, data_dir))


def merge_kpi_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging bronze into silver would change each gold group's orders and revenue."""
    batch = build_silver_rows(
        filter_valid_rows(read_table(spark, data_dir, "bronze_orders")), RUN_TIME
    )
    return reconciliation.merge_kpi_impact(read_silver(spark, data_dir), batch)


def canonical_gold_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the five gold tables with canonical brand, country and channel spellings."""
    totals = materialize(spelling.canonical_totals(read_silver(spark, data_dir)))
    return kpis.union_gold_tables(
        {table: kpis.gold_table(totals, table) for table in kpis.GOLD_TABLES}
    )
