"""Entry points that run the feed jobs on archived lines in `data_dir`, writing to scratch paths."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import (
    cars,
    daily_deltas,
    events,
    payments,
    people,
    person_json,
    price_bars,
    products,
    quality,
    signups,
    snapshots,
    stocks,
)
from tillhouse.folders import scratch_path
from tillhouse.sources.events import EVENTS
from tillhouse.sources.lines import FEED_LINES
from tillhouse.sources.messages import MESSAGE_LOG


def _get_rejects_path(spark: SparkSession) -> str:
    return scratch_path(spark, "rejects")


def _get_output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "output")


def _load_base_and_delta(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return snapshots.BASE_FEED.load(spark, data_dir), snapshots.DELTA_FEED.load(
        spark, data_dir
    )


def cars_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars per origin."""
    return cars.cars_by_origin(
        cars.FEED.load(spark, data_dir), _get_rejects_path(spark)
    )


def american_make_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and average weight of American cars per make."""
    return cars.make_weights(
        cars.FEED.load(spark, data_dir), _get_rejects_path(spark), "American"
    )


def people_age_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ages per name, reading from a copy written with one file per input split."""
    lines = people.FEED.load(spark, data_dir)
    return people.age_sums(
        lines, _get_output_path(spark), _get_rejects_path(spark), n_files=0
    )


def teenager_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people aged 13 to 19."""
    return people.teenagers(people.FEED.load(spark, data_dir), _get_rejects_path(spark))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ages per first name, using ten-year buckets."""
    return people.age_histogram(people.FEED.load(spark, data_dir))


def person_base_delta_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deltas into the person snapshot."""
    base, delta = _load_base_and_delta(spark, data_dir)
    return snapshots.upsert_snapshot(
        base, delta, _get_output_path(spark), _get_rejects_path(spark)
    )


def person_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily delta into the person table and report its changes."""
    base, delta = _load_base_and_delta(spark, data_dir)
    return daily_deltas.apply_daily_deltas(
        base, delta, _get_output_path(spark), _get_rejects_path(spark)
    )


def common_key_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names for person IDs present in both the base and the deltas."""
    return snapshots.common_name_lists(*_load_base_and_delta(spark, data_dir))


def person_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest person JSON documents and return both valid and invalid records."""
    return person_json.ingest_documents(
        person_json.DOCUMENTS.load(spark, data_dir), _get_output_path(spark)
    )


def person_json_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest person JSON lines and return both valid and invalid records."""
    return person_json.ingest_lines(
        person_json.FEED.load(spark, data_dir), _get_output_path(spark)
    )


def person_address_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the person documents into names and addresses."""
    return person_json.flatten_addresses(person_json.DOCUMENTS.load(spark, data_dir))


def payments_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the payment CSV files to Parquet."""
    return payments.csv_to_parquet(
        payments.CSV_FEED.load(spark, data_dir), _get_output_path(spark)
    )


def payment_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean, min and max of all payment amounts."""
    return payments.amount_summary(
        payments.CSV_FEED.load(spark, data_dir), _get_rejects_path(spark)
    )


def customer_payment_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's payment amounts and bucket."""
    lines = payments.CSV_FEED.load(spark, data_dir)
    return payments.customer_buckets(
        lines, _get_output_path(spark), _get_rejects_path(spark)
    )


def customer_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and payments per partition under the standard bucketing rule."""
    return payments.bucket_partition_sizes(payments.CSV_FEED.load(spark, data_dir))


def customer_point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the payments of customer 1 in a table of all payments organized by customer."""
    lines = payments.CSV_FEED.load(spark, data_dir)
    return payments.payments_of_customer(lines, _get_output_path(spark), customer=1)


def payments_json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON payments sorted by item name, with their total."""
    return payments.json_report(
        payments.JSON_FEED.load(spark, data_dir), _get_rejects_path(spark)
    )


def product_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product lines, returning each as a typed or rejected record."""
    return products.ingest_products(
        products.FEED.load(spark, data_dir), _get_output_path(spark)
    )


def stock_max_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest closing price for each symbol."""
    return stocks.max_close(stocks.FEED.load(spark, data_dir), _get_rejects_path(spark))


def stock_sector_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join quotes with a volume above 1000 to their company's sector."""
    return stocks.sector_volumes(
        stocks.FEED.load(spark, data_dir),
        stocks.COMPANIES.load(spark, data_dir),
        _get_rejects_path(spark),
    )


def blocklist_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each signup as blocked or allowed."""
    return signups.split_by_block_list(
        signups.FEED.load(spark, data_dir),
        signups.BLOCK_LIST.load(spark, data_dir),
        _get_output_path(spark),
    )


def epoch_to_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each signup's timestamp as a short date-time string."""
    return signups.signup_dates(signups.FEED.load(spark, data_dir))


def event_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON events with derived calendar fields."""
    return events.event_time_fields(events.FEED.load(spark, data_dir))


def time_folder_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the time-based directory names for each account event."""
    return events.time_folder_keys(EVENTS.load(spark, data_dir))


def feed_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per feed, day and rejection reason."""
    return quality.delivery_quality(FEED_LINES.load(spark, data_dir))


def stock_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored per-delivery-day summaries into monthly, yearly and all-time price bars."""
    table_path = _get_output_path(spark)
    price_bars.store_quote_summaries(
        stocks.FEED.load(spark, data_dir), table_path, _get_rejects_path(spark)
    )
    return price_bars.price_bars(spark, table_path)
