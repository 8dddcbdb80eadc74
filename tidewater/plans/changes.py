"""Jobs over the change-capture log and the customer snapshots.

``data_dir`` holds ``change_log`` (messages with the broker's record
schema), ``customer_snapshots``, ``shop_customers`` and ``shop_products``.
The change log is read through a :class:`ChangeSource`; pass
``kafka_options`` instead to read a live broker with the same jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import changes as cdc
from tidewater.operators import digests
from tidewater.schemas import CHANGE_TOPIC_PATTERN, change_topic
from tidewater.session import join_path, work_path
from tidewater.sources import lake
from tidewater.sources.changes import ChangeSource, read_messages
from tidewater.sources.tables import read_table

TABLE_TOPICS = [change_topic(t) for t in ("customers", "products", "orders")]


def change_source(spark: SparkSession, data_dir: str) -> ChangeSource:
    """The stored change log of ``data_dir`` as a message source, decoded on all cores."""
    # A stream takes a folder or a pattern, not a single file; this pattern fits the log as one file and as a folder of files.
    return ChangeSource(folder=join_path(data_dir, "change_log[.]parquet"),
                        min_partitions=spark.sparkContext.defaultParallelism)


def messages(spark: SparkSession, data_dir: str, topics=None, pattern=None, decode: bool = True) -> DataFrame:
    """Stored messages; jobs that decode JSON (``decode``) spread them over all cores first."""
    source = change_source(spark, data_dir)
    if not decode:
        source = ChangeSource(folder=source.folder)
    return read_messages(spark, source, topics=topics, pattern=pattern)


def events(spark: SparkSession, data_dir: str, table: str | tuple[str, ...]) -> DataFrame:
    """Change events of one table, or of several tables read in one pass."""
    tables = (table,) if isinstance(table, str) else table
    return cdc.change_events(messages(spark, data_dir, topics=[change_topic(t) for t in tables]), table)


def _all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir, ("customers", "products", "orders"))


# ---- decoding and extraction --------------------------------------------------------------

def tap_raw_changes(spark: SparkSession, data_dir: str, pattern: str = CHANGE_TOPIC_PATTERN) -> DataFrame:
    """Every message of the change topics decoded to text, unfiltered and untruncated."""
    return cdc.raw_text(messages(spark, data_dir, pattern=pattern, decode=False))


def extract_wrapped_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of all topics whose wrapped payload carries a non-null after image."""
    return cdc.wrapped_images(messages(spark, data_dir))


def subscribe_topic_pattern(spark: SparkSession, data_dir: str, pattern: str = CHANGE_TOPIC_PATTERN) -> DataFrame:
    """Messages, partitions and offset range per topic fully matching the pattern."""
    return cdc.topic_summary(messages(spark, data_dir, pattern=pattern, decode=False))


# ---- audits -------------------------------------------------------------------------------

def change_op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic and kind (op, tombstone or other)."""
    return cdc.message_kinds(messages(spark, data_dir))


def malformed_change_messages(spark: SparkSession, data_dir: str, quarantine_path: str | None = None,
                              pattern: str = CHANGE_TOPIC_PATTERN) -> DataFrame:
    """Unusable messages with their reason, written to a quarantine table."""
    path = quarantine_path or work_path(spark, "change_quarantine")
    lake.write_table(cdc.malformed(messages(spark, data_dir, pattern=pattern)), path)
    return lake.read_table(spark, path)


def dedupe_change_messages(spark: SparkSession, data_dir: str, deduplicated_path: str | None = None) -> DataFrame:
    """Groups of redelivered messages; the log without later copies is written alongside."""
    _, deduplicated = cdc.redeliveries(messages(spark, data_dir))
    path = deduplicated_path or work_path(spark, "change_log_deduplicated")
    lake.write_table(deduplicated, path)
    return cdc.copies_of(lake.read_table(spark, path))


def late_change_events(spark: SparkSession, data_dir: str, threshold_ms: int = 600_000) -> DataFrame:
    """Messages committed more than ten minutes before one delivered earlier in their partition."""
    return cdc.late_messages(messages(spark, data_dir), threshold_ms)


def change_delivery_lag(spark: SparkSession, data_dir: str, pattern: str = CHANGE_TOPIC_PATTERN) -> DataFrame:
    """Approximate delivery lag percentiles per change topic."""
    return cdc.delivery_lag(messages(spark, data_dir, pattern=pattern))


def most_changed_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ten most changed rows per table topic."""
    return cdc.most_changed(_all_events(spark, data_dir), k)


def approx_distinct_keys_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct changes and approximate distinct rows per table topic."""
    return cdc.distinct_keys(_all_events(spark, data_dir))


# ---- state from changes -------------------------------------------------------------------

def _current(spark: SparkSession, data_dir: str, table: str, path: str | None) -> DataFrame:
    state = cdc.current_state(events(spark, data_dir, table), table)
    path = path or work_path(spark, f"current_{table}")
    lake.write_table(state, path)
    return lake.read_table(spark, path)


def current_orders_from_changes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The current orders table: latest change per order by lsn, deletes removed."""
    return _current(spark, data_dir, "orders", path)


def current_products_from_changes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The current product rows: latest change per product by lsn."""
    return _current(spark, data_dir, "products", path)


def current_customers_from_changes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The current customer rows: latest change per customer by lsn, deletes removed."""
    return _current(spark, data_dir, "customers", path)


def upsert_customer_changes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The customer table with the change log merged in (upserts applied, deletes removed).

    Merges into the table at ``path``, which starts as the loaded customer
    table. The merged rows are written in full beside it before they replace
    it, so a failure can't lose the table.
    """
    path = path or work_path(spark, "customers_merged")
    target = lake.read_table(spark, path) if lake.exists(spark, path) else read_table(spark, data_dir, "shop_customers")
    staged = work_path(spark, "customers_staged")
    lake.write_table(cdc.upsert(target, events(spark, data_dir, "customers"), "customers"), staged)
    lake.write_table(lake.read_table(spark, staged), path)
    return lake.read_table(spark, path)


def product_history_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned product history with validity intervals."""
    return cdc.version_history(events(spark, data_dir, "products"), "products",
                               ["price", "stock_quantity", "category"])


def reconcile_products_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product master against the state rebuilt from the change log, one status per product."""
    current = cdc.current_state(events(spark, data_dir, "products"), "products")
    return cdc.reconcile(read_table(spark, data_dir, "shop_products"), current, "product_id",
                         ["name", "category", "price", "stock_quantity"])


# ---- producing change events ----------------------------------------------------------------

def snapshot_customer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One read event per existing customer row."""
    return cdc.snapshot_events(read_table(spark, data_dir, "shop_customers"), "customers")


def diff_customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change events between consecutive daily customer snapshots."""
    return cdc.snapshot_diff(read_table(spark, data_dir, "customer_snapshots"))


def encode_customer_changes(spark: SparkSession, data_dir: str, wrapped: bool = True) -> DataFrame:
    """Snapshot changes serialised as broker messages (topic, JSON key, JSON value)."""
    diff = cdc.snapshot_diff(read_table(spark, data_dir, "customer_snapshots"))
    return cdc.encode_events(diff, "customers", "customer_id", ["name", "email", "created_at"], wrapped=wrapped)


def customer_snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing history of customers: one row per run of identical values."""
    return cdc.snapshot_versions(read_table(spark, data_dir, "customer_snapshots"))


def digest_customer_snapshots(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Digests of id ranges of each daily customer snapshot, stored for later comparisons."""
    path = path or work_path(spark, "snapshot_digests")
    lake.write_table(digests.range_digests(read_table(spark, data_dir, "customer_snapshots"), "customer_id",
                                           ["name", "email", "created_at"], ["snapshot_date"]), path)
    return lake.read_table(spark, path).withColumnRenamed("rows", "customers")
