"""Every named job of the package, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import changes, landing, orders, shop, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "bronze_to_silver_orders": orders.bronze_to_silver_orders,
    "coerce_order_numbers": orders.coerce_order_numbers,
    "training_frame": orders.training_frame,
    "filter_silver_orders": orders.filter_silver_orders,
    "silver_orders_by_customer": orders.silver_orders_by_customer,
    "preview_silver_orders": orders.preview_silver_orders,
    "dedupe_silver_orders": orders.dedupe_silver_orders,
    "typed_silver_with_quarantine": orders.typed_silver_with_quarantine,
    "lake_file_inventory": orders.lake_file_inventory,
    "validate_silver_orders": orders.validate_silver_orders,
    "validate_first_file_sample": orders.validate_first_file_sample,
    "validate_suite_json": orders.validate_suite_json,
    "validate_all_suites": orders.validate_all_suites,
    "gate_silver_orders": orders.gate_silver_orders,
    "split_training_orders": orders.split_training_orders,
    "fit_order_total_line": orders.fit_order_total_line,
    "score_orders_with_line": orders.score_orders_with_line,
    "evaluate_order_line": orders.evaluate_order_line,
    "fit_order_total_iterative": orders.fit_order_total_iterative,
    "order_model_by_category": orders.order_model_by_category,
    "cross_validate_order_model": orders.cross_validate_order_model,
    "train_order_total_model": orders.train_order_total_model,
    "log_training_run": orders.log_training_run,
    "store_and_reload_model": orders.store_and_reload_model,
    "daily_revenue_by_category": orders.daily_revenue_by_category,
    "customer_order_summary": orders.customer_order_summary,
    "top_products_by_revenue": orders.top_products_by_revenue,
    "approx_distinct_customers_per_day": orders.approx_distinct_customers_per_day,
    "approx_order_total_quantiles": orders.approx_order_total_quantiles,
    "customer_email_duplicates": orders.customer_email_duplicates,
    "order_reference_integrity": orders.order_reference_integrity,
    "tap_raw_changes": changes.tap_raw_changes,
    "extract_wrapped_images": changes.extract_wrapped_images,
    "subscribe_topic_pattern": changes.subscribe_topic_pattern,
    "change_op_counts": changes.change_op_counts,
    "malformed_change_messages": changes.malformed_change_messages,
    "dedupe_change_messages": changes.dedupe_change_messages,
    "late_change_events": changes.late_change_events,
    "change_delivery_lag": changes.change_delivery_lag,
    "most_changed_keys": changes.most_changed_keys,
    "approx_distinct_keys_per_topic": changes.approx_distinct_keys_per_topic,
    "current_orders_from_changes": changes.current_orders_from_changes,
    "current_products_from_changes": changes.current_products_from_changes,
    "current_customers_from_changes": changes.current_customers_from_changes,
    "upsert_customer_changes": changes.upsert_customer_changes,
    "product_history_from_changes": changes.product_history_from_changes,
    "reconcile_products_with_changes": changes.reconcile_products_with_changes,
    "snapshot_customer_events": changes.snapshot_customer_events,
    "diff_customer_snapshots": changes.diff_customer_snapshots,
    "encode_customer_changes": changes.encode_customer_changes,
    "customer_snapshot_versions": changes.customer_snapshot_versions,
    "land_order_images": streams.land_order_images,
    "land_customer_images": streams.land_customer_images,
    "land_product_images": streams.land_product_images,
    "land_images_shared_schema": streams.land_images_shared_schema,
    "fan_out_change_images": streams.fan_out_change_images,
    "tail_change_topics": streams.tail_change_topics,
    "stream_upsert_order_changes": streams.stream_upsert_order_changes,
    "change_counts_per_hour": streams.change_counts_per_hour,
    "stream_dedup_change_landing": streams.stream_dedup_change_landing,
    "read_bronze_orders_csv": landing.read_bronze_orders_csv,
    "infer_landing_csv_schema": landing.infer_landing_csv_schema,
    "csv_malformed_lines": landing.csv_malformed_lines,
    "load_landing_csv": landing.load_landing_csv,
    "load_review_exports": landing.load_review_exports,
    "export_customers_csv": landing.export_customers_csv,
    "replace_products_table": landing.replace_products_table,
    "synth_customers": landing.synth_customers,
    "synth_products": landing.synth_products,
    "synth_orders": landing.synth_orders,
    "generate_and_load_shop": landing.generate_and_load_shop,
    "land_all_table_images": streams.land_all_table_images,
    "book_sales_corrections": streams.book_sales_corrections,
    "alert_out_of_stock": streams.alert_out_of_stock,
    "digest_customer_snapshots": changes.digest_customer_snapshots,
    "cluster_order_files": orders.cluster_order_files,
    "customer_reach_and_retention": orders.customer_reach_and_retention,
    "detect_rule_shifts": shop.detect_rule_shifts,
    "learn_quality_rules": shop.learn_quality_rules,
    "link_customer_signups": shop.link_customer_signups,
    "unify_shop_orders": shop.unify_shop_orders,
    "stream_daily_sales": shop.stream_daily_sales,
    "orders_at_list_price": shop.orders_at_list_price,
    "compact_change_topics": shop.compact_change_topics,
    "erase_deleted_customers": shop.erase_deleted_customers,
    "infer_image_schemas": shop.infer_image_schemas,
    "snapshot_captured_tables": shop.snapshot_captured_tables,
    "validation_trend": shop.validation_trend,
    "model_error_by_month": shop.model_error_by_month,
    "promote_order_model": shop.promote_order_model,
}
