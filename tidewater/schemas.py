"""Table and message schemas of the shop, as Spark DDL strings."""

from __future__ import annotations

# Column names of the order export, in file order. Bronze and silver keep all
# six as text.
ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "total_price", "order_date"]
CUSTOMER_COLUMNS = ["customer_id", "name", "email", "created_at"]
PRODUCT_COLUMNS = ["product_id", "name", "category", "price", "stock_quantity", "created_at"]

BRONZE_ORDERS = ", ".join(f"{c} STRING" for c in ORDER_COLUMNS)

# Typed row images carried in change messages. Timestamps inside images are
# text "yyyy-MM-dd HH:mm:ss.SSSSSS" and are parsed separately.
ORDER_IMAGE = ("order_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity BIGINT, "
               "total_price DOUBLE, order_date STRING")
CUSTOMER_IMAGE = "customer_id BIGINT, name STRING, email STRING, created_at STRING"
PRODUCT_IMAGE = ("product_id BIGINT, name STRING, category STRING, price DOUBLE, "
                 "stock_quantity BIGINT, created_at STRING")

# One example schema that the shared-schema landing applies to every topic.
EXAMPLE_IMAGE = "id STRING, name STRING, email STRING"

# Per table: image schema, id field and the columns whose text is a timestamp.
TABLES = {
    "orders": {"image": ORDER_IMAGE, "id": "order_id", "timestamps": ["order_date"],
               "columns": ORDER_COLUMNS},
    "customers": {"image": CUSTOMER_IMAGE, "id": "customer_id", "timestamps": ["created_at"],
                  "columns": CUSTOMER_COLUMNS},
    "products": {"image": PRODUCT_IMAGE, "id": "product_id", "timestamps": ["created_at"],
                 "columns": PRODUCT_COLUMNS},
}

# Records as a Kafka source delivers them.
KAFKA_RECORD = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                "timestamp TIMESTAMP, timestampType INT")

# Change-topic naming: <prefix>.<schema>.<table>.
TOPIC_PREFIX = "debezium"
TOPIC_SCHEMA = "public"
CHANGE_TOPIC_PATTERN = "debezium.public.*"


def change_topic(table: str, prefix: str = TOPIC_PREFIX, schema: str = TOPIC_SCHEMA) -> str:
    """The change topic of a table: ``<prefix>.<schema>.<table>``."""
    return f"{prefix}.{schema}.{table}"
