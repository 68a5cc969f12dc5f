"""Catalogue of the input tables: the six delivered feeds, the delivery
listing, the audit log and the run records, all stored as parquet.

A feed row belongs to one delivery, ``(file_name, arrived_at)``; ``line_no``
orders the rows of a delivery. Arrival order of rows is
``(arrived_at, file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DELIVERY = ["file_name", "arrived_at"]
ROW_ID = ["file_name", "arrived_at", "line_no"]
ARRIVAL_ORDER = ["arrived_at", "file_name", "line_no"]

# Value columns of each feed, in table order; dataset name and keyword that
# identifies the dataset in a file name.
FEED_COLUMNS = {
    "orders": [
        "order_id", "customer_id", "order_date", "order_total", "status",
        "product_id", "quantity", "shipping_address", "notes",
    ],
    "customers": [
        "customer_id", "first_name", "last_name", "email", "phone", "country",
        "city", "created_date", "customer_segment",
    ],
    "products": ["product_id", "product_name", "category", "price", "cost", "sku", "brand", "is_active"],
    "inventory": [
        "inventory_id", "product_id", "warehouse_id", "quantity", "reorder_point", "unit_cost", "last_updated",
    ],
    "suppliers": [
        "supplier_id", "supplier_name", "contact_email", "contact_phone", "country", "payment_terms", "is_active",
    ],
    "payments": [
        "payment_id", "order_id", "amount", "payment_method", "payment_date", "invoice_date",
        "transaction_status", "currency",
    ],
}

FEED_TABLE = {
    "orders": "order_feed",
    "customers": "customer_feed",
    "products": "product_feed",
    "inventory": "inventory_feed",
    "suppliers": "supplier_feed",
    "payments": "payment_feed",
}

# File-name keyword of each dataset, in the order the keywords are tried.
NAME_KEYWORDS = [
    ("order", "orders"),
    ("customer", "customers"),
    ("product", "products"),
    ("inventory", "inventory"),
    ("supplier", "suppliers"),
    ("payment", "payments"),
]
DATASETS = [d for _, d in NAME_KEYWORDS]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Feed rows of a dataset with the delivery columns first, then the values."""
    df = read_table(spark, data_dir, FEED_TABLE[dataset])
    return df.select(*ROW_ID, *FEED_COLUMNS[dataset])
