"""Declared schemas of the bank's tables and a typed reader.

Tables are always read with their declared schema, never inferred, so a
drifting file fails loudly instead of silently changing a column's type.
Parquet scans keep filter and column pushdown.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REGIONS = StructType([
    StructField("region_id", IntegerType()),
    StructField("region_name", StringType()),
])

CUSTOMER_NODES = StructType([
    StructField("customer_id", LongType()),
    StructField("region_id", IntegerType()),
    StructField("node_id", IntegerType()),
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
])

CUSTOMER_TRANSACTIONS = StructType([
    StructField("customer_id", LongType()),
    StructField("txn_date", DateType()),
    StructField("txn_type", StringType()),
    StructField("txn_amount", LongType()),
])

# Raw nightly ledger lines: every business field is text, exactly as delivered.
LEDGER_LANDING = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("loaded_at", TimestampType()),
    StructField("customer_id", StringType()),
    StructField("txn_date", StringType()),
    StructField("txn_type", StringType()),
    StructField("txn_amount", StringType()),
])

NODE_MOVES = StructType([
    StructField("customer_id", LongType()),
    StructField("region_id", IntegerType()),
    StructField("node_id", IntegerType()),
    StructField("moved_on", DateType()),
    StructField("recorded_at", TimestampType()),
])

NODE_CAPACITY = StructType([
    StructField("unit_id", LongType()),
    StructField("region_id", IntegerType()),
    StructField("node_id", IntegerType()),
    StructField("capacity", LongType()),
    StructField("valid_from", DateType()),
    StructField("valid_to", DateType()),
])

SCHEMAS: dict[str, StructType] = {
    "regions": REGIONS,
    "customer_nodes": CUSTOMER_NODES,
    "customer_transactions": CUSTOMER_TRANSACTIONS,
    "ledger_landing": LEDGER_LANDING,
    "node_moves": NODE_MOVES,
    "node_capacity": NODE_CAPACITY,
}

__all__ = ["SCHEMAS", "load_table", "read_table", "table_path"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the bank's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Load a table from CSV, JSON or Parquet files, typed by its declared schema.

    Columns are matched by name; a CSV file without a header must have them in
    declared order. A missing column raises ``ValueError`` at once, and a value
    that its column's type cannot hold stops the job that reads it.
    """
    schema = SCHEMAS[name]
    reader = spark.read.format(fmt)
    if fmt == "csv":
        options = {"header": "true", **options}
    for key, value in options.items():
        reader = reader.option(key, value)
    if fmt == "json":
        reader = reader.option("primitivesAsString", "true")
    found = reader.load(path)
    if fmt == "csv" and options["header"].lower() != "true":
        found = found.toDF(*schema.names)
    missing = [c for c in schema.names if c not in found.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")

    def typed(field: StructField) -> Column:
        raw = F.col(field.name)
        value = raw.try_cast(field.dataType)
        message = F.concat(F.lit(f"{name}.{field.name} cannot hold "), raw.cast("string"))
        return F.when(raw.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value).alias(field.name)
    return found.select(*map(typed, schema.fields))
