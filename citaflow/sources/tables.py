"""The raw tables the warehouse starts from.

Each raw table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reads
are lazy and carry no column list: Catalyst prunes the columns and pushes
filters into the Parquet scan for whatever plan is built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of each raw table.  They are declared, so opening a table reads none of its files.
RAW_SCHEMAS = {
    "portal_users": (
        "id BIGINT, first_name STRING, last_name STRING, email STRING, password_hash STRING, role_type_id INT,"
        " realm STRING, username STRING, email_verified INT, verification_token STRING, is_deleted INT,"
        " telephone STRING, language_id INT, is_active INT, sex INT, created_by BIGINT, created_at TIMESTAMP_NTZ,"
        " updated_by BIGINT, updated_at TIMESTAMP_NTZ, deletion_justification STRING"
    ),
    "identity_docs": "id BIGINT, national_id STRING, age INT",
    "service_catalog": "service_id BIGINT, service STRING, est_days INT, price BIGINT",
    "annual_budget": "year INT, budget BIGINT, cost BIGINT",
    "web_links": "id BIGINT, link STRING",
    "service_packages": "name STRING, package_price BIGINT",
    "driving_tests": "year INT, approved BIGINT, failed BIGINT, no_show BIGINT, total BIGINT",
    "regional_visits": "year INT, quarter INT, semester INT, region_code STRING, region STRING, visits BIGINT",
    "fleet_assets": "recorded_at TIMESTAMP_NTZ, name STRING, capacity INT, packed_items STRING",
    "service_requests": (
        "request_id BIGINT, account_id BIGINT, service_id BIGINT, requested_at TIMESTAMP_NTZ,"
        " appointment_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ, is_completed INT"
    ),
    "account_changes": "change_no BIGINT, id BIGINT, op STRING, changed_at TIMESTAMP_NTZ, email STRING, is_active INT",
}
RAW_TABLES = tuple(RAW_SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one raw table; one without declared columns is asked for them first."""
    reader = spark.read.schema(RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def files_state(spark: SparkSession, path: str) -> int:
    """A number that changes when files under ``path`` are added, replaced or removed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    code = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return int(files.agg(F.sum(code)).first()[0] or 0)


class RawTables:
    """Lazy accessors for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
