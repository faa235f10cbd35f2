"""Build the warehouse from the portal's CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citaflow.jobs.analyses import Inputs, store_annual_profit
from citaflow.jobs.warehouse import DEFAULT, RAW, build_objects
from citaflow.sources import csv_files
from citaflow.sources.catalog import Catalog


def warehouse_from_exports(spark: SparkSession, data_dir: str, users, identities, services) -> DataFrame:
    """Load the exports into raw tables, build every warehouse object, return the yearly profit.

    ``users``, ``identities`` and ``services`` are CSV files or folders of them.
    The yearly budget and the portal pages are read from ``data_dir``.  Every run
    reads all files that are there and replaces what the last one stored.
    """
    cat = Catalog(spark, data_dir)
    loaded = {
        "portal_users": csv_files.load_users(spark, users),
        "identity_docs": csv_files.load_identities(spark, identities),
        "service_catalog": csv_files.load_services(spark, services),
    }
    for name, rows in loaded.items():
        cat.store_table(rows, name, RAW)
        cat.use_stored(name, RAW)
    build_objects(cat)
    return store_annual_profit(Inputs(cat, cat.read("appointment_fact", DEFAULT)))
