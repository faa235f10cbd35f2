"""Keep stored tables current by merging batches of changes.

* The request table: a batch holds new versions of some accounts.  Applying it
  replaces every stored request row of those accounts with the rows their new
  versions yield (none when undated or without identity).  Rows that differ only
  in their service ordinal are stored as one, since each batch moves the table;
  the view of the table's name gives them one by one.
* The account history: a batch holds entries of the change feed, in any order.
  Each stored change knows the period it began, if any, so late and repeated
  changes lead to the same history as changes on time.

Both tables are split by account id (:class:`MergedTable`): a batch rewrites
only the partitions its accounts fall into, and a restart resumes after the last
batch that was applied in full.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citaflow.sources.catalog import Catalog
from citaflow.streaming.merged import MergedTable
from citaflow.streaming.requests import UNPACKED, packed_request_rows

REQUEST_COLUMNS = (
    "id long, name string, national_id string, age int, service_ordinals array<long>, requested_at timestamp_ntz, status string"
)
#: What a batch of accounts is read for.
ACCOUNT_COLUMNS = ("id", "first_name", "last_name", "created_at", "is_active")
CHANGE_COLUMNS = "change_no long, id long, op string, changed_at timestamp_ntz, email string, is_active int"


def request_table(spark: SparkSession, root: str) -> MergedTable:
    """The merged request table under ``root``."""
    return MergedTable(spark, root, "id", REQUEST_COLUMNS)


def last_applied(spark: SparkSession, root: str) -> int | None:
    """Id of the last batch merged into the request table under ``root``."""
    return request_table(spark, root).last_applied()


def apply_batches(
    spark: SparkSession,
    batches: Iterable[tuple[int, DataFrame]],
    identities: DataFrame,
    services: DataFrame,
    root: str,
    table: str = "user_requests_incremental",
    layer: str | None = None,
) -> DataFrame:
    """Apply batches with increasing ids; return the current request table.

    ``batches`` yields ``(batch_id, accounts)``.  Batches at or below the last
    applied one are skipped.  The rows are also readable as view ``table``.
    """
    requests = request_table(spark, root)
    done = requests.last_applied()
    service_count = None
    for batch_id, accounts in batches:
        if done is not None and batch_id <= done:
            continue
        if service_count is None:
            service_count = services.count()
        # A merge goes through the batch several times; kept on disk, it takes no memory from the joins.
        batch = accounts.select(*ACCOUNT_COLUMNS).persist(StorageLevel.DISK_ONLY)
        fresh = packed_request_rows(batch, identities, services, service_count)
        ids = batch.select("id")
        try:
            requests.merge(batch_id, ids, lambda stored: stored.join(ids.distinct(), "id", "left_anti").unionByName(fresh))
        finally:
            batch.unpersist()
        done = batch_id
    if done is None:
        raise ValueError("no batch has been applied")
    sql = f"SELECT {', '.join(UNPACKED)} FROM parquet.`{requests.root}/rows` WHERE {requests.key} IS NOT NULL"
    return Catalog(spark).store_view(sql, table, layer, requests.rows().selectExpr(*UNPACKED))


def _with_periods(changes: DataFrame) -> DataFrame:
    """Number the periods that changes begin, and say when each ended.

    Of several changes of an account at one time only the last counts.
    """
    order = ["changed_at", "change_no"]
    account = Window.partitionBy("id").orderBy(*order)
    counting = Window.partitionBy("id", "counts").orderBy(*order)
    turning = Window.partitionBy("id", "turns").orderBy(*order)
    exists = F.col("op") != "D"
    return (
        changes.withColumn("counts", ~F.lead("changed_at").over(account).eqNullSafe(F.col("changed_at")))
        .withColumn("before", F.lag(F.struct(exists.alias("exists"), "email", "is_active")).over(counting))
        .withColumn("existed", F.coalesce(F.col("before.exists"), F.lit(False)))
        .withColumn("same", F.col("before.email").eqNullSafe(F.col("email")) & F.col("before.is_active").eqNullSafe(F.col("is_active")))
        .withColumn("turns", F.col("counts") & F.when(exists, ~F.col("existed") | ~F.col("same")).otherwise(F.col("existed")))
        .withColumn("valid_to", F.lead("changed_at").over(turning))
        .withColumn("version", F.when(F.col("turns") & exists, F.count_if(exists).over(turning)))
        .select(*changes.columns, "version", "valid_to")
    )


def merge_account_changes(spark: SparkSession, batches: Iterable[tuple[int, DataFrame]], root: str) -> DataFrame:
    """Merge batches of account changes into the history under ``root`` and return it.

    One row per period in which an account kept its address and status: ``id``,
    ``version`` (1, 2, ... by time), ``valid_from``, ``valid_to`` (NULL while it
    lasts), ``email`` and ``is_active``.  Changes are known by ``change_no``: one
    that comes again alters nothing.
    """
    history = MergedTable(spark, root, "id", f"{CHANGE_COLUMNS}, version long, valid_to timestamp_ntz")
    done = history.last_applied()
    for batch_id, changes in batches:
        if done is not None and batch_id <= done:
            continue
        new = changes.select("change_no", "id", "op", "changed_at", "email", "is_active")
        history.merge(batch_id, new, lambda stored: _with_periods(
            stored.select(new.columns).unionByName(new).dropDuplicates(["id", "change_no"])
        ))
    return history.rows().where("version IS NOT NULL").select(
        "id", "version", F.col("changed_at").alias("valid_from"), "valid_to", "email", "is_active"
    )
