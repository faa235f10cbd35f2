"""The layered catalog: named views and tables in databases (layers).

The warehouse keeps its objects in layers (``raw``, ``clean``, ``fleets``,
``default`` ...), each a catalog database.  A *view* is a stored SQL
definition evaluated on every read; a *table* is data written in full.

Every store of a table writes a folder of its own and then points the catalog
entry at it.  The files behind an earlier version stay, so a result that was
opened before keeps reading the rows it was opened on, and several jobs may
store or read the same table at once.  A replaced version is deleted by the first
store after :data:`KEEP_SETTING` has passed.

A name stands for whatever was stored last, possibly by a job over another
folder.  A :class:`Catalog` therefore remembers the frames behind the objects that
it stored itself, and reads those.

Raw inputs are read from their files by path.  Their columns are declared and their
files are listed anew for each job, so a file that arrives between two jobs is read
by the second.
"""

from __future__ import annotations

import hashlib
import re
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from citaflow.sources.tables import RAW_SCHEMAS, files_state, read_table, table_path

DEFAULT_LAYER = "default"
# Layer holding bucketed copies of the raw tables that are joined on a key.
BUCKETED_LAYER = "landing_bucketed"
# Raw tables joined with each other on a key, and that key.
BUCKETED_TABLES = {"portal_users": "id", "identity_docs": "id"}
# Session setting: bucket count for those copies (unset or 0: read the files directly).
BUCKETS_SETTING = "citaflow.landing.buckets"

# Session setting: seconds for which open results may read a table version that was replaced.
KEEP_SETTING = "citaflow.versions.keepSeconds"
KEEP_SECONDS = "3600"

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Catalog entries are looked up and changed in one step, whichever thread does it.
_CHANGES = threading.RLock()
# Table versions stored by this process: (application id, layer, name) -> (folder, when stored), oldest first.
_VERSIONS: dict[tuple[str, str, str], list[tuple[str, float]]] = {}
# View definitions stored by this process: (application id, layer, name) -> SQL.
_VIEWS: dict[tuple[str, str, str], str] = {}
# Bucketed copies made by this process: (application id, name) -> (source, its files' state, buckets).
_BUCKETED: dict[tuple[str, str], tuple[str, int, int]] = {}
# Layers known to exist: (application id, layer) -> location.
_LAYERS: dict[tuple[str, str], str] = {}


def layer_name(layer: str | None) -> str:
    """Normalise a layer name: trimmed and lower case, as the catalog keeps it.

    A missing or blank layer means the default layer, and no prefix is ever
    added to a custom layer name.
    """
    if layer is None or not layer.strip():
        return DEFAULT_LAYER
    name = layer.strip().lower()
    if not _NAME.match(name):
        raise ValueError(f"invalid layer name: {layer!r}")
    return name


def _object_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid object name: {name!r}")
    return name


class Catalog:
    """Stores and reads warehouse objects in layers of the session catalog."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._bucketed: set[str] = set()
        self._stored: dict[str, str] = {}
        self._registered: set[str] = set()
        # What this catalog stored: (layer, name) -> its rows.
        self._own: dict[tuple[str, str], DataFrame] = {}

    # layers ---------------------------------------------------------------
    def ensure_layer(self, layer: str | None) -> str:
        """Create the layer when missing and return its normalised name."""
        name = layer_name(layer)
        key = (self.spark.sparkContext.applicationId, name)
        with _CHANGES:
            if key not in _LAYERS or not self.spark.catalog.databaseExists(name):
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
                _LAYERS[key] = self.spark.catalog.getDatabase(name).locationUri.rstrip("/")
        return name

    def layer_location(self, layer: str | None) -> str:
        name = self.ensure_layer(layer)
        return _LAYERS[(self.spark.sparkContext.applicationId, name)]

    def qualified(self, name: str, layer: str | None = None) -> str:
        return f"`{layer_name(layer)}`.`{_object_name(name)}`"

    def _kind(self, name: str, layer: str) -> str | None:
        if not self.spark.catalog.tableExists(f"{layer}.{_object_name(name)}"):
            return None
        table = self.spark.catalog.getTable(f"{layer}.{name}")
        return "view" if table.tableType == "VIEW" else "table"

    def _drop(self, name: str, layer: str) -> None:
        kind = self._kind(name, layer)
        if kind == "view":
            self.spark.sql(f"DROP VIEW {self.qualified(name, layer)}")
        elif kind == "table":
            # Tables are registered with an explicit location, so dropping
            # the entry leaves the data to the overwrite that follows.
            self.spark.sql(f"DROP TABLE {self.qualified(name, layer)}")

    # tables ---------------------------------------------------------------
    def store_table(
        self,
        df: DataFrame,
        name: str,
        layer: str | None = None,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Replace table ``layer.name`` with the rows of ``df``; return a read of them."""
        layer = self.ensure_layer(layer)
        path = f"{self.layer_location(layer)}/{_object_name(name)}-{uuid.uuid4().hex}"
        writer = df.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        with _CHANGES:
            self._point_at(name, layer, path, stored, bool(partition_by))
            key = (self.spark.sparkContext.applicationId, layer, name)
            _VERSIONS.setdefault(key, []).append((path, time.monotonic()))
        self._own[layer, name] = stored
        self.remove_replaced(name, layer, float(self.spark.conf.get(KEEP_SETTING, KEEP_SECONDS)))
        return stored

    def _point_at(self, name: str, layer: str, path: str, stored: DataFrame, partitioned: bool) -> None:
        """Let the entry ``layer.name`` stand for the files in ``path``."""
        target = self.qualified(name, layer)
        same = (
            self._kind(name, layer) == "table" and not partitioned
            and self.spark.table(target).dtypes == stored.dtypes
        )
        if same:
            self.spark.sql(f"ALTER TABLE {target} SET LOCATION '{path}'")
            return
        self._drop(name, layer)
        self.spark.sql(f"CREATE TABLE {target} USING parquet LOCATION '{path}'")
        if partitioned:
            self.spark.sql(f"MSCK REPAIR TABLE {target}")

    def remove_replaced(self, name: str, layer: str | None = None, older_than: float = 0) -> int:
        """Delete the versions of a table that this process stored and replaced over ``older_than`` seconds ago.

        No open result may read them any more.  Returns how many were deleted.
        """
        key = (self.spark.sparkContext.applicationId, layer_name(layer), name)
        with _CHANGES:
            versions = _VERSIONS.get(key, [])
            # A version was replaced when the next one was stored.
            old = sum(time.monotonic() - replaced >= older_than for _, replaced in versions[1:])
            removed, _VERSIONS[key] = versions[:old], versions[old:]
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder, _ in removed:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
        return len(removed)

    # views ----------------------------------------------------------------
    def store_view(self, sql: str, name: str, layer: str | None = None, rows: DataFrame | None = None) -> DataFrame:
        """Create or replace view ``layer.name`` defined by ``sql`` over catalog names.

        ``rows`` is the same query over this catalog's own objects; without it, the
        view is read by name.
        """
        layer = self.ensure_layer(layer)
        key = (self.spark.sparkContext.applicationId, layer, name)
        with _CHANGES:
            kind = self._kind(name, layer)
            # Views resolve their inputs by name when read, so an identical
            # definition stored earlier in this session is already current.
            if kind != "view" or _VIEWS.get(key) != sql:
                if kind == "table":
                    self._drop(name, layer)
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name, layer)} AS {sql}")
                _VIEWS[key] = sql
            self._own[layer, name] = self.spark.table(f"{layer}.{name}") if rows is None else rows
            return self._own[layer, name]

    # reads ----------------------------------------------------------------
    def read(self, name: str, layer: str | None = None) -> DataFrame:
        """Read an object by layer and name: as this catalog stored it, else as stored last by any job."""
        own = self._own.get((layer_name(layer), name))
        return self.spark.table(f"{layer_name(layer)}.{_object_name(name)}") if own is None else own

    def kind(self, name: str, layer: str | None = None) -> str | None:
        return self._kind(name, layer_name(layer))

    # raw inputs -----------------------------------------------------------
    def import_bucketed(self, buckets: int) -> None:
        """Copy the key-joined raw tables into tables bucketed and sorted by their key.

        Jobs that join accounts with identity documents then read two tables
        with the same bucketing, and the sort-merge join needs no shuffle.  A
        copy is made anew when the files behind it have changed.
        """
        app = self.spark.sparkContext.applicationId
        layer = self.ensure_layer(BUCKETED_LAYER)
        for name, key in BUCKETED_TABLES.items():
            source = table_path(self.data_dir, name)
            state = (source, files_state(self.spark, source), buckets)
            with _CHANGES:
                if _BUCKETED.get((app, name)) != state or self._kind(name, layer) is None:
                    self._drop(name, layer)
                    (
                        self.spark.read.parquet(source).write.format("parquet")
                        .bucketBy(buckets, key).sortBy(key)
                        .option("path", f"{self.layer_location(layer)}/{name}-{uuid.uuid4().hex}")
                        .saveAsTable(f"{layer}.{name}")
                    )
                    _BUCKETED[(app, name)] = state
            self._bucketed.add(name)

    def use_stored(self, name: str, layer: str) -> None:
        """Take raw table ``name`` from the table stored in ``layer`` instead of its files."""
        self._stored[name] = layer

    def raw(self, name: str) -> DataFrame:
        """Rows of a raw table: its files, or the table that stands for them."""
        if name in self._stored:
            return self.read(name, self._stored[name])
        if name in self._bucketed:
            return self.spark.table(f"{BUCKETED_LAYER}.{_object_name(name)}")
        return read_table(self.spark, self.data_dir, name)

    def raw_name(self, name: str) -> str:
        """Name of a raw table for the definitions of views."""
        if name in self._stored:
            return self.qualified(name, self._stored[name])
        if name in self._bucketed:
            return f"{BUCKETED_LAYER}.{_object_name(name)}"
        path = table_path(self.data_dir, name)
        if name not in RAW_SCHEMAS:
            return f"parquet.`{path}`"
        layer = f"landing_{hashlib.sha256(self.data_dir.encode()).hexdigest()[:12]}"
        target = self.qualified(name, layer)
        if name not in self._registered:
            with _CHANGES:
                self.ensure_layer(layer)
                if self._kind(name, layer) is None:
                    self.spark.sql(f"CREATE TABLE {target} ({RAW_SCHEMAS[name]}) USING parquet LOCATION '{path}'")
                else:
                    self.spark.catalog.refreshTable(target)
            self._registered.add(name)
        return target


def publish_to_layer(
    spark: SparkSession, df: DataFrame, name: str, layer: str | None = None
) -> DataFrame:
    """Write ``df`` as table ``name`` into ``layer`` (created when missing).

    The layer name is used as given (trimmed, lower case), with no prefix; a
    missing layer means the default one.
    """
    return Catalog(spark).store_table(df, name, layer)
