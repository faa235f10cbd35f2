"""Warehouse jobs: build the staged, clean and default-layer objects.

Object map (layer, name, kind):

    raw      stage_services       view   service name and price
    raw      stage_budget         view   year, budget, operating cost
    raw      stage_links          view   the two pages the dimension points to
    raw      budget_allocation    view   equal integer split per year
    clean    service_dimension    view   shares per service, link, surrogate id
    raw      service_budget_grid  table  draft grid, undivided budget
    default  user_requests        table  request dataset
    default  appointment_fact     view   request rows costed by service

Views are stored as SQL over the catalog, so they always read their inputs'
current rows; tables are rewritten in full.  Raw inputs are read from their
Parquet files by path.

Each ``*_job(spark, data_dir)`` builds what its object needs and returns the
object's rows read back from the catalog.  The ``*_CHECK_SQL`` constants state
the same results in plain SQL over the raw tables (DuckDB dialect); the test
suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.plans import warehouse as wh
from citaflow.sources.catalog import BUCKETS_SETTING, Catalog

RAW = "raw"
CLEAN = "clean"
DEFAULT = "default"

# (layer, name, kind) in dependency order.
WAREHOUSE_OBJECTS = (
    (RAW, "stage_services", "view"),
    (RAW, "stage_budget", "view"),
    (RAW, "stage_links", "view"),
    (RAW, "budget_allocation", "view"),
    (CLEAN, "service_dimension", "view"),
    (RAW, "service_budget_grid", "table"),
    (DEFAULT, "user_requests", "table"),
    (DEFAULT, "appointment_fact", "view"),
)


def open_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """A catalog that reads its raw tables from the files under ``data_dir``.

    With the session setting ``citaflow.landing.buckets`` set to N > 0, the
    account and identity tables are also copied once into tables bucketed by
    ``id`` (N buckets), and the jobs join those without shuffling either side.
    """
    cat = Catalog(spark, data_dir)
    buckets = int(spark.conf.get(BUCKETS_SETTING, "0") or 0)
    if buckets > 0:
        cat.import_bucketed(buckets)
    return cat


def _define(cat: Catalog, template: str, inputs: dict[str, str | tuple[str, str]], **params) -> tuple[str, DataFrame]:
    """A model as SQL over catalog names, and as rows of this catalog's own objects.

    Each input is the name of a raw table, or layer and name of a built object.
    """
    names, frames = {}, {}
    for key, source in inputs.items():
        if isinstance(source, str):
            names[key], frames[key] = cat.raw_name(source), cat.raw(source)
        else:
            layer, name = source
            names[key], frames[key] = cat.qualified(name, layer), cat.read(name, layer)
    return wh.model_sql(template, names, **params), wh.run_model(template, params, **frames)


def _store_view(cat: Catalog, template: str, name: str, layer: str, inputs: dict, **params) -> None:
    sql, rows = _define(cat, template, inputs, **params)
    cat.store_view(sql, name, layer, rows)


def build_staging(cat: Catalog, link_ids=wh.DEFAULT_LINK_IDS) -> None:
    _store_view(cat, wh.STAGE_SERVICES, "stage_services", RAW, {"services": "service_catalog"})
    _store_view(cat, wh.STAGE_BUDGET, "stage_budget", RAW, {"budget": "annual_budget"})
    _store_view(cat, wh.STAGE_LINKS, "stage_links", RAW, {"links": "web_links"}, ids=link_ids)


def build_allocation(cat: Catalog, link_ids=wh.DEFAULT_LINK_IDS) -> None:
    build_staging(cat, link_ids)
    inputs = {"services": (RAW, "stage_services"), "budget": (RAW, "stage_budget")}
    _store_view(cat, wh.BUDGET_ALLOCATION, "budget_allocation", RAW, inputs)


def build_dimension(
    cat: Catalog,
    members=wh.DEFAULT_MEMBERS,
    member_id: int = wh.DEFAULT_MEMBER_ID,
    default_id: int = wh.DEFAULT_DEFAULT_ID,
) -> None:
    build_allocation(cat, (default_id, member_id))
    inputs = {"allocation": (RAW, "budget_allocation"), "links": (RAW, "stage_links")}
    _store_view(
        cat, wh.SERVICE_DIMENSION, "service_dimension", CLEAN, inputs,
        members=members, member_id=member_id, default_id=default_id,
    )


def build_grid(cat: Catalog) -> None:
    build_staging(cat)
    grid = wh.service_budget_grid(cat.read("stage_services", RAW), cat.read("stage_budget", RAW))
    cat.store_table(grid, "service_budget_grid", RAW)


def build_requests(cat: Catalog) -> None:
    requests = wh.user_requests(*map(cat.raw, ("portal_users", "identity_docs", "service_catalog")))
    cat.store_table(requests, "user_requests", DEFAULT)


def build_fact(cat: Catalog, rebuild_requests: bool = True) -> None:
    if rebuild_requests or cat.kind("user_requests", DEFAULT) is None:
        build_requests(cat)
    inputs = {"requests": (DEFAULT, "user_requests"), "services": "service_catalog"}
    _store_view(cat, wh.APPOINTMENT_FACT, "appointment_fact", DEFAULT, inputs)


def build_objects(cat: Catalog) -> None:
    """Build every warehouse object in dependency order."""
    build_dimension(cat)
    build_grid(cat)
    build_fact(cat)


def build_warehouse(spark: SparkSession, data_dir: str) -> Catalog:
    """Build every warehouse object from the raw tables under ``data_dir``."""
    cat = open_catalog(spark, data_dir)
    build_objects(cat)
    return cat


# --------------------------------------------------------------------------
# jobs
# --------------------------------------------------------------------------

def stage_services_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the service catalogue as view raw.stage_services."""
    cat = open_catalog(spark, data_dir)
    build_staging(cat)
    return cat.read("stage_services", RAW)


def stage_budget_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the yearly budget as view raw.stage_budget."""
    cat = open_catalog(spark, data_dir)
    build_staging(cat)
    return cat.read("stage_budget", RAW)


def stage_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the two portal pages as view raw.stage_links."""
    cat = open_catalog(spark, data_dir)
    build_staging(cat)
    return cat.read("stage_links", RAW)


def budget_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal integer split of each year's budget, as view raw.budget_allocation."""
    cat = open_catalog(spark, data_dir)
    build_allocation(cat)
    return cat.read("budget_allocation", RAW)


def service_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service dimension as view clean.service_dimension."""
    cat = open_catalog(spark, data_dir)
    build_dimension(cat)
    return cat.read("service_dimension", CLEAN)


def service_dimension_single_link_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service dimension with each yearly share once, whatever the staged links."""
    cat = open_catalog(spark, data_dir)
    build_allocation(cat)
    return wh.service_dimension(
        cat.read("budget_allocation", RAW), cat.read("stage_links", RAW), repeat_per_link=False
    )


def service_budget_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft grid stored as table raw.service_budget_grid, sorted by year."""
    cat = open_catalog(spark, data_dir)
    build_grid(cat)
    return cat.read("service_budget_grid", RAW).orderBy("year")


def user_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request dataset stored as table default.user_requests."""
    cat = open_catalog(spark, data_dir)
    build_requests(cat)
    return cat.read("user_requests", DEFAULT)


def appointment_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment fact as view default.appointment_fact."""
    cat = open_catalog(spark, data_dir)
    build_fact(cat)
    return cat.read("appointment_fact", DEFAULT)


def warehouse_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every warehouse object and report (layer, name, kind, row_count)."""
    cat = build_warehouse(spark, data_dir)
    counts = [
        cat.read(name, layer).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for layer, name, kind in WAREHOUSE_OBJECTS
    ]
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    return report


# --------------------------------------------------------------------------
# check SQL over the raw tables (DuckDB dialect)
# --------------------------------------------------------------------------

STAGE_SERVICES_CHECK_SQL = "SELECT service, price FROM service_catalog"

STAGE_BUDGET_CHECK_SQL = "SELECT year, budget, cost FROM annual_budget"

STAGE_LINKS_CHECK_SQL = "SELECT id, link FROM web_links WHERE id IN (251, 12493)"

BUDGET_ALLOCATION_CHECK_SQL = """
SELECT service, price, year,
       CAST(budget // count(*) OVER (PARTITION BY year) AS BIGINT) AS service_budget,
       CAST(cost // count(*) OVER (PARTITION BY year) AS BIGINT) AS service_cost
FROM (SELECT DISTINCT s.service, s.price, b.year, b.budget, b.cost
      FROM service_catalog s CROSS JOIN annual_budget b) t
"""

_CHECK_ALLOCATION = "(" + BUDGET_ALLOCATION_CHECK_SQL + ")"

SERVICE_DIMENSION_CHECK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY a.service, a.year, a.price, a.service_budget,
                                        a.service_cost NULLS FIRST, l.id) AS BIGINT) AS id,
       a.service, a.price, a.year, a.service_budget AS budget, a.service_cost AS annual_cost,
       CASE WHEN a.service IN ('Cita para examen teorico de conducir',
                               'Cita para examen practico de conducir',
                               'Cita para emision de permiso temporal')
            THEN (SELECT link FROM web_links WHERE id = 12493)
            ELSE (SELECT link FROM web_links WHERE id = 251) END AS link
FROM {_CHECK_ALLOCATION} a
CROSS JOIN (SELECT id FROM web_links WHERE id IN (251, 12493)) l
"""

SERVICE_DIMENSION_SINGLE_LINK_CHECK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY a.service, a.year, a.price, a.service_budget,
                                        a.service_cost NULLS FIRST) AS BIGINT) AS id,
       a.service, a.price, a.year, a.service_budget AS budget, a.service_cost AS annual_cost,
       CASE WHEN a.service IN ('Cita para examen teorico de conducir',
                               'Cita para examen practico de conducir',
                               'Cita para emision de permiso temporal')
            THEN (SELECT link FROM web_links WHERE id = 12493)
            ELSE (SELECT link FROM web_links WHERE id = 251) END AS link
FROM {_CHECK_ALLOCATION} a
"""

SERVICE_BUDGET_GRID_CHECK_SQL = """
SELECT s.service, s.price, b.year, b.budget
FROM service_catalog s CROSS JOIN annual_budget b
ORDER BY b.year
"""

USER_REQUESTS_CHECK_SQL = """
SELECT u.id,
       coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS name,
       i.national_id, i.age,
       CAST(o.service_ordinal AS BIGINT) AS service_ordinal,
       u.created_at AS requested_at,
       CASE WHEN u.is_active = 1 THEN 'Completo' ELSE 'Incompleto' END AS status
FROM portal_users u
JOIN identity_docs i ON i.id = u.id
CROSS JOIN (SELECT range AS service_ordinal
            FROM range(1, (SELECT count(*) FROM service_catalog) + 1)) o
WHERE u.created_at IS NOT NULL
"""

APPOINTMENT_FACT_CHECK_SQL = f"""
SELECT r.id, r.service_ordinal, r.id AS user_id, r.requested_at, r.status, s.price AS cost
FROM ({USER_REQUESTS_CHECK_SQL}) r
JOIN (SELECT row_number() OVER (ORDER BY service_id) AS ordinal, price
      FROM service_catalog) s ON s.ordinal = r.service_ordinal
"""
