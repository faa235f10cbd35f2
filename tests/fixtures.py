"""Small invented input tables for golden tests (no real people or records)."""

from __future__ import annotations

from datetime import datetime

USERS_SCHEMA = (
    "id long, first_name string, last_name string, is_active int, created_at timestamp_ntz"
)
IDENTITIES_SCHEMA = "id long, national_id string, age int"
SERVICES_SCHEMA = "service_id long, service string, est_days int, price long"
BUDGET_SCHEMA = "year int, budget long, cost long"
LINKS_SCHEMA = "id long, link string"
PACKAGES_SCHEMA = "name string, package_price long"
ASSETS_SCHEMA = "recorded_at timestamp_ntz, name string, capacity int, packed_items string"

# Invented accounts: a NULL request time, an empty surname, a first name
# with a trailing space, a NULL status and one account without identity.
USERS = [
    (1, "Admin", "Cero", 1, None),
    (2, "Alfa", "Uno", 1, datetime(2020, 3, 1, 10, 0)),
    (3, "Beta", None, 1, datetime(2020, 7, 15, 8, 30)),
    (4, "Gama ", "Tres", 0, datetime(2021, 2, 10, 12, 0)),
    (5, "Delta", "Cuatro", 1, datetime(2021, 12, 31, 10, 0)),
    (6, "Eco", "Cinco", None, datetime(2021, 12, 31, 0, 0)),
    (7, "Zeta", "Seis", 1, datetime(2020, 5, 5, 9, 0)),
]

IDENTITIES = [
    (1, "000000001", 40),
    (2, "000000002", 25),
    (3, "000000003", None),
    (4, "000000004", 33),
    (5, "000000005", 58),
    (6, "000000006", 19),
    (8, "000000008", 70),
]

SERVICES = [
    (1, "Theory test", 10, 50),
    (2, "Licence issue", 5, 80),
    (3, "Renewal", 3, 120),
]

BUDGET = [(2020, 1000, 400), (2021, 2000, 701)]

LINKS = [
    (1, "https://example.org/licences"),
    (2, "https://example.org/tests"),
    (3, "https://example.org/other"),
]

PACKAGES = [(" vip", 2), ("vip", 99), ("basic", 1)]

ASSETS = [
    (datetime(2160, 1, 1), "B-2: Beta", 80, "bolts:1,hex nuts:5"),
    (datetime(2123, 1, 1), "A-1: Alfa", 120, "bolts:2,washers:10"),
    (datetime(2224, 1, 1), "C-3: Gama", 10, "bolts:3,bolts:4"),
]

MEMBERS = ("Theory test",)
MEMBER_ID = 2
DEFAULT_ID = 1


def frames(spark, **overrides):
    """The fixture tables as DataFrames; pass a list to replace one table's rows."""
    spec = {
        "users": (USERS, USERS_SCHEMA),
        "identities": (IDENTITIES, IDENTITIES_SCHEMA),
        "services": (SERVICES, SERVICES_SCHEMA),
        "budget": (BUDGET, BUDGET_SCHEMA),
        "links": (LINKS, LINKS_SCHEMA),
        "packages": (PACKAGES, PACKAGES_SCHEMA),
        "assets": (ASSETS, ASSETS_SCHEMA),
    }
    out = {}
    for name, (rows, schema) in spec.items():
        out[name] = spark.createDataFrame(overrides.get(name, rows), schema)
    return out
