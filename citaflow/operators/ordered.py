"""Look back along ordered rows of a key, however many rows a key has.

A window partitioned by the key puts all rows of one account into one task, which a
bulk account with a large share of the log would choke.  Here rows are sorted by
key and order over the whole cluster, so a key may span many partitions.  Each
partition looks back over its own rows, and what the key's earlier partitions add
up to is carried into it from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citaflow.operators.numbering import sort_and_checkpoint, tag_positions

_PART, _POS = "__part", "__pos"


def _last(column: Column) -> Column:
    return F.last(column, ignorenulls=True)


# How values add up: over a window, in a partition's rows, and with what was carried in.
_OVER = {"sum": F.sum, "max": F.max, "last": _last}
_WITHIN = {
    "sum": F.sum,
    "max": F.max,
    "last": lambda column: F.max_by(column, F.when(column.isNotNull(), F.col(_POS))),
}
_JOINED = {
    "sum": lambda here, before: F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0)),
    "max": lambda here, before: F.greatest(here, before),
    "last": lambda here, before: F.coalesce(here, before),
}


def looking_back(
    df: DataFrame, keys: list[str], order: list, including_own: bool = False, **values: tuple[str, Column]
) -> DataFrame:
    """Append to each row what the rows before it, of the same key, add up to.

    ``values`` maps new columns to ``("sum", column)``, ``("max", column)`` or
    ``("last", column)``, the latest value that is not NULL.  Rows before are those
    with equal ``keys`` (NULL equals NULL) that come first by ``order``, which should
    be unique within a key; with ``including_own``, the row itself counts too.  Without
    such rows a sum is 0 and the others are NULL.
    """
    inputs = {name: f"__in_{name}" for name in values}
    rows = df.withColumns({inputs[name]: column for name, (_, column) in values.items()})
    rows = tag_positions(sort_and_checkpoint(rows, [*keys, *order]))
    key = F.struct(*keys)

    edges = rows.groupBy(_PART).agg(F.max_by(key, _POS).alias("__key"))
    tails = rows.join(F.broadcast(edges), _PART).where(key.eqNullSafe(F.col("__key"))).groupBy(_PART, "__key").agg(
        *(_WITHIN[how](F.col(inputs[name])).alias(name) for name, (how, _) in values.items())
    )
    # One row per partition: its last key, and that key's rows up to the partition's end.
    up_to = Window.partitionBy("__key").orderBy(_PART)
    totals = F.struct("__key", *(_OVER[how](F.col(name)).over(up_to).alias(name) for name, (how, _) in values.items()))
    carried = tails.select(_PART, totals.alias("__total")).select(
        _PART, F.lag("__total").over(Window.orderBy(_PART)).alias("__carried")
    )

    here = Window.partitionBy(_PART, *keys).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0 if including_own else -1)
    goes_on = key.eqNullSafe(F.col("__carried.__key"))
    found = {
        name: _JOINED[how](_OVER[how](F.col(inputs[name])).over(here), F.when(goes_on, F.col(f"__carried.{name}")))
        for name, (how, _) in values.items()
    }
    return rows.join(F.broadcast(carried), _PART).withColumns(found).drop(_PART, _POS, "__carried", *inputs.values())


def latest_before(events: DataFrame, states: DataFrame, event_key: str, event_time: str, state_key: str, state_order: list[str]) -> DataFrame:
    """As-of join: each event with the state that its key had at that moment.

    ``state_order`` begins with the time from which a state holds, and goes on with
    columns that put states of the same time in order.  Returns the events with a
    struct ``state``, the last state at or before the event's time, or NULL.
    """
    time, *ties = state_order
    places = [f"__place_{number}" for number in range(len(ties))]
    happened = events.select(
        F.col(event_key).alias("__id"), F.col(event_time).alias("__time"), F.lit(1).alias("__side"),
        *(F.lit(None).cast(states.schema[tie].dataType).alias(place) for tie, place in zip(ties, places)), F.struct("*").alias("event"),
    )
    held = states.where(F.col(state_key).isNotNull()).select(
        F.col(state_key).alias("__id"), F.col(time).alias("__time"), F.lit(0).alias("__side"),
        *(F.col(tie).alias(place) for tie, place in zip(ties, places)), F.struct("*").alias("held"),
    )
    rows = happened.unionByName(held, allowMissingColumns=True)
    found = looking_back(rows, ["__id"], ["__time", "__side", *places], state=("last", F.col("held")))
    return found.where("event IS NOT NULL").select("event.*", "state")
