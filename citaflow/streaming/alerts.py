"""Live alerts: requests that follow an account change, and requests left open too long.

Both read streams whose rows arrive in ascending time.  What no later row can concern
any more is dropped from the state as the streams' time passes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from citaflow.streaming.requests import instant_wall_clock, wall_clock_instant

#: Rows arrive in order, so the stream's time trails the latest row by no more than this.
IN_ORDER = "1 millisecond"
_MICROS = 1000
_DAY = 24 * 60 * 60 * 1_000_000


def requests_after_changes(changes: DataFrame, requests: DataFrame, days: int = 7) -> DataFrame:
    """Pairs of an account change and a request that the account makes within ``days`` after it.

    Either stream may run ahead; a row waits until the other stream has passed the
    time at which it could still match.  Rows sent twice count once.
    """
    changed = changes.where("id IS NOT NULL").select(
        "change_no", "id", "op", "changed_at", wall_clock_instant(F.col("changed_at")).alias("changed")
    ).withWatermark("changed", IN_ORDER).dropDuplicates(["change_no", "changed"])
    made = requests.where("account_id IS NOT NULL AND requested_at IS NOT NULL").select(
        "request_id", "account_id", "requested_at", wall_clock_instant(F.col("requested_at")).alias("requested")
    ).withWatermark("requested", IN_ORDER).dropDuplicates(["request_id", "requested"])
    # The instants only say how long rows wait, a day longer than needed: adding days to
    # them follows the session's time zone.  The times without zone decide.
    waits = (F.col("requested") >= F.col("changed")) & (F.col("requested") <= F.col("changed") + F.expr(f"INTERVAL {days + 1} DAYS"))
    follows = F.col("requested_at") <= F.timestamp_add("HOUR", F.lit(24 * days), F.col("changed_at"))
    pairs = changed.join(made, (F.col("id") == F.col("account_id")) & waits & follows)
    return pairs.select("change_no", "request_id", "account_id", "op", "changed_at", "requested_at")


#: Groups that requests are watched in.  All of a group's rows in a batch are handled at once.
WATCHED_GROUPS = 256
#: What is kept of an open request, all as long; ``anonymous`` says that it has no account.
_REQUEST = ["request_id", "account_id", "anonymous", "service_id", "requested", "due"]
_ALERT = ", ".join(f"{name} bigint" for name in _REQUEST)


def _watch(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Follow a group's requests until each is closed or reported."""
    stored = np.frombuffer(state.get[0] if state.exists else b"", dtype="int64").reshape(-1, len(_REQUEST))
    known = pd.DataFrame(stored, columns=_REQUEST).assign(closes=False, at=stored[:, _REQUEST.index("requested")])
    events = pd.concat([known, *(batch.assign(requested=batch["at"]) for batch in batches)])
    events = events.sort_values(["request_id", "at", "closes"], kind="stable")
    # A request's next event, if any, closes it.
    last = ~events["request_id"].duplicated(keep="last")
    closed_late = ~last & events["closes"].shift(-1, fill_value=False) & (events["at"].shift(-1, fill_value=0) > events["due"])
    # Events arrive in order: what is due before the latest one wasn't closed in time.
    watermark = state.getCurrentWatermarkMs()
    now = max((watermark + 1) * _MICROS, events["at"].max())
    overdue = last & (events["due"] < now)
    yield events.loc[~events["closes"] & (closed_late | overdue), _REQUEST]
    still_open = events.loc[~events["closes"] & last & ~overdue, _REQUEST]
    if still_open.empty:
        if state.exists:
            state.remove()
        return
    state.update((still_open.to_numpy(dtype="int64").tobytes(),))
    # A timeout fires when the stream's time, a millisecond behind its last row, has passed it.
    state.setTimeoutTimestamp(max(int(still_open["due"].min()) // _MICROS - 1, watermark, 1))


def overdue_requests(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One alert for each request that is still open after the wait its service promises.

    ``events`` has ``request_id``, ``account_id``, ``service_id``, ``closes`` (whether
    the request is closed, not made) and the time ``at``.  The alert comes when the
    stream's time passes ``due_at``.  A request is forgotten once closed or reported,
    and one without a promised wait is never watched.
    """
    promised = catalogue.where("est_days IS NOT NULL").select("service_id", "est_days").dropDuplicates(["service_id"])
    at = F.unix_micros("time")
    watched = events.join(promised, "service_id").withColumn("time", wall_clock_instant(F.col("at"))).withWatermark("time", IN_ORDER)
    rows = watched.select(
        "request_id", F.coalesce("account_id", F.lit(0)).alias("account_id"), F.col("account_id").isNull().cast("long").alias("anonymous"),
        "service_id", "closes", "time", at.alias("at"), (at + F.col("est_days") * F.lit(_DAY)).alias("due"),
        F.pmod(F.xxhash64("request_id"), F.lit(WATCHED_GROUPS)).alias("watched_group"),
    )
    alerts = rows.groupBy("watched_group").applyInPandasWithState(_watch, _ALERT, "requests binary", "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select(
        "request_id", F.when(F.col("anonymous") == 0, F.col("account_id")).alias("account_id"), "service_id", instant_wall_clock(F.timestamp_micros("requested")).alias("requested_at"),
        instant_wall_clock(F.timestamp_micros("due")).alias("due_at"),
    )
