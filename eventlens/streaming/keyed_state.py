"""Keyed state that answers at once instead of waiting for the watermark.

It runs in ``applyInPandasWithState``, returns one row at least for what it is given, and drops a key's
state when the watermark passes the time after which it cannot change.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.streaming.sources import EVENT_TIME
from eventlens.streaming.state import GROUP, KEY, group_of, key_text

DAY_MS = 86_400_000


def first_clicks(clicks: DataFrame, most: int) -> DataFrame:
    """The first ``most`` clicks of each (user_id, ad_id, day) in event order, as changes: ``province, ts, weight``.

    A click among the first gives a row of weight 1. When an earlier one arrives later and pushes it out, its
    weight is taken back. The pushed-out click is later than the new one, so no window that the new one may
    still join has closed on either. A row of weight 0 tells the newest time seen. State is ``most`` clicks per
    key until its day (in days since 1970) is over; keys share it in groups, as there are millions of them. Copies of a click, equal in ``seq``, count once.
    """

    def step(group: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        had = {c[1]: c for c in zip(*state.get)} if state.exists else {}
        seen = dict(had)
        for part in parts:
            seen |= {c[1]: c for c in zip(*[part[n].tolist() for n in ("ts", "seq", "province", KEY)])}
        now, taken = {}, Counter()
        for c in sorted(seen.values(), key=lambda c: c[:2]):
            if taken[c[3]] < most:
                taken[c[3]] += 1
                now[c[1]] = c
        state.update(tuple(map(list, zip(*now.values()))))
        state.setTimeoutTimestamp((int(group[1]) + 1) * DAY_MS)
        rows = [(c[2], c[0], 1) for seq, c in now.items() if seq not in had] + [(c[2], c[0], -1) for seq, c in had.items() if seq not in now]
        yield pd.DataFrame([*rows, (None, max(c[0] for c in seen.values()), 0)], columns=["province", "ts", "weight"])

    keys = ["user_id", "ad_id"]
    rows = clicks.select(group_of(keys), "day", key_text(keys), "ts", "seq", "province", EVENT_TIME)
    return rows.groupBy(GROUP, "day").applyInPandasWithState(
        step, "province string, ts long, weight long", f"ts array<bigint>, seq array<bigint>, province array<string>, {KEY} array<string>",
        "append", GroupStateTimeout.EventTimeTimeout)
