"""Two streams sharing state: each behaviour row gets the control value its
category had at the row's event time, from a stream of key-value changes.

Both feeds are tagged, unioned and grouped by the control key
(``category:<id>``). ``applyInPandasWithState`` keeps, per key, the control
changes since the watermark and the data rows that cannot be answered yet.
A data row is answered once the watermark passes its time, when no control
change at or before it can still arrive: its value is that of the latest
change by ``(ts, seq)`` at or before the row's time (null when there is
none or the change deleted the key). Control history older than the change
in force at the watermark is dropped, so state stays bounded by the delay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbed.functions.timing import in_seconds

#: Disorder allowed on either feed before a row counts as late.
SHARED_STATE_DELAY = "3 hours"
OUTPUT_SCHEMA = "seq bigint, category_id int, control_value string"
STATE_SCHEMA = (
    "ctl_t array<bigint>, ctl_seq array<bigint>, ctl_val array<string>, "
    "pend_t array<bigint>, pend_seq array<bigint>, pend_cat array<int>"
)


def _resolve(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        ct, cs, cv, pt, ps, pc = state.get
        controls = pd.DataFrame({"t": list(ct), "seq": list(cs), "value": list(cv)})
        pending = pd.DataFrame({"t": list(pt), "seq": list(ps), "cat": list(pc)})
    else:
        controls = pd.DataFrame({"t": [], "seq": [], "value": []})
        pending = pd.DataFrame({"t": [], "seq": [], "cat": []})
    if not state.hasTimedOut:
        new = pd.concat(list(batches), ignore_index=True)
        ctl = new[new["side"] == 0]
        dat = new[new["side"] == 1]
        controls = pd.concat([controls, ctl[["t", "seq", "value"]]], ignore_index=True)
        pending = pd.concat([pending, dat[["t", "seq", "cat"]]], ignore_index=True)
    controls = controls.sort_values(["t", "seq"], kind="stable").reset_index(drop=True)
    wm_us = state.getCurrentWatermarkMs() * 1000
    ready = pending[pending["t"] <= wm_us] if wm_us > 0 else pending.iloc[0:0]
    waiting = pending.drop(ready.index)
    if len(ready):
        pos = np.searchsorted(controls["t"].to_numpy(dtype="int64"), ready["t"].to_numpy(dtype="int64"), side="right") - 1
        values = [controls["value"].iloc[p] if p >= 0 else None for p in pos]
        yield pd.DataFrame({
            "seq": ready["seq"].astype("int64").to_numpy(),
            "category_id": ready["cat"].astype("int32").to_numpy(),
            "control_value": values,
        })
    if wm_us > 0 and len(controls):
        in_force = np.searchsorted(controls["t"].to_numpy(dtype="int64"), wm_us, side="right") - 1
        if in_force > 0:
            controls = controls.iloc[in_force:].reset_index(drop=True)
    state.update((
        [int(x) for x in controls["t"]], [int(x) for x in controls["seq"]], [None if pd.isna(v) else v for v in controls["value"]],
        [int(x) for x in waiting["t"]], [int(x) for x in waiting["seq"]], [int(x) for x in waiting["cat"]],
    ))
    if len(waiting):
        state.setTimeoutTimestamp(max(int(waiting["t"].min()) // 1000, state.getCurrentWatermarkMs()) + 1)


def shared_control_values(log_stream: DataFrame, changes_stream: DataFrame, delay: str = SHARED_STATE_DELAY) -> DataFrame:
    """Behaviour rows with their category's control value at their time."""
    data = log_stream.where(
        F.col("category_id").isNotNull() & in_seconds("ts_s")
    ).select(
        F.concat(F.lit("category:"), F.col("category_id").cast("string")).alias("ckey"),
        F.lit(1).alias("side"), (F.col("ts_s") * 1_000_000).alias("t"), "seq",
        F.col("category_id").alias("cat"), F.lit(None).cast("string").alias("value"),
        F.timestamp_seconds("ts_s").alias("ts"),
    )
    control = changes_stream.where(F.col("key").startswith("category:")).select(
        F.col("key").alias("ckey"), F.lit(0).alias("side"), F.unix_micros("ts").alias("t"), "seq",
        F.lit(None).cast("int").alias("cat"), "value", "ts",
    )
    both = data.withWatermark("ts", delay).unionByName(control.withWatermark("ts", delay))
    return both.groupBy("ckey").applyInPandasWithState(
        _resolve, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
