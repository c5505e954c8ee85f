"""State functions for ``applyInPandasWithState``.

A function receives one group's rows of a micro-batch, orders them by
arrival ``(arrival_us, partition, offset)`` (record time in epoch
microseconds, so the order never depends on the session time zone), combines them with the state
carried from earlier micro-batches and returns new rows plus the updated
state.  State is bounded: it holds the entries younger than the watermark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T

from pointerflow.functions.shipping import ship_by_value

ship_by_value(__name__)

ORDER = ["arrival_us", "partition", "offset"]


def _rows(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(ORDER, kind="mergesort", ignore_index=True)


# --- first copy of each message ---------------------------------------------------

SEEN_STATE = T.StructType([
    T.StructField("digests", T.ArrayType(T.StringType())),
    T.StructField("first_arrival_ms", T.ArrayType(T.LongType())),
])


def first_copies(output_columns: list[str]):
    """State function (grouped by a digest bucket) keeping the first copy of every message.

    Copies share a ``digest`` of their key and value bytes.  A digest stays
    in the state until the watermark passes its first arrival, so a copy
    arriving within the watermark delay is dropped.
    """

    def fn(key, pdfs, state):
        pdf = _rows(pdfs)
        watermark = state.getCurrentWatermarkMs()
        seen: dict[str, int] = {}
        if state.exists:
            seen = {d: t for d, t in zip(state.get[0], state.get[1]) if t >= watermark}
        if pdf.empty:
            state.update((list(seen), list(seen.values())))
            return
        arrival_ms = (pdf["arrival_us"].to_numpy(np.int64) // 1000)
        first = ~pdf["digest"].duplicated(keep="first").to_numpy()
        fresh = np.array([d not in seen for d in pdf["digest"]])
        keep = first & fresh
        for d, t in zip(pdf["digest"][keep], arrival_ms[keep]):
            seen[d] = int(t)
        state.update((list(seen), list(seen.values())))
        yield pdf.loc[keep, output_columns]

    return fn
