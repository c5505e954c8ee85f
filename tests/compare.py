"""Compare a Spark result with a DuckDB reference query as multisets of normalised rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

_EPOCH = dt.datetime(1970, 1, 1)
_EPOCH_TZ = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def data_dir(sf: str) -> str:
    """Folder of the tables at scale ``sf`` (``sf0.01``, ``odd``...), under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def norm(v, places: int = 4):
    """A hashable, comparable form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v), places)
    if isinstance(v, dt.datetime):
        base = _EPOCH_TZ if v.tzinfo is not None else _EPOCH
        return ("ts", round((v - base) / dt.timedelta(milliseconds=1)))
    if isinstance(v, dt.date):
        return ("date", v.toordinal())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v), places)
    if isinstance(v, bool):
        return v
    return v


def spark_rows(df, columns):
    """Normalised rows of a Spark DataFrame (session time zone must be UTC)."""
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duckdb_rows(sql: str, tables: dict[str, str], columns):
    """Normalised rows of a DuckDB query over Parquet tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(a, b, limit: int = 5):
    """Rows only in ``a`` and only in ``b`` (as multisets), for assertion messages."""
    ca, cb = collections.Counter(a), collections.Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b


def assert_same(a, b):
    only_a, only_b = diff(a, b)
    assert not only_a and not only_b, f"{len(a)} vs {len(b)} rows; only left {only_a}; only right {only_b}"
