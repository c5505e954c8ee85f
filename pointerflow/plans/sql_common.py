"""Shared pieces of the DuckDB reference queries.

``DECODED_POSITIONS_CTE`` decodes ``pointer_messages`` the way
:func:`pointerflow.operators.positions.decode_positions` does: integer
fields must be unquoted JSON integers that fit 64 bits (timestamp) or
32 bits (x, y); text that is not a JSON object decodes to nulls.  It
defines ``decoded`` and ``valid`` (all three fields present).
"""

DECODED_POSITIONS_CTE = """
WITH raw_msg AS (
  SELECT key, value, "partition", "offset", "timestamp" AS arrival,
         coalesce(decode(key), 'p' || CAST("partition" AS VARCHAR)) AS stream,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM pointer_messages),
decoded AS (
  SELECT stream, key, value, "partition", "offset", arrival,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS "timestamp",
    CASE WHEN json_type(j, '$.x') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.x') AS INTEGER) END AS x,
    CASE WHEN json_type(j, '$.y') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.y') AS INTEGER) END AS y
  FROM raw_msg),
valid AS (
  SELECT * FROM decoded WHERE "timestamp" IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
stepped AS (
  SELECT *,
    sqrt(pow(x - lag(x) OVER w, 2) + pow(y - lag(y) OVER w, 2)) AS step,
    lag("timestamp") OVER w AS prev_ts,
    lead("timestamp") OVER w AS next_ts,
    lag(x) OVER w AS prev_x, lag(y) OVER w AS prev_y
  FROM valid
  WINDOW w AS (PARTITION BY stream ORDER BY arrival, "partition", "offset"))
"""


def epoch_ms_to_timestamp(expr: str) -> str:
    """DuckDB expression: epoch milliseconds as a naive UTC TIMESTAMP."""
    return f"make_timestamp(CAST({expr} AS BIGINT) * 1000)"
