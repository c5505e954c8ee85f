"""Jobs over the stored positions table: repair, backfill, reconciliation, resume and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointerflow.operators import storage
from pointerflow.plans import tables
from pointerflow.plans.sql_common import DECODED_POSITIONS_CTE


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "cursor_positions")


def _write(spark: SparkSession, rows: DataFrame, data_dir: str, job: str, table: str = "cursor_positions") -> DataFrame:
    return tables.publish(spark, rows, job, tables.table_path(data_dir, "cursor_positions"), table)


# DuckDB: the stored table with legacy times corrected and copies removed.
CLEANED_STORED_CTE = """
WITH fixed AS (
  SELECT *, CASE WHEN src_offset IS NULL THEN "timestamp" - INTERVAL 1 HOUR
                 ELSE "timestamp" END AS ts_utc
  FROM cursor_positions),
cleaned AS (
  SELECT * FROM fixed WHERE src_partition IS NULL OR src_offset IS NULL
  UNION ALL
  SELECT * FROM fixed WHERE src_partition IS NOT NULL AND src_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY id) = 1)
"""


def fix_legacy_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with legacy UTC+01:00 wall times shifted back to UTC.

    The whole corrected table is written as a new version.
    """
    corrected = storage.fix_legacy_times(_stored(spark, data_dir))
    return _write(spark, corrected, data_dir, "fix_legacy_times").select("id", "timestamp", "legacy")


FIX_LEGACY_TIMES_SQL = """
SELECT id, CASE WHEN src_offset IS NULL THEN "timestamp" - INTERVAL 1 HOUR ELSE "timestamp" END
       AS "timestamp", src_offset IS NULL AS legacy
FROM cursor_positions
"""


def dedupe_stored_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with at-least-once copies removed (smallest id kept), written as a new version."""
    return _write(spark, storage.dedupe_stored(_stored(spark, data_dir)), data_dir, "dedupe_stored_positions")


DEDUPE_STORED_POSITIONS_SQL = """
SELECT * FROM cursor_positions WHERE src_partition IS NULL OR src_offset IS NULL
UNION ALL
SELECT * FROM cursor_positions WHERE src_partition IS NOT NULL AND src_offset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY id) = 1
"""


def backfill_window_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s window statistics per device recomputed from the repaired stored table."""
    return storage.stored_window_stats(_stored(spark, data_dir))


BACKFILL_WINDOW_STATS_SQL = CLEANED_STORED_CTE + """
SELECT device_key, time_bucket(INTERVAL 5 SECOND, ts_utc) AS window_start,
       avg(x) AS avg_x, avg(y) AS avg_y, min(x) AS min_x, min(y) AS min_y,
       max(x) AS max_x, max(y) AS max_y, count(*) AS n_points
FROM cleaned GROUP BY ALL
"""


def stored_daily_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 120 px activity heatmap per device from the repaired stored table."""
    return storage.stored_daily_heatmap(_stored(spark, data_dir))


STORED_DAILY_HEATMAP_SQL = CLEANED_STORED_CTE + """
SELECT device_key, CAST(ts_utc AS DATE) AS day, CAST(floor(x / 120) AS INTEGER) AS cell_x,
       CAST(floor(y / 120) AS INTEGER) AS cell_y, count(*) AS n_points
FROM cleaned WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
"""


def positions_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: stored offsets against valid messages up to the resume point."""
    msgs = tables.position_messages(spark, data_dir)
    partitions = msgs.select("partition").distinct()
    return storage.reconciliation(tables.valid_points(spark, data_dir), partitions,
                                  _stored(spark, data_dir))


def resume_store_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the storage job appends when it resumes after the stored table's last offsets.

    They are written as a part of their own beside the existing rows, which
    aren't copied; a second run from the same table writes the same rows.
    """
    rows = storage.rows_to_resume(_stored(spark, data_dir), tables.valid_points(spark, data_dir))
    return _write(spark, rows, data_dir, "resume_store_positions", "appended")


def upsert_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table merged with the topic, one row per source message, written as a new version."""
    merged = storage.upsert(_stored(spark, data_dir), tables.valid_points(spark, data_dir))
    return _write(spark, merged, data_dir, "upsert_positions")


# DuckDB: per-partition resume points of the stored table.
_RESUME_CTE = """
, resume AS (
  SELECT src_partition AS p, max(src_offset) AS r FROM cursor_positions
  WHERE src_partition IS NOT NULL AND src_offset IS NOT NULL GROUP BY src_partition)
"""

RESUME_STORE_POSITIONS_SQL = DECODED_POSITIONS_CTE + _RESUME_CTE + """
, pending AS (
  SELECT v.* FROM valid v LEFT JOIN resume ON v."partition" = resume.p
  WHERE resume.r IS NULL OR v."offset" > resume.r)
SELECT (SELECT coalesce(max(id), 0) FROM cursor_positions)
         + row_number() OVER (ORDER BY "partition", "offset") AS id,
       decode(key) AS device_key, "partition" AS src_partition, "offset" AS src_offset,
       make_timestamp("timestamp" * 1000) AS "timestamp", x, y
FROM pending
"""

POSITIONS_RECONCILIATION_SQL = DECODED_POSITIONS_CTE + _RESUME_CTE + """
, st AS (SELECT DISTINCT src_partition AS p, src_offset AS o FROM cursor_positions
         WHERE src_partition IS NOT NULL AND src_offset IS NOT NULL),
ex AS (SELECT v."partition" AS p, v."offset" AS o FROM valid v JOIN resume r ON v."partition" = r.p
       WHERE v."offset" <= r.r),
parts AS (SELECT DISTINCT "partition" AS p FROM pointer_messages)
SELECT parts.p AS "partition", r.r AS resume_offset,
  CASE WHEN r.r IS NULL THEN 0 ELSE (SELECT count(*) FROM ex WHERE ex.p = parts.p) END AS expected,
  CASE WHEN r.r IS NULL THEN 0 ELSE (SELECT count(*) FROM st WHERE st.p = parts.p) END AS stored,
  CASE WHEN r.r IS NULL THEN 0 ELSE (SELECT count(*) FROM ex WHERE ex.p = parts.p AND NOT EXISTS (
      SELECT 1 FROM st WHERE st.p = ex.p AND st.o = ex.o)) END AS missing,
  CASE WHEN r.r IS NULL THEN 0 ELSE (SELECT count(*) FROM st WHERE st.p = parts.p AND NOT EXISTS (
      SELECT 1 FROM valid v WHERE v."partition" = st.p AND v."offset" = st.o)) END AS unexpected
FROM parts LEFT JOIN resume r ON parts.p = r.p
"""

UPSERT_POSITIONS_SQL = DECODED_POSITIONS_CTE + """
, s AS (SELECT id, device_key, "timestamp", x, y, src_partition, src_offset FROM cursor_positions),
legacy AS (SELECT * FROM s WHERE src_partition IS NULL OR src_offset IS NULL),
keyed AS (SELECT * FROM s WHERE src_partition IS NOT NULL AND src_offset IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY id) = 1),
m AS (SELECT decode(key) AS device_key, make_timestamp("timestamp" * 1000) AS "timestamp", x, y,
             "partition" AS src_partition, "offset" AS src_offset FROM valid),
existing AS (
  SELECT k.id,
    CASE WHEN m.src_offset IS NOT NULL THEN m.device_key ELSE k.device_key END AS device_key,
    CASE WHEN m.src_offset IS NOT NULL THEN m."timestamp" ELSE k."timestamp" END AS "timestamp",
    CASE WHEN m.src_offset IS NOT NULL THEN m.x ELSE k.x END AS x,
    CASE WHEN m.src_offset IS NOT NULL THEN m.y ELSE k.y END AS y,
    k.src_partition, k.src_offset
  FROM keyed k LEFT JOIN m ON k.src_partition = m.src_partition AND k.src_offset = m.src_offset),
new AS (SELECT m.* FROM m WHERE NOT EXISTS (
  SELECT 1 FROM keyed k WHERE k.src_partition = m.src_partition AND k.src_offset = m.src_offset))
SELECT id, device_key, "timestamp", x, y, src_partition, src_offset FROM legacy
UNION ALL SELECT * FROM existing
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM s) + row_number() OVER (ORDER BY src_partition, src_offset),
       device_key, "timestamp", x, y, src_partition, src_offset FROM new
"""


def position_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample once, from topic and stored table together, written as a new version of a history table."""
    history = storage.position_history(tables.valid_points(spark, data_dir), _stored(spark, data_dir))
    return _write(spark, history, data_dir, "position_history", "history")


POSITION_HISTORY_SQL = DECODED_POSITIONS_CTE + """
, samples AS (
  SELECT lower(decode(key)) AS device, "timestamp" AS ts_ms, x, y, 1 AS sent FROM valid
  UNION ALL
  SELECT lower(device_key), epoch_ms(CASE WHEN src_offset IS NULL THEN "timestamp" - INTERVAL 1 HOUR
                                          ELSE "timestamp" END), x, y, 0
  FROM cursor_positions WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT device, ts_ms, x, y, sum(sent)::BIGINT AS n_messages, sum(1 - sent)::BIGINT AS n_stored
FROM samples GROUP BY ALL
"""
