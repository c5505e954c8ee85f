"""Every job that has a DuckDB reference query returns the same rows, on the dirty tables."""

import pytest

from pointerflow.plans import activity, gestures, labels, storage, streams
from tests.compare import assert_same, data_dir, duckdb_rows, spark_rows

TABLES = ["pointer_messages", "gesture_messages", "cursor_positions", "stroke_labels", "shape_templates"]

JOBS = []
for module in (activity, gestures, labels, storage, streams):
    for name in dir(module):
        if name.endswith("_SQL") and hasattr(module, name[:-4].lower() + "_job"):
            JOBS.append((module, name[:-4].lower()))


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, module, name, sf):
    folder = data_dir(sf)
    df = getattr(module, name + "_job")(spark, folder)
    cols = df.columns
    sql = getattr(module, name.upper() + "_SQL")
    tables = {t: f"{folder}/{t}.parquet" for t in TABLES}
    assert_same(spark_rows(df, cols), duckdb_rows(sql, tables, cols))
