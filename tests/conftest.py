import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TZ", "UTC")
    scratch = tempfile.mkdtemp(prefix="pointerflow-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("pointerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the session's checkpoint folder; provide one only where none is configured.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    # Keep this run's streaming state apart from other runs sharing that folder.
    session.conf.set("pointerflow.state.namespace", os.path.basename(scratch))
    yield session
    session.stop()
