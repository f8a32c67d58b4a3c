from contextlib import nullcontext

import pytest

from granary.session import build_session
from granary.warehouse import Warehouse
from tests.support import force_large_data_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with non-UTC session and JVM time zones to expose code that assumes UTC."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Duser.timezone=America/Los_Angeles -XX:+UseParallelGC",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        # Test inputs are tiny, so the overhead of creating tasks, files and checksum files dominates runtime.
        "spark.default.parallelism": "2",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("granary-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["small", "large"])
def any_size(spark, request):
    """Run the test twice: with the default query plans and with large-data plans forced."""
    with force_large_data_plans(spark) if request.param == "large" else nullcontext():
        yield
