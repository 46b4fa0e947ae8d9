import os
from collections import defaultdict
from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest

from spokehouse.session import get_session
from spokehouse.sources.folders import HadoopFolder
from tests.awkward import generate_edge_case_feeds
from tests.samples import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("scratch")),
        # A time zone with DST exposes unintended conversions of wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Simulate a job crash by failing a table's next commit after its data files are written."""

    def inject_failure(table_name, after=0):
        original_publish_text = HadoopFolder.publish_text
        commit_counter = count()

        def failing_publish_text(folder, name, text):
            if folder.path.endswith(f"/{table_name}") and next(commit_counter) == after:
                raise InterruptedError("stopped by the test")
            original_publish_text(folder, name, text)

        monkeypatch.setattr(HadoopFolder, "publish_text", failing_publish_text)

    return inject_failure


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def shuffled_bytes(spark, configure):
    """Disable auto-broadcast joins and return a function that measures an action's shuffle bytes."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir")

    def list_shuffle_files():
        return {
            path
            for folder in local_dirs.split(",")
            for path in Path(folder).glob("*/*/shuffle_*.data")
        }

    def measure(action):
        existing_files = list_shuffle_files()
        total_bytes = 0
        action()
        for path in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                total_bytes += path.stat().st_size
        return total_bytes

    return measure


@pytest.fixture
def small_pages(spark):
    """Limit Parquet pages to 100 rows so that predicate pushdown can skip pages in a small file."""
    spark.conf.set("parquet.page.row.count.limit", "100")
    yield
    spark.conf.unset("parquet.page.row.count.limit")


@pytest.fixture
def rows_through(monkeypatch, configure):
    """Return a function that instruments a table's writes and records output row counts by plan node type."""
    configure("spark.sql.adaptive.enabled", "false")

    def collect_row_counts(node, row_counts):
        child_rows = sum(
            collect_row_counts(node.children().apply(i), row_counts)
            for i in range(node.children().size())
        )
        metric = node.metrics().get("numOutputRows")
        num_rows = metric.get().value() if metric.isDefined() else child_rows
        row_counts[node.nodeName().split()[0]].append(num_rows)
        return num_rows

    def instrument_writes(table):
        original_write_files = table._write_files
        row_counts = defaultdict(list)

        def write_files_with_metrics(df, folder):
            plan = df._jdf.queryExecution().executedPlan()
            plan.execute().count()
            collect_row_counts(plan, row_counts)
            original_write_files(df, folder)

        monkeypatch.setattr(table, "_write_files", write_files_with_metrics)
        return row_counts

    return instrument_writes
