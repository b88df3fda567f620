"""Test helpers for comparing results with expected rows and DuckDB output."""

import math
import threading
from contextlib import contextmanager
from pathlib import Path

import duckdb

from chaincrew.catalog import get_duckdb_sql, get_jobs
from chaincrew.sources.schemas import FEEDS

LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_executor(spark, times=15, pause=0.5):
    """Simulate executor loss by repeatedly dropping local shuffle outputs and cached RDD blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    stop_event = threading.Event()

    def drop_executor_state():
        for _ in range(times):
            if stop_event.wait(pause):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_injector = threading.Thread(target=drop_executor_state)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def records(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def tuples(df, *columns):
    """Collect rows as tuples in a deterministic order, optionally selecting ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows([tuple(row.values()) for row in records(selected_df)])


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that two collections of tuples match in any order, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            pairs = enumerate(zip(actual_row, expected_row, strict=True))
            mismatches = {
                index: pair for index, pair in pairs if not _is_close(*pair, tolerance)
            }
            assert (
                not mismatches
            ), f"(got, wanted) by position: {mismatches} in {actual_row}"


def list_data_files(directory):
    """List the Parquet files under a directory. Every write generates new file names."""
    return sorted(path for path in Path(directory).rglob("*.parquet") if path.is_file())


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the feeds in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for feed in FEEDS:
            path = Path(data_dir, f"{feed}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{source}')"
                )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result, job, data_dir):
    """Assert that an Arrow table matches the columns and rows of the job's reference SQL."""
    expected = run_sql(data_dir, get_duckdb_sql(job))
    assert result.column_names == expected.column_names
    assert_rows_equal(
        *[
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (result, expected)
        ]
    )


def _sort_rows(rows):
    def sort_key(row):
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return exact, [
            f"{round(value, 6) + 0:.6f}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


class JobRunner:
    """Run jobs on one directory of feeds and cache their results.

    Small jobs spend most of their time waiting, so several run concurrently.
    """

    def __init__(self, spark, data_dir, pool):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._pool = pool
        self._results = {}

    def start(self, *names):
        """Submit the named jobs, skipping any that were already submitted."""
        for name in names:
            if name not in self._results:
                self._results[name] = self._pool.submit(self._run, get_jobs()[name])

    def table(self, name):
        """Return a job's result as an Arrow table."""
        self.start(name)
        return self._results[name].result()

    def records(self, name):
        """Return a job's rows as dicts."""
        return self.table(name).to_pylist()

    def tuples(self, name):
        """Return a job's rows as tuples."""
        return [tuple(row.values()) for row in self.records(name)]

    def sql(self, query):
        """Run a SQL statement, or a named job's reference SQL, in DuckDB and return dict rows."""
        statement = get_duckdb_sql(get_jobs()[query]) if query.isidentifier() else query
        return run_sql(self.data_dir, statement).to_pylist()

    def _run(self, job):
        return job(self.spark, self.data_dir).toArrow()
