"""Query a directory of input tables from both Spark and DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq

from crewledger.cli import discover_jobs
from crewledger.schemas import INPUT_SCHEMAS
from crewledger.sources.inputs import Inputs
from crewledger.sql_specs import get_spec

# Small jobs are dominated by single-threaded query planning, so run several concurrently.
BACKGROUND_EXECUTOR = ThreadPoolExecutor(3)


class Dataset:
    def __init__(self, spark, folder):
        # Use a separate session to isolate background jobs from other tests' config changes.
        self._spark = spark.newSession()
        self.folder = str(folder)
        self.inputs = Inputs(spark, self.folder)
        self._results = {}
        self._duck = duckdb.connect()
        for table in INPUT_SCHEMAS:
            self._duck.sql(
                f"CREATE VIEW {table} AS FROM '{self.inputs.location(table)}'"
            )

    def _compute(self, name):
        result = discover_jobs()[name](self._spark, self.folder)
        return result.dtypes, result.collect()

    def start(self, name):
        """Queue a job in the background."""
        if name not in self._results:
            self._results[name] = BACKGROUND_EXECUTOR.submit(self._compute, name)

    def _outcome(self, name):
        """Return a job's cached dtypes and rows, running it synchronously if it has not started."""
        if name not in self._results or self._results[name].cancel():
            self._results.pop(name, None)
            future = Future()
            future.set_result(self._compute(name))
            self._results[name] = future
        return self._results[name].result()

    def columns(self, name):
        return [column for column, _ in self._outcome(name)[0]]

    def column_types(self, name):
        return ", ".join(map(" ".join, self._outcome(name)[0]))

    def result(self, name):
        return self._outcome(name)[1]

    def sql(self, name, select="*", clauses=""):
        """Query the named SQL spec in DuckDB and return the rows."""
        return self._duck.sql(
            f"SELECT {select} FROM ({get_spec(name)}) {clauses}"
        ).fetchall()

    def sql_columns(self, name):
        return list(self._duck.sql(get_spec(name)).columns)

    def records(self, table):
        return pq.read_table(self.inputs.location(table)).to_pylist()
