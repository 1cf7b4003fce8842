"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.sources import schemas
from blotter.sources.data_folder import TABLE_SCHEMAS
from blotter.sources.output_table import OutputTable


def make_crime(**overrides):
    """Build a synthetic crime report from default values and the given overrides."""
    defaults = dict(
        dr_no=1,
        date_occ="01/15/2020 12:00:00 AM",
        time_occ="1200",
        area="01",
        lat=34.0,
        lon=-118.3,
    )
    return {**dict.fromkeys(schemas.CRIMES.names), **defaults, **overrides}


def make_change(
    update_id, changed_at, change_type="NEW", received_at=None, **overrides
):
    timestamps = dict(changed_at=changed_at, received_at=received_at or changed_at)
    timestamps = {
        name: datetime.fromisoformat(value) for name, value in timestamps.items()
    }
    return dict(
        update_id=update_id,
        change_type=change_type,
        **timestamps,
        **make_crime(**overrides),
    )


def make_station(fid, prec, division, y=34.0, x=-118.3):
    return dict(fid=fid, prec=prec, division=division, y=y, x=x, address=None)


def make_line_rows(lines_by_file):
    """Build line table rows from a mapping of file names to lines."""
    lines = [
        (name, text)
        for name, file_lines in lines_by_file.items()
        for text in file_lines
    ]
    return [
        dict(line_id=line_id, file_name=name, line_text=text)
        for line_id, (name, text) in enumerate(lines, 1)
    ]


def frame(spark, rows, schema=schemas.CRIMES):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_lines(path, *lines):
    Path(path).write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def write_data_folder(folder, **tables):
    """Write a data folder with the given rows, leaving all other tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(f"{folder}/{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def run_sql(data_dir, query):
    """Run a DuckDB query against a data folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def group_by_label(pairs):
    """Group (member, label) pairs into sets of members that share a label."""
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return {frozenset(members) for members in groups.values()}


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for src, dst in edges:
        if dst not in component_by_node.get(src, ()):
            merged = frozenset(
                {
                    src,
                    dst,
                    *component_by_node.get(src, ()),
                    *component_by_node.get(dst, ()),
                }
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def assert_rows(result, expected):
    """Assert that rows match in any order, comparing floats to eight significant digits."""
    rows = result.collect() if hasattr(result, "collect") else result
    assert len(rows) == len(expected)
    for row, expected_row in zip(
        sorted(rows, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        if tuple(row) != tuple(expected_row):
            assert tuple(row) == tuple(_approx(value) for value in expected_row)


def assert_matches_sql(df, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_rows(df, expected)


def assert_same_types(df, schema_ddl):
    assert df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema_ddl)
    ]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_file_mtimes(folder):
    """Return each file's modification time, for checking that no files changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def stopped_at(table, published=False):
    """Inject and expect a failure once the table is written: before its commit, or after it if `published`."""
    original_commit = OutputTable.commit

    def commit_with_failure(self, version):
        should_fail = self.folder.path.endswith(f"/{table}")
        if published or not should_fail:
            original_commit(self, version)
        if should_fail:
            raise RuntimeError("Stopped by the test.")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="Stopped by the test"
    ):
        patch.setattr(OutputTable, "commit", commit_with_failure)
        yield


@contextmanager
def opened_ranges():
    """Record which range partitions are read from the first version of each table."""
    ranges_by_table = defaultdict(set)
    original_parquet = DataFrameReader.parquet

    def record_and_read(self, *paths):
        for table, separator, range_name in (
            path.partition("/v00000001/range=") for path in paths
        ):
            if separator:
                ranges_by_table[Path(table).name].add(range_name)
        return original_parquet(self, *paths)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", record_and_read)
        yield ranges_by_table


def count_scanned_rows(spark, action):
    """Run the action and return the number of rows Spark read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _approx(value):
    return (
        pytest.approx(value, rel=1e-8, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _row_sort_key(row):
    def value_sort_key(value):
        if value is None or (isinstance(value, float) and math.isnan(value)):
            return (0, value is None)
        return (1, round(value, 5) if isinstance(value, float) else value)

    return [value_sort_key(value) for value in row]
