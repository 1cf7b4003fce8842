"""Test file readers and fault-tolerant table writes. The malformed lines are synthetic test data."""

import gzip
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.operators.bounded import create_local_df
from blotter.scratch import checkpoint, new_scratch_path
from blotter.sources.delivery import Delivery
from blotter.sources.output_table import OutputTable
from blotter.sources.ranged_table import FOLDERS_PER_MERGE, RangePartitionedTable
from blotter.sources.readers import read_crimes
from tests.support import assert_rows, settings, write_lines


def test_csv_files_are_unioned_by_normalized_column_name(spark, tmp_path):
    old_path = write_lines(
        tmp_path / "old.csv",
        "DR_NO,AREA ,Premis Desc,LAT",
        '1,01,"""Q"" Z, W",34.5',
        "",
    )
    header = "dr_no,LAT,AREA,PREMIS  DESC"
    new_path = write_lines(tmp_path / "new.csv", header, "2,unknown,7,A\\", header, "3")
    crimes_df = read_crimes(spark, old_path, new_path)
    assert crimes_df.dtypes == [
        ("dr_no", "bigint"),
        ("area", "string"),
        ("premis_desc", "string"),
        ("lat", "double"),
    ]
    assert_rows(
        crimes_df,
        [(1, "01", '"Q" Z, W', 34.5), (2, "7", "A\\", None), (3, None, None, None)],
    )


def test_multi_line_option_reads_quoted_line_breaks(spark, tmp_path):
    path = write_lines(
        tmp_path / "crimes.csv", "DR_NO,ADDRESS,LAT", '1,"1 MAIN', 'ST",34.5'
    )
    assert_rows(read_crimes(spark, path, multi_line=True), [(1, "1 MAIN\nST", 34.5)])


@pytest.mark.parametrize("few_files", [1000, 1])
def test_delivery_filters_headers_per_file(spark, tmp_path, monkeypatch, few_files):
    monkeypatch.setattr("blotter.sources.delivery._FEW_FILES", few_files)
    csv_path = write_lines(tmp_path / "a b+c.csv", "A,B", "1,2", "A,B", "  ", "C,D")
    gzip_path = tmp_path / "packed.csv.gz"
    gzip_path.write_bytes(gzip.compress(b"C,D\r\nA,B\r\nC,D\r\n"))
    empty_path = write_lines(tmp_path / "empty.csv")
    records_df = Delivery.of_files(
        spark, [csv_path, str(gzip_path), empty_path]
    ).records()
    assert_rows(
        records_df,
        [("a b+c.csv", "1,2"), ("a b+c.csv", "C,D"), ("packed.csv.gz", "A,B")],
    )


def test_line_ids_are_sequential_across_file_splits(spark, tmp_path):
    paths = [
        write_lines(tmp_path / name, *map(str, range(1, 2001)))
        for name in ("a.csv", "b.csv")
    ]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = Delivery.of_files(spark, paths, numbered=True).lines.collect()
    assert sorted(line.line_id for line in lines) == list(range(1, 4001))
    assert all(
        line.line_id == int(line.line_text) + 2000 * (line.file_name == "b.csv")
        for line in lines
    )


def test_delivery_drops_headers_from_many_files(spark):
    lines_df = spark.range(3600).selectExpr(
        "id AS line_id", "string(id % 1200) AS file_name", "string(id) AS line_text"
    )
    assert_rows(
        Delivery.of_lines(lines_df).records().select("line_id"),
        list(zip(range(1200, 3600))),
    )


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path / "odd [name]"))
    table.replace(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('stop'), id) AS id")
        )
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == 5
    assert [folder.rpartition("/")[2] for folder in table.unused_folders()] == [
        "v00000002",
        "v00000001",
    ]


def test_batch_append_is_idempotent(spark, tmp_path):
    table = RangePartitionedTable(spark, str(tmp_path), "id bigint", col("id"))
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read(), [(0,), (1,)])
    assert_rows(table.entries({"0", "1"}, before_batch=1), [(0,)])


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished table"):
        OutputTable(spark, str(tmp_path)).read()


def test_compaction_merges_small_folders_and_skips_large_or_untouched_ones(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = RangePartitionedTable(
        spark,
        str(tmp_path / "odd [name]"),
        "key bigint, n bigint",
        col("key") % 2,
        sum_by_key,
    )
    table.append(spark.range(100_000).selectExpr("id AS key", "0L AS n"), 0)
    for batch_id in range(1, 9):
        table.append(
            create_local_df(spark, [(2, batch_id)], "key bigint, n bigint"), batch_id
        )
        assert_rows(table.last_entries(), [(2, batch_id)])
    folders = table.table.current().folders
    assert {"v00000001/range=0", "v00000001/range=1"} <= folders.keys() and len(
        folders
    ) <= 2 + FOLDERS_PER_MERGE
    assert [folder[-9:] for folder in table.table.unused_folders()] == [
        f"v{n:08d}" for n in (5, 4, 3, 2)
    ]
    assert_rows(table.read().selectExpr("count(*)", "sum(n)"), [(100_000, 36)])


def test_size_estimates_stay_bounded_across_checkpoints(spark):
    df = spark.range(3)
    for _ in range(6):
        df = checkpoint(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**63
    assert_rows(df, [(0,), (1,), (2,)])


class FakeClusterContext:
    master = "yarn"
    folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    configured_spark = SimpleNamespace(
        sparkContext=FakeClusterContext(),
        conf={"spark.checkpoint.dir": "hdfs:///shared"},
    )
    assert new_scratch_path(configured_spark, "work").startswith("hdfs:///shared/work-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=FakeClusterContext(), conf={}), "work"
        )
