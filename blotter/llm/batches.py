"""Helpers for running NumPy code over a DataFrame's text column in size-bounded Arrow batches."""

import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from blotter.functions.text import column_named
from blotter.scratch import new_scratch_path
from blotter.sources.filesystem import Folder

Batches = Iterator[pa.RecordBatch]
Item = TypeVar("Item")

# Approximate amount of text a task processes at once. A single text larger than this is processed whole.
SLICE_BYTES = 512 * 1024
_VALUES_PER_CHUNK = 4096

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the Python workers, so it only needs to be installed where the job is submitted."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            folder = Folder(spark, new_scratch_path(spark, "library"))
            folder.write_bytes("blotter-workers.zip", _zip_library())
            spark.sparkContext.addPyFile(folder / "blotter-workers.zip")
            _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Distribute this library to the workers, then apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def annotate(
    df: DataFrame,
    source_col: str,
    func: Callable[..., Sequence],
    schema: str,
    keep_cols: Sequence[str],
    extra_args: Sequence[Column] = (),
) -> DataFrame:
    """Return `keep_cols` followed by the new columns in `schema` for each input row, without a shuffle.

    `func` receives a slice of `source_col` and of each column in `extra_args`, and returns one sequence
    per new column. A new column replaces any passthrough column with the same name (case-insensitive).
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough_cols = [
        name
        for name in keep_cols
        if name.lower() not in map(str.lower, added_schema.names)
    ]
    input_cols = list(dict.fromkeys([source_col, *passthrough_cols]))
    input_df = df.select(*map(column_named, input_cols), *extra_args)
    indices = [input_cols.index(name) for name in passthrough_cols]
    passthrough_fields = [
        StructField(name, input_df.schema[i].dataType)
        for name, i in zip(passthrough_cols, indices)
    ]

    def annotate_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            results = func(batch[0], *batch.columns[len(input_cols) :])
            arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(batch[i] for i in indices), *arrays],
                names=[*passthrough_cols, *added_schema.names],
            )

    return map_batches(
        _with_positional_names(input_df),
        annotate_batches,
        StructType([*passthrough_fields, *added_schema]),
    )


def filter_by_text(
    df: DataFrame, text_col: str, predicate: Callable[[pa.Array], Sequence[bool]]
) -> DataFrame:
    """Return the rows whose `text_col` satisfies the vectorised `predicate`, preserving all columns."""
    flag_col = temp_column_name(df)
    flagged_df = annotate(
        df,
        text_col,
        lambda texts: [predicate(texts)],
        f"{flag_col} boolean",
        df.columns,
    )
    return flagged_df.where(flag_col).drop(flag_col)


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "working" + "_" * max(map(len, df.columns))


def accumulate(
    df: DataFrame,
    shape: tuple[int, ...],
    update: Callable[..., None],
    transfer_dtype: type = float,
) -> np.ndarray:
    """Sum a fixed-shape array over all rows of `df`, whose first column must contain text.

    `update(acc, *columns)` adds a batch to its task's partial sum in place. The partial sums are split into chunks
    and merged across the cluster, so the driver collects only one array regardless of the number of tasks. All
    sums use double precision, but chunks are serialised as `transfer_dtype`.
    """

    def serialise_chunks(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array(
            [chunk.astype(transfer_dtype).tobytes() for chunk in chunks.values()],
            pa.binary(),
        )
        return pa.record_batch(
            {"start": pa.array(list(chunks), pa.int64()), "values": values}
        )

    def sum_partition(batches: Batches) -> Batches:
        acc = np.zeros(shape)
        for batch in slice_batches(batches):
            update(acc, *batch.columns)
        starts = range(0, acc.size, _VALUES_PER_CHUNK)
        chunks = zip(starts, np.split(acc.ravel(), starts[1:]))
        yield serialise_chunks({start: chunk for start, chunk in chunks if chunk.any()})

    def merge_chunks(batches: Batches) -> Batches:
        chunks = defaultdict(float)
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                chunks[start] += np.frombuffer(values.as_py(), transfer_dtype).astype(
                    float
                )
        yield serialise_chunks(chunks)

    schema = "start bigint, values binary"
    partial_sums_df = map_batches(_with_positional_names(df), sum_partition, schema)
    result = np.zeros(shape)
    for start, values in map_batches(
        partial_sums_df.repartition("start"), merge_chunks, schema
    ).collect():
        result.ravel()[start : start + _VALUES_PER_CHUNK] = np.frombuffer(
            values, transfer_dtype
        )
    return result


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices whose first column holds about `SLICE_BYTES` text bytes or list elements."""
    for batch in batches:
        column = batch[0]
        sizes = (
            pc.list_value_length(column)
            if pa.types.is_list(column.type)
            else pc.binary_length(_cast_to_binary(column))
        )
        cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy() + 1)
        starts = np.flatnonzero(np.diff(cumulative_sizes // SLICE_BYTES, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch items in order, yielding each batch once its total size reaches `target_size` or the input ends."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += get_size(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 byte strings, treating nulls as empty."""
    return [text or b"" for text in _cast_to_binary(texts).to_pylist()]


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_bytes_list(texts)]


def _cast_to_binary(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.large_binary())


def _with_positional_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(files("blotter"), "blotter"):
            archive.writestr(name, source)
    return buffer.getvalue()


def _iter_module_sources(
    package: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
