"""Near-duplicate detection with SimHash (Charikar, 2002), using deletion-variant signatures to find candidates.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs by at most
one bit. They therefore share that segment, or a variant of it with one wildcard bit. Fingerprints with an equal
segment form a *cell*, and variants are indexed and joined per cell. Each variant belongs to at most two cells,
so the join has no hot key, and its size is bounded by the number of possible segments regardless of the corpus.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from blotter.functions.text import column_named
from blotter.llm.batches import (
    Batches,
    annotate,
    to_bytes_list,
    batch_by_size,
    map_batches,
    slice_batches,
)
from blotter.llm.identity import document_key
from blotter.llm.words import mix64
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup_join
from blotter.operators.ranking import first_per_group
from blotter.scratch import checkpoint, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Larger cells are split into blocks of about this many fingerprints, which are verified in separate tasks. Each block
# is shuffled once per block it is paired with, so blocks must be large to scale to billions of documents.
BLOCK_SIZE = 8192

_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**18


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and the 64-bit SimHash fingerprint of each row, as a bigint.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 hash of more
    than half of the shingles, counting duplicates. A text shorter than `shingle_words` is treated as one shingle.
    Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_slice(texts: pa.Array) -> list:
        return [
            np.array(
                [
                    _compute_simhash(text, shingle_words)
                    for text in to_bytes_list(texts)
                ],
                np.int64,
            )
        ]

    return annotate(docs, text, fingerprint_slice, "fingerprint bigint", keep)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id, the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives. Null and empty texts
    form one group; long texts are not truncated. Duplicate rows are all returned. Rows with a null id are grouped
    normally, but component_id is null only if every id in the group is null. Other columns are ignored.
    """
    members = _assign_groups(docs, shingle_words, max_distance, doc_id, text)
    return members.selectExpr(
        "key.id AS doc_id", "fingerprint", "first.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each `near_duplicate_groups` group, preserving all columns.

    Null ids sort last. Ties between rows with the same id are broken by a hash of their values.
    """
    members = _assign_groups(docs, shingle_words, max_distance, doc_id, text)
    duplicate_counts = (
        members.groupBy("key", expr("key = first AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    keep_flags = stage(duplicate_counts.drop("count"), repeats=count_if("stays"))
    rows = docs.select(
        document_key(doc_id, text),
        struct(*map(column_named, docs.columns)).alias("row"),
    )
    flagged = lookup_join(rows, keep_flags, ["key"], "left")
    deduped = flagged.filter("stays IS NULL")
    if keep_flags.measures["repeats"]:
        deduped = deduped.unionByName(
            first_per_group(
                flagged.filter("stays"), ["key"], [xxhash64(to_json("row"))]
            )
        )
    return deduped.select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (a, b) between distinct `fingerprint` values that preserve the similarity graph's components.

    Every candidate pair is verified, but each task emits only a spanning forest of its edges, so a large group
    of near-duplicates never expands to all of its pairs. `fingerprints` should be distinct and is read twice.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63.")
    cell_members = fingerprints.select(
        "fingerprint", explode(_cells(max_distance // 2 + 1)).alias("cell")
    )
    cells = checkpoint(
        cell_members.groupBy("cell").agg(
            ceil(count("*") / block_size).cast("int").alias("n_blocks"),
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
        )
    )
    oversized_cells = cells.filter("n_blocks > 1").select("cell", "n_blocks")
    blocks = (
        lookup_join(cell_members, oversized_cells, ["cell"], "left")
        .groupBy(
            "cell",
            expr("int(pmod(xxhash64(fingerprint), coalesce(n_blocks, 1))) AS block"),
        )
        .agg(collect_list("fingerprint").alias("members"))
        .hint("merge")
    )
    explode_blocks_sql = "explode(sequence(0, {}.n_blocks - 1)) AS block"
    block_pairs = (
        _find_candidate_cell_pairs(cells, max_distance)
        .selectExpr("one.cell", explode_blocks_sql.format("one"), "other")
        .join(blocks, ["cell", "block"])
        .selectExpr(
            "other",
            "members AS partners",
            "if(cell = other.cell, block, 0) AS from_block",
        )
        .selectExpr(
            "other.cell", explode_blocks_sql.format("other"), "partners", "from_block"
        )
        .filter("block >= from_block")
        .join(blocks, ["cell", "block"])
    )
    pairs = block_pairs.select("partners", "members")
    return map_batches(
        pairs,
        lambda batches: _verify_candidates(batches, max_distance),
        "a bigint, b bigint",
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, doc_id: str, text: str
) -> DataFrame:
    """Return each row's key, fingerprint and `first`, the smallest key in its group."""
    texts = docs.select(document_key(doc_id, text), column_named(text).alias("text"))
    fingerprints = checkpoint(compute_fingerprints(texts, shingle_words, keep=["key"]))
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    grouped = checkpoint(
        lookup_join(distinct, components, ["fingerprint"], "left")
        .filter("n > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    min_keys = grouped.groupBy("component").agg(F.min("first").alias("first"))
    group_keys = lookup_join(grouped.drop("first"), min_keys, ["component"]).drop(
        "component"
    )
    return lookup_join(fingerprints, group_keys, ["fingerprint"], "left").withColumn(
        "first", coalesce("first", "key")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _cells(n_segments: int) -> Column:
    """Build a fingerprint's cells: each segment's low and high bit positions, and the fingerprint masked to that range."""
    bounds = [64 * segment // n_segments for segment in range(n_segments + 1)]
    cell_sql = "struct({0}Y AS low, {1}Y AS high, fingerprint & shiftleft(shiftrightunsigned(-1L, {2}), {0}) AS bits)"
    return array(
        *(
            expr(cell_sql.format(low, end - 1, 64 - end + low))
            for low, end in zip(bounds, bounds[1:])
        )
    )


def _find_candidate_cell_pairs(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return cell pairs (one, other) that share a variant and may contain a match, including self-pairs."""
    variants = cells.selectExpr(
        "*", "explode(sequence(cell.low, cell.high)) AS wildcard"
    ).selectExpr(
        "*",
        "cell.bits & ~shiftleft(1L, wildcard) AS variant",
        "getbit(cell.bits, wildcard) AS hidden",
    )
    # Bits that are all ones in one cell and all zeros in the other give a lower bound on the Hamming distance.
    # The bound is exact for two singleton cells, so the join prunes most false positives.
    lower_bound_sql = "bit_count(a.in_all & ~b.in_any | b.in_all & ~a.in_any)"
    neighbours = (
        variants.filter("hidden = 0")
        .alias("a")
        .join(
            variants.filter("hidden = 1").alias("b").hint("merge"),
            expr(
                f"a.variant = b.variant AND a.wildcard = b.wildcard AND {lower_bound_sql} <= {max_distance}"
            ),
        )
    )
    cross_pairs = neighbours.selectExpr(
        "struct(a.cell, a.n_blocks) AS one", "struct(b.cell, b.n_blocks) AS other"
    )
    non_singletons = cells.filter("in_all != in_any")
    return cross_pairs.union(
        non_singletons.selectExpr(
            "struct(cell, n_blocks) AS one", "struct(cell, n_blocks) AS other"
        )
    )


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    edge_arrays = (
        edges
        for batch in slice_batches(batches)
        for edges in _find_edges(*batch.columns, max_distance)
        if len(edges)
    )
    for edge_batch in batch_by_size(edge_arrays, len, _PAIR_BATCH_SIZE):
        yield _build_spanning_forest(np.concatenate(edge_batch).view(np.int64))


def _find_edges(
    left_blocks: pa.ListArray, right_blocks: pa.ListArray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield all edges between the two blocks of each row, possibly with duplicates.

    If the bits are split into `max_distance + 1` bands, matching fingerprints agree on at least one whole band.
    Joining the blocks on each band in turn leaves only about 1% of their pairs to compare.
    """
    sides = [
        blocks.flatten().to_numpy().view(np.uint64)
        for blocks in (left_blocks, right_blocks)
    ]
    rows = [
        blocks.value_parent_indices().to_numpy().view(np.uint64) << 32
        for blocks in (left_blocks, right_blocks)
    ]
    for band in range(max_distance + 1):
        band_mask = sum(1 << bit for bit in range(band, 64, max_distance + 1))
        for left_idx, right_idx in _equi_join_indices(
            *(row | mix64(side & band_mask) >> 32 for row, side in zip(rows, sides))
        ):
            left = sides[0][left_idx]
            right = sides[1][right_idx]
            is_match = (left != right) & (
                np.bitwise_count(left ^ right) <= max_distance
            )
            yield np.column_stack([left[is_match], right[is_match]])


def _equi_join_indices(
    left_keys: np.ndarray, right_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (left, right) indices of equal join keys, in batches of bounded size."""
    left_order = left_keys.argsort()
    right_order = right_keys.argsort()
    starts, ends = (
        right_keys[right_order].searchsorted(left_keys[left_order], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    for batch in np.split(
        np.arange(len(left_keys)),
        np.flatnonzero(np.diff(counts.cumsum() // _PAIR_BATCH_SIZE)) + 1,
    ):
        offsets = np.repeat(ends[batch] - counts[batch].cumsum(), counts[batch])
        yield np.repeat(left_order[batch], counts[batch]), right_order[
            np.arange(len(offsets)) + offsets
        ]


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    pairs = node_indices.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(pairs):
        np.minimum.at(root, pairs.max(axis=1), pairs.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    non_root = nodes != nodes[root]
    return pa.record_batch({"a": nodes[non_root], "b": nodes[root][non_root]})
