"""Convert multi-speaker conversations into training examples, one per speaker perspective.

Examples use the ChatML format. The target speaker is the assistant and every other speaker is a named user:

    <|im_start|>user name=ana
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.functions.text import column_named
from blotter.llm.batches import SLICE_BYTES, Batches, batch_by_size, map_batches
from blotter.llm.pieces import PieceModel, load_model
from blotter.operators.joins import lookup_join
from blotter.operators.sequences import with_preceding_aggregates
from blotter.scratch import checkpoint, stage

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"

_CHATML_MARKER = re.compile(r"<(?=\|im_(?:start|end)\|>)")
_CHUNK_KEY = ("conv_id", "part", "piece")
_OUTPUT_SCHEMA = """first_turn bigint, last_turn bigint, piece int, perspective string, n_turns int, text string,
    loss_spans array<struct<start: int, end: int>>, token_ids array<int>, loss_mask array<boolean>"""


class _Turn(NamedTuple):
    speaker: str | None
    content: str
    carried: bool


def rotate_perspectives(
    turns: DataFrame,
    model_path: str | None = None,
    turns_per_part: int = 512,
    bytes_per_part: int = 2**20,
    conv_id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per speaker per conversation, with that speaker rendered as the assistant.

    Returns conv_id, first_turn, last_turn, piece, perspective, n_turns, text, loss_spans, token_ids and loss_mask.
    The loss spans (code points, end exclusive) and mask cover the assistant's content and its end marker. Token ids
    come from the SentencePiece model, and the two markers take the next two ids after its vocabulary. Markers inside
    a turn are escaped with a space to prevent turn injection.

    To bound task memory, a conversation longer than `turns_per_part` turns or about `bytes_per_part` bytes is split
    into consecutive parts. Rows that share a turn number and overflow a part are hash-partitioned into numbered
    pieces. No turn is truncated or dropped, and each part is rendered for its own speakers. Later parts start with
    context that is excluded from the loss: the first part's system turns, the latest system turn and the preceding
    turn. first_turn, last_turn and n_turns describe only the part's own turns, which follow the context.

    The speaker `system` keeps that role and a null speaker is an unnamed user. Neither gets a perspective, so a part
    with no other speakers yields one row with a null perspective and no loss spans. Null text is treated as empty,
    null turn numbers sort last, and null conv_ids form one conversation. Ties on turn number are broken by speaker
    and text, and duplicate rows are removed. Other columns are ignored.
    """
    model = load_model(model_path)
    normalized = turns.select(
        column_named(conv_id_col).alias("conv_id"),
        column_named(turn_col).cast("long").alias("turn"),
        make_valid_utf8(column_named(speaker_col).cast("string")).alias("speaker"),
        make_valid_utf8(coalesce(column_named(text_col).cast("string"), lit(""))).alias(
            "text"
        ),
    )
    sorted_turn_aggs = [
        sort_array(collect_set(name)).alias(name) for name in ("said", "context")
    ]
    parts = (
        _assign_chunks(normalized, turns_per_part, bytes_per_part)
        .groupBy(*_CHUNK_KEY)
        .agg(
            F.min("said.turn").alias("first_turn"),
            F.max("said.turn").alias("last_turn"),
            *sorted_turn_aggs,
        )
        .where("size(said) > 0")
        .select("conv_id", "first_turn", "last_turn", "piece", "said", "context")
    )
    schema = StructType.fromDDL(f"conv_id {normalized.dtypes[0][1]}, {_OUTPUT_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Batches) -> Batches:
        part_rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for part_batch in batch_by_size(part_rows, _count_characters, SLICE_BYTES):
            for examples in batch_by_size(
                _generate_examples(part_batch, model),
                lambda example: len(example["text"]),
                SLICE_BYTES,
            ):
                yield pa.RecordBatch.from_pylist(examples, arrow_schema)

    return map_batches(parts, render_batches, schema)


def _assign_chunks(
    turns: DataFrame, turns_per_part: int, bytes_per_part: int
) -> DataFrame:
    """Assign turns to chunks keyed by conv_id, part and piece.

    A turn appears as `said` in its own chunk and as `context` in any chunk it is carried over to. Only turn sizes are
    shuffled to compute the boundaries, and the lookup table covers only conversations that need splitting.
    """
    turn_size = greatest(
        octet_length(concat_ws("", "speaker", "text")),
        lit(-(-bytes_per_part // turns_per_part)),
    )
    sort_cols = isnull("turn").alias("last"), "turn"
    keyed_turns = turns.withColumns(
        {
            "place": struct("conv_id", *sort_cols),
            "said": struct(*sort_cols, "speaker", "text"),
        }
    )
    has_system_turn = bool_or(col("speaker") == SYSTEM).alias("instructs")
    sizes = keyed_turns.groupBy("conv_id", "place").agg(
        F.sum(turn_size).alias("size"), count("*").alias("n_rows"), has_system_turn
    )
    last_value_cols = {
        "previous": col("place"),
        "instructed": when(col("instructs"), col("place")),
    }
    assignments = with_preceding_aggregates(
        sizes, ["conv_id"], ["place"], {"before": col("size")}, last_value_cols
    ).selectExpr(
        "*",
        f"before div {bytes_per_part} AS part",
        f"least(size div {bytes_per_part} + 1, n_rows) AS n_pieces",
    )
    assignments = stage(
        assignments.where("part > 0 OR n_pieces > 1").drop(
            "conv_id", "size", "n_rows", "before"
        )
    )
    joined = lookup_join(keyed_turns, assignments, ["place"], "left")
    piece = pmod(xxhash64("speaker", "text"), "n_pieces").cast("int")
    chunked_turns = joined.fillna({"part": 0, "n_pieces": 1}).withColumn("piece", piece)
    content_turns = chunked_turns.select(
        *_CHUNK_KEY,
        "said",
        lit(None).cast(chunked_turns.schema["said"].dataType).alias("context"),
    )
    if not assignments.n_rows:
        return content_turns
    return content_turns.unionByName(
        _get_context_turns(chunked_turns, assignments.frame), allowMissingColumns=True
    )


def _get_context_turns(chunked_turns: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the context turns for every chunk after a conversation's first."""
    pieces = assignments.selectExpr(
        "*", "place.conv_id", "explode(sequence(0, int(n_pieces) - 1)) AS piece"
    )
    # Pieces share a turn number, so a system turn in one piece applies to all of them.
    system_position_expr = (
        "min_by(if(instructs AND n_pieces > 1, place, instructed), place) AS instructed"
    )
    later_chunks = pieces.where("part > 0 OR piece > 0").groupBy(*_CHUNK_KEY)
    context_positions = checkpoint(
        later_chunks.agg(
            min_by("previous", "place").alias("previous"), expr(system_position_expr)
        )
    )

    def get_last_turn(turns: DataFrame, position_col: str) -> DataFrame:
        lookup_keys = context_positions.select(
            *_CHUNK_KEY, col(position_col).alias("place")
        )
        matched_turns = lookup_join(
            turns, lookup_keys.select("place"), ["place"], "semi"
        )
        return lookup_join(
            lookup_keys,
            matched_turns.groupBy("place").agg(F.max("said").alias("context")),
            ["place"],
        ).drop("place")

    system_turns = chunked_turns.where(col("speaker") == SYSTEM)
    conv_key = struct("conv_id").alias("dialogue")
    system_prompts = system_turns.where("part = 0 AND piece = 0").select(
        conv_key, col("said").alias("context")
    )
    prompt_context = lookup_join(
        context_positions.select(*_CHUNK_KEY, conv_key), system_prompts, ["dialogue"]
    ).drop("dialogue")
    return prompt_context.unionByName(
        get_last_turn(system_turns, "instructed")
    ).unionByName(get_last_turn(chunked_turns, "previous"))


def _count_characters(part: dict) -> int:
    return sum(len(turn["text"]) + 1 for turn in part["context"] + part["said"])


def _build_turns(part: dict) -> list[_Turn]:
    context = [turn for turn in part["context"] if turn not in part["said"]]
    indexed_turns = enumerate(context + part["said"])
    return [
        _Turn(turn["speaker"], _CHATML_MARKER.sub("< ", turn["text"]), i < len(context))
        for i, turn in indexed_turns
    ]


def _generate_examples(parts: list[dict], model: PieceModel) -> Iterator[dict]:
    """Yield one example per part and perspective, tokenising each distinct header and turn only once."""
    conversations = [_build_turns(part) for part in parts]
    segments = {
        segment
        for turns in conversations
        for turn in turns
        for segment in (_format_user_header(turn.speaker), turn.content)
    }
    segments = list(segments | {"assistant\n", "\n"})
    token_cache = {
        segment: ids.values.to_numpy()
        for segment, ids in zip(segments, model.encode(segments, as_start=False))
    }
    token_cache |= {
        START: np.array([model.size], np.int32),
        END: np.array([model.size + 1], np.int32),
    }
    for part, turns in zip(parts, conversations):
        for perspective in sorted(
            {turn["speaker"] for turn in part["said"]} - {None, SYSTEM}
        ) or [None]:
            metadata = {"perspective": perspective, "n_turns": len(part["said"])}
            yield part | metadata | _render_example(turns, perspective, token_cache)


def _render_example(
    turns: list[_Turn], perspective: str | None, token_cache: dict[str, np.ndarray]
) -> dict:
    segments, segment_mask, loss_spans, offset = [], [], [], 0
    for speaker, content, is_context in turns:
        is_assistant = speaker is not None and speaker == perspective
        is_target = is_assistant and not is_context
        header = "assistant\n" if is_assistant else _format_user_header(speaker)
        segments += [START, header, content, END, "\n"]
        segment_mask += [False, False, is_target, is_target, False]
        start = offset + len(START) + len(header)
        offset = start + len(content) + len(END) + 1
        if is_target:
            loss_spans.append((start, offset - 1))
    segment_tokens = [token_cache[segment] for segment in segments]
    loss_mask = np.repeat(segment_mask, [len(ids) for ids in segment_tokens])
    return {
        "text": "".join(segments),
        "loss_spans": loss_spans,
        "token_ids": np.concatenate(segment_tokens),
        "loss_mask": loss_mask,
    }


def _format_user_header(speaker: str | None) -> str:
    if speaker in (None, SYSTEM):
        return f"{speaker or 'user'}\n"
    return f"user name={_CHATML_MARKER.sub('< ', '_'.join(speaker.split()))}\n"
