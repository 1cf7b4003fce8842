"""Tests for running jobs through the CLI on minimal, mostly null input tables."""

import pytest
from pyspark.sql.types import StructType
from blotter.llm.__main__ import main
from tests.support import write_parquet

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def write_data_folder(data_dir, rows):
    for name, schema in TABLE_SCHEMAS.items():
        conflicting_columns = "held_out int, score int, vector int, predicted int"
        write_parquet(
            data_dir / f"{name}.parquet",
            rows,
            StructType.fromDDL(f"{schema}, {conflicting_columns}"),
        )
    return str(data_dir)


def test_cli_saves_job_output(spark, tmp_path):
    main(
        [
            "personal_data",
            write_data_folder(tmp_path, [{"doc_id": 7}]),
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").first().doc_id == 7
