"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from blotter.llm.pieces import decode
from blotter.operators.bounded import create_local_df
from tests.llm.support import TextGenerator, with_conflicting_columns
from tests.support import assert_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_data_folder(spark, data_dir, docs, benchmark_items):
    with_conflicting_columns(
        create_local_df(spark, docs, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(
        spark, enumerate(benchmark_items), "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator(1)
    benchmark_item = generator.text(30)
    clean_texts = [generator.text(n_words) for n_words in (3000, 50, 50, 150_000)]
    # The email address is fictitious.
    pii_text = f"{generator.text(40)} jo@example.org"
    texts = [
        *clean_texts,
        None,
        "",
        "12 34",
        f"{clean_texts[0]} ba",
        clean_texts[1].upper(),
        f"{generator.text(60)} {benchmark_item}",
        pii_text,
    ]
    docs = [
        (doc_id, text, "xx" if doc_id % 2 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_data_folder(
        spark, tmp_path / "data", [*docs, docs[2]], [benchmark_item]
    )

    encoded_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids_by_stage = [
        sorted(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]
    assert ids_by_stage == [
        [0, 1, 2, 2, 3, 7, 8, 9, 10],
        [0, 1, 2, 3, 9, 10],
        [0, 1, 2, 3, 10],
        [0, 1, 2, 3, 10],
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    assert stage_dfs[-1].filter("NOT n_chars <=> length(text)").isEmpty()
    assert_rows(
        decode(encoded_df),
        [*enumerate(clean_texts), (10, pii_text.replace("jo@example.org", "[EMAIL]"))],
    )


@pytest.mark.parametrize("docs", [[], [(None,) * 5]])
def test_corpus_without_text_returns_empty_result(spark, tmp_path, docs):
    encoded_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, docs, [])
    )
    assert (
        encoded_df.columns == ["doc_id", "token_ids", "n_tokens", "lossless"]
        and encoded_df.isEmpty()
    )
