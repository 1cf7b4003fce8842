"""Convert raw documents to token IDs: language ID, near-duplicate removal, decontamination, redaction, encoding.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data folder. All but the last preserve their input
columns, including any extra ones. Every stage accepts an empty table, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from blotter.llm import decontamination, languages, pieces, simhash
from blotter.llm.jobs import read_table
from blotter.llm.pii.detection import redact_personal_data
from blotter.scratch import new_scratch_path
from blotter.sources.filesystem import escape_glob


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages learned from the `lang` labels.

    Rows with a null `lang` are excluded from training but still classified. Duplicates are kept or dropped together.
    """
    return languages.filter_by_language(docs, languages.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the smallest doc_id (nulls last).

    Null and empty texts form a single group.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and null texts stay null."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with BPE dropout, returning doc_id, token_ids (null for null text), n_tokens and lossless."""
    return pieces.encode(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to `<output>/<stage>` for the next to read."""
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(escape_glob(f"{output}/{name}"))
    return docs
