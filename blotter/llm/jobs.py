"""Jobs that run each operator with its production settings on a full table from a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from blotter.llm import (
    chat,
    decontamination,
    languages,
    licenses,
    pieces,
    simhash,
    toxicity,
    vector_search,
    warc,
)
from blotter.llm.pii.detection import find_personal_data
from blotter.operators.joins import lookup_join
from blotter.scratch import new_scratch_path
from blotter.sources.data_folder import DataFolder


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data folder without enforcing a schema."""
    return spark.read.parquet(DataFolder(spark, data_dir).location(table))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout, and report whether they round-trip to its text."""
    return pieces.encode(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts and a digest of spans identified by format alone, plus all spans as text."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item ids and maximum overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "coalesce(array_max(matches.overlap), 0D) AS overlap",
        "array_join(sort_array(matches.item_id), ',') AS items",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions and labels of fixed license phrases per document, plus labels from template matches."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(phrases)) AS n_base",
        "bigint(array_min(phrases.word)) AS first_word",
        "bigint(array_max(phrases.word)) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = languages.identify_languages(
        docs, languages.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~held_out)
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(lookup_join(docs, labels, ["doc_id"]))
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each vector whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantise(col("embedding")).alias("vector")
    )
    return vector_search.top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each speaker's perspective, as text and tokens with loss masks."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives to the new directory `output`, then read back the record metadata."""
    output = output or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output)
    records = warc.read_archives(spark, output)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
