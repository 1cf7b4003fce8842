"""Frequent itemset and similarity analysis of method (modus operandi) codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_distinct, split

from blotter.functions.text import code_set, is_blank
from blotter.operators.itemsets import frequent_itemsets
from blotter.operators.similarity import find_similar_sets
from blotter.scratch import checkpoint, stage
from blotter.sources.data_folder import DataFolder


def find_frequent_method_sets(
    crimes: DataFrame, support_divisor: int = 500, min_count: int = 5, max_size: int = 4
) -> DataFrame:
    """Find code sets that occur in at least `min_count` reports and 1/`support_divisor` of all reports with codes."""
    set_counts = stage(
        _normalize_method_codes(crimes)
        .groupBy("words")
        .agg(count("*").alias("weight")),
        coded=F.sum("weight"),
    )
    n_coded_reports = set_counts.measures["coded"] or 1
    baskets = set_counts.frame.select(split("words", " ").alias("items"), "weight")
    itemsets = frequent_itemsets(
        baskets, max(min_count, -(-n_coded_reports // support_divisor)), max_size
    )
    return itemsets.toDF("codes", "set_size", "n_rows").withColumn(
        "support", col("n_rows") / n_coded_reports
    )


def find_similar_method_sets(crimes: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Find pairs of similar method code sets, with the distinct report count for each set."""
    code_sets = checkpoint(
        _normalize_method_codes(crimes)
        .groupBy("words")
        .agg(count_distinct("dr_no").alias("reports"))
    )
    return (
        find_similar_sets(code_sets, threshold)
        .select(
            "one.words", "other.words", "similarity", "one.reports", "other.reports"
        )
        .toDF("codes_a", "codes_b", "similarity", "reports_a", "reports_b")
    )


def frequent_method_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of one to four method codes."""
    return find_frequent_method_sets(DataFolder(spark, data_dir).crimes())


def approx_similar_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of similar method code sets using an approximate similarity join."""
    return find_similar_method_sets(DataFolder(spark, data_dir).crimes())


def _normalize_method_codes(crimes: DataFrame) -> DataFrame:
    """Filter to reports with method codes and format each code set as a canonical string."""
    normalized_codes = array_join(code_set("mocodes"), " ").alias("words")
    return crimes.filter(~is_blank("mocodes")).select("dr_no", normalized_codes)
