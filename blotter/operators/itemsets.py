"""Level-wise (Apriori) mining of frequent itemsets up to a maximum size (Agrawal and Srikant, 1994).

MLlib's FP-growth has no limit on itemset size: a few identical baskets of sixty items would make it enumerate
2^60 itemsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from blotter.operators.joins import lookup_join
from blotter.operators.unions import union_tables
from blotter.scratch import stage


def frequent_itemsets(baskets: DataFrame, min_weight: int, max_size: int) -> DataFrame:
    """Find itemsets of up to `max_size` items with a weighted support of at least `min_weight`.

    `baskets` has columns `items` (a sorted array of distinct words) and `weight`; it is scanned once per level.
    Returns `itemset` (space-separated items), `set_size` and `total_weight`. Only frequent itemsets
    are extended within each basket, which avoids a combinatorial explosion on long baskets.
    """
    prefixes = baskets.selectExpr("string(NULL) AS itemset", "items AS rest", "weight")
    levels = []
    for size in range(1, max_size + 1):
        candidates = prefixes.selectExpr(
            "*", "posexplode(rest) AS (position, item)"
        ).selectExpr(
            "concat_ws(' ', itemset, item) AS itemset",
            "slice(rest, position + 2, size(rest)) AS rest",
            "weight",
        )
        totals = candidates.groupBy("itemset").agg(
            lit(size).alias("set_size"), F.sum("weight").alias("total_weight")
        )
        frequent = stage(totals.filter(col("total_weight") >= min_weight))
        levels.append(frequent.frame)
        if not frequent.n_rows:
            break
        prefixes = lookup_join(candidates, frequent, ["itemset"], "semi")
    return union_tables(levels)
