"""Compare the general operators with brute-force results on skewed data (a third of the rows share one key)."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, reverse, spark_partition_id
from blotter.operators import similarity
from blotter.operators.bounded import collect_bounded, create_local_df
from blotter.operators.columns import (
    FINGERPRINT_COLUMNS,
    with_columns_once,
    with_fingerprint,
)
from blotter.operators.components import connected_components
from blotter.operators.itemsets import frequent_itemsets
from blotter.operators.joins import lookup_join
from blotter.operators.ranking import top_per_group
from blotter.operators.sampling import stratified_sample
from blotter.operators.sequences import runs, with_preceding_aggregates
from blotter.operators.similarity import find_similar_sets
from blotter.plans.ingest.duckdb_sql import MULTILINE_RECORDS
from blotter.plans.ingest.records import parse_multiline_records, read_multiline_csv
from blotter.sources import schemas
from tests.support import (
    assert_matches_sql,
    assert_rows,
    find_connected_components,
    frame,
    group_by_label,
    make_line_rows,
    get_executed_plan,
    write_data_folder,
)


def make_skewed_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 1000, 1)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    facts_df = make_skewed_df(spark, 6000)
    lookup_df = spark.range(700).selectExpr("nullif(id % 600, 1) AS key", "id AS entry")
    assert_rows(
        lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, ["key"], how).collect(),
    )


def test_hot_key_in_facts_is_spread_across_partitions(spark, as_if_large):
    joined_df = lookup_join(
        make_skewed_df(spark, 60_000), spark.range(1000).toDF("key"), ["key"]
    )
    partition_counts = [
        row["count"]
        for row in joined_df.filter("key = 0")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_counts) > 1
    assert max(partition_counts) < 0.75 * sum(partition_counts)


def test_hot_key_in_lookup_is_spread_across_partitions(spark, as_if_large):
    joined_df = lookup_join(
        spark.range(1000).toDF("key"), make_skewed_df(spark, 60_000), ["key"]
    )
    partition_counts = [
        row["count"]
        for row in joined_df.filter("key = 0")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_counts) == 20_040 and max(partition_counts) < 0.75 * sum(
        partition_counts
    )


def test_lookup_join_keeps_all_matches_with_hot_key_on_both_sides(spark, as_if_large):
    facts_df = make_skewed_df(spark, 6000)
    lookup_df = make_skewed_df(spark, 3000).toDF("entry", "key")
    checksum_exprs = ("count(*)", "sum(id * entry)")
    expected = facts_df.join(lookup_df, "key").selectExpr(*checksum_exprs).collect()
    assert_rows(
        lookup_join(facts_df, lookup_df, ["key"]).selectExpr(*checksum_exprs), expected
    )


def test_check_unique_rejects_duplicate_lookup_keys(spark):
    with pytest.raises(ValueError, match="repeats a key"):
        lookup_join(
            spark.range(3).toDF("key"),
            make_skewed_df(spark, 10),
            ["key"],
            check_unique=True,
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


@pytest.mark.parametrize(
    "keep_ties, expected", [(False, [1, 2, 3]), (True, [1, 2, 3, 3])]
)
def test_top_per_group_handles_tie_at_cutoff(spark, keep_ties, expected):
    totals_df = create_local_df(
        spark, [(2020, total) for total in (9, 7, 5, 5, 1)], "year int, total int"
    )
    top_df = top_per_group(totals_df, ["year"], [desc("total")], 3, keep_ties)
    assert sorted(row.ranking for row in top_df.collect()) == expected


def test_with_columns_once_prevents_recomputation_in_filter(spark):
    reversed_ids_df = with_columns_once(
        spark.range(20), {"id": reverse(col("id").cast("string"))}
    )
    filtered_df = reversed_ids_df.filter("id > '1' AND id < '2'")
    assert_rows(filtered_df, [("11",)])
    assert get_executed_plan(filtered_df).count("reverse(") == 1


def test_fingerprints_match_iff_rows_are_equal(spark):
    strings = [None, "", "a", "aa", "A"]
    numbers = [None, 0.0, -0.0, 1.0, math.nan]
    df = create_local_df(
        spark,
        itertools.product(strings, strings, numbers),
        "one string, other string, number double",
    )
    fingerprinted_df = with_fingerprint(df)
    assert (
        fingerprinted_df.select(*FINGERPRINT_COLUMNS).distinct().count()
        == fingerprinted_df.distinct().count()
        == 5 * 5 * 4
    )


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1000, 1300)]
    edges += [(rng.randrange(-900, -1), rng.randrange(-900, -1)) for _ in range(300)]
    labels_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert group_by_label(labels_df.collect()) == find_connected_components(edges)


def test_frequent_itemsets_handles_large_basket(spark):
    rng = random.Random(2)
    items = [f"{n:02d}" for n in range(30)]
    baskets = [
        (sorted(rng.sample(items[:9], rng.randint(1, 5))), rng.randint(1, 3))
        for _ in range(80)
    ]
    baskets.append((items, 4))
    support_counts = Counter()
    for basket, weight in baskets:
        for size in (1, 2, 3):
            support_counts.update(
                {
                    (" ".join(subset), size): weight
                    for subset in itertools.combinations(basket, size)
                }
            )
    result_df = frequent_itemsets(
        create_local_df(spark, baskets, "items array<string>, weight bigint"), 12, 3
    )
    assert_rows(
        result_df,
        [
            (*itemset, support)
            for itemset, support in support_counts.items()
            if support >= 12
        ],
    )


@pytest.mark.parametrize("threshold", [0.6, 0.75, 0.9])
def test_similar_sets_match_brute_force_jaccard_across_set_sizes(spark, threshold):
    rng = random.Random(3)
    base_sets = [
        rng.sample(range(80), size) for size in (3, 4, 6, 8, 9, 11, 12, 13, 20, 40, 60)
    ]
    sets = {
        frozenset(rng.sample(base, len(base) - rng.randrange(3)))
        for base in base_sets
        for _ in range(12)
    }
    sets_by_text = {" ".join(sorted(map(str, items))): items for items in sets}
    expected = [
        (left, right, jaccard)
        for left, right in itertools.combinations(sorted(sets_by_text), 2)
        if (
            jaccard := len(sets_by_text[left] & sets_by_text[right])
            / len(sets_by_text[left] | sets_by_text[right])
        )
        >= threshold
    ]
    result_df = find_similar_sets(
        create_local_df(spark, zip(sets_by_text), "words string"), threshold
    )
    assert_rows(result_df.select("one.words", "other.words", "similarity"), expected)


def test_large_dissimilar_sets_produce_few_candidate_pairs(spark):
    rng = random.Random(5)
    # Each set draws 60 of 300 codes from a skewed distribution, so two sets share about 25 by chance.
    sets = [
        sorted(range(1, 301), key=lambda code: code * rng.expovariate(1))[:60]
        for _ in range(2000)
    ]
    words_df = create_local_df(
        spark, [(" ".join(map(str, codes)),) for codes in sets], "words string"
    )
    assert similarity._candidates(words_df, 0.75).count() < len(sets) / 10


def test_runs_handles_key_spanning_all_slices(spark, as_if_large):
    values = ["a"] * 3 + [None] * 700 + ["a", "b"] * 50 + ["c"] * 300
    df = create_local_df(spark, enumerate(values), "id int, value string").selectExpr(
        "*", "1 AS key", "id div 7 AS time"
    )
    run_rows = runs(df, "key", "time", "id", "value").orderBy("version").collect()
    assert [(row.value, row.n_rows) for row in run_rows] == [
        (v, len(list(run))) for v, run in itertools.groupby(values)
    ]
    assert [row.version for row in run_rows] == list(range(1, len(run_rows) + 1))
    assert [row.valid_to for row in run_rows] == [
        *(row.valid_from for row in run_rows[1:]),
        None,
    ]


def test_preceding_aggregates_handle_hot_key(spark, as_if_large):
    df = make_skewed_df(spark, 3000)
    ids_by_key = {}
    expected = []
    for row_id, key in sorted(df.collect(), key=lambda row: row.id):
        preceding_ids = ids_by_key.setdefault(key, [])
        expected.append(
            (row_id, key, sum(preceding_ids), max(preceding_ids, default=None))
        )
        preceding_ids.append(row_id)
    assert_rows(
        with_preceding_aggregates(
            df, ["key"], ["id"], {"total": col("id")}, {"last": col("id")}
        ),
        expected,
    )


def test_multiline_parser_returns_only_requested_fields_untruncated(spark):
    # Synthetic files: two are corrupted by an unmatched quote, and the third has a field spanning many lines.
    files = {
        "stray.csv": ['1,5" nail', *["2,x"] * 5000],
        "unclosed.csv": ['1,a,b,"never closed', *["2,x"] * 5000],
        "note.csv": ['1,"begins', *['goes, ""on""'] * 300, 'ends",last', "2,x"],
    }
    lines = make_line_rows(
        {name: ["header", *data_lines] for name, data_lines in files.items()}
    )
    records_df = parse_multiline_records(
        frame(spark, lines, schemas.LINES), schemas.CRIMES.names[1:3]
    )
    note = "\n".join(["begins", *['goes, "on"'] * 300, "ends"])
    expected = [
        (5001, '5" nail\n2', "x\n2"),
        (5001, "a", "b"),
        (302, note, "last"),
        (1, "x", None),
    ]
    assert_rows(records_df.drop("first_line_id", "file_name"), expected)


def test_multiline_csv_matches_sql_for_random_quotes_and_line_breaks(spark, tmp_path):
    # The lines are deliberately corrupt.
    rng = random.Random(4)
    lines = [
        "".join(rng.choices(['"', '"', ",", ",,,,,", "a"], k=rng.randrange(14)))
        for _ in range(3000)
    ]
    data_dir = write_data_folder(
        tmp_path, crime_lines=make_line_rows({"noise.csv": lines})
    )
    assert_matches_sql(read_multiline_csv(spark, data_dir), data_dir, MULTILINE_RECORDS)


def test_multiline_parser_skips_multiline_headers(spark):
    header = ['"DR', 'NO",REST']
    lines_df = frame(
        spark,
        make_line_rows({"crimes.csv": [*header, "1,x", *header, "2,y"]}),
        schemas.LINES,
    )
    assert_rows(
        parse_multiline_records(lines_df).select("first_line_id", "dr_no"),
        [(3, "1"), (6, "2")],
    )


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    population_df = spark.range(60_003).selectExpr(
        "CASE WHEN id < 3 THEN 2 WHEN id % 3 > 0 THEN 1 END AS stratum", "id"
    )
    sampled_rows = stratified_sample(population_df, "stratum", 0.05, seed=1).collect()
    sample_sizes = Counter((row.stratum, row.stratum_size) for row in sampled_rows)
    assert sample_sizes == {(2, 3): 1, (1, 40_000): 2000, (None, 20_000): 1000}
    assert sum(row.id < 30_000 for row in sampled_rows) == pytest.approx(1500, abs=110)
    assert_rows(
        stratified_sample(population_df.repartition(5), "stratum", 0.05, seed=1),
        sampled_rows,
    )
    assert (
        len(
            set(stratified_sample(population_df, "stratum", 0.05, seed=2).collect())
            & set(sampled_rows)
        )
        < 300
    )
