import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, collect_list, md5, sort_array, when

from tests.support.builders import create_df
from tests.support.compare import collect_column, collect_rows
from tests.support.plans import max_partition_fraction, plan_of
from tillworks.operators import constraints, joins, sieve
from tillworks.operators.components import connected_components
from tillworks.operators.constraints import ConstraintError
from tillworks.operators.dedup import deduplicate_by_key
from tillworks.operators.numbering import number_rows, running_sum
from tillworks.operators.validation import require_columns


def test_require_columns_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="missing: quantity, amount"):
        require_columns(spark.range(1), ["id", "quantity", "amount"])


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplicate_keeps_minimum_row_regardless_of_partitioning(spark, partitions):
    rows = [("a", 2, "x"), ("a", 1, "z"), ("a", 1, "y"), ("a", 1, "y"), ("A", 9, None)]
    duplicates_df = create_df(
        spark, rows, "id string, rank int, note string"
    ).repartition(partitions)
    assert collect_rows(deduplicate_by_key(duplicates_df, "id", ["rank"])) == [
        ("A", 9, None),
        ("a", 1, "y"),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    names_df = spark.range(5_000, numPartitions=7).select(
        md5(col("id").cast("string")).alias("n")
    )
    numbered_df = number_rows(names_df, ["n"], "key", after=100)
    assert len(numbered_df.inputFiles()) > 4
    assert [key for _, key in collect_rows(numbered_df)] == list(range(101, 5_101))


def test_running_sum_accumulates_across_blocks(spark):
    df = spark.range(1, 101).withColumn("value", col("id") % 7 - 3)
    result_df = running_sum(df, "id", "value", "so_far", block_rows=8)
    expected = accumulate(i % 7 - 3 for i in range(1, 101))
    assert [running_total for *_, running_total in collect_rows(result_df)] == list(
        expected
    )


class TestLookup:
    @pytest.fixture
    def rows(self, spark):
        """Return rows with skewed join keys: a third are 7, a third are null, and some others are unmatched."""
        key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1_200)
        return spark.range(9_000, numPartitions=4).withColumn("key", key)

    @pytest.fixture
    def table(self, spark):
        return spark.range(1_000).selectExpr("id AS key", "-id AS value")

    def test_broadcasts_small_table(self, rows, table):
        assert "hashpartitioning" not in plan_of(joins.lookup(rows, table, "key"))

    @pytest.mark.parametrize("how", ["left", "inner"])
    def test_splits_hot_keys_without_losing_rows(self, rows, table, how, as_if_large):
        result_df = joins.lookup(rows, table, "key", how)
        baseline_df = rows.join(table, "key", how)
        assert collect_rows(result_df) == collect_rows(baseline_df)
        assert (
            max_partition_fraction(result_df)
            < 0.3
            < max_partition_fraction(baseline_df)
        )

    def test_joins_small_input_to_large_table(self, spark, table, as_if_large):
        small_df = create_df(spark, [(3,), (3,), (None,), (5_000,)], "key bigint")
        expected = [(None, None), (3, -3), (3, -3), (5_000, None)]
        assert collect_rows(joins.lookup(small_df, table, "key")) == expected

    def test_skips_prefilter_when_keys_exceed_broadcast_limit(
        self, table, as_if_large, monkeypatch
    ):
        keys_df = table.filter("key < 3")
        assert collect_column(
            joins.prefilter_by_keys(table, keys_df, "key"), "key"
        ) == [0, 1, 2]
        monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 2)
        assert joins.prefilter_by_keys(table, keys_df, "key") is table


@pytest.mark.parametrize(
    ("max_words", "most_suspects"), [(sieve.MAX_WORDS, 400), (1, 10_000)]
)
def test_bloom_filter_split_loses_no_rows_even_when_saturated(
    spark, as_if_large, monkeypatch, max_words, most_suspects
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(10_000).selectExpr("id", "nullif(id div 2, 0) AS key")
    key_hashes = sieve.key_hashes(df.filter("id < 200"), "key")
    candidate_ids, unmatched_ids = (
        collect_column(split_df, "id")
        for split_df in sieve.Sieve(key_hashes).split(df, "key")
    )
    assert candidate_ids[:200] == list(range(200))
    assert len(candidate_ids) <= most_suspects
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))


@pytest.mark.parametrize(("max_bytes", "scans"), [(sieve.MAX_EXACT_BYTES, 1), (-1, 2)])
@pytest.mark.parametrize("keys", [["T1", "T1", "T20", "", None, "absent"], []])
def test_exclude_keys_matches_anti_join_within_scan_limit(
    spark, as_if_large, monkeypatch, max_bytes, scans, keys
):
    monkeypatch.setattr(sieve, "MAX_EXACT_BYTES", max_bytes)
    df = spark.range(999).selectExpr(
        "if(id = 9, '', 'T' || nullif(id div 2, 0)) AS key", "id"
    )
    excluded_keys_df = create_df(spark, [(key,) for key in keys], "key string")
    shuffled_df, passthrough_df = sieve.exclude_keys(df, excluded_keys_df, "key")
    result_df = shuffled_df.unionByName(passthrough_df)
    assert plan_of(result_df).count("Range (0, 999") <= scans
    assert collect_column(result_df, "id") == collect_column(
        df.join(excluded_keys_df, "key", "left_anti"), "id"
    )


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(2)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(600)]
    edges += [("hub", f"spoke{n}") for n in range(300)]
    edges += [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(200)]
    edges += [("loop", "loop"), ("", " "), (" ", "")]
    component_by_node = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)

    membership_df = connected_components(create_df(spark, edges, "a string, b string"))
    components_df = membership_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_column(components_df, "nodes") == sorted(
        map(sorted, set(component_by_node.values()))
    )


class TestConstraints:
    @pytest.fixture
    def rows(self, spark):
        values = [(1, "a,b", "c"), (1, "a", "b,c"), (2, "a", "b,c"), (None, None, "c")]
        return create_df(
            spark, [*values, values[-1]], "id bigint, one string, other string"
        )

    def test_duplicate_check_ignores_nulls_in_single_and_composite_keys(self, rows):
        duplicates_df = constraints.find_duplicate_keys(
            {"all": rows}, ["id", ("one", "other")]
        )
        assert collect_rows(duplicates_df) == [
            ("id", "1", 2),
            ("one, other", '{"one":"a","other":"b,c"}', 2),
        ]

    def test_supports_special_characters_in_column_names(self, rows):
        tables = {"all": rows.select(col("id").alias("till's no"))}
        assert collect_rows(constraints.count_nulls(tables)) == [
            ("all", "till's no", 5, 2)
        ]
        assert collect_rows(constraints.find_duplicate_keys(tables, ["till's no"])) == [
            ("till's no", "1", 2)
        ]

    def test_finds_orphan_keys_for_arbitrary_key_and_parent_table(self, rows):
        orphans_df = constraints.find_orphan_keys(
            {"child": rows}, {"one": rows.filter("one = 'a,b'")}
        )
        assert collect_rows(orphans_df) == [("child", "one", "a", 2)]

    @pytest.mark.parametrize(
        "check",
        [
            lambda df: constraints.find_duplicate_keys(
                {"all": df}, ["id"], strict=True
            ),
            lambda df: constraints.count_nulls({"all": df}, strict=True),
            lambda df: constraints.find_orphan_keys(
                {"all": df}, {"id": df.filter("id = 2")}, True
            ),
            lambda df: constraints.count_bound_violations(
                df, [constraints.varchar("one", 2)], True
            ),
        ],
        ids=["unique", "not null", "foreign key", "length"],
    )
    def test_strict_checks_raise_only_on_violations(self, rows, check):
        check(rows.filter("id = 2"))
        with pytest.raises(ConstraintError):
            check(rows)
