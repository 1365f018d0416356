"""Tests for lineage truncation, skew handling and ranking."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starlode.operators import containment, neighbours
from starlode.operators.ids import dictionary_encode
from starlode.operators.matches import DuplicateGroups, Matches
from starlode.plans import skew
from starlode.plans.branches import run_concurrently
from starlode.plans.lineage import (
    IterationCheckpointer,
    frees_scratch,
    materialize,
    measure,
    scratch_scope,
    get_checkpoint_root,
)
from starlode.plans.ranking import (
    collect_sorted,
    number_rows_by_slice,
    number_rows,
    top_per_group,
)
from starlode.sources.filesystem import Folder
from tests.compare import assert_rows_equal
from tests.limits import session_settings

SMALL_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "30",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def max_partition_size(df) -> int:
    rows = df.select("*", F.spark_partition_id()).collect()
    return max(Counter(row[-1] for row in rows).values())


def test_intermediate_tables_are_written_under_checkpoint_root(spark):
    df, metrics = measure(spark.range(10), total=F.sum("id"))
    assert metrics == {"rows": 10, "total": 45}
    assert all(
        get_checkpoint_root(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_checkpoint_root_falls_back_to_warehouse_only_if_shared_by_executors():
    def stub_session(master: str, warehouse: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=context
        )

    assert (
        get_checkpoint_root(stub_session("yarn", "hdfs:/tables"))
        == "hdfs:/tables/starlode.scratch"
    )
    assert (
        get_checkpoint_root(stub_session("local[2]", "file:/tables"))
        == "file:/tables/starlode.scratch"
    )
    with pytest.raises(RuntimeError):
        get_checkpoint_root(stub_session("yarn", "file:/tables"))


def test_scratch_scope_deletes_only_its_own_checkpoints(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        files = scoped_df.inputFiles()
    assert not any(Folder(spark, file).exists() for file in files)
    assert outer_df.count() == 1


def test_operators_and_loops_delete_unreferenced_checkpoints(spark):
    written_files = []

    @frees_scratch
    def increment_ids(table):
        checkpointer = IterationCheckpointer(spark)
        written_files.extend(materialize(table).inputFiles())
        for _ in range(3):
            with checkpointer.next_pass():
                table = materialize(table.selectExpr("id + 1 AS id"))
            written_files.extend(table.inputFiles())
        return table

    assert_rows_equal(increment_ids(table=spark.range(1, numPartitions=1)), [(3,)])
    assert [Folder(spark, file).exists() for file in written_files] == [
        False,
        False,
        False,
        True,
    ]


@pytest.fixture
def rows_per_task(spark, monkeypatch):
    """Capture operators' tiled joins and yield a function returning the nth join's rows per task."""
    joins = []

    def tiled_join_spy(*args, **kwargs):
        joins.append(skew.tiled_join(*args, **kwargs))
        return joins[-1]

    for module in (containment, neighbours):
        monkeypatch.setattr(module, "tiled_join", tiled_join_spy)
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        yield lambda n: dict(
            joins[n].groupBy(F.spark_partition_id()).count().collect()
        ).values()


def test_itemsets_sharing_an_item_are_distributed_across_tasks(spark, rows_per_task):
    ids = spark.range(5_000 * 40)
    entries = ids.selectExpr(
        "string(id div 40) AS basket_id", "string(id % 40) AS item"
    )
    itemsets = [
        (sorted(["0", str(a), str(b)]),) for a, b in combinations(range(1, 40), 2)
    ]
    containment.baskets_containing(
        entries, spark.createDataFrame(itemsets, "items array<string>")
    )
    row_counts = rows_per_task(0)
    assert sum(row_counts) == 741 * 5_000 >= 4 * max(row_counts)


def test_second_heavy_neighbour_is_distributed_across_tasks(spark, rows_per_task):
    ids = spark.range(2 * 2_500).selectExpr(
        "string(id div 2) AS id", "string(id % 2) AS heavy"
    )
    nearest = ids.selectExpr("id AS user_id", "heavy AS neighbour_id", "1D AS weight")
    deviations = ids.selectExpr("heavy AS basket_id", "id AS item", "1D AS value")
    neighbours._aggregate_candidate_votes(nearest, deviations, min_votes=2)
    row_counts = rows_per_task(0)
    assert sum(row_counts) == 2_500**2 >= 4 * max(row_counts)


def test_votes_for_hot_item_are_distributed_across_tasks(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(skew, "TILE_ROWS", 20)
    members = spark.range(150).selectExpr("string(id) AS id", "string(id) AS group_id")
    pairs = spark.range(150**2).selectExpr(
        "string(id div 150)", "string(id % 150)", "1D"
    )
    matches = Matches(
        DuplicateGroups(members, 1),
        pairs.toDF("id_1", "id_2", "w").filter("id_1 <= id_2"),
    )
    values = spark.range(100).selectExpr(
        "string(id) AS basket_id", "'hot' AS item", "1D AS value"
    )
    neighbours._aggregate_neighbour_votes(
        members.withColumn("item", F.lit("hot")), matches, "w", values
    )
    row_counts = rows_per_task(1)
    assert sum(row_counts) == 150 * 100 >= 4 * max(row_counts)


def test_skew_join_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(60_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "sha2(string(id), 256) AS payload"
    )
    counts = skewed_df.groupBy("key").count()
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        assert max_partition_size(skewed_df.join(counts, "key")) >= 20_000
        assert max_partition_size(skew.skew_join(skewed_df, counts, "key")) <= 4_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_plain_join(spark, how):
    left = spark.createDataFrame(
        enumerate(["a", "a", None, "", "c"]), "x int, k string"
    )
    right = spark.createDataFrame(
        [("a", 6), ("a", 7), (None, 8), ("", 9)], "k string, y int"
    )
    assert_rows_equal(skew.skew_join(left, right, "k", how), left.join(right, "k", how))


def test_skew_join_rejects_join_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        skew.skew_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_tiled_join_distributes_hot_key_without_duplicating_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 10)
    left = spark.range(150).selectExpr("if(id < 100, 0, id) AS key", "id AS x")
    right = spark.range(120).selectExpr("if(id < 70, 0, id) AS key", "id AS y")
    joined = skew.tiled_join(left, right, "key")
    assert_rows_equal(joined, left.join(right, "key"))
    assert max_partition_size(joined) < 100 * 70 * 0.6


def test_tiled_join_without_hot_keys_shuffles_each_side_once(spark):
    left = spark.range(50).selectExpr("id div 2 AS key", "id AS x")
    right = spark.range(60).selectExpr("id div 3 AS key", "id AS y")
    joined = skew.tiled_join(left, right, "key")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert_rows_equal(joined, left.join(right, "key"))


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_dictionary_encode_assigns_unique_codes_despite_hash_collisions(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr("starlode.operators.ids._hash", F.length)
    df = spark.createDataFrame(
        enumerate(["b", "a", None, "cc", "a"]), "n int, name string"
    )
    encoded_df, (dictionary,) = dictionary_encode(df, "name")
    assert (dictionary.by_hash() is None) == hashes_collide
    assert_rows_equal(encoded_df, list(enumerate([1, 0, None, 2, 0])))


def test_number_rows_is_consecutive_across_partitions(spark, as_if_large):
    words = [str(number) for number in random.Random(1).sample(range(10_000), 500)]
    numbered = number_rows(spark.createDataFrame(zip(words), "word string"), ["word"])
    assert len(numbered.inputFiles()) > 1
    assert_rows_equal(
        numbered, [(word, rank) for rank, word in enumerate(sorted(words), 1)]
    )


def test_number_rows_by_slice_matches_row_number(spark):
    df = spark.range(100).selectExpr("if(id < 90, 'large', 'small') AS team", "id")
    slice_key = F.when(F.col("team") == "large", F.floor(F.col("id") / 7))
    expected = [
        ("large", n, n + 1) if n < 90 else ("small", n, n - 89) for n in range(100)
    ]
    assert_rows_equal(
        number_rows_by_slice(df, "team", slice_key, ["id"], "place"), expected
    )


def test_collect_sorted_merges_hot_group_chunks_in_order(spark, as_if_large):
    df = spark.range(300).selectExpr(
        "if(id < 290, 'large', 'small') AS team", "-id AS value"
    )
    expected = [("large", list(range(-289, 1))), ("small", list(range(-299, -289)))]
    assert_rows_equal(collect_sorted(df, ["team"], "value", "values"), expected)


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    top_k = top_per_group(
        spark.range(99).selectExpr("id % 2 AS team", "id"), ["team"], ["id"], 2
    )
    top_k.explain()
    assert "2, Partial" in capsys.readouterr().out
    assert_rows_equal(top_k, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
