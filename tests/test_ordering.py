"""Check row numbers, running totals, quantiles and lookup joins against brute-force results on multi-partition data."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from holdfast.functions.tables import create_local_dataframe
from holdfast.operators.joins import fits_broadcast, lookup_join
from holdfast.operators.ordering import add_row_numbers, with_running_totals
from tests.support import get_query_plan

pytestmark = pytest.mark.usefixtures("many_slices")


def test_rows_are_numbered_in_code_point_order(spark):
    words = {f"{number:x}" for number in range(900)} | {"", "Ａ", "\U0001f600"}
    numbered_df, count = add_row_numbers(
        create_local_dataframe(spark, [(word,) for word in words], "word string"),
        ["word"],
        "index",
    )
    assert count == len(words)
    assert dict(numbered_df.collect()) == {
        word: index for index, word in enumerate(sorted(words))
    }


def test_running_totals_for_group_spanning_multiple_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), position, rng.randint(0, 9))
        for position in range(600)
    ]
    totals_df = with_running_totals(
        create_local_dataframe(spark, rows, "team string, place int, n int"),
        ["team"],
        "place",
        ["n"],
    )
    actual = totals_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        group_rows = [(position, n) for team, position, n in rows if team == row.team]
        assert row.n_before == sum(
            n for position, n in group_rows if position < row.place
        )
        assert row.n_total == sum(n for _, n in group_rows)


def test_broadcast_check_uses_size_in_bytes(spark):
    assert fits_broadcast(spark.range(10), limit=1000)
    assert not fits_broadcast(spark.range(100), limit=1000)
    assert not fits_broadcast(
        spark.range(1).select(repeat(lit("x"), 1000).alias("text")), limit=1000
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    join_key = when(col("id") % 3 == 0, 8).when(col("id") % 3 == 1, col("id"))
    df = spark.range(6000).withColumn("key", join_key)
    lookup_df = spark.range(0, 6000, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    salted_df = lookup_join(df, lookup_df, "key", how, limit=0)
    assert "_salt" in get_query_plan(salted_df)
    assert (
        salted_df.orderBy("id").collect()
        == df.join(lookup_df, "key", how).orderBy("id").collect()
    )


def test_salted_lookup_distributes_hot_keys_across_partitions(spark):
    df = spark.range(8000).withColumn("key", lit(1).cast("bigint") + col("id") % 2)
    joined_df = lookup_join(
        df, spark.range(100).toDF("key").hint("merge"), "key", limit=0
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3000
    )


def test_salted_lookup_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(80_000, numPartitions=32).select(
        lit(1).cast("bigint").alias("key")
    )
    joined_df = lookup_join(
        df, spark.range(100).toDF("key").hint("merge"), "key", limit=0
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) <= 25_000


def test_salting_by_row_key_distributes_hot_key_from_single_partition(spark):
    df = spark.range(80_000, numPartitions=1).withColumn("key", lit(1).cast("bigint"))
    joined_df = lookup_join(
        df, spark.range(100).toDF("key").hint("merge"), "key", limit=0, row_key=["id"]
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 25_000
    )
