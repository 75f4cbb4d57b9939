"""Tests for salted group operations, connected components and the scratch tables they use."""

import os
import random
from collections import Counter
from urllib.parse import urlparse

from pyspark.sql import functions as F

from spendmap.llm import groups
from spendmap.llm.scratch import Scratch
from spendmap.session import using_settings
from tests.llm.support import create_df


def test_skewed_group_is_aggregated_and_numbered_with_salting(spark):
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2000, 0).otherwise(F.col("id"))
    )
    salt_counts = (
        groups.with_salt(df, "id").filter("key = 0").groupBy("salt").count().collect()
    )
    assert max(row["count"] for row in salt_counts) < 400

    aggregated_df = groups.with_group_aggregates(
        df, "key", "id", having=F.col("n") > 1, n=(F.sum, F.lit(1)), last=(F.max, "id")
    )
    assert aggregated_df.groupBy("key", "n", "last").count().collect() == [
        (0, 2000, 1999, 2000)
    ]

    numbered_rows = groups.with_group_row_number(df, "key", ["id"], "number").collect()
    assert sorted(row.number for row in numbered_rows if row.key == 0) == list(
        range(2000)
    )
    assert {row.number for row in numbered_rows if row.key} == {0}


def test_salted_join_spreads_hot_key_across_partitions(spark, many_partitions):
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2000, 0).otherwise(F.col("id"))
    )
    lookup_df = create_df(
        spark, [(0, "hot"), (2500, "rare"), (-1, "unused")], "key bigint, name string"
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = groups.salted_join(df, lookup_df, "key", "id", "left")
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.name for row in actual) == {"hot": 2000, "rare": 1, None: 999}
    assert max(Counter(row.task for row in actual if row.key == 0).values()) < 1000


def test_connected_components_handles_long_chains_and_extreme_ids(spark):
    chain = random.Random(1).sample(range(-40, 40), 40)
    edges = [
        *zip(chain, chain[1:]),
        (2**63 - 1, -(2**63)),
        (100, 100),
        (201, 200),
        (200, 201),
    ]
    roots_df = groups.connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    )
    expected = {node: min(chain) for node in chain if node != min(chain)}
    assert dict(roots_df.collect()) == expected | {2**63 - 1: -(2**63), 201: 200}


def test_scratch_tables_remain_in_shared_directory_until_discarded(spark):
    scratch = Scratch(spark)
    stored_df, total = scratch.store_measured(spark.range(5), F.sum("id"))
    file_path = urlparse(stored_df.inputFiles()[0]).path
    assert total == 10 and file_path.startswith(urlparse(scratch.root).path)
    scratch.discard(stored_df)
    assert not os.path.exists(file_path)
