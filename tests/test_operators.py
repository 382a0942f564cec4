import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealflow.operators.components import connected_components
from dealflow.operators.histories import SlicedHistories
from dealflow.operators.joins import skew_aware_join
from dealflow.operators.json_objects import member_text, with_json_object
from dealflow.operators.latest import deduplicate_within_batches
from dealflow.operators.numbering import number_rows, running_total
from dealflow.session import temporary_settings
from tests.support import assert_same_rows, find_connected_components, rows_of


def get_max_partition_fraction(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    df = spark.range(600).selectExpr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id END AS key", "id"
    )
    lookup_df = spark.range(300).selectExpr("id AS key", "id * 2 AS value")
    assert_same_rows(
        skew_aware_join(df, lookup_df, "key", spread_by="id", how=how),
        df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_with_default_thresholds(spark):
    df = spark.range(60_000).selectExpr("IF(id % 3 = 0, 7, id) AS key", "id")
    lookup_df = spark.range(60_000).selectExpr("id AS key")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with temporary_settings(spark, settings):
        assert get_max_partition_fraction(df.join(lookup_df, "key")) > 1 / 3
        assert (
            get_max_partition_fraction(
                skew_aware_join(df, lookup_df, "key", spread_by="id")
            )
            < 0.1
        )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(df, df, "id", spread_by="id", how="full")
    with pytest.raises(TypeError, match="same types"):
        skew_aware_join(df, df.select(F.col("id").cast("int")), "id", spread_by="id")


def test_batch_deduplication_keeps_one_row_per_key_per_partition(spark):
    df = spark.range(0, 300, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    assert rows_of(deduplicate_within_batches(df, "key")) == [
        (-1,),
        (-1,),
        *rows_of(df.distinct()),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_for_sparse_ids(spark):
    ids = [
        -(2**63),
        *random.Random(2).sample(range(10**6), 500),
        *range(2**63 - 40, 2**63),
    ]
    numbered_df = number_rows(
        spark.createDataFrame([(value,) for value in ids], "id bigint"),
        "id",
        "number",
        start=11,
    )
    assert rows_of(numbered_df) == [
        (value, row_number) for row_number, value in enumerate(sorted(ids), 11)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_running_total_matches_window_sum(spark):
    df = spark.range(500).selectExpr(
        "IF(id % 3 = 0, 0, id % 11) AS part", "id", "id % 7 - 3 AS amount"
    )
    expected_df = df.withColumn(
        "total", F.sum("amount").over(Window.partitionBy("part").orderBy("id"))
    )
    assert_same_rows(
        running_total(df, F.col("amount"), "id", "total", ["part"]), expected_df
    )


@pytest.mark.usefixtures("as_if_large")
def test_sliced_histories_split_skewed_key_and_match_window_lag(spark):
    df = spark.range(900).selectExpr(
        "IF(id % 10 = 0, id % 50, 20) AS key", "id", "nullif(id % 5, 1) AS value"
    )
    window = Window.partitionBy("key").orderBy("id")
    # The filter empties the middle slices, so the lagged value must propagate across them.
    predicate = ~F.col("id").between(100, 800)

    lagged_once = SlicedHistories.of(df, "key", ["id"]).with_previous("value", "before")
    lagged_twice = lagged_once.where(predicate).with_previous("id", "earlier")

    expected_df = df.withColumn("before", F.lag("value").over(window))
    assert get_max_partition_fraction(lagged_once.rows) < 0.4
    assert_same_rows(
        lagged_twice.rows,
        expected_df.where(predicate).withColumn("earlier", F.lag("id").over(window)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_forward_fill_propagates_across_all_null_slices(spark):
    df = spark.range(900).selectExpr(
        "id DIV 800 AS key", "id", "IF(id IN (5, 700, 850), id, NULL) AS value"
    )
    expected = F.last("value", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("id")
    )
    assert_same_rows(
        SlicedHistories.of(df, "key", ["id"]).filled_forward("value").rows,
        df.withColumn("value", expected),
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, 1000 + leaf) for leaf in range(1, 100)
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(120)]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (5, 5), (9000, 9000), (3, None)], "a bigint, b bigint"
    )

    labels = rows_of(connected_components(edges_df))

    assert len(labels) == len({node for edge in edges for node in edge})
    assert find_connected_components(labels) == find_connected_components(edges)
    assert len({label for _, label in labels}) == len(find_connected_components(edges))


def test_json_parser_accepts_only_a_single_well_formed_object(spark):
    # Synthetic inputs, none of which is a single valid JSON object.
    invalid_inputs = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, 5]',
        '{"a": 1},{"a": 1}',
        '{"a": 1,}',
        '[{"a": 1}]',
        '{"a": [1',
        '{"a": "1',
        "{'a': 1}",
        '{"a": 01}',
        '{"a": NaN}',
        '{"a": "1\n"}',
        "1",
        "",
        None,
        "{1: 2}",
        '{"a": 1.}',
        '{"a": 1}], "b": [{}',
        '{"a": 1}, {}]}',
        '{"b": [tru], "a": 1}',
        '{"a": "\\x"}',
    ]
    df = spark.createDataFrame(
        [(text,) for text in ['\n {"a": 1}\t', *invalid_inputs]], "text string"
    )
    parsed_df = with_json_object(df, "text", "parsed", ["a"]).where(
        F.col("parsed").isNotNull()
    )
    assert rows_of(parsed_df.select("text", member_text(F.col("parsed.a")))) == [
        ('\n {"a": 1}\t', "1")
    ]
