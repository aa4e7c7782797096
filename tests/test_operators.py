import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sha2, when

from txnrisk.operators.dominance import dominance_sums
from txnrisk.operators.graph import connected_components, nearest_sources
from txnrisk.operators.joins import skew_join, anti_join_history
from txnrisk.operators.numbering import assign_row_numbers
from txnrisk.operators.ranking import top_n_per_key

from .helpers import get_executed_plan, create_df, collect_by_key, records, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}


def test_dominance_sums_match_brute_force(spark, group_limit):
    rng = random.Random(4)

    def make_random_point():
        key = rng.choice([1, 1, 1, 2, rng.randrange(3, 40)])
        return {
            "k": key,
            "x": rng.choice([7, rng.randrange(30)]),
            "y": rng.choice([0, rng.randrange(-50, 50)]),
        }

    points = [
        make_random_point() | {"n": 1, "w": rng.randrange(10**15)} for _ in range(400)
    ]
    probes = [make_random_point() | {"id": n} for n in range(300)]
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        partial_sums_df = dominance_sums(
            create_df(
                spark, "k bigint, x bigint, y bigint, n bigint, w bigint", points
            ),
            create_df(spark, "k bigint, x bigint, y bigint, id int", probes),
            "k",
            "x",
            "y",
            ["n", "w"],
        )
        actual = collect_by_key(
            partial_sums_df.groupBy("id").agg(
                F.sum("n").alias("n"), F.sum("w").alias("w")
            ),
            "id",
            "n",
            "w",
        )
    for probe in probes:
        dominated_weights = [
            p["w"]
            for p in points
            if p["k"] == probe["k"] and p["x"] <= probe["x"] and p["y"] <= probe["y"]
        ]
        assert actual[probe["id"]] == (len(dominated_weights), sum(dominated_weights))


def test_connected_components_of_long_chain_star_and_pairs(spark, group_limit):
    components = [
        list(range(-150, 150)),
        list(range(1000, 1100)),
        *([2**40 + n, 2**41 + n] for n in range(20)),
    ]
    edges = (
        list(zip(components[0], components[0][1:], strict=False))
        + [(1050, n) for n in components[1]]
        + components[2:]
    )
    random.Random(1).shuffle(edges)
    labels_df = connected_components(
        create_df(spark, "a bigint, b bigint", ({"a": a, "b": b} for a, b in edges))
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(
        collect_by_key(labels_df, "node", "component").items()
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == components
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_nearest_sources_match_reference_bfs(spark, group_limit):
    rng = random.Random(2)
    edges = {(n, "hub") for n in range(30)} | {
        (n + step, f"chain{n}") for n in range(29, 42) for step in (0, 1)
    }
    edges |= {(rng.randrange(100, 170), f"d{rng.randrange(70)}") for _ in range(90)}
    sources = [3, 9, 999, *rng.sample(range(100, 170), 9)]

    expected = frontier = {node: (0, node) for node in sources}
    while frontier:
        candidates_by_node = defaultdict(list)
        for node, via in edges:
            for frontier_node, (hops, source) in frontier.items():
                if node not in expected and (frontier_node, via) in edges:
                    candidates_by_node[node].append((hops + 1, source))
        frontier = {
            node: min(candidates) for node, candidates in candidates_by_node.items()
        }
        expected = expected | frontier

    with settings(spark, SMALL_ARROW_BATCH_CONF):
        result_df = nearest_sources(
            create_df(
                spark,
                "node bigint, via string",
                ({"node": node, "via": via} for node, via in sorted(edges)),
            ),
            create_df(spark, "node bigint", ({"node": node} for node in sources)),
        )
        assert collect_by_key(result_df, "node", "hops", "source") == expected
    assert expected[42] == (14, 3)


@pytest.mark.parametrize(
    "options",
    [
        {},
        NO_COALESCE_CONF,
        NO_COALESCE_CONF | {"spark.sql.files.maxRecordsPerFile": 40},
    ],
)
def test_assign_row_numbers_preserves_order_across_files(spark, options):
    df = spark.range(1000).select((col("id") * 7919 % 1000).alias("value"))
    with settings(spark, options):
        numbered_df = assign_row_numbers(df.orderBy("value"), "number", after=2**40)
    assert collect_by_key(numbered_df, "value", "number") == {
        value: 2**40 + value + 1 for value in range(1000)
    }


def test_assign_row_numbers_handles_empty_input(spark):
    assert records(assign_row_numbers(spark.range(0), "number")) == []


def test_skew_join_lets_aqe_split_skewed_partition(spark):
    df = spark.range(0, 60_000, 1, 8).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("k"), "id"
    )
    df = df.withColumn("text", sha2(col("id").cast("string"), 256))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            skew_join(df, df.groupBy("k").count(), "k")
        )


def test_anti_join_history_returns_only_new_keys(spark, group_limit):
    assert sorted(
        row.id
        for row in anti_join_history(
            spark.range(500), spark.range(498, 502), "id"
        ).collect()
    ) == [500, 501]


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(100).withColumn("k", col("id") % 2), "k", [desc("id")], 2
    )
    assert sorted(row.id for row in top_df.collect()) == [96, 97, 98, 99]
    assert "2, Partial" in get_executed_plan(top_df)
