"""Test the operators against brute-force results, with thresholds lowered so small inputs use the large-data paths."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import quantiles

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, spark_partition_id, when

from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    records,
    settings,
    collect_tuples,
)
from txlake.errors import NotConvergedError
from txlake.operators import jaccard
from txlake.operators.components import connected_components
from txlake.operators.dedup import count_copies, expand_copies
from txlake.operators.edit_distance import find_fuzzy_matches
from txlake.operators.jaccard import find_nearest_sets
from txlake.operators.kmeans import fit_centres
from txlake.operators.ordered import OrderedGroups, as_of_join
from txlake.operators.pairs import enrich_pairs, find_overlapping_pairs, tiled_join
from txlake.operators.quantiles import exact_quartiles
from txlake.operators.rules import Rule, count_violations
from txlake.operators.skew import SALT, SMALL_BYTES_CONF, find_hot_keys, lookup_join
from txlake.operators.subtotals import with_subtotals
from txlake.workspace import materialize


@pytest.fixture
def rng():
    return random.Random(5)


def generate_skewed_key(rng):
    """Return the hot key 0, null or a uniformly distributed key, each with probability 1/3."""
    return rng.choice([0, None, rng.randrange(1, 60)])


def test_hot_keys_are_detected_and_salted(spark, as_if_large):
    df = spark.range(9000, numPartitions=4).select(
        when(col("id") % 3 > 0, col("id")).alias("key")
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert len(hot_keys.hashes) == 1
    assert (
        hot_keys.spread(df).groupBy("key", SALT).count().agg(F.max("count")).first()[0]
        == 750
    )


def test_hot_key_in_single_partition_is_salted(spark, as_if_large):
    df = spark.range(4000, numPartitions=1).withColumn("key", lit(7))
    salted_df = find_hot_keys(df, ["key"]).spread(df)
    assert salted_df.groupBy(SALT).count().agg(F.max("count")).first()[0] < 1200


def test_lookup_join_broadcasts_small_dimensions_and_salts_large_ones(
    spark, tables, request
):
    transactions_df = spark.read.parquet(f"{tables}/f2_transactions.parquet")
    currencies_df = transactions_df.groupBy("currency").count()
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(transactions_df, currencies_df, ["currency"])
    )
    request.getfixturevalue("as_if_large")
    plan = get_physical_plan(lookup_join(transactions_df, currencies_df, ["currency"]))
    assert "Broadcast" not in plan and SALT in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, rng, how):
    fact_df = create_df(
        spark, [(generate_skewed_key(rng), i) for i in range(300)], "key long, at int"
    )
    dim_df = create_df(
        spark,
        [(key, f"v{key}") for key in (None, *range(30))],
        "key long, value string",
    )
    assert_same_rows(
        lookup_join(fact_df, dim_df, ["key"], how),
        collect_tuples(fact_df.join(dim_df, "key", how)),
    )


def test_sliced_windows_match_unsliced_windows(spark, as_if_large, rng):
    rows = [
        (generate_skewed_key(rng), ts, rng.choice([None] * 30 + [rng.randrange(99)]))
        for ts in rng.sample(range(999), 600)
    ]
    value_col = col("value")
    groups = (
        OrderedGroups(
            create_df(spark, rows, "key long, at int, value int"), ["key"], ["at"]
        )
        .previous("before", ["value"])
        .following("after", ["value"])
        .running_sum("sum", col("at"))
        .total("total", col("at"))
        .least_before("least", value_col)
        .last_known("known", value_col)
    )
    assert "_slice" in get_physical_plan(groups.rows)

    expected = []
    for key in {key for key, _, _ in rows}:
        times, values = zip(*sorted((ts, v) for k, ts, v in rows if k == key))
        for i, (ts, value) in enumerate(zip(times, values)):
            preceding = [v for v in values[:i] if v is not None]
            last_non_null = value if value is not None else (preceding or [None])[-1]
            lag_lead = (
                i == 0,
                values[i - 1] if i else None,
                i == len(times) - 1,
                (values[i + 1 :] or [None])[0],
            )
            expected.append(
                (
                    key,
                    ts,
                    *lag_lead,
                    sum(times[: i + 1]),
                    sum(times),
                    min(preceding, default=None),
                    last_non_null,
                )
            )
    lag_lead = (
        isnull("before"),
        "before.value",
        isnull("after"),
        col("after.value").alias("next"),
    )
    assert_same_rows(
        groups.rows.select("key", "at", *lag_lead, "sum", "total", "least", "known"),
        expected,
    )


def test_as_of_join_returns_latest_state(spark, as_if_large, rng):
    events = [
        (i, generate_skewed_key(rng), rng.choice([None, 7, rng.randrange(20)]))
        for i in range(300)
    ]
    states = {
        (generate_skewed_key(rng), rng.choice([None, *range(3, 20)])): rng.choice(
            [None, i]
        )
        for i in range(60)
    }

    def get_state_as_of(key, time):
        state_times = [
            t
            for k, t in states
            if None not in (key, time, t) and k == key and t <= time
        ]
        return states[key, max(state_times)] if state_times else None

    joined_df = as_of_join(
        create_df(spark, events, "id int, key long, time int"),
        create_df(
            spark,
            [(*key_and_time, value) for key_and_time, value in states.items()],
            "key long, time int, value int",
        ),
        "key",
        "time",
        "id",
    )
    assert_same_rows(
        joined_df,
        [
            (event_id, key, time, get_state_as_of(key, time))
            for event_id, key, time in events
        ],
    )


def test_quartiles_are_exact(spark, as_if_large, rng):
    rows = [
        (generate_skewed_key(rng), Decimal(rng.randrange(-40, 40)) / 100 + 10**15)
        for _ in range(400)
    ] + [(99, None)]
    quartiles_df = exact_quartiles(
        create_df(spark, rows, "key long, v decimal(18,2)"),
        ["key"],
        "v",
        {"a": 1, "b": 2, "c": 3},
    )
    groups = {
        key: [v for k, v in rows if k == key]
        for key, value in rows
        if value is not None
    }
    assert_same_rows(
        quartiles_df,
        [
            (key, *quantiles(v * 2 if len(v) == 1 else v, method="inclusive"))
            for key, v in groups.items()
        ],
    )


def test_duplicates_are_numbered_across_tasks(spark):
    rows = [("a",)] * 25 + [(None,)] * 4 + [("",)]
    expanded_df = expand_copies(
        count_copies(create_df(spark, rows, "v string")), per_task=4
    )
    assert_same_rows(
        expanded_df,
        [(v, n, i) for (v,), n in Counter(rows).items() for i in range(1, n + 1)],
    )


def test_count_violations_reports_rules_for_empty_input(spark):
    report_df = count_violations(
        create_df(spark, [], "v int"), [Rule("negative", "review", col("v") < 0)]
    )
    assert collect_tuples(report_df) == [("negative", 0, 0, None)]


def test_subtotals_distinguish_null_keys_and_always_include_grand_total(spark):
    df = create_df(
        spark, [("a", 2, 5), ("a", 1, 7), (None, 4, 1)], "key string, n long, value int"
    )
    expected = [(0, "a", 3, 7), (0, None, 4, 1), (1, None, 7, 7)]
    assert_same_rows(with_subtotals(df, ["key"], "n", most=F.max("value")), expected)
    assert_same_rows(
        with_subtotals(df.where("n < 0"), ["key"], "n", most=F.max("value")),
        [(1, None, 0, None)],
    )


def test_tiled_join_returns_each_match_once(spark, rng):
    left, right = (
        [(rng.choice([0, rng.randrange(9)]), i) for i in range(size)]
        for size in (90, 50)
    )
    joined_df = tiled_join(
        create_df(spark, left, "key int, a int"),
        create_df(spark, right, "key int, b int"),
        ["key"],
        "a",
        "b",
        8,
    )
    assert_same_rows(
        joined_df,
        [(key, a, b) for key, a in left for right_key, b in right if key == right_key],
    )


def test_enrich_pairs_distributes_hot_key_across_partitions(spark, as_if_large):
    pairs_df = spark.range(1, 2_000).select(
        col("id").alias("id_a"), lit(0).cast("long").alias("id_b")
    )
    members_df = spark.range(2_000).withColumn("twice", col("id") * 2)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        enriched_df = enrich_pairs(pairs_df, members_df)
        actual = collect_tuples(
            enriched_df.select(
                "id_a", "id_b", "twice_a", "twice_b", spark_partition_id()
            )
        )
    assert sorted(row[:4] for row in actual) == [
        (n, 0, 2 * n, 0) for n in range(1, 2_000)
    ]
    assert len({row[4] for row in actual}) > 1


def test_overlapping_pairs_are_exact_with_skewed_group(spark, as_if_large, rng):
    groups = {
        member: {
            *rng.sample(range(25), rng.randrange(5)),
            *([99] if member % 7 else []),
        }
        for member in range(70)
    }
    memberships_df = create_df(
        spark,
        [(m, g) for m, group_ids in groups.items() for g in group_ids],
        "member int, group int",
    )
    overlaps = {(a, b): groups[a] & groups[b] for a, b in combinations(groups, 2)}
    expected = [
        (*pair, len(shared), len({g % 3 for g in shared}))
        for pair, shared in overlaps.items()
        if len(shared) > 1
    ]
    assert_same_rows(
        find_overlapping_pairs(
            materialize(memberships_df), col("group") % 3, tile_rows=4
        ),
        expected,
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_fuzzy_matches_are_exact_after_repeated_splits(spark, rng, max_distance):
    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "ñ", "\U0001f600"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_texts = [
        "",
        "ab",
        "aaaaaaa",
        "farmacia sur sa",
        "farmacia norte sa",
        "x" * 30 + "abc" + "y" * 30,
    ]
    texts = {(rng.randrange(2), add_typos(rng.choice(base_texts))) for _ in range(500)}
    matches_df = find_fuzzy_matches(
        create_df(spark, texts, "block int, text string"),
        max_distance,
        ["block"],
        comparisons_per_entry=3,
    )
    blocks = {block: [text for b, text in texts if b == block] for block in range(2)}
    assert_same_rows(
        matches_df,
        [
            (b, *pair)
            for b in blocks
            for pair in brute_force.find_similar_pairs(blocks[b], max_distance)
        ],
    )


def test_connected_components_of_chain_and_star_with_small_partitions(spark, rng):
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(501, 700)),
        (800, 801),
        (801, 800),
        (900, 900),
        (1, None),
    ]
    edges_df = create_df(spark, edges, "src long, dst long")
    components = defaultdict(set)
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
            SMALL_BYTES_CONF: "2500",
        },
    ):
        for vertex, label in collect_tuples(
            connected_components(edges_df, piece_edges=1)
        ):
            components[label].add(vertex)
        with pytest.raises(NotConvergedError):
            connected_components(edges_df, max_steps=1, piece_edges=1)
    assert sorted(map(sorted, components.values())) == [
        list(range(400)),
        list(range(500, 700)),
        [800, 801],
    ]


def test_nearest_sets_ranks_identical_and_similar_sets(spark):
    sets = [(set_id, list("abc")) for set_id in range(40)] + [
        (50, list("abcd")),
        (60, list("xyz")),
    ]
    matches = records(
        find_nearest_sets(
            create_df(spark, sets, "id long, items array<string>"), 2, 0.3
        )
    )
    neighbours = defaultdict(list)
    for row in sorted(matches, key=lambda row: row["rank"]):
        neighbours[row["id"]].append((row["neighbour"], row["similarity"]))
    assert (neighbours[0], neighbours[39], neighbours[50]) == (
        [(1, 1), (2, 1)],
        [(0, 1), (1, 1)],
        [(0, 0.75), (1, 0.75)],
    )
    assert 60 not in neighbours


def test_nearest_sets_handles_oversized_lsh_buckets(spark, as_if_large):
    rng = random.Random(3)
    sets = {set_id: {0, 1, *rng.sample(range(2, 40), 4)} for set_id in range(300)}
    sets_df = create_df(
        spark,
        [(set_id, sorted(items)) for set_id, items in sets.items()],
        "id long, items array<int>",
    )
    matches = collect_tuples(find_nearest_sets(sets_df, 1, 0.3, bucket_size=16))

    def jaccard_similarity(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    assert all(
        set_id != neighbour and score == jaccard_similarity(set_id, neighbour)
        for set_id, _, neighbour, score in matches
    )
    best_scores = {
        a: max(jaccard_similarity(a, b) for b in sets if b != a) for a in sets
    }
    assert sum(
        score == best_scores[set_id] for set_id, _, _, score in matches
    ) >= 0.95 * len(sets)


def test_nearest_sets_meets_recall_target_with_many_bucket_splits(spark):
    rng = random.Random(4)
    sets = {
        set_id: {*range(12), *rng.sample(range(12, 200), 4)} for set_id in range(150)
    }
    sets |= {
        1_000 + set_id: {*sorted(items)[:-1], 500 + set_id}
        for set_id, items in sets.items()
    }
    sets_df = create_df(
        spark,
        [(set_id, sorted(items)) for set_id, items in sets.items()],
        "id long, items array<int>",
    )
    # The first five splits use 1, 2, 3, 5 and 8 hashes, so more than 8 implies more than five splits.
    assert (
        jaccard._build_lsh_buckets(sets_df.toDF("kind", "items"), range(1), 8)
        .agg(F.max("hashes"))
        .first()[0]
        > 8
    )
    matches = collect_tuples(find_nearest_sets(sets_df, 1, 0.3, bucket_size=8))
    assert sum(score >= 15 / 17 - 0.1 for *_, score in matches) >= 0.9 * len(sets)


def test_kmeans_recovers_synthetic_clusters_in_large_input(spark):
    true_centres = np.array([[0.0, 0.0], [9.0, 0.0], [0.0, 9.0]])
    points = np.tile(true_centres, (3_000, 1)) + np.random.default_rng(1).normal(
        size=(9_000, 2)
    )
    centres = fit_centres(
        create_df(spark, [(p.tolist(),) for p in points], "point array<double>"), [3], 1
    )[3]
    means = [points[i::3].mean(axis=0) for i in range(3)]
    assert all(
        min(np.abs(mean - centre).max() for centre in centres) < 0.02 for mean in means
    )


def test_kmeans_gives_repeated_point_its_own_centre_or_raises_not_converged(spark):
    noise = np.random.default_rng(2).normal(size=(2000, 2)).tolist()
    points_df = create_df(
        spark,
        [(point,) for point in noise + [[4.0, 0.0]] * 1000],
        "point array<double>",
    )
    centres = fit_centres(points_df, [2], 1)[2]
    assert min(np.abs(np.array([4.0, 0.0]) - centre).max() for centre in centres) < 0.2
    with pytest.raises(NotConvergedError):
        fit_centres(points_df, [2], 1, max_passes=1)


def test_kmeans_returns_no_more_centres_than_distinct_points(spark):
    points_df = create_df(spark, [([0.0],)] * 9 + [([1.0],)], "point array<double>")
    assert {
        k: sorted(centres) for k, centres in fit_centres(points_df, [2, 5], 1).items()
    } == {2: [[0.0], [1.0]]}
    assert fit_centres(points_df.limit(0), [2], 1) == {}
