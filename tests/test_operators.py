"""Test the distributed operators against brute-force Python reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from masterlake.operators import ordered
from masterlake.operators.components import connected_components
from masterlake.operators.links import traverse_links, subtree_totals
from masterlake.operators.merge import merge_by_key
from masterlake.operators.sampling import repeatable_sample
from masterlake.operators.similarity import generate_candidate_pairs, find_similar_pairs
from masterlake.operators.skew import find_hot_keys, skew_aware_join
from tests.helpers import assert_same_rows, to_multiset, create_df


@pytest.fixture(scope="module")
def targets():
    """Build a graph with a long chain, high fan-in, cycles of 1, 2 and 7 nodes with tails, and a dangling link."""
    rng = random.Random(5)
    links = {f"chain{n}": f"chain{n - 1}" for n in range(1, 37)} | {
        "chain0": None,
        "lost": "nowhere",
    }
    for size in (1, 2, 7):
        links |= {
            f"loop{size}.{n}": f"loop{size}.{(n + 1) % size}" for n in range(size)
        }
    links |= {f"fan{n}": "chain3" for n in range(30)}
    for i in range(60):
        links[f"tail{i}"] = rng.choice(list(links))
    return links


def walk(targets, node):
    """Follow links from ``node`` and return the distinct nodes visited and the target where traversal stops."""
    visited = []
    while node in targets and node not in visited:
        visited.append(node)
        node = targets[node]
    return visited, node


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_regular_join(strained, how):
    df = strained.range(0, 90, numPartitions=5).selectExpr(
        "id", "nullif(if(id < 60, id % 3, id), 2) AS key"
    )
    lookup_df = create_df(
        strained,
        "key bigint, name string",
        [(0, "hot"), (70, "cold"), (None, "null"), (99, "unused")],
    )
    assert find_hot_keys(df, ["key"]) is not None
    assert_same_rows(
        skew_aware_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_running_aggregates_carry_across_hot_key_blocks(either_session):
    rng = random.Random(4)
    series = {"hot": rng.sample(range(200), 60), "cold": [3, 1, 50], "single": [7]}
    df = create_df(
        either_session,
        "key string, at int",
        [(key, at) for key in series for at in series[key]],
    )
    result_df = ordered.with_running_aggregates(
        df,
        ["key"],
        ["at"],
        F.expr("at DIV 10"),
        find_hot_keys(df, ["key"]),
        before=ordered.lag_value(F.col("at")),
        after=ordered.lead_value(F.col("at")),
        peak=ordered.max_before(F.expr("nullif(at % 23, 0)")),
        rank=ordered.count_before(),
    )
    expected = []
    for key, times in series.items():
        for at in times:
            earlier, later = [t for t in times if t < at], [t for t in times if t > at]
            running_max = max((t % 23 for t in earlier if t % 23), default=None)
            expected.append(
                (
                    key,
                    at,
                    max(earlier, default=None),
                    min(later, default=None),
                    running_max,
                    len(earlier),
                )
            )
    assert_same_rows(result_df, expected)


def test_as_of_join_returns_latest_state_at_or_before_each_event(either_session):
    rng = random.Random(6)

    def generate_events(count):
        keys = rng.choices(["hot", "a", "b", "c", None], [20, 1, 1, 1, 1], k=count)
        return [
            (key, datetime(2024, 1, 1) + timedelta(hours=9 * rng.randrange(15)))
            for key in keys
        ]

    events = generate_events(70)
    states = [(*event, rng.randrange(5)) for event in generate_events(30)]
    events_df = create_df(either_session, "key string, at timestamp_ntz", events)
    states_df = create_df(
        either_session, "key string, at timestamp_ntz, value int", states
    )

    def get_state_as_of(key, at):
        candidates = [
            (time, value)
            for state_key, time, value in states
            if key and state_key == key and time <= at
        ]
        return max(candidates, key=lambda state: (state[0], -state[1]), default=None)

    joined_df = ordered.as_of_join(
        events_df, states_df, ["key"], "at", find_hot_keys(events_df, ["key"])
    )
    assert_same_rows(
        joined_df, [(key, at, get_state_as_of(key, at)) for key, at in events]
    )


def test_traverse_links_finds_terminal_nodes_and_cycles(either_session, targets):
    expected = []
    for node, target in targets.items():
        path, last_target = walk(targets, node)
        path_fields = (
            (None,) * 4
            if last_target in targets
            else (path[-1], last_target, len(path), path[::-1])
        )
        expected.append((node, target, last_target in targets, *path_fields))
    links_df = create_df(either_session, "node string, target string", targets.items())
    assert_same_rows(traverse_links(links_df, with_path=True), expected)


def test_subtree_totals_count_each_node_once(either_session, targets):
    weights = {node: 3**i % 101 for i, node in enumerate(targets)}
    totals = Counter()
    for node, weight in weights.items():
        totals.update(dict.fromkeys(walk(targets, node)[0], weight))
    rows = [(node, target, weights[node]) for node, target in targets.items()]
    result_df = subtree_totals(
        create_df(either_session, "node string, target string, weight bigint", rows),
        ["weight"],
    )
    assert_same_rows(
        result_df, [(node, totals[node], weights[node]) for node in targets]
    )


def test_connected_components_of_chains_stars_and_random_edges(either_session):
    rng = random.Random(7)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(400, n) for n in range(401, 450)]
        + [(500, 500), (1, 0)]
    )
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]
    components = {}
    for node, neighbor in edges:
        merged = components.get(node, {node}) | components.get(neighbor, {neighbor})
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        create_df(either_session, "node int, other int", edges)
    )
    assert_same_rows(
        result_df,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


@pytest.mark.parametrize("batch_size", [0, 5, 300])
def test_merge_by_key_handles_small_and_large_batches(spark, batch_size):
    existing = [(None, 1), *((key, 1) for key in range(100))]
    batch = [([None, 7, 1000 + i][i % 3], 10) for i in range(batch_size)]
    merged_df = merge_by_key(
        create_df(spark, "key int, total bigint", existing),
        create_df(spark, "key int, total bigint", batch),
        ["key"],
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
    )
    assert dict(merged_df.collect()) == sum(
        (Counter({key: total}) for key, total in existing + batch), Counter()
    )
    assert merged_df.count() == len({key for key, _ in existing + batch})


@pytest.mark.parametrize(
    ("session", "percent"),
    [("spark", 80), ("strained", 80), ("spark", 60), ("spark", 95)],
)
def test_similar_pairs_of_short_long_and_boilerplate_sets(request, session, percent):
    rng = random.Random(percent)
    word_sets = set()
    for size in (1, 2, 4, 5, 8, 9, 11, 12, 13, 14, 15, 16, 20, 40):
        words = [f"{size}.{i}" for i in range(size + 3)]
        word_sets |= {
            frozenset(rng.sample(words, size + rng.randrange(3))) for _ in range(10)
        }
    for size in (24, 45, 85, 170):
        words = [f"long{size}.{i}" for i in range(size * (205 - percent) // 100)]
        word_sets |= {
            frozenset(rng.sample(words, rng.randint(size, len(words))))
            for _ in range(15)
        }
    boilerplate = [f"common{i}" for i in range(20)]
    word_sets |= {
        frozenset(boilerplate + [f"own{n}" for n in rng.sample(range(150), 3)])
        for _ in range(120)
    }
    expected = [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            enumerate(sorted(word_sets, key=sorted)), 2
        )
        if 100 * len(left & right) >= percent * len(left | right)
    ]
    df = create_df(
        request.getfixturevalue(session),
        "id int, words array<string>",
        enumerate(sorted(map(sorted, word_sets))),
    )
    assert expected
    assert_same_rows(find_similar_pairs(df, percent / 100), expected)


def test_templated_descriptions_generate_few_candidate_pairs(spark):
    rng = random.Random(1)
    template = [f"common{i}" for i in range(14)]
    word_sets = {
        frozenset(template + [f"own{n}" for n in rng.sample(range(200), 6)])
        for _ in range(8_000)
    }
    df = create_df(
        spark, "id int, words array<string>", enumerate(map(sorted, word_sets))
    )
    assert (
        generate_candidate_pairs(df, 0.8).count()
        < 2 * find_similar_pairs(df, 0.8).count()
        < len(word_sets)
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [("large", i % 150) for i in range(300)] + [("small", None)] * 3

    def sample(records, seed):
        return repeatable_sample(
            create_df(spark, "kind string, n int", records).repartition(3),
            "kind",
            20,
            seed,
        ).collect()

    sampled = sample(rows, seed=1)
    assert (
        to_multiset(sampled)
        == to_multiset(sample(rows[::-1], seed=1))
        != to_multiset(sample(rows, seed=2))
    )
    assert not Counter((kind, n) for kind, n, _ in sampled) - Counter(rows)
    ranks = sorted((kind, rank) for kind, _, rank in sampled)
    assert ranks == [("large", n) for n in range(1, 21)] + [
        ("small", n) for n in (1, 2, 3)
    ]


def test_exact_duplicates_are_sampled_at_same_rate_as_other_rows(spark):
    num_groups, sample_size = 500, 10
    df = spark.range(num_groups * 60).selectExpr(
        "id DIV 60 AS group", "greatest(id % 60, 19) AS value"
    )
    duplicate_count = (
        repeatable_sample(df, "group", sample_size, seed=0).where("value = 19").count()
    )
    assert duplicate_count == pytest.approx(
        num_groups * sample_size / 3, abs=4 * (num_groups * sample_size * 2 / 9) ** 0.5
    )
