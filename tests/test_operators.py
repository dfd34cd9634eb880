"""Test the generic operators against pure Python references on adversarial inputs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from barrelbook.operators import skew, timeline
from barrelbook.operators.graphs import connected_components, resolve_rule_chains
from barrelbook.operators.skew import (
    SKEW_THRESHOLD_SETTING,
    repartition_unless_skewed,
    skew_aware_join,
)
from barrelbook.operators.spelling import join_within_edit_distance
from tests.by_hand import edit_distance, total
from tests.support import (
    assert_same_rows,
    day,
    create_dataframe,
    get_physical_plan,
    session_settings,
)

SKEW_TEST_CONF = {
    SKEW_THRESHOLD_SETTING: "2000",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


def get_max_partition_fraction(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def create_skewed_df(spark):
    """Create a DataFrame where a third of the rows share one hot key and all rows tie on `at`."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(60_000).select(key.alias("key"), F.lit(1).alias("at"), "id")


@pytest.mark.parametrize("crowded_rows", [8, 100, 10**6])
def test_timeline_results_are_independent_of_skew_threshold(spark, crowded_rows):
    rng = random.Random(2)
    keys = ["hot"] * 30 + ["warm"] * 10 + list("abcdefghijklmnopqrst")
    rows = sorted(
        (
            rng.choice(keys),
            day(rng.randrange(9) / 1e10),
            n,
            rng.choice((None, rng.randrange(n + 1))),
        )
        for n in range(600)
    )
    expected = []
    for _, group in itertools.groupby(rows, lambda row: row[0]):
        group = list(group)
        padded_values = [None, *((row[3],) for row in group), None]
        for i, row in enumerate(group):
            preceding_max = max(
                (r[3] for r in group[:i] if r[3] is not None), default=None
            )
            lag_and_lead = (padded_values[i], padded_values[i + 2])
            expected.append(
                (*row, i + 1, preceding_max, *lag_and_lead, total(r[3] for r in group))
            )

    events_df = create_dataframe(
        spark, "key string, at timestamp_ntz, id int, value int", rows
    ).repartition(5)
    with session_settings(spark, {SKEW_THRESHOLD_SETTING: str(crowded_rows)}):
        annotated_df = timeline.Timeline(events_df, ["key"], ["at", "id"]).annotate(
            events_df,
            place=timeline.group_row_number(),
            top=timeline.preceding_max("value"),
            before=timeline.previous_row("value"),
            after=timeline.next_row("value"),
            total=timeline.group_total("value"),
        )
    assert ("_slice" in get_physical_plan(annotated_df)) == (crowded_rows < len(rows))
    assert sorted(annotated_df.collect()) == expected


def test_timeline_distributes_skewed_group_with_tied_timestamps(spark, as_if_huge):
    df = create_skewed_df(spark)
    with session_settings(spark, SKEW_TEST_CONF):
        key_timeline = timeline.Timeline(df, ["key"], ["at", "id"])
        numbered_df = key_timeline.annotate(
            key_timeline.gathered(df), n=timeline.group_row_number()
        )
        assert get_max_partition_fraction(numbered_df) < 0.1


def test_skew_aware_join_distributes_hot_key(spark, as_if_huge):
    df = create_skewed_df(spark)
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS found")
    with session_settings(spark, SKEW_TEST_CONF):
        joined_df = skew_aware_join(df, lookup_df, "key", ["id"], "left")
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert get_max_partition_fraction(joined_df) < 0.1
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


def test_skew_aware_join_distributes_duplicate_rows(spark, as_if_huge):
    df = spark.range(60_000, numPartitions=24).selectExpr("IF(id % 3 = 0, 0, id) AS id")
    with session_settings(spark, SKEW_TEST_CONF):
        joined_df = skew_aware_join(df, spark.range(60_000), "id", ["id"])
        assert (
            get_max_partition_fraction(joined_df) < 0.1 and joined_df.count() == 60_000
        )


def test_repartitions_only_when_no_key_is_skewed(spark):
    df = create_skewed_df(spark)
    with session_settings(spark, SKEW_TEST_CONF):
        assert repartition_unless_skewed(df, ["key"]) is df
        assert "Exchange" in get_physical_plan(
            repartition_unless_skewed(df.filter("key > 0"), ["key"])
        )


def test_sampling_detects_skewed_group_among_many_small_groups(spark, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_ROWS", 20)
    df = spark.range(1_000_000).selectExpr("IF(id % 100 = 0, 0, id) AS key")
    with session_settings(spark, SKEW_TEST_CONF):
        sample = skew.sample_skewed_groups(df, ["key"], F.col("key"))
    assert [row.key for row in sample] == [0] * 20


@pytest.mark.parametrize(
    "words, most_rows", [(1, 100_000), (105, 10_000), (1 << 20, 1000)]
)
def test_bloom_prefilter_has_no_false_negatives(spark, monkeypatch, words, most_rows):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    keys_df = spark.range(0, 100_000, 100).selectExpr("CAST(id AS int) AS id")
    candidate_rows = skew.bloom_prefilter(
        spark.range(100_000), keys_df, ["id"]
    ).collect()
    assert (
        set(candidate_rows) >= set(keys_df.collect())
        and len(candidate_rows) <= most_rows
    )


def test_large_semi_join_filters_before_shuffle(spark, as_if_huge):
    df = create_skewed_df(spark)
    lookup_df = spark.range(1, 50).toDF("key")
    joined_df = skew_aware_join(df, lookup_df, "key", how="semi")
    plan = get_physical_plan(joined_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert_same_rows(joined_df, df.filter("key BETWEEN 1 AND 49"))


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    def get_join_plan(text_bytes):
        lookup_df = spark.range(40).select(
            "id", F.repeat(F.col("id").cast("string"), text_bytes)
        )
        return get_physical_plan(
            skew_aware_join(spark.range(10), lookup_df.toDF("id", "text"), "id", ["id"])
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_join_plan(10) and "Broadcast" not in get_join_plan(
            1_000_000
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(-400, -1), rng.randrange(-400, -1)) for _ in range(250)]
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(create_dataframe(spark, "a long, b long", edges)), expected
    )


def test_resolve_rule_chains_handles_long_chains_and_cycles(spark):
    rng = random.Random(6)
    rules = {f"step {n}": (f"step {n + 1}", rng.choice((1, -1))) for n in range(150)}
    rules |= {
        f"knot {n}": (f"knot {rng.randrange(45)}", rng.choice((2, -1)))
        for n in range(40)
    }
    rules |= {
        "self": ("self", -1),
        "to self": ("self", -1),
        "a": ("b", 1),
        "b": ("a", -1),
    }
    expected = []
    for origin in rules:
        path, weight = [origin], 1.0
        while path[-1] in rules and rules[path[-1]][0] not in path:
            target, factor = rules[path[-1]]
            weight *= factor
            expected.append((origin, target, weight, len(path)))
            path.append(target)
    rules_df = create_dataframe(
        spark, "rollup_rules", [(label, *rule) for label, rule in rules.items()]
    )
    assert_same_rows(resolve_rule_chains(rules_df), expected)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_matching_pairs(spark, max_distance):
    rng = random.Random(8)
    left, right = (
        {"".join(rng.choices("abé🛢", k=rng.randrange(10))) for _ in range(200)}
        for _ in range(2)
    )
    pairs = [(a, b, edit_distance(a, b)) for a in left for b in right]
    joined_df = join_within_edit_distance(
        create_dataframe(spark, "a string", zip(left)),
        create_dataframe(spark, "b string", zip(right)),
        "a",
        "b",
        max_distance,
    )
    assert_same_rows(
        joined_df.distinct(), [pair for pair in pairs if pair[2] <= max_distance]
    )
