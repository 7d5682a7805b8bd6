"""Tests comparing the skew-resistant operators with brute-force results on data with a hot key."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, collect_tuples
from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.components import connected_components
from tillhouse.operators.intervals import build_validity_timeline
from tillhouse.operators.itemsets import (
    _explode_items,
    frequent_itemsets,
    find_frequent_pairs,
)
from tillhouse.operators.ordered import as_of_join, with_running_totals
from tillhouse.operators.skew import repeat_rows, with_group_aggregates
from tillhouse.sources.scratch import create_local_df

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEWED_GROUP_KEYS = ["hot"] * 6 + ["a", "z", None, None]


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


def test_running_totals_accumulate_across_range_partitions(spark, rng):
    rows = [
        (rng.choice(SKEWED_GROUP_KEYS), position, rng.randint(-5, 9))
        for position in range(400)
    ]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "g string, position bigint, n bigint"
    )
    result_df = with_running_totals(df, ["g"], [F.desc("position")], total="n")

    expected = [
        (g, p, n, sum(m for h, q, m in rows if h == g and q >= p)) for g, p, n in rows
    ]
    assert to_multiset(result_df) == to_multiset(expected)
    hot_key_partitions_df = (
        result_df.filter("g = 'hot'")
        .select(F.spark_partition_id(), "total")
        .drop("total")
    )
    assert len(to_multiset(hot_key_partitions_df)) > 2


def test_as_of_join_matches_latest_row_at_or_before_probe_time(spark, rng):
    times = [None, *range(100)]
    timeline = list(
        {(rng.choice(SKEWED_GROUP_KEYS), rng.choice(times)) for _ in range(8)}
    )
    probes = [(rng.choice(SKEWED_GROUP_KEYS), rng.choice(times), n) for n in range(400)]
    result_df = as_of_join(
        create_local_df(spark, probes, "g string, t bigint, n bigint"),
        create_local_df(spark, timeline, "g string, t bigint"),
        ["g"],
        "t",
        ["n"],
    )

    def find_latest_time(group, time):
        candidates = [
            t
            for g, t in timeline
            if None not in (g, t, time) and g == group and t <= time
        ]
        return max(candidates, default=None)

    assert dict(collect_tuples(result_df, "n", "matched.t")) == {
        n: find_latest_time(g, t) for g, t, n in probes
    }


def test_timeline_selects_valid_version_with_latest_start(spark, rng):
    timestamps = [
        datetime(2026, 1, 1) + timedelta(microseconds=3**n) for n in range(32)
    ]
    timestamps += [datetime(1900, 1, 1), datetime(9999, 12, 31)]
    versions = [
        (
            rng.choice(["hot", "hot", "other", f"own{owner}"]),
            owner,
            start,
            end,
            f"{owner}@{start}",
        )
        for owner in range(12)
        for start, end in pairwise([*sorted(rng.sample(timestamps, 5)), None])
    ]
    schema = "card string, owner bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, v string"
    result_df = build_validity_timeline(
        create_local_df(spark, versions, schema), "card", "owner", "v"
    )

    def get_value_as_of(card, time):
        valid_versions = [
            (s, -o, v)
            for c, o, s, e, v in versions
            if c == card and s <= time < (e or datetime.max)
        ]
        return max(valid_versions)[2] if valid_versions else None

    boundaries = {
        (card, time) for card, _, *times, _ in versions for time in times if time
    }
    assert to_multiset(result_df) == to_multiset(
        (card, time, get_value_as_of(card, time)) for card, time in boundaries
    )


def test_group_aggregates_are_added_to_every_row(spark, rng):
    rows = [(rng.choice(SKEWED_GROUP_KEYS), rng.randrange(50)) for _ in range(200)]
    result_df = with_group_aggregates(
        create_local_df(spark, rows, "g string, n bigint"), ["g"], {"s": (F.sum, "n")}
    )
    assert to_multiset(result_df) == to_multiset(
        (g, n, sum(m for h, m in rows if h == g)) for g, n in rows
    )


def test_repeat_rows_produces_requested_number_of_copies(spark):
    counts = {("one",): 1, ("full",): 10_000, ("many",): 25_001}
    df = create_local_df(
        spark, [(*row, n) for row, n in counts.items()], "name string, n bigint"
    )
    assert to_multiset(repeat_rows(df, "n")) == counts


def test_connected_components_handles_long_chains_and_star_graphs(spark, rng):
    nodes = rng.sample(range(1000), 300)
    chain, star = nodes[:150], nodes[150:]
    edges = [*pairwise(chain), *[(star[0], node) for node in star], (2000, 2000)]
    result_df = connected_components(
        create_local_df(spark, edges * 2, "a bigint, b bigint")
    )
    assert to_multiset(result_df) == to_multiset(
        (n, min(component))
        for component in (chain, star)
        for n in component
        if n != min(component)
    )


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_local_df(spark, rows, "basket bigint, item bigint")


def test_frequent_pairs_include_small_and_large_baskets(spark, rng):
    baskets = [rng.sample(range(12), rng.randint(1, 5)) for _ in range(80)]
    baskets += [rng.sample(range(160), 140) for _ in range(6)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 5
    ]
    assert to_multiset(
        find_frequent_pairs(create_basket_items_df(spark, baskets), 5)
    ) == to_multiset(expected)


def test_finds_frequent_itemsets_of_every_size(spark, rng):
    baskets = [rng.sample(range(9), rng.randint(1, 8)) for _ in range(60)]
    itemset_counts = Counter(
        s for b in baskets for k in range(1, 9) for s in combinations(sorted(b), k)
    )
    expected = [(itemset, n) for itemset, n in itemset_counts.items() if n >= 5]

    assert max(len(itemset) for itemset, _ in expected) > 4
    assert to_multiset(
        frequent_itemsets(create_basket_items_df(spark, baskets), 5)
    ) == to_multiset(expected)


def test_large_basket_is_balanced_across_partitions(spark):
    basket_df = spark.sql("SELECT sequence(1, 6000) AS items")
    pair_counts_df = (
        _explode_items(basket_df)
        .groupBy(F.spark_partition_id())
        .agg(F.sum(F.size("items")))
    )
    pairs_per_partition = dict(collect_tuples(pair_counts_df)).values()
    num_cores = spark.sparkContext.defaultParallelism
    assert sum(pairs_per_partition) == 6000 * 5999 // 2
    assert max(pairs_per_partition) < 3 * sum(pairs_per_partition) / min(num_cores, 16)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(string(id), '1') AS key")
    keys_df = df.filter("int(key) % 20 = 0")
    bloom_filter = BloomFilter(keys_df, "key", 5000)
    assert bloom_filter.possible(keys_df).count() == 5000
    assert (
        94_700
        < bloom_filter.impossible(df).count()
        == 100_000 - bloom_filter.possible(df).count()
    )
