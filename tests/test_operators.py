"""Test the generic operators against brute-force implementations in plain Python."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import desc

from starmart.operators.components import connected_components
from starmart.operators.itemsets import frequent_itemsets
from starmart.operators.joins import fan_out_join, lookup_key, skew_join
from starmart.operators.ordering import running_totals
from starmart.operators.sampling import mark_holdout
from starmart.operators.similarity import one_edit_pairs
from starmart.operators.versions import latest
from tests.comparing import assert_same_rows
from tests.shop import create_dataframe


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_latest_preserves_nulls_in_newest_version(spark):
    versions = [
        (1, 1, "old"),
        (1, 3, None),
        (1, 3, None),
        (1, 2, "late"),
        (2, 1, "only"),
    ]
    latest_df = latest(
        create_dataframe(spark, "id int; at int; name string", versions), ["id"], "at"
    )
    assert_same_rows(latest_df.collect(), [(1, 3, None), (2, 1, "only")])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    left = create_dataframe(
        spark, "k string; a int", [("x", 1), ("x", 2), ("", 3), (None, 4), ("X", 5)]
    )
    right = create_dataframe(
        spark, "k string; b int", [("x", 1), ("x", None), ("", 2), (None, 3), ("y", 4)]
    )
    assert_same_rows(
        skew_join(left, right, "k", how).collect(), left.join(right, "k", how).collect()
    )


def test_fan_out_join_keeps_each_unmatched_parent_once(spark):
    parents_df = create_dataframe(
        spark, "k int; a string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    children_df = create_dataframe(
        spark, "k int; b string", [(1, "x"), (1, "x"), (1, None), (None, "y")]
    )
    expected_df = parents_df.join(children_df, "k", "left")
    assert_same_rows(
        fan_out_join(parents_df, children_df, "k").collect(), expected_df.collect()
    )


def test_lookup_key_is_null_for_null_and_unknown_values(spark):
    df = create_dataframe(spark, "ref bigint", [[1], [2], [None], [-1]])
    result_df = lookup_key(
        df, "ref", create_dataframe(spark, "id bigint", [[1], [-1]]), "key"
    )
    assert_same_rows(result_df.collect(), [(1, 1), (2, None), (None, None), (-1, -1)])


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_running_totals_accumulate_across_range_partitions(uncoalesced, groups):
    choice = random.Random(1).choice
    rows = [
        (choice("aaab") if n % 9 else None, choice([5, 5, n]), n, choice([None, -2, 7]))
        for n in range(300)
    ]
    result_df = running_totals(
        create_dataframe(uncoalesced, "g string; x int; id int; v int", rows),
        [desc("x"), "id"],
        "v",
        groups,
    )
    assert len(result_df.inputFiles()) > 1

    expected = []
    for row in rows:
        group_rows = [other for other in rows if not groups or other[0] == row[0]]
        preceding = [
            other for other in group_rows if (-other[1], other[2]) < (-row[1], row[2])
        ]
        expected.append(
            (
                *row,
                *(
                    sum(v or 0 for *_, v in window)
                    for window in (preceding, group_rows)
                ),
            )
        )
    assert_same_rows(result_df.collect(), expected)


class TestHoldout:
    SIZES = {"one": 1, "four": 4, "five": 5, "many": 1003}
    ROWS = [
        (name, None if n == 0 else n)
        for name, size in SIZES.items()
        for n in range(size)
    ]

    def chosen(self, df, seed=42, **options):
        marked = mark_holdout(
            df, "class", ["class", "n"], Fraction(1, 4), seed, **options
        ).collect()
        assert len(marked) == len(self.ROWS)
        return {(row["class"], row.n) for row in marked if row.held_out}

    def test_split_is_exactly_stratified_by_class(self, spark):
        holdout = self.chosen(create_dataframe(spark, "class string; n int", self.ROWS))
        counts = Counter(name for name, _ in holdout)
        assert counts == {
            name: math.ceil(size / 4) for name, size in self.SIZES.items()
        }
        assert 100 < sum(name == "many" and (n or 0) < 500 for name, n in holdout) < 150

    def test_split_depends_on_seed_but_not_row_order_or_partitioning(self, spark):
        df = create_dataframe(spark, "class string; n int", self.ROWS)
        repartitioned_df = create_dataframe(
            spark, "class string; n int", self.ROWS[::-1]
        ).repartition(7)
        assert self.chosen(df) == self.chosen(repartitioned_df, bucket_bits=1)
        assert self.chosen(df) != self.chosen(df, seed=7)


def test_connected_components_on_chain_hub_and_random_graphs(spark):
    rng = random.Random(2)
    graphs = {
        "chain": list(pairwise(rng.sample(range(300), 300))),
        "hub": [(500, n) for n in range(100)] + [(7, 7)],
        "random": [(rng.randrange(200), rng.randrange(200)) for _ in range(130)],
    }
    expected = []
    for name, edges in graphs.items():
        components = {node: {node} for edge in edges for node in edge}
        for a, b in edges:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(members))
            for node, members in components.items()
            if node > min(members)
        ]

    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    roots_df = connected_components(
        create_dataframe(spark, "graph string; a int; b int", rows), ["graph"]
    )
    assert_same_rows(roots_df.collect(), expected)


def test_one_edit_pairs_match_brute_force(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    alphabet = "a\xe9\N{GRINNING FACE}"
    texts = [
        "".join(word) for size in range(5) for word in product(alphabet, repeat=size)
    ]
    texts += ["z" * 900 + "a", "z" * 900 + "b", "z" * 450 + "y" + "z" * 450 + "a"]
    rows = [(1, text) for text in texts] + [(2, "aaa")]
    pairs_df = one_edit_pairs(
        create_dataframe(spark, "kind int; text string", rows), "text", ["kind"]
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    assert_same_rows(pairs_df.select("a.text", "b.text").collect(), expected)


class TestItemsets:
    def mine(self, spark, baskets, min_count):
        rows = [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ]
        itemsets_df = frequent_itemsets(
            create_dataframe(spark, "basket int; item int", rows), min_count
        )
        return {tuple(row["items"]): row.baskets for row in itemsets_df.collect()}

    def test_counts_are_exact(self, spark):
        rng = random.Random(3)
        baskets = [rng.sample(range(10), rng.randint(1, 6)) for _ in range(70)]
        baskets += [range(10), range(9), range(1, 10)]
        counts = Counter(
            items
            for basket in baskets
            for size in range(2, 11)
            for items in combinations(sorted(basket), size)
        )
        expected = {items: count for items, count in counts.items() if count >= 6}
        assert max(map(len, expected)) > 3
        assert self.mine(spark, baskets, 6) == expected

    def test_basket_with_thousands_of_frequent_items_counts_toward_support(self, spark):
        pairs = [(item, item + 1) for item in range(0, 3000, 2)]
        assert self.mine(spark, [*pairs, range(3000)], 2) == dict.fromkeys(pairs, 2)

    def test_repeated_basket_below_min_support_is_not_expanded(self, spark):
        singletons = [[item] for item in range(240)] * 5
        assert (
            self.mine(spark, [range(40)] * 5 + [range(40, 240)] * 5 + singletons, 10)
            == {}
        )

    def test_large_baskets_with_low_overlap_yield_only_shared_itemsets(self, spark):
        large_baskets = [
            [*range(n * 1000, n * 1000 + 997), -1, -2, -3] for n in range(20)
        ]
        shared_itemsets = [(-3, -2), (-3, -1), (-2, -1), (-3, -2, -1)]
        assert self.mine(spark, large_baskets, 10) == dict.fromkeys(shared_itemsets, 20)
