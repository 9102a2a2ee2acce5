"""Compare the generic operators with brute-force implementations on skewed inputs."""

from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import similarity
from fleetgauge.operators.components import connected_components
from fleetgauge.operators.ranking import numbered
from fleetgauge.operators.series import join_as_of, versions
from tests.comparison import collect_sorted_rows


def group_by_label(labels: Iterable[tuple]) -> set[frozenset]:
    """Group (item, label) pairs into one set of items per label."""
    groups = {}
    for item, label in labels:
        groups.setdefault(label, set()).add(item)
    return set(map(frozenset, groups.values()))


def find_expected_components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    """Compute connected components in plain Python by merging them one edge at a time."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return set(components.values())


def cluster_with_operator(
    spark, sets: list[set], threshold: Fraction
) -> set[frozenset]:
    """Run the Spark operator and return each cluster as a set of indices into `sets`."""
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    members_df = spark.createDataFrame(rows, "set_id int, item int")
    return group_by_label(
        similarity.cluster_sets(members_df, threshold)
        .select("set_id", "cluster")
        .collect()
    )


def cluster_sets_by_brute_force(sets: list[set], threshold: Fraction) -> set[frozenset]:
    """Compute the expected clusters by checking the Jaccard similarity of every pair of sets."""
    pairs, (numerator, denominator) = (
        combinations(enumerate(sets), 2),
        threshold.as_integer_ratio(),
    )
    edges = (
        (m, n)
        for (m, a), (n, b) in pairs
        if len(a & b) * (denominator + numerator) >= numerator * (len(a) + len(b))
    )
    return find_expected_components(range(len(sets)), edges)


def test_row_numbers_are_consecutive_across_partitions_of_skewed_group(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).select(
        F.when(F.col("id") % 10 > 0, 5).otherwise(F.col("id") % 7).alias("team"), "id"
    )
    teams = {}
    for team, member in collect_sorted_rows(df):
        teams.setdefault(team, []).append(member)
    expected = [
        (team, member, n)
        for team, members in teams.items()
        for n, member in enumerate(members, start=1)
    ]
    assert collect_sorted_rows(numbered(df, ["team"], ["id"], "n")) == expected


def test_recurring_and_null_states_get_separate_versions(spark):
    states = [
        (1, time, state) for time, state in enumerate([None, None, "A", "B", "B", "A"])
    ]
    df = spark.createDataFrame(states, "id int, time int, state string")
    versions_df = versions(df, ["id"], "time", ["state"])
    assert collect_sorted_rows(
        versions_df, "version_number", "state", "valid_from", "last_seen", "valid_to"
    ) == [
        (1, None, 0, 1, 2),
        (2, "A", 2, 2, 3),
        (3, "B", 3, 4, 5),
        (4, "A", 5, 5, None),
    ]


def test_as_of_join_returns_effective_state_once_per_key_and_time(spark):
    rng = Random(3)
    rows = [(rng.randrange(4), rng.randrange(30)) for _ in range(200)]
    states = [
        (key, since, rng.choice(["a", None]))
        for key in range(3)
        for since in rng.sample(range(30), 5)
    ]
    expected = [
        (key, time, *max(prior_states)[1:])
        for key, time in sorted(set(rows))
        if (
            prior_states := [
                state for state in states if state[0] == key and state[1] <= time
            ]
        )
    ]
    captures_df = spark.createDataFrame(rows, "id int, captured_at int")
    joined_df = join_as_of(
        captures_df,
        spark.createDataFrame(states, "id int, since int, name string"),
        ["id"],
        "since",
    )
    assert collect_sorted_rows(joined_df) == expected


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(1)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000, n) for n in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (5000, 5000), (1, 0), (1, 0)]
    actual = (
        connected_components(spark.createDataFrame(edges, "a int, b int"))
        .select("node", "component")
        .collect()
    )
    assert group_by_label(actual) == find_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(actual) == len({node for node, _ in actual})


def test_empty_edge_list_has_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a int, b int")).isEmpty()


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(1)])
def test_set_clustering_matches_brute_force(spark, threshold):
    rng = Random(2)
    sets = [
        set(rng.sample(range(n % 9 * 8, n % 9 * 8 + 14), rng.randint(1, 7)))
        for n in range(90)
    ]
    sets += [
        {500, 501, 502},
        {501, 502, 503},
        {600},
        {600},
        {600, 601},
        {600, 601, 602, 603, 604},
    ]
    assert cluster_with_operator(spark, sets, threshold) == cluster_sets_by_brute_force(
        sets, threshold
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each similarity verification."""
    counts, verify = [], similarity._similar

    def verify_spy(pairs, *args):
        counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(similarity, "_similar", verify_spy)
    return counts


def test_clustering_large_groups_avoids_all_pairs_comparison(spark, compared):
    """Cover tenants with one unique table each, identical tenants, and unrelated sets with a few common items."""
    tenants = [{*range(10), 1000 + n} for n in range(400)]
    identical = [set(range(20, 30))] * 200
    unrelated = [
        {*range(40, 46), *range(2000 + 4 * n, 2004 + 4 * n)} for n in range(400)
    ]
    sets = [*tenants, *identical, *unrelated, {*range(5), 1000, 9999}]
    assert cluster_with_operator(
        spark, sets, Fraction(1, 2)
    ) == cluster_sets_by_brute_force(sets, Fraction(1, 2))
    assert sum(compared) < 10 * len(sets)


def test_clustering_prunes_candidate_pairs_with_low_overlap(spark, compared):
    rng = Random(4)
    sets = [set(rng.sample(range(300), 20)) for _ in range(2000)]
    sets += [
        {*rng.sample(sorted(items), 14), *rng.sample(range(300), 8)}
        for items in sets[:40]
    ]
    sets += [{7}, {7, 8}, {8, 9}]
    assert cluster_with_operator(
        spark, sets, Fraction(1, 2)
    ) == cluster_sets_by_brute_force(sets, Fraction(1, 2))
    assert sum(compared) < len(sets)


def test_clustering_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_with_operator(spark, [{1}], Fraction(0))
