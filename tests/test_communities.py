"""Communities against planted groups, and their modularity against that of moving one node after the other."""

import random
from collections import Counter, defaultdict

import pytest

from answerscope.operators.communities import communities
from answerscope.plans import graphs, trends


def modularity(links, group):
    total, inside, size = sum(w for *_, w in links), Counter(), Counter()
    for a, b, weight in links:
        size[group[a]] += weight
        size[group[b]] += weight
        inside[group[a]] += weight * (group[a] == group[b])
    return sum(inside[g] / total - (size[g] / total / 2) ** 2 for g in size)


def one_by_one(links):
    """Groups from moving single nodes in turn, then whole groups, until nothing gains."""
    nodes = {node: node for a, b, _ in links for node in (a, b)}
    while True:
        near, strength = defaultdict(Counter), Counter()
        for a, b, weight in links:
            strength[a] += weight
            strength[b] += weight
            if a != b:
                near[a][b] += weight
                near[b][a] += weight
        group, size, total, moved = {n: n for n in strength}, Counter(strength), sum(strength.values()), True
        while moved:
            moved = False
            for node in sorted(strength):
                toward = Counter({group[node]: 0})
                for other, weight in near[node].items():
                    toward[group[other]] += weight
                size[group[node]] -= strength[node]
                best = max(toward, key=lambda g: (toward[g] - strength[node] * size[g] / total + 1e-9 * (g == group[node]), g))
                size[best] += strength[node]
                moved |= best != group[node]
                group[node] = best
        if all(node == g for node, g in group.items()):
            return nodes
        nodes = {node: group[g] for node, g in nodes.items()}
        merged = Counter()
        for a, b, weight in links:
            merged[tuple(sorted((group[a], group[b])))] += weight
        links = [(*pair, weight) for pair, weight in merged.items()]


def found(links):
    groups = {r[0]: r[1] for r in communities(links).collect()}
    assert all(community == min(n for n, g in groups.items() if g == community) for community in set(groups.values()))
    return groups


def test_planted_groups(spark):
    rng = random.Random(3)
    links = {(a, b): rng.randrange(5, 9) for a in range(40) for b in range(a + 1, 40) if a % 4 == b % 4 and rng.random() < .6}
    links |= {(a, b): 1 for a, b in [rng.sample(range(40), 2) for _ in range(40)] if a < b and (a, b) not in links}
    rows = [(f"n{a:02}", f"n{b:02}", weight) for (a, b), weight in links.items()] + [("x", "y", 3)]
    groups = found(spark.createDataFrame(rows, "a string, b string, weight long"))
    assert groups == {**{f"n{i:02}": f"n{i % 4:02}" for i in range(40)}, "x": "x", "y": "x"}
    assert found(spark.createDataFrame(rows[::-1], "a string, b string, weight long").repartition(3)) == groups
    assert communities(spark.createDataFrame([], "a string, b string, weight long")).count() == 0


def test_modularity_of_the_tags(spark, small):
    links = [tuple(r) for r in trends.tag_pair_counts(spark, small).collect()]
    groups = {r.tags_distinct: r.community for r in graphs.tag_communities(spark, small).collect()}
    assert groups.keys() == {tag for a, b, _ in links for tag in (a, b)}
    assert modularity(links, groups) >= 0.9 * modularity(links, one_by_one(links)) > 0
