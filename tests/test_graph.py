"""Graph algorithms against plain-Python power iteration and union-find."""

import pytest

from postlens import jobs
from postlens.operators import graph, mentions
from postlens.sources import read_tweets
from tests.conftest import sf_dir

SFS = ["sf0.01", "odd"]


def edge_list(spark, sf):
    e = mentions.mention_edges(read_tweets(spark, sf_dir(sf)))
    return [(r.src_id, r.dst_id, r.mention_count) for r in e.collect()]


def pagerank_reference(edges, d=0.85, iters=500):
    edges = [(u, v, w) for u, v, w in edges if u != v]
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    n = len(nodes)
    out = {}
    for u, _, w in edges:
        out[u] = out.get(u, 0) + w
    r = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        sink = sum(r[v] for v in nodes if v not in out)
        nxt = {v: (1 - d) / n + d * sink / n for v in nodes}
        for u, v, w in edges:
            nxt[v] += d * r[u] * w / out[u]
        r = nxt
    return r


def components_reference(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v, _ in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = {x: find(x) for x in list(parent)}
    members = {}
    for x, c in comp.items():
        members.setdefault(c, []).append(x)
    return {x: (min(members[c]), len(members[c])) for x, c in comp.items()}


@pytest.mark.parametrize("sf", SFS)
def test_pagerank(spark, sf):
    want = pagerank_reference(edge_list(spark, sf))
    got = dict(jobs.mention_pagerank(spark, sf_dir(sf)).collect())
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * v


@pytest.mark.parametrize("sf", SFS)
def test_components(spark, sf):
    want = components_reference(edge_list(spark, sf))
    got = {r.user_id: (r.component_id, r.component_size)
           for r in jobs.mention_components(spark, sf_dir(sf)).collect()}
    assert got == want


def test_small_graphs(spark):
    # A path 5-4-3, a self-loop-only node 9, and a pair 1 <-> 2 with a sink 7.
    rows = [(5, 4, 1), (4, 3, 2), (9, 9, 3), (1, 2, 1), (2, 1, 4), (2, 7, 1)]
    e = spark.createDataFrame(rows, "src BIGINT, dst BIGINT, weight BIGINT")
    comps = {r[0]: tuple(r[1:]) for r in graph.connected_components(spark, e).collect()}
    assert comps == {3: (3, 3), 4: (3, 3), 5: (3, 3), 9: (9, 1), 1: (1, 3), 2: (1, 3), 7: (1, 3)}
    ranks = dict(graph.weighted_pagerank(spark, e).collect())
    want = pagerank_reference(rows)
    assert set(ranks) == set(want) and 9 not in ranks
    assert all(abs(ranks[k] - want[k]) <= 1e-6 * want[k] for k in want)


def test_no_node_has_a_better_community(spark):
    import random

    draw = random.Random(0)
    # Groups of 12 that are linked closely inside and loosely to each other.
    weights = {(a, b): draw.randint(5, 9) if a // 12 == b // 12 else 1
               for a in range(120) for b in range(a + 1, 120) if draw.random() < (0.7 if a // 12 == b // 12 else 0.03)}
    edges = spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()], "src long, dst long, weight long")
    found = {r.node: r.community for r in graph.label_propagation(spark, edges).collect()}
    for node in found:
        pull = {found[node]: 1}
        for (a, b), w in weights.items():
            if node in (a, b):
                other = found[a + b - node]
                pull[other] = pull.get(other, 0) + w
        assert pull[found[node]] == max(pull.values())
    assert all(found[a] == found[a // 12 * 12] for a in found)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(10_000).selectExpr("id AS src", "id + 1 AS dst")
    assert {(r.component_id, r.component_size) for r in graph.connected_components(spark, chain).collect()} == {(0, 10_001)}


def test_communities_lie_within_components(spark):
    from postlens.operators import hashtags

    t = read_tweets(spark, sf_dir("odd"))
    pairs = [(r.tag_a, r.tag_b, r.pair_count) for r in hashtags.hashtag_cooccurrence(t).collect()]
    comps = components_reference(pairs)
    got = {r.text: (r.community, r.community_size) for r in jobs.hashtag_communities(spark, sf_dir("odd")).collect()}
    assert set(got) == set(comps)
    members = {}
    for text, (community, _) in got.items():
        members.setdefault(community, []).append(text)
    for community, texts in members.items():
        assert community in texts
        assert len({comps[x][0] for x in texts}) == 1
        assert all(got[x][1] == len(texts) for x in texts)
    again = {r.text: r.community for r in jobs.hashtag_communities(spark, sf_dir("odd")).collect()}
    assert again == {k: v[0] for k, v in got.items()}
