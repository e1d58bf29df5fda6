"""Operators that compare documents or vectors with each other, against brute force on small tables."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from postlens.llm import exact_search, mixing, neighbour_graph, repeats, simhash
from tests.llm.corpus import ODD_TEXTS, documents, prose


def apportioned(weights, seats):
    won = [0] * len(weights)
    for _ in range(seats):
        best = max(range(len(weights)), key=lambda k: (weights[k] / (2 * won[k] + 1), -k))
        won[best] += 1
    return won


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    draw = random.Random(0)
    rows, want = [], {}
    for group in range(12):
        weights, seats = [draw.choice([0, 1, 2, 7, 100, 1000]) + 1 for _ in range(draw.randint(1, 9))], draw.randint(0, 60)
        rows += [(group, k, w, seats) for k, w in enumerate(weights)]
        want |= {(group, k): n for k, n in enumerate(apportioned(weights, seats))}
    units = spark.createDataFrame(rows, "g int, k int, w long, seats long")
    found = mixing.apportion(units, ["g"], ["k"], "w", "seats", "quota").collect()
    assert {(r.g, r.k): r.quota for r in found} == want


def test_mix_meets_targets(spark):
    draw = random.Random(1)
    sizes = {"a": 900, "b": 30, None: 200, "c": 60}
    rows = [(k, s, prose(k, draw.randint(0, 60))) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame([*rows, (-1, "a", None)], "doc_id long, source string, text string")
    found = [r.asDict() for r in mixing.mix_sources(docs).collect()]
    source = {k: s for k, s, _ in rows} | {-1: "a"}
    assert len(found) == len(rows) + 1 and all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    words = {s: sum(r["size"] for r in found if source[r["doc_id"]] == s) for s in sizes}
    # Pour the words in by weight until a source is full, and go on with the others.
    weight, left, target = dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), sum(words.values()), {}
    while full := [s for s in weight if s not in target
                   and 3 * words[s] <= left * weight[s] / sum(weight[x] for x in weight if x not in target)]:
        for s in full:
            target[s] = 3 * words[s]
        left = sum(words.values()) - sum(target.values())
    rest = sum(weight[x] for x in weight if x not in target)
    target |= {s: left * weight[s] / rest for s in weight if s not in target}
    for s in sizes:
        own = [r for r in found if source[r["doc_id"]] == s]
        assert own[0]["target"] == pytest.approx(target[s]) and own[0]["source_size"] == words[s]
        assert sum(r["taken"] for r in own) == pytest.approx(target[s], abs=40)
    assert sorted(map(repr, found)) == sorted(repr(r.asDict()) for r in mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_near_copies_equal_all_pairs(spark):
    texts = [*ODD_TEXTS, *(prose(k // 4, 60) + " extra" * (k % 4) for k in range(120))]
    found = {r.doc_id: r for r in simhash.group_near_copies(documents(spark, texts)).collect()}

    def bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0

    prints = [bits(t) for t in texts]
    assert [found[k].bits % 2**64 for k in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        new = [min(group[j] for j in range(len(texts)) if (prints[k] ^ prints[j]).bit_count() <= 3) for k in range(len(texts))]
        if new == group:
            break
        group = new
    assert [found[k].component_id for k in range(len(texts))] == group


def test_repeats_equal_brute_force(spark):
    draw = random.Random(3)
    shared = ["".join(draw.choices("ab cé", k=draw.randint(20, 130))) for _ in range(30)]
    texts = [*ODD_TEXTS[:7], *("".join(draw.choices(shared, k=draw.randint(0, 5))) for _ in range(200)),
             *("x" * draw.randint(0, 200) for _ in range(20))]
    raw, first = [(t or "").encode() for t in texts], {}
    for k, text in enumerate(raw):
        for s in range(len(text) - 49):
            first.setdefault(text[s:s + 50], k)
    # Small chunks and batches, so that every step has several.
    found = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts), chunk_bytes=2000, batch_bytes=3000).collect()}
    for k, text in enumerate(raw):
        gone = np.zeros(len(text) + 1, bool)
        for s in range(len(text) - 49):
            if first[text[s:s + 50]] < k:
                gone[s:s + 50] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (found[k].n_bytes, found[k].n_removed, found[k].n_spans, found[k].kept_sha256) == (
            len(text), gone.sum(), (np.diff(gone.astype(int)) == -1).sum(), hashlib.sha256(kept).hexdigest())
    assert repeats.remove_repeats(documents(spark, texts).limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(0)
    rows = [(k, v.tolist()) for k, v in enumerate(draw.normal(size=(600, 8)).astype("f4"))]
    rows += [(600 + k, rows[0][1]) for k in range(60)]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [0.0] * 8]
    return spark.createDataFrame(rows + [(700 + k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<float>")


def test_exact_search_equals_brute_force(vectors):
    whole = exact_search.whole_numbers(vectors)
    own = {r.vec_id: np.array(r.terms) for r in whole.collect()}
    assert sorted(own) == [*range(660), 704]
    found = {}
    for r in exact_search.search_exactly(whole.where("vec_id % 20 = 0"), whole, query_rows=20, candidate_rows=100).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert len(found) == 33
    for q, rows in found.items():
        best = sorted((-int(own[q] @ v), k) for k, v in own.items() if k != q)[:20]
        assert sorted(rows) == [(n + 1, k, -s) for n, (s, k) in enumerate(best)]
    assert exact_search.search_exactly(whole.limit(0), whole).count() == 0


def test_neighbour_graph_finds_most_neighbours(vectors):
    found = {}
    for r in neighbour_graph.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, k=5, block_rows=64).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    own = {r.vec_id: np.array(r.embedding, float) for r in neighbour_graph.usable(vectors).collect()}
    assert sorted(own) == list(range(660)) and len(found) == 66
    hits = 0
    for q, rows in found.items():
        near = {k: own[q] @ v / np.linalg.norm(own[q]) / np.linalg.norm(v) for k, v in own.items() if k != q}
        best = sorted(near, key=lambda k: (-round(near[k], 12), k))[:5]
        hits += len({k for _, k, _ in rows} & set(best))
        assert all(s == pytest.approx(near[k]) for _, k, s in rows) and [r for r, *_ in sorted(rows)] == [1, 2, 3, 4, 5]
        if q == 0 or q >= 600:
            assert [k for _, k, _ in sorted(rows)] == best
    assert hits >= 0.9 * 5 * len(found)
    assert neighbour_graph.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_walk_goes_on_until_nothing_nearer_is_found(spark):
    # Each vector links only to the next, which is nearer to the first one; the nearest is twelve links away.
    angles = [0.0, *np.linspace(1.2, 0.1, 12)]
    nodes = spark.createDataFrame([(k, [float(np.cos(a)), float(np.sin(a))]) for k, a in enumerate(angles)],
                                  "id long, embedding array<float>")
    links = spark.createDataFrame([(k, k + 1, float(np.cos(angles[k] - angles[k + 1]))) for k in range(12)], neighbour_graph.LINKS)
    found = neighbour_graph.walk_graph(nodes.where("id = 0").select("id"), links, nodes).where("dst != 0")
    assert [r.dst for r in found.orderBy(F.desc("near")).collect()] == list(range(12, 0, -1))


def test_near_equal_vectors_are_told_apart(spark):
    draw = np.random.default_rng(1)
    # The directions differ by less than half-precision numbers can show.
    x = (draw.normal(size=16) + 1e-4 * draw.normal(size=(300, 16))).astype("f4")
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<float>")
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T - 2 * np.eye(300)
    found = neighbour_graph.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == 150
    assert sum(r.vec_id in np.argsort(-near[r.query_id])[:5] for r in found) >= 0.95 * 150
