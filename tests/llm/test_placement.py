"""Clusters, ranked search and shards against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightlake.llm import centroids, lexical, sharding


# ------------------------------------------------------------------ clusters
def brute_clusters(rows, clusters, rounds, dims, seed):
    points = {}
    for vec_id, vector in rows:
        if vector is not None and len(vector) == dims and all(x is not None and math.isfinite(x) for x in vector):
            points[vec_id] = [math.floor(256 * float(np.float32(x))) for x in vector]
    first = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    around = [points[i] for i in first]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(around))

    for _ in range(rounds):
        members = defaultdict(list)
        for p in points.values():
            members[nearest(p)[1]].append(p)
        around = [[sum(x) // len(members[k]) for x in zip(*members[k])] if members[k] else c for k, c in enumerate(around)]
    return {i: (nearest(p)[1], nearest(p)[0], hashlib.sha256(",".join(map(str, around[nearest(p)[1]])).encode()).hexdigest()) for i, p in points.items()}


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    heart = rng.normal(size=(6, 8))
    rows = [(i, (heart[i % 6] + rng.normal(size=8) * 0.3).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]  # copies
    rows += [(2000, None), (2001, [1.0] * 7), (2002, [None] + [1.0] * 7), (2003, [math.nan] + [1.0] * 7), (2004, [math.inf] * 8), (2005, [0.0] * 8)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster string").repartition(5)
    found = centroids.cluster_vectors(df, clusters=12, dims=8).collect()
    truth = brute_clusters(rows, 12, 5, 8, 2)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == truth
    inertia = Counter()
    for cluster, distance, _ in truth.values():
        inertia[cluster] += distance
    assert all(r.cluster_inertia == inertia[r.cluster] and r.inertia == sum(inertia.values()) for r in found)


def test_clusters_of_few_equal_or_no_vectors(spark):
    same = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert {(r.cluster, r.distance) for r in centroids.cluster_vectors(same, dims=2).collect()} == {(0, 0)}
    assert centroids.cluster_vectors(same.where("false"), dims=2).count() == 0


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(1)
    points, around = rng.integers(-500, 500, (300, 16)), rng.integers(-500, 500, (20, 16))
    pivots = centroids.Pivots.among(around, 8)
    low = pivots.bounds(pivots.away(points), pivots.away(around))
    exact = np.stack([centroids.distances(points, c) for c in around], axis=1)
    assert (low <= exact).all() and (low > 0).mean() > 0.9


# -------------------------------------------------------------------- search
def brute_search(docs, items, most):
    word = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    bags = [(i, Counter(word.findall((t or "").translate(lower)))) for i, t in docs]
    n_docs, length = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    queries = defaultdict(set)
    for item, text in items:
        queries[item] |= set(word.findall((text or "").translate(lower)))
    out = []
    for item, terms in queries.items():
        scores = []
        for i, bag in bags:
            m = 100 - 50 + (50 * sum(bag.values()) * n_docs) // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((1000000000 * bag[t]) // (1000 * bag[t] + 20 * m)) for t in terms if t in bag)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank + 1, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores, key=lambda x: x[:3])[:most])]
    return Counter(out)


@pytest.mark.parametrize("paired", [0, 5, 48])
def test_search_equals_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(lexical, "PAIRED", paired)
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "ärger", "naïve", "ABC", "İx"]
    chance = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=chance / chance.sum()))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(700)]
    docs += [(800 + i, docs[3][1]) for i in range(80)] + [(900, None), (901, ""), (902, "...\n--"), (None, docs[3][1]), (3, docs[3][1]), (903, "w1,w2\x00w3 " * 3000)]
    items = [(i, text(12)) for i in range(15)] + [(20, None), (21, "nothing-like-it?!"), (22, "w1"), (22, "w50 abc"), (None, "w7 ärger")]
    found = lexical.search(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3), spark.createDataFrame(items, "item_id long, text string"), 10)
    assert Counter(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()) == brute_search(docs, items, 10)


def test_search_in_several_passes_and_in_nothing(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "z")], "doc_id long, text string")
    items = spark.createDataFrame([(i, "a b c"[i % 3 * 2]) for i in range(9)], "item_id int, text string")
    whole = sorted(tuple(r) for r in lexical.search(docs, items).collect())
    monkeypatch.setattr(lexical, "QUERY_BYTES", 2)
    assert sorted(tuple(r) for r in lexical.search(docs, items).collect()) == whole and len(whole) == 12
    assert lexical.search(docs.where("false"), items).count() == 0 == lexical.search(docs, items.where("false")).count()


# -------------------------------------------------------------------- shards
def check_shards(found, rows, shards=8):
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    loads = Counter()
    for r in found:
        loads[r.shard] += r.size
    return [loads[s] for s in range(shards)]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = np.random.default_rng(2)
    rows = [(i, f"text {i} " + "x" * int(rng.integers(0, 400))) for i in range(3000)]
    rows += [(5000 + i, f"copied {i // 4} " + "y" * (i // 4)) for i in range(1200)]  # groups of four
    df = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, shard string").repartition(4)
    found = sharding.shard_documents(df).collect()
    loads = check_shards(found, rows)
    assert max(loads) < 1.01 * sum(loads) / 8 and min(loads) > 0.99 * sum(loads) / 8
    where = defaultdict(set)
    for r in found:
        if r.doc_id >= 5000:
            where[(r.doc_id - 5000) // 4].add(r.shard)
    assert sum(len(w) > 1 for w in where.values()) <= 0.02 * len(where)
    assert sorted(map(tuple, found)) == sorted(map(tuple, sharding.shard_documents(df.repartition(2)).collect()))


def test_a_group_larger_than_a_shard_is_cut_into_few_parts(spark):
    rows = [(i, "the same text" * 20) for i in range(2000)] + [(3000 + i, f"other {i} " + "z" * 240) for i in range(4000)] + [(None, None), (None, ""), (7, "dup"), (7, "dup")]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    loads = check_shards(found, rows)
    assert max(loads) < 1.02 * sum(loads) / 8
    assert len({r.shard for r in found if r.doc_id is not None and r.doc_id < 2000 and r.doc_id != 7}) <= 4


def test_shards_of_nothing_and_of_one_long_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shard_documents(none).count() == 0
    rows = [(1, "long " * 50000)] + [(i, "short") for i in range(2, 30)]
    check_shards(sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect(), rows)


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i % 40}", i % 3) for i in range(200)] + [(1, "text 1", 9), (None, None, 0)], "doc_id long, text string, extra int")
    sharding.write_shards(docs, f"{tmp_path}/shards", 4)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(map(tuple, back.select(*docs.columns).collect())) == Counter(map(tuple, docs.collect()))
