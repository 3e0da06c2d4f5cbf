"""Operators that compare or count across the whole table, against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import xxhash

from flightlake.llm import embedding_dedup, lm_score, mixing, simhash, small_world
from flightlake.llm.components import components, stars


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(250, 3), (5, 5), (None, 4), (9, None)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "node long, other long").repartition(7)).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 3 for i in (7, *range(200, 300))}
    assert components(spark.createDataFrame([], "node long, other long")).count() == 0


def test_near_fingerprints_link_what_brute_force_links(spark, monkeypatch):
    rng = np.random.default_rng(0)
    marks = set()
    for centre in rng.integers(0, 1 << 63, 60, np.uint64):
        for _ in range(int(rng.integers(1, 30))):
            flips = rng.choice(64, int(rng.integers(0, 4)), replace=False)
            marks.add(int(centre) ^ sum(1 << int(b) for b in flips))
    marks = sorted(marks)
    truth = [(a, b) for i, a in enumerate(marks) for b in marks[i + 1 :] if (a ^ b).bit_count() <= 2]
    signed = lambda x: x - (1 << 64) if x >> 63 == 1 else x
    root = lambda pairs: stars(np.array([signed(a) for a, _ in pairs]), np.array([signed(b) for _, b in pairs]))
    df = spark.createDataFrame([(signed(m),) for m in marks], "fingerprint long")
    for paired in (64, 3):  # the second sends most groups through shared neighbours
        monkeypatch.setattr(simhash, "PAIRED", paired)
        found = [(r.node, r.other) for r in simhash.near_fingerprints(df, 2).collect()]
        assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in found)
        assert root(found) == root(truth)


def test_fingerprint_follows_its_definition(spark):
    texts = [None, "", "One", "a b c d A b c", "x y", "x  Y", "a b c d A b c"]
    found = simhash.near_duplicates(spark.createDataFrame([(i + 1, t, 0) for i, t in enumerate(texts)] + [(None, "one", 0)], "doc_id long, text string, component_id int")).collect()
    for row in found:
        words = ("one" if row.doc_id is None else texts[row.doc_id - 1] or "").lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert row.fingerprint == f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3, None: 3, 4: 4, 5: 5, 6: 5, 7: 4}


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "something else entirely here"), (None, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in simhash.keep_one_of_each(docs).collect()) == [0, 1, 3]


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(0, 30)), None if i % 7 == 0 else "big" if i % 2 else f"s{i % 5}", 1) for i in range(2000)] + [(9999, None, "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert found.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert (found.taken <= 2 * found["size"]).all() and len(found) == 2001
    by_source = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by_source.taken - by_source.target) <= 0.5).all()
    # Targets by repeated sharing: whatever exceeds a limit goes to the others by weight.
    names = sorted(n for n in by_source.index if isinstance(n, str))
    sizes = [int(by_source["size"][n]) for n in names] + [int(found[found.source.isna()]["size"].sum())]
    weights = [(3, 1, 2)[i % 3] for i in range(len(sizes))]
    targets, left, open_ = [0.0] * len(sizes), 1.5 * sum(sizes), set(range(len(sizes)))
    while left > 1e-6 and open_:
        total = sum(weights[i] for i in open_)
        for i in list(open_):
            targets[i] += left * weights[i] / total
        left = 0.0
        for i in list(open_):
            if targets[i] >= 2 * sizes[i]:
                left += targets[i] - 2 * sizes[i]
                targets[i] = 2.0 * sizes[i]
                open_.remove(i)
    assert np.allclose([by_source.target[n] for n in names], targets[:-1])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().where("count > 2").count() == 0


def test_language_model_scores(spark):
    rng = np.random.default_rng(2)
    words = ["the", "of", "stone", "Stones", "rain", "raining", "é!"]
    texts = [" ".join(rng.choice(words, int(rng.integers(1, 200)))) for _ in range(300)] + [None, "", " \n ", "never seen"]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)] + [(0, texts[0], 0.0)], "doc_id long, text string, score double").repartition(3)
    found = lm_score.score_texts(docs).collect()
    lowered = [(t or "").encode().translate(lm_score.LOWER).split() + [b""] for t in texts]
    counts = Counter(w for r in found if not r.held_out for w in lowered[r.doc_id])
    total, kinds = sum(counts.values()), len(counts)
    for r in found:
        own = lowered[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert abs(r.base_score - sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)) < 1e-6
        assert r.score < 0


def path_chance(counts: Counter, gram: bytes) -> float:
    """The chance of the last character of ``gram`` by the model's definition, from counts of all n-grams at full size."""
    weights = [counts]
    for _ in range(len(gram) - 1):
        weights.append(Counter(g[1:] for g in weights[-1]))
    chance = 1 / 256
    for size, weight in enumerate(reversed(weights), 1):
        arcs = {g: n for g, n in weight.items() if g[:-1] == gram[-size:-1]}
        if arcs:
            less = {g: lm_score.DISCOUNTS[min(n, 3) - 1] for g, n in arcs.items()}
            own = arcs.get(gram[-size:], 0) - less.get(gram[-size:], 0)
            chance = (own + sum(less.values()) * chance) / sum(arcs.values())
    return chance


def test_paths_are_a_distribution(spark):
    texts = [b"abra cadabra abra", b"cad", b""] * 3 + [b"abra " * 300]
    codes, starts, docs = lm_score.gram_uses(*lm_score.streams([t.split() for t in texts]))
    counts = dict(zip(codes.tolist(), np.diff(np.append(starts, len(docs))).tolist()))
    contexts = {g >> 8 for g in counts} | {int.from_bytes(b"zabra"), int.from_bytes(b"zzzzz")}
    grams = [(c << 8 | last, counts.get(c << 8 | last, 0)) for c in contexts for last in range(256)]
    found = {r.gram: 10**r.log for r in lm_score.path_logs(spark.createDataFrame(grams, "gram long, n long")).collect()}
    assert len(found) == len(grams)
    for c in contexts:
        assert abs(sum(found[c << 8 | last] for last in range(256)) - 1) < 1e-9


def test_scores_use_rare_contexts_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "PART_BYTES", 1 << 16)
    rng = np.random.default_rng(6)
    common = [" ".join(rng.choice(["stone", "rain", "wind", "sand"], 500)) for _ in range(600)]
    texts = common + ["quixotry vexes"] * 2 + ["quixotry", "", None] + [f"xstoneq {chr(945 + i)}rain windvex{i} sandston" for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in lm_score.score_texts(docs).collect()}
    assert len(found) == len(texts)
    grams = lambda text: [s[i : i + lm_score.ORDER] for s in [b"\n" * (lm_score.ORDER - 1) + b" ".join([*(text or "").encode().split(), b"\n"])] for i in range(len(s) - lm_score.ORDER + 1)]
    counts = Counter(g for i, t in enumerate(texts) if not found[i].held_out for g in grams(t))
    for i in (0, *range(600, len(texts))):
        chances = {g: path_chance(counts, g) for g in set(grams(texts[i]))}
        assert abs(found[i].score - sum(np.log10(chances[g]) for g in grams(texts[i]))) < 1e-6


def test_long_texts_are_read_in_stretches(monkeypatch):
    texts = [b"rain on stone " * 40, b"stone", b""]
    stream, at = lm_score.streams([t.split() for t in texts])
    codes = lm_score.gram_codes(stream, at).astype(np.int64)
    weight = {int(c): -1 - i / 7 for i, c in enumerate(np.unique(codes))}
    states = lm_score.automaton(np.array(list(weight)) + (lm_score.ORDER << lm_score.SIZE_BIT), np.array(list(weight.values())))
    sizes = np.diff(at) - (lm_score.ORDER - 1)
    expected = [sum(weight[c] for c in part.tolist()) for part in np.split(codes, np.cumsum(sizes)[:-1])]
    for stretch in (1 << 13, 50, 1):
        monkeypatch.setattr(lm_score, "STRETCH", stretch)
        assert np.allclose(lm_score.walk(stream, at, states), expected)


def test_rare_links_between_shards_are_audited():
    rng = np.random.default_rng(8)
    unit = lambda x: (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    vectors, queries = unit(rng.standard_normal((500, 16))), unit(rng.standard_normal((2000, 16)))
    ring = np.column_stack([np.roll(np.arange(500), 1), np.roll(np.arange(500), -1)])  # hard to search with a small beam
    twins = np.random.default_rng(9).permutation(2000)[256:276]  # not among the queries that the audit draws
    queries[twins] = vectors[100:120]
    found = small_world.audited(small_world.Graph(vectors, [ring], 0), queries, 0.93, 0.98)
    assert {(int(q), int(n)) for qs, ns in found for q, n in zip(qs, ns)} >= set(zip(twins.tolist(), range(100, 120)))


def test_embedding_links_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 16))
    rows = []
    for i in range(900):
        vector = centres[i % 60] + (0.08 if i % 60 < 30 else 0.9) * rng.standard_normal(16)
        rows.append((i, [float(x) for x in vector], i % 3 if i % 50 else None))
    rows += [(1000, rows[1][1], 1), (1001, [2 * x for x in rows[1][1]], 1), (1002, None, 1), (1003, [0.0] * 16, 1), (1004, [float("nan")] * 16, 1), (1005, [None, *[1.0] * 15], 1), (1006, [], 1)]
    found = {r.vec_id: r for r in embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    good = [r for r in rows if r[0] < 1002 and r[2] is not None]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    links = np.array([found[r[0]].n_links for r in good])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.98 * near.sum() > 0
    ids = np.array([r[0] for r in good])
    a, b = np.nonzero(near)
    roots = stars(ids[a], ids[b])
    assert np.mean([found[i].component_id == roots.get(i, i) for i in ids.tolist()]) > 0.99
    assert all(found[i].n_links == 0 and found[i].kept for i in (0, 1002, 1003, 1004, 1005, 1006))
    assert found[1000].component_id == found[1001].component_id == found[1].component_id


def test_mixed_documents_keep_their_columns_and_tell_equal_ids_apart(spark):
    rows = [(i, "w " * 10, "a" if i % 2 else "b", 1, "x", None) for i in range(40)] + [(1, "w " * 10, "b", 2, "y", 0.5), (None, None, None, 3, "z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, mixed string, again double")
    taken = {(r.doc_id, r.source): round(r.taken / r.size) for r in mixing.mix_sources(docs).collect() if r["size"]}
    found = mixing.mixed_documents(docs)
    assert found.columns == docs.columns
    assert Counter((r.doc_id, r.source) for r in found.collect()) == Counter({k: n for k, n in taken.items() if n})


def test_a_null_id_changes_no_other_vector(spark):
    near, far = [1.0, 0.0, 0.01], [0.0, 1.0, 0.0]
    rows = [(2**60 + 1, near, 1), (2**60 + 3, [1.0, 0.0, 0.02], 1), (2**60 + 5, far, 1)]
    schema = "vec_id long, embedding array<double>, label int"
    found = lambda more: {tuple(r) for r in embedding_dedup.link_embeddings(spark.createDataFrame(rows + more, schema)).collect() if r.vec_id is not None}
    alone = found([])
    assert alone == found([(None, [5.0, 1.0, 1.0], 1), (None, near, 1)])
    assert sum(r[1] for r in alone) == 2


def test_audit_finds_links_of_a_damaged_graph():
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((1500, 24)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = small_world.build(vectors)
    graph.layers[0] = np.where(rng.random(graph.layers[0].shape) < 0.8, -1, graph.layers[0])
    queries = small_world.beside(vectors, 0.93, 40, rng)
    truth = {(int(a), int(b)) for a, b in zip(*np.nonzero(queries @ vectors.T >= 0.93))}
    found = {(int(a), int(b)) for asked, nodes in small_world.audited(graph, queries, 0.93, 0.98) for a, b in zip(asked, nodes)}
    assert len(found & truth) >= 0.95 * len(truth)
