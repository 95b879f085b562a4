"""Hash trees, one-bit code search and phrase mining against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import ann, merkle, phrases

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, at int, hash string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_manifest_matches_plain_trees(spark):
    rng = random.Random(8)
    ids = [*range(-40, 500), *rng.sample(range(-(2**63), 2**63, 2**40), 60), None, None, 7, 7, 8]
    sources = [None, "", "a", "b", "é", "𝔸", "￿", *(f"host{i}" for i in range(30))]
    weights = [3, 1, 300, 40, 5, 1, 1, *[1] * 30]
    rows = [(i, rng.choices(sources, weights)[0], rng.choice(["en", None]), 3, rng.choice([None, "", f"Text é {i}"]), "x", 1, "y") for i in ids]
    rows += rows[:2]
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append((row[0] is not None, row[0] or 0, leaf(row)))
    subroots = {source: root([own[2] for own in sorted(leaves)]) for source, leaves in trees.items()}
    top = root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])

    received = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    manifest = merkle.build_manifest(spark.createDataFrame(rows, DOCS).repartition(5), received)
    found = manifest.withColumn("led_to", merkle.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "arrived", merkle.folded(F.col("received_leaf"), F.col("proof"))).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot) for r in found) == Counter((row[0], leaf(row), subroots[row[1]]) for row in rows)
    changed = Counter(row[0] for row in rows if row[0] is not None and row[0] % 2 == 0 and row[4] is not None)
    assert {r.root for r in found} == {r.led_to for r in found} == {top}
    assert Counter(r.doc_id for r in found if r.arrived != top) == changed


def test_manifest_of_one_row_and_of_none(spark):
    row = (None, None, None, None, None, "x", 1, "y")
    one = merkle.build_manifest(spark.createDataFrame([row], DOCS)).first()
    assert one.leaf == one.subroot == one.root == sha("-----") and one.proof == []
    assert merkle.build_manifest(spark.createDataFrame([], DOCS)).count() == 0


def test_neighbours_are_exact_scores_with_high_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 24)).round(3)
    vectors[300:600] = vectors[300]  # a third are copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [None] * 24), (1003, [float("nan")] * 24), (1004, [float("inf")] * 24), (None, [1.0] * 24), (1020, [2.0])]
    data = spark.createDataFrame([*rows, rows[20], *((i, v, "x") for i, v in odd)], "vec_id long, embedding array<double>, score string")
    found = defaultdict(list)
    for r in ann.nearest(data, F.col("vec_id") % 20 == 0, query_block=20, slice_rows=200).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    usable = {i: v for i, v, _ in rows} | {1020: [2.0] + [0.0] * 23}
    assert set(found) == {i for i in usable if i % 20 == 0}
    hits = total = 0
    for query, got in found.items():
        scores = {i: float(np.dot(usable[query], v)) for i, v in usable.items() if i != query}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:20]
        assert len(got) == 20 and all(abs(scores[i] - s) < 1e-9 for i, s in got)
        hits, total = hits + len({i for i, _ in got} & set(best)), total + 20
    assert hits >= 0.97 * total
    assert ann.nearest(data.where("vec_id is null"), F.lit(True)).count() == 0
    assert ann.nearest(data.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def plain_collocations(rows: list[tuple], threshold: int, top: int) -> set[tuple]:
    counts, words = defaultdict(Counter), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i : i + k]) for k in range(1, 5) for i in range(len(own) - k + 1))
    want = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= threshold}
        outer: dict = defaultdict(int)
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    outer[p[i : i + k]] = max(outer[p[i : i + k]], a)
        ranked = []
        for p, a in often.items():
            if len(p) > 1 and 100 * outer[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            want.add((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return want


def test_collocations_match_a_plain_count(spark):
    rng = random.Random(6)
    vocabulary = [*"abcdefgh", "É", "é", "x’y", "日本"]
    phrase = lambda: rng.choice(["New York City", "new\t york", "a b, c", "of the", "\n", "state of the art"])
    text = lambda: " ".join(rng.choice([phrase(), rng.choice(vocabulary)]) for _ in range(rng.randrange(60)))
    rows = [(i, rng.choice(["en", "en", "de", None]), text()) for i in range(150)]
    rows += [(150, "en", None), (151, None, ""), (152, "fr", " \t\n"), (153, "en", "la " * 3000), rows[0], (154, "de", " " * 3_000_000 + "a b")]
    data = spark.createDataFrame(rows, "rank long, lang string, text string").repartition(4)
    found = phrases.collocations(data, threshold=10, top=40, shards=3)
    assert {tuple(r) for r in found.collect()} == plain_collocations(rows, 10, 40)
    assert phrases.collocations(data.where("rank < 0"), shards=2).count() == 0
