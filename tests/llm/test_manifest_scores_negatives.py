"""The dataset manifest, language model and hard negatives against plain-Python versions.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.llm import dataset_manifest, hard_negatives, language_model

DOCS = "doc_id long, source string, lang string, n_chars int, text string, leaf int, path string, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle(leaves):
    """Root of a tree over eight nodes at a time, and each leaf's siblings on the way up."""
    nodes, below, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for j in run:
                for leaf in below[j]:
                    paths[leaf] += [nodes[k] for k in run if k != j]
        nodes, below = [sha(*[nodes[k] for k in r]) for r in runs], [sum((below[k] for k in r), []) for r in runs]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree_and_tells_changed_rows(spark):
    langs = ["en"] * 70 + ["fr"] * 9 + [None] * 8 + ["de", "é"]
    rows = [(i, None if i % 5 else f"s{i}", lang, i, ["Ä text", None, ""][i % 3]) for i, lang in enumerate(langs)]
    df = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], DOCS)
    received = F.when(F.col("doc_id") == 3, "other").otherwise(F.col("text"))
    fields = [received if f == "text" else F.col(f) for f in dataset_manifest.FIELDS]
    got = dataset_manifest.manifest(df, {"doc_id": F.col("doc_id"), "received": dataset_manifest.row_digest(*fields)})
    got = got.select("*", dataset_manifest.proof_digest().alias("proof"), dataset_manifest.folded("received").alias("folded")).collect()

    leaf = lambda r: sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r])
    trees = {k: merkle([leaf(r) for r in rows if r[2] == k]) for k in [None, "de", "en", "fr", "é"]}
    root, above = merkle([t[0] for t in trees.values()])
    expected = {}
    for (lang, (subroot, paths)), up in zip(trees.items(), above):
        for r, path in zip([r for r in rows if r[2] == lang], paths):
            expected[r[0]] = (leaf(r), subroot, root, sha(*path, *up))
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in got} == expected
    assert [r.doc_id for r in got if r.folded != r.root] == [3]


def test_manifest_of_repeated_rows_without_ids_and_of_none(spark):
    df = spark.createDataFrame([(None, "s", "en", 1, "a", 1, "x", "y")] * 20, DOCS)
    got = dataset_manifest.manifest(df, {"id": F.col("doc_id")})
    assert got.where(dataset_manifest.folded("leaf") == F.col("root")).count() == 20
    assert dataset_manifest.manifest(df.limit(0), {"id": F.col("doc_id")}).count() == 0


def test_text_scores_equal_plain_python(spark):
    rng = np.random.default_rng(1)
    words = [f"w{min(int(x), 300)}" for x in rng.zipf(1.3, 6000)]
    texts = [" ".join(words[i * 20 : i * 20 + 20]) for i in range(300)] + [None, "", "NEW words É", words[0].upper()]
    df = spark.createDataFrame([(i, t, i % 5 != 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, learn boolean, score string")
    got = {r.id: r for r in language_model.scored(df, F.col("learn")).collect()}
    tokens = [[w.lower() if w.isascii() else w for w in (t or "").split()] + ["\n"] for t in texts]
    learned = [t for i, t in enumerate(tokens) if i % 5 != 1]
    counts, n = Counter(w for t in learned for w in t), sum(map(len, learned))
    pairs = Counter(p for t in learned for p in zip(["\n", *t], t))
    for i, t in enumerate(tokens):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in counts for w in t), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in t))
    # The mixture lies between the likeliest and the least likely of its estimates.
    for i, t in enumerate(tokens):
        parts = [[pairs[p] / max(counts[p[0]], 1), counts[p[1]] / n, 1 / (len(counts) + 1)] for p in zip(["\n", *t], t)]
        assert sum(math.log10(min(x for x in p if x)) for p in parts) - 3 * len(t) < got[i].score < sum(math.log10(max(p)) for p in parts)
    held = [i for i in range(300) if i % 5 == 1]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held) - 5


def test_mixture_weights_are_found_again():
    rng = np.random.default_rng(0)
    estimates = rng.dirichlet([0.3] * 50, 3)
    drawn = rng.choice(50, 200_000, p=np.array([0.6, 0.3, 0.1]) @ estimates)
    weights = language_model.mixture_weights(np.full(50, 7), np.bincount(drawn, minlength=50).astype(float), estimates)
    assert np.allclose(weights[7], [0.6, 0.3, 0.1], atol=0.02) and weights[0, 0] == 0 and np.allclose(weights.sum(axis=1), 1)


def test_scores_of_nothing_and_with_nothing_learned(spark):
    df = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    assert language_model.scored(df.limit(0), F.lit(True)).count() == 0
    got = language_model.scored(df, F.lit(False)).collect()
    assert len(got) == 3 and all(r.n_known == r.train_tokens == 0 and r.base_score == 0 for r in got)


def mined(rows, every):
    out = set()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for i, label, v in rows:
        if i % every:
            continue
        ranked = sorted(((-score(v, w), j, m) for j, m, w in rows))
        for p, j, _ in [x for x in ranked if x[2] == label and x[1] != i][:5]:
            window = [x for x in ranked if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:10]
            out |= {(i, j, rank + 1, k, -p, -s) for rank, (s, k, _) in enumerate(window)}
    return out


@pytest.mark.parametrize("dims,block", [(3, 20), (20, 64)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, dims, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(6, dims))
    rows = [(i, int(i % 4), (centres[i % 6] + 0.3 * rng.normal(size=dims)).round(1).tolist()) for i in range(600)]
    rows += [(1000 + i, 0, rows[0][2]) for i in range(50)]  # one very common vector
    odd = [(2001, None, [1.0] * dims), (2002, 1, None), (2003, 1, [None] + [1.0] * (dims - 1)), (2004, 1, [float("nan")] * dims), (None, 1, [1.0] * dims)]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x"))
    got = hard_negatives.hard_negatives(df, lambda id: id % 30 == 0).collect()
    whole = [(i, m, [math.floor(256 * x) for x in v]) for i, m, v in rows]
    assert Counter(map(tuple, got)) == Counter(mined(whole, 30))
    assert hard_negatives.hard_negatives(df.limit(0), lambda id: id % 30 == 0).count() == 0


def test_bounds_narrow_what_is_read():
    import pandas as pd

    lo, hi = np.array([[0, 0], [90, 90], [-50, -50]]), np.array([[10, 10], [99, 99], [-40, -40]])
    zones = hard_negatives.Zones(pd.DataFrame({
        "block": range(3), "label": 1, "n": 50, "lo": [r.tobytes() for r in lo], "hi": [r.tobytes() for r in hi]}), 2)
    least, greatest = zones.bounds(np.array([[1, 2]]))
    assert zones.reach(least[0], greatest[0], np.ones(3, bool), -1000, 1000, 10).tolist() == [False, True, False]
    assert zones.reach(least[0], greatest[0], np.ones(3, bool), -1000, 100, 10).tolist() == [True, False, False]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hard_negatives.hilbert_keys(grid, 3)
    path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert len(set(keys)) == len(grid) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
