"""Benchmark search, source mixing and the whole corpus pipeline against plain Python. All texts are made up."""

import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from tablesmith.llm import decontamination, source_mixing, token_counts
from tablesmith.llm.common import new_folder

WORDS = [f"word{i}" for i in range(500)]


def shingles(words, k=5):
    return Counter(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))) if words else Counter()


def similarity(a, b):
    return (a & b).total() / (a | b).total()


def test_benchmark_search_equals_a_comparison_of_every_window():
    rng = random.Random(11)
    items = [rng.choices(WORDS, k=rng.choice([3, 5, 12, 30, 30, 30, 60])) for _ in range(60)]
    items += [items[0], ["same"] * 30, items[4][:15] * 2]  # equal items, and items that repeat themselves
    known = decontamination.Benchmark([(i, " ".join(w)) for i, w in enumerate(items)], 5, 20)
    found = 0
    for n in range(300):
        words = list(rng.choice(items))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice([*WORDS, "foreign"])
        text = rng.choices(WORDS, k=rng.randrange(12)) + words[rng.randrange(3) :] + rng.choices(WORDS, k=rng.randrange(12))
        text += rng.choice(items) if n % 3 == 0 else []
        expected = {}
        for i, item in enumerate(items):
            size = min(len(text), len(item))
            if size >= min(5, len(item)):
                k = min(5, len(item))
                best = max(similarity(shingles(text[a : a + size], k), shingles(item, k)) for a in range(len(text) - size + 1))
                if best >= 0.8:
                    expected[i] = best
        got = known.search(" ".join(text), 0.8)
        assert {i: s for i, s, _, _ in got} == pytest.approx(expected)
        for i, s, first, size in got:
            k = min(5, len(items[i]))
            assert similarity(shingles(text[first : first + size], k), shingles(items[i], k)) == pytest.approx(s)
        found += len(got)
    assert found > 100


def test_rows_without_an_id_are_cleaned_too(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK", 200)  # several blocks of items
    items = [(i, " ".join(WORDS[20 * i : 20 * i + 20])) for i in range(6)]
    docs = spark.createDataFrame([(None, items[1][1]), (None, "clean"), (1, items[5][1] + " end"), (2, None), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert [tuple(r) for r in decontamination.without_benchmark(docs, benchmark).collect()] == [(None, "clean"), (2, None), (2, None)]
    assert sorted((r.id or 0, r.item_id) for r in decontamination.find_benchmark_items(docs, benchmark).collect()) == [(0, 1), (1, 5)]


def plain_copies(rate, id, seed=0):
    """How often a document occurs: the Poisson distribution inverted at points that its hashes give."""
    copies = 0
    for i in range(int(rate // source_mixing.STEP) + 1):
        mean = min(source_mixing.STEP, rate - i * source_mixing.STEP)
        h = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42)
        for value, size in ((id, 8), (i, 4)):
            h = xxhash.xxh64_intdigest(value.to_bytes(size, "little"), h)
        point = (h - 2**64 if h >= 2**63 else h) / 2**64 + 0.5
        k, p = 0, math.exp(-mean)
        total = p
        while total <= point and k < 100:
            k += 1
            p *= mean / k
            total += p
        copies += k
    return copies


@pytest.mark.parametrize("draws", [2, 1024])
def test_mixture_equals_plain_python(spark, monkeypatch, draws):
    monkeypatch.setattr(source_mixing, "DRAWS", draws)
    rows = [(i, "ten chars!", "big") for i in range(1, 400)] + [(1000, "tiny", "small"), (1001, "x" * 300, "middle"), (1002, None, "empty")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text or "")
    got = Counter(r.doc_id for r in source_mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect())
    total = sum(sizes.values())
    expected = {i: plain_copies(total / 3 / sizes[s], i) for i, _, s in rows if sizes[s]}
    assert got == {i: n for i, n in expected.items() if n} and got[1000] > 200


def test_texts_that_normalise_alike_are_encoded_once(spark):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as models

    spec = models.ModelProto()
    spec.ParseFromString((Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes())
    spec.normalizer_spec.remove_extra_whitespaces = True
    model, texts = spec.SerializeToString(), ["two  words", " two words ", "two words", "other", None, "  "]
    library, cache = sentencepiece.SentencePieceProcessor(model_proto=model), new_folder(spark, "cache")
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.id: r.n_tokens for r in token_counts.count_tokens(docs, model, cache).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    assert spark.read.parquet(cache).count() == 3


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    clean = {i: " ".join(rng.choices(WORDS, k=120)) for i in range(40)}
    item = " ".join(rng.choices(WORDS, k=40))
    texts = clean | {100: clean[3], 101: clean[4].upper(), 102: "too short", 103: f"{clean[5][:200]} {item} {clean[6][:200]}", 104: None, 105: ""}
    docs = [(i, t, f"s{i % 2}", "en", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: r.start)

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, copies = 0, Counter()
    for r in rows:
        ids = library.encode(clean[r.doc_id], add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
        copies[r.doc_id] += 1
    # Sources of nearly equal size keep about one copy of each document.
    half = {s: sum(len(clean[i]) for i in clean if i % 2 == s) for s in (0, 1)}
    assert copies == {i: n for i in clean if (n := plain_copies(sum(half.values()) / 2 / half[i % 2], i))}
