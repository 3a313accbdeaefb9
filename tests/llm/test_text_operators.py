"""The text operators against plain-Python versions, on small rows with odd ones among them.

All texts, addresses and numbers are made up for the tests.
"""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablesmith.llm import (
    decontamination, host_rules, near_duplicates, quality_classifier,
    repeated_passages, source_mixing, token_counts, token_files, web_archive,
)
from tablesmith.llm.common import new_folder
from tablesmith.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")
WORDS = [f"word{i}" for i in range(400)]
PASSAGE = " ".join(WORDS[100:170])
TEXTS = [
    " ".join(WORDS[:90]), " ".join(WORDS[:90]), " ".join(WORDS[:89]) + " other", None, "", " \n\t ", "One two",
    f"{' '.join(WORDS[200:230])} {PASSAGE} {' '.join(WORDS[230:240])}",
    f"{' '.join(WORDS[240:280])}\n{PASSAGE}\n\nlast line", f"{PASSAGE} {PASSAGE}", "same line\n" * 40,
    "é😀 ünï " * 30, "x" * 30_000, " ".join(WORDS * 20), "# $ % & | < > *",
]
DOCS = "doc_id long, text string, source string, n_words string, kept int, id int"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, None if i == 5 else f"s{i % 2}", "x", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return WORD.findall(text or "")


def test_quality_rules_count_like_plain_python(docs, none):
    got = host_rules.judge(docs, {"doc_id": F.col("doc_id")}).collect()
    for r in got:
        text = TEXTS[r.doc_id] or ""
        w = words(text)
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {i + k for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
    assert len(got) == len(TEXTS)
    assert host_rules.keep_good(docs).columns == docs.columns
    assert host_rules.keep_good(none).count() == 0


def test_bad_hosts_tighten_the_rules(spark):
    fair = " ".join(WORDS[:25])  # passes the base rules, but not the strict ones
    rows = [(i, "too short", "bad") for i in range(50)] + [(100, fair, "bad"), (101, fair, "good"), (102, " ".join(WORDS), "bad")]
    rows += [(200 + i, " ".join(WORDS), "good") for i in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in host_rules.keep_good(df).collect()}
    assert kept == {101, 102, *range(200, 250)}


def test_prior_is_weak_only_if_hosts_differ():
    assert host_rules.beta_prior(0, 0, 0, 0, 0) == (0.0, 1.0)
    mean, weight = host_rules.beta_prior(2, 200, 100, 2 * 100**2, 100.0)  # one host fails always, one never
    assert mean == 0.5 and weight < 0.1
    mean, weight = host_rules.beta_prior(2, 200, 100, 2 * 100**2, 50.0)  # both fail half the time
    assert weight >= 100


def plain_fingerprint(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicate_groups(docs, none):
    got = {r.id: r for r in near_duplicates.near_duplicate_groups(docs, shingle_words=3, max_bits=2).collect()}
    fps = [plain_fingerprint(t) for t in TEXTS]
    assert [got[i].fp % 2**64 for i in range(len(TEXTS))] == fps
    for i in range(len(TEXTS)):
        group, size = {i}, 0
        while size < len(group):
            size = len(group)
            group |= {j for j in range(len(fps)) for k in group if (fps[j] ^ fps[k]).bit_count() <= 2}
        assert got[i].component_id == min(group)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    kept = near_duplicates.keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in got.values()})


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", 32)
    rng = np.random.default_rng(1)
    centre = 0x0123456789ABCDEF
    fps = {centre} | {centre ^ sum(1 << int(b) for b in rng.choice(64, 6, False) if b > 40) for _ in range(500)}
    fps |= {int(x) for x in rng.integers(0, 2**63, 50)}
    df = spark.createDataFrame([(near_duplicates._signed(f),) for f in fps], "fp long")
    roots = {r.node: r.root for r in connected_components(near_duplicates.links(df, 2)).collect()}
    parent = {f: f for f in fps}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for f in fps:
        for g in fps:
            if (f ^ g).bit_count() <= 2:
                parent[find(f)] = find(g)
    expected = Counter(Counter(map(find, fps)).values())
    alone = len(fps) - len(roots)
    assert Counter(Counter(roots.values()).values()) + Counter({1: alone}) == expected


def test_repeated_passages(docs, none):
    w = [words(t) for t in TEXTS]
    first = {}
    for i, x in enumerate(w):
        for k in range(len(x) - 49):
            first.setdefault(tuple(x[k : k + 50]), i)
    got = {r.id: r for r in repeated_passages.remove_repeats(docs).collect()}
    for i, x in enumerate(w):
        gone = {k + j for k in range(len(x) - 49) if first[tuple(x[k : k + 50])] < i for j in range(50)}
        kept = " ".join(x for k, x in enumerate(x) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(x), len(gone))
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert repeated_passages.remove_repeats(none).count() == 0


def test_benchmark_items_are_found(spark, docs, none):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, " ".join(WORDS[300:340])), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, items)
    assert {(r.id, r.item_id) for r in found.collect()} == {(7, 1), (8, 1), (9, 1), (13, 1), (13, 2)}
    changed = PASSAGE.replace("word135", "changed")
    near = spark.createDataFrame([(1, f"start {changed} end"), (2, " ".join(WORDS[100:130]))], "doc_id long, text string")
    assert [(r.id, r.item_id, r.first_word) for r in decontamination.find_benchmark_items(near, items).collect()] == [(1, 1, 1)]
    assert decontamination.find_benchmark_items(none, items).count() == 0
    assert decontamination.without_benchmark(docs, items.where("false")).count() == len(TEXTS)


def test_foreign_words_after_a_cut_item_hide_nothing():
    for k in range(20):
        item = [f"item{k}x{i}" for i in range(204)]  # 200 shingles, of which the text holds 180
        known = decontamination.Benchmark([(k, " ".join(item))], 5, 20)
        text = " ".join([*item[:184], *(f"foreign{i}" for i in range(300))])
        assert [m[:3] for m in known.search(text, 0.8)] == [(k, 180 / 220, 0)]


def test_texts_shorter_than_an_item_are_compared_whole():
    known = decontamination.Benchmark([(1, " ".join(WORDS[:38]))], 5, 20)
    assert known.search(" ".join(WORDS[:37]), 0.8) == [(1, 33 / 34, 0, 37)]
    assert known.search(" ".join(WORDS[:31]), 0.8) == [] and known.search("word1", 0.8) == []


def test_token_counts_fill_a_cache(spark, docs, none):
    import sentencepiece

    model = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    cache = new_folder(spark, "cache")
    expected = {(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(TEXTS)}
    for _ in range(2):
        assert {tuple(r) for r in token_counts.count_tokens(docs, model, cache).collect()} == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})
    assert token_counts.count_tokens(none, model, cache).count() == 0


def test_token_files_round_trip(docs, none):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, []
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.written_and_read(docs).collect()) == expected
    assert token_files.written_and_read(none).count() == 0


@pytest.mark.parametrize("text", ["A<|ENDOFTEXT|>b", "A <|endoftext|> b", "ΑΣ ΟΔΟΣ", "tab\tand\x1cmore", "İstanbul'S é", "İ$,! x.'s é! b... c$."])
def test_words_encode_like_whole_texts(text):
    tokenizer = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
    encoder = token_files.WordEncoder(tokenizer, "<u2")
    assert encoder.by_word and encoder.encode(text) == encoder._ids([text])[0]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a", "<p>é"), (2, None, "<p>é"), (3, "http://c", None), (4, "http://d", "WARC/1.1")],
                                  "page_id long, url string, html string")
    path = new_folder(spark, "archive")
    web_archive.write_pages(pages, path)
    got = {r.record_id: r for r in web_archive.read_archives(spark, path).collect()}
    first, original = got["<urn:page:1>"], got["<urn:page:2>"]
    digest = base64.b32encode(hashlib.sha1("<p>é".encode()).digest()).decode()
    assert (first.kind, first.refers_to, first.payload_bytes, first.payload_digest) == ("revisit", "<urn:page:2>", 5, digest)
    assert original.kind == "response" and bytes(original.payload).decode() == "<p>é"
    assert len(got) == 4 and got["<urn:page:3>"].payload_bytes == 0


def test_archives_of_other_writers_are_read(spark, tmp_path):
    record = web_archive._record("response", "1", "http://a", b"page", None, "2024-01-01T00:00:00Z")
    plain = zlib.decompress(record, 31)
    folder = tmp_path / "crawl" / "day1"
    folder.mkdir(parents=True)
    (tmp_path / "crawl" / "a.warc.gz").write_bytes(record)
    (folder / "b.warc").write_bytes(re.sub(rb"WARC-Payload-Digest: .*\r\n", b"", plain))
    (folder / "c.warc").write_bytes(re.sub(rb"sha1:\w+", b"sha1:" + b"A" * 32, plain))  # deliberately wrong digest
    got = web_archive.read_archives(spark, str(tmp_path / "crawl")).collect()
    assert {(r.file.rsplit("/", 1)[1], r.kind, r.payload and bytes(r.payload)) for r in got} == {
        ("a.warc.gz", "response", b"page"), ("b.warc", "response", b"page"), ("c.warc", "gap", None)
    }


def test_damaged_archives_are_salvaged():
    records = [web_archive._record("response", str(i), "u", b"page %d" % i * 50, None, "2024-01-01T00:00:00Z") for i in range(4)]
    damaged = bytearray(b"".join(records))
    at = len(records[0]) + len(records[1]) // 2
    damaged[at : at + 4] = b"\xff\xff\xff\xff"  # deliberate damage to the second record
    found = list(web_archive.salvage(bytes(damaged) + b"junk"))
    assert [r["record_id"] for r in found if r["kind"] != web_archive.GAP] == ["<urn:page:0>", "<urn:page:2>", "<urn:page:3>"]
    gaps = [(r["offset"], r["length"]) for r in found if r["kind"] == web_archive.GAP]
    assert gaps == [(len(records[0]), len(records[1])), (len(damaged), 4)]


def test_sources_reach_their_weights(spark, docs, none):
    rows = [(i, "ten chars!", "big" if i % 10 else "small") for i in range(20_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {r.source: r["count"] for r in source_mixing.mix(df, {"big": 1, "small": 3}).groupBy("source").count().collect()}
    assert sizes["small"] == pytest.approx(15_000, rel=0.05) and sizes["big"] == pytest.approx(5_000, rel=0.05)
    # At a mean of 7.5 copies, counts vary as in a Poisson distribution.
    copies = source_mixing.mix(df, {"small": 3, "big": 1}).where("source = 'small'").groupBy("doc_id").count()
    mean, variance = copies.agg(F.avg("count"), F.variance("count")).first()
    assert mean == pytest.approx(7.5, rel=0.05) and variance == pytest.approx(7.5, rel=0.15)
    assert source_mixing.mix(docs).columns == docs.columns and source_mixing.mix(none).count() == 0


def test_grades_on_held_out_documents():
    rng = np.random.default_rng(3)
    marks = [["awful", "nasty"], ["meh"], ["fine"]]
    grades = rng.integers(0, 3, 900)
    texts = [" ".join([*rng.choice(WORDS, 30), *marks[g]]) for g in grades]
    model = quality_classifier.fit([quality_classifier.features(t, 14) for t in texts[:600]], grades[:600], 3, 14)
    reaching = model.reaching(texts[600:])
    assert np.mean(np.round(reaching.sum(axis=1)) == grades[600:]) > 0.95
    assert (reaching[:, 0] >= reaching[:, 1]).all() and model.reaching([""]).shape == (1, 2)
