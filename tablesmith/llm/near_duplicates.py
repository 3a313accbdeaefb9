"""Near-duplicate documents by SimHash, with pigeonring filtering of candidate pairs.

A fingerprint's 64 bits are dealt to the segments of a ring. If two fingerprints differ in at
most r bits, then from some segment on, every chain of l segments differs in at most
``l * r / m`` bits, m being the number of segments. With m = 3r + 1 the first three segments of
such a chain must be equal, so they serve as the key under which candidates meet; longer chains
are held against their budgets before the full distance is taken.

Where many fingerprints share a key, the bits they don't share yet are dealt to a new ring and
the fingerprints meet again under longer keys. After a few rings so few bits are free that a
key can only hold a bounded number of distinct fingerprints. No candidate is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.common import staged
from tablesmith.llm.components import connected_components
from tablesmith.session import read_table

#: Most fingerprints that may meet under one key before longer keys are used.
BUCKET = 1024
_BITS = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash over the XXH64 of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and a shorter text is
    one shingle. A bit is set if it is set in over half of the hashes, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(_BITS, np.int64)
    for i in range(0, n, 1 << 14):  # a block at a time, so that a long text needs little memory
        block = hashes[i : i + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, id: str, text: str, shingle_words: int) -> DataFrame:
    """(id, fp) for each row; fp holds the fingerprint's bits as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in b["text"]], np.uint64)
            yield pd.DataFrame({"id": b["id"], "fp": fps.view(np.int64)})

    rows = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInPandas(run, "id long, fp long")


def _signed(mask: int) -> int:
    return mask - (1 << _BITS) if mask >> (_BITS - 1) else mask


def ring(fixed: int, max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each segment of a ring over the bits not in ``fixed``: the mask of the key that starts
    there, and the longer chains as (mask, most differing bits)."""
    free = [b for b in range(_BITS) if not fixed >> b & 1]
    m = 3 * max_bits + 1
    segments = [sum(1 << b for b in free[i * len(free) // m : (i + 1) * len(free) // m]) for i in range(m)]
    out = []
    for i in range(m):
        chain, chains = 0, []
        for length in range(1, m + 1):
            chain |= segments[(i + length - 1) % m]
            if length == 3:
                key = fixed | chain
            elif length > 3:
                chains.append((chain, length * max_bits // m))
        out.append((key, chains))
    return out


def links_within(members: np.ndarray, chains: list[tuple[int, int]], max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among ``members`` by steps of ``max_bits`` bits.

    Each step goes from one reached fingerprint to all not yet reached, so that a group of n
    gives n - 1 links at most.
    """
    links, left = [], members
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            x = todo.pop()  # a numpy scalar, as are all in todo
            diff, near = left ^ x, np.ones(len(left), bool)
            for mask, budget in chains:
                near &= np.bitwise_count(diff & np.uint64(mask)) <= budget
            near[near] = np.bitwise_count(diff[near]) <= max_bits
            todo += list(left[near])
            links += [(x, y) for y in left[near]]
            left = left[~near]
    return links


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints (column fp) that connect all within ``max_bits``."""
    if max_bits == 0:
        return distinct.selectExpr("fp as a", "fp as b").where("false")
    rings, found = [ring(0, max_bits)], []
    rows = distinct.select("fp", F.lit(0).alias("ring"))
    while True:
        keyed = rows.select("fp", F.explode(F.get(_keys(rings), F.col("ring"))).alias("k")).select("fp", "k.*")
        sizes = keyed.groupBy("part", "key").count().where("count > 1")
        met = staged(keyed.join(sizes, ["part", "key"]), "fingerprint-keys")
        flat = [entry for of in rings for entry in of]
        free = max(_BITS - key.bit_count() for key, _ in flat)
        last = 1 << free <= 8 * BUCKET
        small = met if last else met.where(F.col("count") <= BUCKET)
        found.append(_linked(small, [chains for _, chains in flat], max_bits))
        rows = met.where(F.col("count") > BUCKET).select("fp", F.col("part").alias("ring"))
        if last or rows.isEmpty():
            break
        rings = [ring(key, max_bits) for key, _ in flat]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _keys(rings: list[list[tuple[int, list]]]) -> Column:
    """Per ring, the keys of fingerprint fp, each with the number of its start over all rings."""
    masks = F.array(*[F.array(*[F.lit(_signed(key)) for key, _ in of]) for of in rings])
    return F.transform(
        masks,
        lambda of, r: F.transform(
            of, lambda mask, i: F.struct((r * len(rings[0]) + i).alias("part"), F.col("fp").bitwiseAND(mask).alias("key"))
        ),
    )


def _linked(met: DataFrame, chains: list, max_bits: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            pairs = []
            for part, fps in zip(b["part"], b["fps"]):
                pairs += links_within(np.array(fps, np.int64).view(np.uint64), chains[part], max_bits)
            yield pd.DataFrame(np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    groups = met.groupBy("part", "key").agg(F.collect_list("fp").alias("fps"))
    return groups.select("part", "fps").mapInPandas(run, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, max_bits: int = 3,
) -> DataFrame:
    """(id, fp, component_id) for each row: its fingerprint and the smallest id in its group.

    Two rows are in one group if steps of at most ``max_bits`` differing bits lead from one to
    the other. NULL and empty texts have fingerprint zero, which links like any other. A row
    without an id gets a group like the rest but never names one; a group without any id has a
    NULL component_id. Repeated rows stay repeated.
    """
    fps = staged(fingerprints(docs, id, text, shingle_words), "fingerprints")
    distinct = staged(fps.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(firsts, "root").select("fp", "component_id")
    return fps.join(groups, "fp").select("id", "fp", "component_id")


def document_groups(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 2 bits."""
    found = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group.

    Rows that repeat a doc_id count as one document. Documents without an id can't be told from
    each other and all stay.
    """
    named = docs.where("doc_id is not null")
    found = near_duplicate_groups(named, shingle_words=shingle_words, max_bits=max_bits)
    copies = found.where("id != component_id").select(F.col("id").alias("doc_id"))
    kept = named.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.union(docs.where("doc_id is null"))
