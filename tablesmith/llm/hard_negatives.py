"""Hard negatives for embedding models: near rows of other labels, within a window of scores.

Rows are sorted by label and along a Hilbert curve through their vectors, and stored as Parquet
blocks of neighbours. A zone map has the least and greatest value of each dimension in each block.
From it, interval arithmetic bounds the score that any row of a block can have with an anchor. An
anchor reads only blocks whose bounds reach what it still looks for: first its positives, then the
rows whose scores lie in the window that each positive sets.

The bounds never exclude a row that belongs to the result, so it is that of a full comparison. The
number of blocks is limited, as blocks grow with the table; so the zone map that every task gets has
a fixed greatest size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.llm.common import staged

#: Rows of a block, unless the table would then have more than MOST_BLOCKS blocks.
BLOCK = 4096
MOST_BLOCKS = 20_000
#: Anchors that meet a block together.
GROUP = 256
_BLOCKS = "block long, label long, n long, lo binary, hi binary, ids binary, vectors binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place of each row of ``cells`` on the Hilbert curve, as bytes that sort like it.

    Cells are whole numbers below ``2 ** bits``, one column for each dimension. Coordinates are
    turned into the curve's own by undoing its rotations and Gray code, from the highest bit down.
    """
    x, n = cells.astype(np.uint32).T.copy(), cells.shape[1]
    for bit in range(bits - 1, 0, -1):
        q = np.uint32(1 << bit)
        for i in range(n):
            low = q - np.uint32(1)
            swap = np.where(x[i] & q, np.uint32(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & q, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] >> np.uint32(bit) & np.uint32(1), np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= flip
    planes = [x >> np.uint32(bit) & np.uint32(1) for bit in range(bits - 1, -1, -1)]
    packed = np.packbits(np.concatenate(planes).astype(np.uint8), axis=0)
    return [row.tobytes() for row in np.ascontiguousarray(packed.T)]


def quantised(rows: DataFrame, id: str, label: str, vector: str, scale: int) -> DataFrame:
    """(id, label, q) of each row that has a label and a vector of finite numbers."""
    v = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    known = rows.where(F.col(f"`{label}`").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = F.transform(v, lambda x: F.floor(x * scale).cast("long"))
    out = known.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), whole.alias("q"))
    return out.where("id is not null").groupBy("id").agg(F.min(F.struct("label", "q")).alias("row")).select("id", "row.*")


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    out = np.zeros((len(vectors), dims), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _blocks(rows: DataFrame, dims: int, largest: int, size: int) -> DataFrame:
    """``rows`` in blocks of at most ``size`` neighbours on the curve, all of one label."""
    cells = 4 if dims > 8 else 256  # a curve through many dimensions has many cells anyway
    bits = cells.bit_length() - 1

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            place = (_matrix(b["q"], dims) + largest) * cells // (2 * largest + 1)
            yield b.assign(place=hilbert_keys(place, bits))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        block, label, waiting = TaskContext.get().partitionId() << 32, None, []

        def row():
            ids, q = np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting])
            zone = [q.min(axis=0).tobytes(), q.max(axis=0).tobytes()]
            return pd.DataFrame([(block, label, len(ids), *zone, ids.tobytes(), q.tobytes())], columns=_names(_BLOCKS))

        for b in batches:
            for its, part in b.groupby("label", sort=True):
                ids, q = part["id"].to_numpy(np.int64), _matrix(part["q"], dims)
                while len(ids):
                    held = sum(len(w[0]) for w in waiting)
                    if waiting and (its != label or held >= size):
                        yield row()
                        block, waiting, held = block + 1, [], 0
                    label, take = its, size - held
                    waiting.append((ids[:take], q[:take]))
                    ids, q = ids[take:], q[take:]
        if waiting:
            yield row()

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["label", "place", "id"]
    curve = rows.mapInPandas(keyed, "id long, label long, q array<long>, place binary")
    return curve.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("place").mapInPandas(packed, _BLOCKS)


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


class Zones:
    """The zone map: which blocks can hold rows with the scores that an anchor looks for."""

    def __init__(self, zones: pd.DataFrame, dims: int):
        self.block, self.label, self.n = (zones[c].to_numpy(np.int64) for c in ("block", "label", "n"))
        self.lo, self.hi = (np.frombuffer(b"".join(zones[c]), np.int64).reshape(-1, dims).astype(float) for c in ("lo", "hi"))

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of each anchor with any vector inside each block's intervals."""
        up, down = np.maximum(anchors, 0).astype(float), np.minimum(anchors, 0).astype(float)
        least, greatest = up @ self.lo.T + down @ self.hi.T, up @ self.hi.T + down @ self.lo.T
        slack = 1e-12 * (np.abs(up) + np.abs(down)) @ np.maximum(np.abs(self.lo), np.abs(self.hi)).T  # rounding of large sums
        return least - slack, greatest + slack

    def reach(self, least: np.ndarray, greatest: np.ndarray, usable: np.ndarray, low: float, high: float, k: int) -> np.ndarray:
        """Blocks that can hold one of the k highest scores from ``low`` to ``high``, for one anchor.

        Blocks that lie wholly in the window hold enough rows for a score to beat; the others are
        only read if they can beat it.
        """
        hit = usable & (greatest >= low) & (least <= high) & (low <= high)
        inside = np.flatnonzero(hit & (least >= low) & (greatest <= high))
        inside = inside[np.argsort(-least[inside])]
        enough = np.searchsorted(np.cumsum(self.n[inside]), k)
        return hit & (greatest >= least[inside[enough]]) if enough < len(inside) else hit


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, in floating point where that is exact."""
    bound = int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    if bound < 1 << 24:
        return (anchors.astype(np.float32) @ rows.astype(np.float32).T).astype(np.int64)
    if bound < 1 << 53:
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    if bound < 1 << 63:
        return anchors @ rows.T
    raise OverflowError("scores of these vectors don't fit into 64 bits; use a smaller scale")


def _best(ids: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(found) > k:  # keeps all ties of the k-th
        least = np.partition(found, len(found) - k)[len(found) - k]
        near = np.flatnonzero(found >= least)
        return near[np.lexsort((ids[near], -found[near]))[:k]]
    return np.lexsort((ids, -found))


def _searched(anchors: DataFrame, blocks: DataFrame, zones: Zones, dims: int, same_label: bool, k: int) -> DataFrame:
    """(id, want, other, score): the k best rows of the anchors' own or other labels in each window.

    ``anchors`` is (id, label, q, wants); each want is a window (want, low, high) of scores. A row
    for every group of anchors and block that they must read is all that is joined.
    """

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), GROUP):
                b = batch.iloc[at : at + GROUP].reset_index(drop=True)
                q = _matrix(b["q"], dims)
                least, greatest = zones.bounds(q)
                reads = np.zeros(least.shape, bool)
                for i, (label, wants) in enumerate(zip(b["label"], b["wants"])):
                    usable = (zones.label == label) == same_label
                    for w in wants:  # one more than k, as an anchor may meet itself
                        reads[i] |= zones.reach(least[i], greatest[i], usable, w["low"], w["high"], k + 1)
                for z in np.flatnonzero(reads.any(axis=0)):
                    who = np.flatnonzero(reads[:, z])
                    wants = [(i, w["want"], w["low"], w["high"]) for i, a in enumerate(who) for w in b["wants"][a]]
                    ids = b["id"].to_numpy(np.int64)[who]
                    yield pd.DataFrame({
                        "block": [zones.block[z]], "anchors": [ids.tobytes()], "q": [q[who].tobytes()],
                        "wants": [np.array(wants, np.int64).tobytes()],
                    })

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                ids, rows = np.frombuffer(r.ids, np.int64), np.frombuffer(r.vectors, np.int64).reshape(-1, dims)
                anchors, q = np.frombuffer(r.anchors, np.int64), np.frombuffer(r.q, np.int64).reshape(-1, dims)
                all_scores, out = scores(q, rows), []
                for i, want, low, high in np.frombuffer(r.wants, np.int64).reshape(-1, 4):
                    found = all_scores[i]
                    near = np.flatnonzero((found >= low) & (found <= high) & (ids != anchors[i]))
                    near = near[_best(ids[near], found[near], k)]
                    out.append(pd.DataFrame({"id": anchors[i], "want": want, "other": ids[near], "score": found[near]}))
                yield pd.concat(out)

    asks = anchors.mapInPandas(asked, "block long, anchors binary, q binary, wants binary")
    pairs = asks.join(blocks.select("block", "ids", "vectors"), "block")
    found = pairs.mapInPandas(read, "id long, want long, other long, score long")
    order = Window.partitionBy("id", "want").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Callable[[Column], Column], id: str = "vec_id", label: str = "label", vector: str = "embedding",
    scale: int = 256, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Vectors are compared by the inner product of their components, each scaled and rounded down.
    Rows whose id meets ``is_anchor`` are the anchors. Their best rows of the same label are their
    positives. For each of these, the negatives are the best rows of other labels whose score is
    within ``window``, in percent of the positive's score. Higher scores come first, ties by smaller
    id. Ids and labels are whole numbers.

    Rows without an id, a label or a vector of finite numbers take no part. Of rows that repeat an
    id, the one with the smallest label, then vector, counts. A shorter vector counts as if zeros
    followed. An anchor without positives or negatives has no rows in the result.
    """
    valid = staged(quantised(rows, id, label, vector, scale), "vectors")
    size = valid.agg(
        F.count("*").alias("n"), F.max(F.size("q")).alias("dims"),
        F.max(F.greatest(F.abs(F.array_max("q")), F.abs(F.array_min("q")))).alias("largest"),
    ).first()
    dims, largest = max(size.dims or 0, 1), size.largest or 0
    blocks = staged(_blocks(valid, dims, largest, max(BLOCK, -(-size.n // MOST_BLOCKS))), "vector-blocks")
    zones = Zones(blocks.select("block", "label", "n", "lo", "hi").toPandas(), dims)

    anchors = valid.where(is_anchor(F.col("id")))
    far = 1 << 62
    all_scores = F.array(F.struct(F.lit(0).cast("long").alias("want"), F.lit(-far).alias("low"), F.lit(far).alias("high")))
    near = staged(_searched(anchors.withColumn("wants", all_scores), blocks, zones, dims, True, positives), "positives")

    low, high = (f(F.col("score").cast("decimal(20,0)") * share / 100).cast("long") for f, share in ((F.ceil, window[0]), (F.floor, window[1])))
    wants = near.groupBy("id").agg(F.collect_list(F.struct(F.col("other").alias("want"), low.alias("low"), high.alias("high"))).alias("wants"))
    found = _searched(anchors.join(wants, "id"), blocks, zones, dims, False, negatives)
    pairs = near.select("id", F.col("other").alias("want"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["id", "want"]).select(
        F.col("id").alias("anchor_id"), F.col("want").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
