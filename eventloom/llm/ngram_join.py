"""Similarity join of documents on their word n-grams, filtered by an R-tree over count vectors.

A document is the set of its shingles. Hashed into groups, a set becomes a point: the number
of its shingles in each group. Two sets share at most the sum of the smaller counts, so an
R-tree over points, whose nodes keep the largest count of each group, finds all sets that can
be similar enough. Only these are compared in full.

In one tree over a whole corpus hardly a node could be ruled out, since counts of unrelated
texts are alike in most groups. So trees are built per cell: sets share a cell if a few
minwise hashes agree, with enough independent cells that hardly a similar pair has none.
What the trees link forms clusters, and each text is sent once, to its cluster, for the full
comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import run_dir, shared_dir
from ..shipping import ship_package
from ..sources.tables import read_table
from .near_duplicates import MIX, connected, shingle_set

WIDTH = 4
THRESHOLD = 85  # per cent of the union that two sets must share
LEAST = 6  # shingles; smaller sets reach the threshold only if equal
CELLS, HASHES = 24, 6  # at the threshold, all but 1 in 80,000 pairs share a cell
IN_GROUP = 4  # mean number of shingles in a group, up to a factor of the square root of 2
FAN = 16
CELL_SETS, CELL_SHINGLES = 4000, 20_000_000  # sets of a larger cell all join one cluster
CLUSTER_SHINGLES = 1_500_000  # a larger cluster is compared in pairs of blocks
SEEDS = np.random.default_rng(0).integers(1, 1 << 63, CELLS * HASHES, np.uint64)


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall in each group. The number of groups, a power of two, grows with the set."""
    bits = max(0, round(np.log2(len(shingles) / IN_GROUP)))
    groups = (shingles * MIX) >> np.uint64(64 - bits) if bits else np.zeros(len(shingles), np.uint64)
    return np.bincount(groups.astype(np.int64), minlength=1 << bits).astype(np.int32)


def cells(shingles: np.ndarray) -> np.ndarray:
    """The set's cell for each combination of minwise hashes."""
    least = np.full(len(SEEDS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, ((shingles[None, start:start + 1024] ^ SEEDS[:, None]) * MIX).min(1), out=least)
    cell = np.arange(CELLS, dtype=np.uint64)
    for column in least.reshape(CELLS, HASHES).T:
        cell = (cell ^ (cell >> np.uint64(29))) * MIX + column
    return cell.view(np.int64)


class CountTree:
    """R-tree over the count vectors of sets, packed by size and then by the counts that vary most."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        varied = np.argsort(points.var(0))[-3:] if len(points) > FAN else []
        self.order = np.lexsort([*(points[:, g] for g in varied), sizes])
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FAN:
            most, least = self.levels[-1]
            starts = np.arange(0, len(least), FAN)
            self.levels.append((np.maximum.reduceat(most, starts), np.minimum.reduceat(least, starts)))

    def near(self, point: np.ndarray, size: int) -> np.ndarray:
        """Places of all sets that can share enough with a set of this point and size."""
        nodes = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[depth]
            shared = np.minimum(most[nodes], point).sum(1)
            nodes = nodes[(100 + THRESHOLD) * shared >= THRESHOLD * (size + least[nodes])]
            if depth:
                nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][1])]
        return self.order[nodes]


def _links(points: np.ndarray, sizes: np.ndarray, confirm: Callable | None) -> Iterator[tuple[int, int]]:
    """Links that connect all near sets. A set once linked is no longer searched for, only searched from."""
    rest, free, waiting = np.arange(len(sizes)), np.ones(len(sizes), bool), []
    tree, planted = CountTree(points, sizes), len(sizes)
    while free.any():
        i = waiting.pop() if waiting else int(free.argmax())
        free[i] = False
        found = rest[tree.near(points[i], sizes[i])]
        found = found[free[found]]
        if confirm and len(found):
            found = found[confirm(i, found)]
        free[found] = False
        waiting.extend(found.tolist())
        yield from ((i, j) for j in found.tolist())
        if FAN < free.sum() <= planted // 2:
            rest = np.flatnonzero(free)
            tree, planted = CountTree(points[rest], sizes[rest]), len(rest)


def linked(points: list[np.ndarray], sizes: np.ndarray, sets: list[np.ndarray] | None = None) -> set[tuple[int, int]]:
    """Pairs that connect all sets whose points allow enough overlap; with ``sets``, all that do overlap so far."""
    groups, found = np.array([len(p) for p in points]), set()
    for size in np.unique(groups):  # near sets have as many groups, or twice as many
        own = np.flatnonzero((groups == size) | (groups == 2 * size))
        if len(own) < 2:
            continue
        table = np.stack([points[i].reshape(size, -1).sum(1) for i in own])

        def confirm(i: int, others: np.ndarray) -> np.ndarray:
            one, several = sets[own[i]], [sets[own[j]] for j in others]
            lengths = np.array([len(s) for s in several])
            flat = np.concatenate(several)
            hit = one[np.minimum(np.searchsorted(one, flat), len(one) - 1)] == flat
            shared = np.add.reduceat(hit, np.append(0, lengths.cumsum()[:-1]), dtype=np.int64)
            return 100 * shared >= THRESHOLD * (len(one) + lengths - shared)

        found.update((int(own[i]), int(own[j])) for i, j in _links(table, sizes[own], confirm if sets else None))
    return found


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def one(text: str | None) -> tuple:
        shingles = shingle_set(text, WIDTH)
        key = hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None
        if len(shingles) < LEAST:
            return len(shingles), key, None, None
        return len(shingles), key, cells(shingles), count_vector(shingles).astype(np.uint16).tobytes()

    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            types = pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"),
                 *map(pa.array, zip(*map(one, batch.column("text").to_pylist())), types)],
                ["doc_id", "text_hash", "n_shingles", "key", "cells", "point"])


def _pairs(keys: list[bytes], found: set[tuple[int, int]]) -> pd.DataFrame:
    return pd.DataFrame([(keys[i], keys[j]) for i, j in found], columns=["a", "b"], dtype=object)


def _search_cell(members: pd.DataFrame) -> pd.DataFrame:
    points = [np.frombuffer(p, np.uint16).astype(np.int32) for p in members["point"]]
    return _pairs(members["key"].tolist(), linked(points, members["n_shingles"].to_numpy()))


def _compare_cluster(members: pd.DataFrame) -> pd.DataFrame:
    sets = [shingle_set(t, WIDTH) for t in members["text"]]
    return _pairs(members["key"].tolist(), linked([count_vector(s) for s in sets], np.array([len(s) for s in sets]), sets))


def possible_links(sets: DataFrame) -> DataFrame:
    """``a, b``: keys that connect all of ``sets (key, n_shingles, cells, point)`` that may be similar."""
    members = sets.select("key", "n_shingles", F.explode("cells").alias("cell"))
    shared = members.groupBy("cell").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("total"), F.min("key").alias("first"),
        F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("signature")).filter("n > 1")
    # Copies meet in many cells with the same members, which are searched once.
    once = shared.groupBy("n", "signature").agg(F.min(F.struct("cell", "total", "first")).alias("c")).select("n", "c.*")
    searched = (F.col("n") <= CELL_SETS) & (F.col("total") <= CELL_SHINGLES)
    placed = members.select("key", "cell").join(once.select("cell", "first", searched.alias("searched")), "cell")
    placed = placed.checkpoint()
    found = (placed.filter("searched").select("cell", "key").join(sets.select("key", "n_shingles", "point"), "key")
             .groupBy("cell").applyInPandas(_search_cell, "a binary, b binary"))
    return found.unionByName(placed.filter("NOT searched AND key != first").select(
        F.col("key").alias("a"), F.col("first").alias("b"))).distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: ``doc_id, n_shingles, component_id``.

    Texts are compared by shingles of four words, in which A-Z count as a-z and words end at
    ASCII white space; a shorter text is one shingle. ``component_id`` is the least ``doc_id``
    that links reach. A text without words, or a null, is linked with nothing, and so has its
    own id. Repeated rows are linked if they have words. A null id comes before all others.
    Other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_dir(spark)
    folder = run_dir(spark, "ngram-join")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    (texts.mapInArrow(_describe, "doc_id long, text_hash long, n_shingles long, key binary, cells array<long>, "
                                 "point binary").write.parquet(f"{folder}/sets"))
    rows = spark.read.parquet(f"{folder}/sets")
    sets = rows.filter("cells IS NOT NULL").groupBy("key").agg(
        F.min(F.struct("doc_id", "text_hash", "n_shingles", "cells", "point")).alias("s")).select("key", "s.*")
    roots = connected(possible_links(sets))
    clusters = roots.unionByName(roots.select(F.col("root").alias("key"), "root").distinct())
    placed = clusters.join(rows.filter("cells IS NOT NULL").groupBy("key").agg(
        F.min(F.struct("doc_id", "text_hash", "n_shingles")).alias("s")), "key").select("key", "root", "s.*")
    total = placed.groupBy("root").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("n"))
    blocks = F.when((F.col("total") <= CLUSTER_SHINGLES) | (F.col("n") == 2), 1).otherwise(
        F.least(F.ceil(2 * F.col("total") / CLUSTER_SHINGLES), F.col("n"))).cast("int")
    own, other = F.col("own"), F.col("other")
    cut = (placed.join(total.select("root", blocks.alias("blocks")), "root")
           .withColumn("own", F.pmod(F.hash("key"), F.col("blocks")))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .filter("blocks = 1 OR own != other")
           .select("key", "doc_id", "text_hash", F.xxhash64("root", F.least(own, other), F.greatest(own, other)).alias("block"))
           .groupBy("key", "doc_id", "text_hash").agg(F.collect_set("block").alias("blocks")).alias("c"))
    links = (texts.alias("d").join(cut, F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
                                   & (F.col("d.text_hash") == F.col("c.text_hash")))
             .dropDuplicates(["key"]).select("key", "text", F.explode("blocks").alias("block"))
             .groupBy("block").applyInPandas(_compare_cluster, "a binary, b binary"))
    classed = rows.select("doc_id", "n_shingles", "key").join(connected(links), "key", "left").withColumn(
        "class", F.coalesce("root", "key"))
    firsts = classed.filter("class IS NOT NULL").groupBy("class").agg(F.min(F.struct("doc_id")).alias("first"))
    return classed.join(firsts, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"))


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every document by shingles of four words, named by its least id."""
    return similar_documents(read_table(spark, data_dir, "documents"))
