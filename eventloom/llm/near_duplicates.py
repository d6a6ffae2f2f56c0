"""Near-duplicate detection by a chosen-path set similarity join.

A document is the set of its word shingles, and has one minwise token for each of a number
of hash functions. In each of several independent trees, a node's documents branch by the
minwise token of a function that the node's own path chooses; similar documents tend to
take the same branches. Once a node is small, all its sets are compared in full; nodes that
stay large are compared in full too, in pairs of blocks, before branching would part similar
documents in every tree. Documents linked at the threshold or above form the classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from ..session import run_dir, shared_dir
from ..shipping import ship_package
from ..sources.tables import read_table

THRESHOLD = 80  # per cent of the union that two sets must share
TREES = 14
FIRST_DEPTH = 3  # nodes above this depth hold mostly unrelated documents and always branch
TOKENS = 48
NODE_SHINGLES = 1_500_000  # a node is small when its sets have no more shingles than this in total
LAST_DEPTH = 4  # in some tree, 99.5 % of pairs at the threshold share a node this deep; one level more finds 98.3 %
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_2 = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX_2
    return (values ^ (values >> np.uint64(27))) * MIX


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words; of all words if there are fewer."""
    words = np.fromiter(map(xxh3_64_intdigest, (text or "").encode("utf-8", "surrogatepass").lower().split()), np.uint64)
    width = min(width, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    shingles = words[:count].copy()
    for i in range(1, width):
        shingles = _mixed(shingles) + words[i:i + count]
    return np.unique(shingles)


def _seeds() -> np.ndarray:
    return _mixed(np.arange(1, TOKENS + 1, dtype=np.uint64) * MIX)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, the least hash over the set."""
    tokens, seeds = np.full(TOKENS, np.iinfo(np.uint64).max), _seeds()
    for start in range(0, len(shingles), 4096):
        part = _mixed(shingles[start:start + 4096])
        np.minimum(tokens, ((part[None, :] ^ seeds[:, None]) * MIX).min(1), out=tokens)
    return tokens


def branch(nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The child of each node for a document: the path so far chooses which token decides."""
    chosen = tokens[(_mixed(nodes) >> np.uint64(32)) % np.uint64(TOKENS)]
    return _mixed(nodes * MIX + chosen)


def _describe(width: int):
    def one(text: str | None) -> tuple:
        shingles = shingle_set(text, width)
        if not len(shingles):
            return 0, None, None, None
        tokens, nodes = minwise_tokens(shingles), _mixed(np.arange(1, TREES + 1, dtype=np.uint64))
        for _ in range(FIRST_DEPTH):
            nodes = branch(nodes, tokens)
        key = hashlib.blake2b(shingles, digest_size=16).digest()
        return len(shingles), key, tokens.tobytes(), nodes.view(np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                columns = zip(*map(one, batch.column("text").to_pylist()))
                types = pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_hash"), *map(pa.array, columns, types)],
                    ["doc_id", "text_hash", "n_shingles", "key", "tokens", "nodes"])
    return describe


def linked_in_node(sets: list[np.ndarray], threshold: int = THRESHOLD) -> list[tuple[int, int]]:
    """Links that connect all pairs at the threshold: compares every pair not yet in one class."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], sizes.cumsum()[:-1]])
    shingles, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(shingles), bool)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        if i and (group == group[0]).all():
            break
        if i and (group == group[i]).sum() * 2 > len(sets):
            continue  # the documents outside the majority's class compare themselves with all of it
        own = flat[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[flat], starts)
        marked[own] = False
        near = np.flatnonzero((100 * shared >= threshold * (sizes + sizes[i] - shared)) & (group != group[i]))
        for j in near:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _link(width: int):
    def link(node: pd.DataFrame) -> pd.DataFrame:
        keys, sets = node["key"].tolist(), [shingle_set(t, width) for t in node["text"]]
        return pd.DataFrame([(keys[i], keys[j]) for i, j in linked_in_node(sets)], columns=["a", "b"], dtype=object)
    return link


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint64).reshape(-1, TOKENS)
        nodes = batch.column("node").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        chosen = ((_mixed(nodes) >> np.uint64(32)) % np.uint64(TOKENS)).astype(np.int64)
        below = _mixed(nodes * MIX + tokens[np.arange(len(nodes)), chosen])
        yield pa.RecordBatch.from_arrays([pa.array(below.view(np.int64)), batch.column("key"), batch.column("n_shingles")],
                                         ["node", "key", "n_shingles"])


def _small_nodes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, key`` of all nodes with at least two sets, branched until each is small."""
    done, tokens = [], sets.select("key", "tokens").dropDuplicates(["key"])
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1):
        nodes = members.groupBy("node").agg(
            F.count("*").alias("n"), F.sum("n_shingles").alias("total"),
            F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("signature")).filter("n > 1")
        fits = (F.col("total") <= NODE_SHINGLES) | (F.col("n") == 2)  # two sets can't be shared out further
        # Trees often end in nodes with the same members, which are compared once.
        once = nodes.filter(fits).groupBy("n", "signature").agg(F.min("node").alias("node")).select("node")
        done.append(members.join(once, "node").select("node", "key"))
        large = nodes.filter(~fits).select("node", "n", "total").checkpoint()
        if large.isEmpty():
            break
        members = members.join(large, "node")
        if depth < LAST_DEPTH:
            members = (members.join(tokens, "key").select("node", "key", "n_shingles", "tokens")
                       .mapInArrow(_descend, "node long, key binary, n_shingles long").checkpoint())
        else:  # any two blocks meet in a node of their own, so every pair is compared
            blocks = F.least(F.ceil(2 * F.col("total") / NODE_SHINGLES), F.col("n")).cast("int")
            done.append(members.withColumn("own", F.pmod(F.hash("key"), blocks))
                        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).filter("own != other")
                        .select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "key"))
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    return found


def connected(links: DataFrame) -> DataFrame:
    """``key, root`` of everything linked: ``root`` is the least key reachable. Nothing is collected.

    Alternates two steps until nothing changes: all larger neighbours, then all smaller
    ones, are linked to the least neighbour instead.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("key"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        edges = both.join(least, "a").filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = (edges.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint())


def duplicate_classes(docs: DataFrame, width: int = 5) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: ``doc_id, text_hash, n_shingles, first``.

    ``first`` is the least (doc_id, text_hash) of the row's class. Texts are compared by
    shingles of ``width`` words, in which A-Z count as a-z and words end at ASCII white
    space. Equal sets are one node of the join. A text without words, or a null, is in a
    class of its own, and so is a row whose id is null unless its text has a copy.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_dir(spark)
    folder = run_dir(spark, "near-duplicates")
    (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        _describe(width), "doc_id long, text_hash long, n_shingles long, key binary, tokens binary, "
                          "nodes array<long>").write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    holders = sets.filter("key IS NOT NULL").groupBy("key").agg(
        F.min(F.struct("doc_id", "text_hash", "n_shingles", "nodes")).alias("h"))
    members = holders.select("key", F.col("h.n_shingles").alias("n_shingles"), F.explode("h.nodes").alias("node"))
    # Most texts share no node with another; only those that do are sent on, and their sets made again.
    compared = (_small_nodes(members, sets).groupBy("key").agg(F.collect_set("node").alias("compared_in"))
                .join(holders, "key").select("key", "compared_in", "h.doc_id", "h.text_hash").alias("c"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").alias("d")
    links = (texts.join(compared, F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
                        & (F.col("d.text_hash") == F.col("c.text_hash")))
             .dropDuplicates(["key"]).select("key", "text", F.explode("compared_in").alias("node"))
             .groupBy("node").applyInPandas(_link(width), "a binary, b binary"))
    roots = connected(links)
    own = F.struct("doc_id", "text_hash")
    rows = (sets.select("doc_id", "text_hash", "n_shingles", "key").join(roots, "key", "left")
            .withColumn("class", F.coalesce("root", "key")))
    firsts = rows.filter("class IS NOT NULL").groupBy("class").agg(F.min(own).alias("first"))
    return rows.join(firsts, "class", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("first", own).alias("first"))


def drop_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """``docs`` with one row of each class: that with the least id. Repeated rows are one document."""
    # Plain equality on columns without nulls lets the semi-join and the last step share one shuffle of the rows.
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_text")
    kept = duplicate_classes(docs, width).select("first.*").select(id_text, "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), id_text, F.xxhash64("text").alias("text_hash"))
    return (rows.join(kept, ["id_text", "text_hash"], "left_semi")
            .dropDuplicates(["id_text", "text_hash"]).select("row.*"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every document by shingles of two words, named by its least id, and who stays."""
    found = duplicate_classes(read_table(spark, data_dir, "documents").select("doc_id", "text"), width=2)
    return found.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
                        F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"))
