"""Toxicity scores from two character models with Kneser-Ney smoothing.

One model is counted on texts labelled toxic, the other on texts labelled ordinary. Both
back off to the same counts over every document, so a rare expression moves neither of
them by itself. Each word's log-likelihoods under the two are compared, normalised for its
length; a text's statistic sums the excess of its suspicious words, and a logistic curve
turns it into a probability.

Words, grams and word scores are tables, counted exactly however many there are.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from xxhash import xxh3_64_intdigest

from ..session import run_dir
from ..shipping import ship_package
from ..sources.tables import read_table

ORDER = 9  # symbols in a gram; what precedes the word doesn't count
SYMBOLS = 32  # 0 ends a word, 1-26 are a-z without accents, 27-30 other letters, 31 digits
SHORT_GRAMS = SYMBOLS ** 4  # grams of up to 4 symbols are below this number; many words share each
DISCOUNT = 0.75
CLASS_DISCOUNT = 4.0  # so an expression needs more than a few labelled uses to count for a class
LEAST_RATIO = 1.0  # words below it say nothing about a text
UNIT = 1 << 20  # log-ratios are summed as whole numbers of 1 / UNIT, so their order doesn't matter
REJECT_AT = 0.7
FOLDS = 3
HELD_OUT = 1
COUNTS = ["corpus", "ordinary_0", "toxic_0", "ordinary_2", "toxic_2"]  # by part, of all texts and of labelled ones
MODELS = ["whole", "for_0", "for_2"]  # learned from all labels, or for texts of one fold from the other
FILTER_BITS = 22  # size of the table that tells most harmless words apart before the join
COUNTED_BYTES = 1 << 24  # text whose words a task counts before it passes them on
SHARES = 4  # words are scored in so many turns, as their grams take far more disk than they do


def fold(doc_id: Column) -> Column:
    """The remainder that decides which labels are learned from; ``HELD_OUT`` ones never are."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


@lru_cache(1)
def _symbol_table() -> np.ndarray:
    table = np.full(1 << 16, ord(" "), np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            base = unicodedata.normalize("NFKD", char.lower())[0]
            table[code] = 64 + (ord(base) - 96 if "a" <= base <= "z" else 27 + code % 4)
        elif char.isdigit():
            table[code] = 64 + SYMBOLS - 1
    return table


def text_words(text: str | None) -> list[bytes]:
    """The words of a text. The five lowest bits of each byte are a symbol."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    return _symbol_table()[np.minimum(codes, 0xFFFF)].tobytes().split()


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all words in turn, and where each word's begin.

    A gram is a symbol, or the word's end, after the up to ``ORDER - 1`` symbols before it in
    its word. Its number holds them all, five bits each.
    """
    line = np.frombuffer(b" ".join([*words, b""]), np.uint8) & np.uint8(SYMBOLS - 1)
    symbols = np.concatenate([np.zeros(ORDER - 1, np.int64), line])
    grams, inside = symbols[ORDER - 1:].copy(), np.ones(len(line), bool)
    for back in range(1, ORDER):
        before = symbols[ORDER - 1 - back:len(symbols) - back]
        inside &= before > 0
        grams += np.where(inside, before << (5 * back), 0)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return grams, lengths.cumsum() - lengths


def count_words(texts: DataFrame) -> DataFrame:
    """``word, part, n``, not yet summed over tasks. ``texts`` has ``text`` and ``part``, a number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = defaultdict(Counter), 0

        def counted() -> Iterator[pa.RecordBatch]:
            for part, words in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(words), pa.binary()), pa.array([part] * len(words), pa.int32()),
                     pa.array(list(words.values()), pa.int64())], ["word", "part", "n"])
            counts.clear()

        for batch in batches:
            for text, part in zip(batch.column("text").to_pylist(), batch.column("part").to_pylist()):
                counts[part].update(text_words(text))
                size += len(text or "")
                if size >= COUNTED_BYTES:
                    yield from counted()
                    size = 0
        yield from counted()

    return texts.select("text", "part").mapInArrow(count, "word binary, part int, n long")


def count_grams(words: DataFrame) -> DataFrame:
    """``gram`` and its ``COUNTS`` from those of the distinct ``words``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("word").to_pylist()
            grams, starts = word_grams(listed)
            grams, at = np.unique(grams, return_inverse=True)
            lengths = np.diff(starts, append=len(at))
            sums = [np.bincount(at, np.repeat(batch.column(c).to_numpy(), lengths), len(grams)).astype(np.int64)
                    for c in COUNTS]
            yield pa.RecordBatch.from_arrays([pa.array(grams), *map(pa.array, sums)], ["gram", *COUNTS])

    return (words.mapInArrow(count, ", ".join(f"{c} long" for c in ["gram", *COUNTS]))
            .groupBy("gram").agg(*(F.sum(c).alias(c) for c in COUNTS)))


def _smoothed(count: Column, lower: Column, discount: float = DISCOUNT) -> Column:
    """Absolute discounting of ``count`` by the column ``context``; the mass taken off follows ``lower``."""
    context = Window.partitionBy("context")
    kept, total = F.greatest(count - discount, F.lit(0.0)), F.sum(count).over(context)
    return F.when(total > 0, (kept + (total - F.sum(kept).over(context)) * lower) / total).otherwise(lower)


def log_ratios(grams: DataFrame) -> DataFrame:
    """Per gram and model: log-probability of its last symbol in toxic texts less that in ordinary ones.

    Both classes back off to the whole corpus, and that to the number of contexts a symbol follows.
    Grams that are as likely in both by every model are left out.
    """
    symbol = F.col("gram").bitwiseAND(F.lit(SYMBOLS - 1)).cast("int")
    follows = np.zeros(SYMBOLS)
    for row in grams.groupBy(symbol.alias("symbol")).count().collect():
        follows[row["symbol"]] = row["count"]
    kept = np.maximum(follows - DISCOUNT, 0)
    lowest = (kept + (follows.sum() - kept.sum()) / SYMBOLS) / max(follows.sum(), 1)
    # A column of its own, so that both windows use one shuffle.
    grams = grams.withColumn("context", F.shiftright("gram", 5))
    shared = grams.withColumn("shared", _smoothed(F.col("corpus"), F.array(*map(F.lit, lowest.tolist()))[symbol]))

    def ratio(folds: tuple[int, ...]) -> Column:
        toxic, ordinary = (_smoothed(sum(F.col(f"{kind}_{k}") for k in folds), F.col("shared"), CLASS_DISCOUNT)
                           for kind in ("toxic", "ordinary"))
        return F.round((F.log(toxic) - F.log(ordinary)) * UNIT).cast("long")

    return shared.select("gram", *(ratio(k).alias(m) for m, k in zip(MODELS, [(0, 2), (2,), (0,)]))).filter(
        " or ".join(f"{m} != 0" for m in MODELS))


def suspicious_words(words: DataFrame, ratios: DataFrame) -> list[DataFrame]:
    """``word``, a hash, and by model what its log-ratio exceeds ``LEAST_RATIO`` by, where one does.

    A word's log-ratio is divided by the root of its length. Each of the ``SHARES`` tables has other words.
    """
    short = np.zeros((len(MODELS), SHORT_GRAMS), np.int64)  # bounded by the number of symbols
    few = ratios.filter(F.col("gram") < SHORT_GRAMS).toArrow()
    short[:, few["gram"].to_numpy()] = [few[m].to_numpy() for m in MODELS]
    short = words.sparkSession.sparkContext.broadcast(short)

    def hashes(listed: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxh3_64_intdigest, listed), np.uint64, len(listed)).view(np.int64)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("word").to_pylist()
            if listed:
                grams, starts = word_grams(listed)
                known = np.where(grams < SHORT_GRAMS, short.value[:, np.minimum(grams, SHORT_GRAMS - 1)], 0)
                sums = np.add.reduceat(known, starts, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes(listed)), pa.array(np.diff(starts, append=len(grams))), *map(pa.array, sums)],
                    ["word", "length", *MODELS])

    def longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("word").to_pylist()
            grams, starts = word_grams(listed)
            owners = np.repeat(hashes(listed), np.diff(starts, append=len(grams)))
            rest = grams >= SHORT_GRAMS
            yield pa.RecordBatch.from_arrays([pa.array(owners[rest]), pa.array(grams[rest])], ["word", "gram"])

    sums = ", ".join(f"{m} long" for m in MODELS)
    excess = lambda m: F.greatest(F.round(F.col(m) / F.sqrt("length") - LEAST_RATIO * UNIT), F.lit(0)).cast("long")

    def scored(listed: DataFrame) -> DataFrame:
        rest = (listed.mapInArrow(longer, "word long, gram long").join(ratios, "gram")
                .select("word", F.lit(0).cast("long").alias("length"), *MODELS))
        whole = (listed.mapInArrow(begin, f"word long, length long, {sums}").unionByName(rest)
                 .groupBy("word").agg(F.sum("length").alias("length"), *(F.sum(m).alias(m) for m in MODELS)))
        return whole.select("word", *(excess(m).alias(m) for m in MODELS)).filter(" + ".join(MODELS) + " > 0")

    share = F.pmod(F.xxhash64("word"), F.lit(SHARES))
    return [scored(words.filter(share == i).select("word")) for i in range(SHARES)]


def statistics(docs: DataFrame, suspicious: DataFrame) -> DataFrame:
    """``doc_id, text_hash`` and the statistic by model of the texts that hold suspicious words.

    It is the excess of a text's distinct words, divided by the root of their number.
    """
    slot = F.shiftrightunsigned("word", 64 - FILTER_BITS)
    present = np.zeros(1 << FILTER_BITS, bool)  # bounded; the join decides on the words it lets through
    present[suspicious.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    present = docs.sparkSession.sparkContext.broadcast(np.packbits(present))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(present.value).view(bool)
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                words = set(text_words(text))
                hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
                found.append(hashes[known[hashes >> np.uint64(64 - FILTER_BITS)]])
                sizes.append(len(words))
            at = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at)), batch.column("text_hash").take(pa.array(at)),
                 pa.array(np.array(sizes, np.int64)[at]),
                 pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))],
                ["doc_id", "text_hash", "size", "word"])

    held = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        find, "doc_id long, text_hash long, size long, word long")
    return (held.join(suspicious, "word").distinct().groupBy("doc_id", "text_hash", "size")
            .agg(*(F.sum(m).alias(m) for m in MODELS))
            .select("doc_id", "text_hash", *((F.col(m) / UNIT / F.sqrt("size")).alias(m) for m in MODELS)))


def fit_curve(values: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through counts of toxic and ordinary texts by ``values``."""
    slope, offset = 0.0, float(np.log((toxic.sum() + 0.5) / (ordinary.sum() + 0.5)))
    if not toxic.sum() or not ordinary.sum():
        return slope, offset
    x, n = np.stack([values, np.ones_like(values)]), toxic + ordinary
    weights = np.array([slope, offset])
    slack = np.diag([0.05, 1e-3])  # keeps the curve finite where the classes don't overlap

    def loss(w: np.ndarray) -> float:
        return n @ np.logaddexp(0, w @ x) - toxic @ (w @ x) + w @ slack @ w / 2

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(weights @ x, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))) @ x.T + slack, x @ (toxic - n * p) - slack @ weights)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])


def score_documents(docs: DataFrame, labels: DataFrame, column: str = "score") -> DataFrame:
    """``docs`` with ``column``, the probability that its text would be labelled toxic.

    ``labels`` has ``doc_id, toxic``; those whose fold is ``HELD_OUT`` or that are null are not
    used. The score depends on the text alone: equal texts have equal scores, and a null text
    counts as empty. The curve is fitted on texts scored by models that have not seen them.
    Without labels of both kinds, every score is the share of toxic ones, 0.5 without any.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "toxicity")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        # Executors keep the files of finished shuffles until the driver collects its garbage.
        spark.sparkContext._jvm.System.gc()
        return spark.read.parquet(f"{folder}/{name}")

    known = (labels.filter(F.col("toxic").isNotNull() & (fold(F.col("doc_id")) != HELD_OUT))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    learned = docs.select("doc_id", "text", fold(F.col("doc_id")).alias("fold")).filter(F.col("fold") != HELD_OUT)
    # Joined alike at every size; labels grow with the corpus, so they are never broadcast.
    labelled = learned.join(known.hint("merge"), "doc_id").select(
        "text", (F.col("fold") + F.when(F.col("toxic").cast("boolean"), 2).otherwise(1)).cast("int").alias("part"))
    # Stored first, so that the shuffled texts are gone before the words of the whole corpus are shuffled.
    learned_words = stored("learned", count_words(labelled).groupBy("word", "part").agg(F.sum("n").alias("n")))
    counted = count_words(docs.select("text", F.lit(0).alias("part"))).unionByName(learned_words)
    words = stored("words", counted.groupBy("word").agg(
        *(F.sum(F.when(F.col("part") == i, F.col("n")).otherwise(0)).alias(c) for i, c in enumerate(COUNTS))))
    ratios = stored("ratios", log_ratios(stored("grams", count_grams(words))))
    suspicious = [stored(f"suspicious-{i}", share) for i, share in enumerate(suspicious_words(words, ratios))]
    values = stored("values", statistics(docs, reduce(DataFrame.unionByName, suspicious)))

    same = F.col("d.doc_id").eqNullSafe(F.col("v.doc_id")) & (F.col("d.text_hash") == F.col("v.text_hash"))
    value = F.coalesce(F.when(F.col("fold") == 0, F.col("for_0")).otherwise(F.col("for_2")), F.lit(0.0))
    steps = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fold(F.col("doc_id")).alias("fold"))
             .join(known, "doc_id").alias("d").join(values.alias("v"), same, "left")
             .groupBy(F.round(value * 50).alias("step"))
             .agg(F.sum("toxic").cast("long").alias("toxic"), F.count("*").alias("n")).toArrow())
    toxic, n = (steps[c].to_numpy().astype(float) for c in ("toxic", "n"))
    slope, offset = fit_curve(steps["step"].to_numpy() / 50, toxic, n - toxic)

    power = F.lit(slope) * F.coalesce("v.whole", F.lit(0.0)) + F.lit(offset)
    score = 1 / (1 + F.exp(-F.greatest(F.least(power, F.lit(30.0)), F.lit(-30.0))))
    # Texts are hashed before the join, so it moves them only if the caller keeps them.
    hashed = docs.withColumn(column, F.xxhash64("text")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("v.doc_id")) & (F.col(f"d.`{column}`") == F.col("v.text_hash"))
    return hashed.join(values.alias("v"), same, "left").withColumn(column, score).select("d.*", F.col(f"`{column}`"))


def drop_toxic(docs: DataFrame, labels: DataFrame, reject_at: float = REJECT_AT) -> DataFrame:
    """The rows of ``docs`` whose score stays below ``reject_at``, with all their columns, whatever these are called."""
    column = "_".join(["score", *docs.columns])  # longer than any of them, so it is new
    return score_documents(docs, labels, column).filter(F.col(f"`{column}`") < reject_at).drop(column)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and decision for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))
