"""Benchmark decontamination by template canonicalisation.

Numbers, units and names become typed placeholders, so a benchmark question is found in a
document even after its values were changed. Windows of such templates are joined by hash;
a match counts only if the values fit together: equal slots of the question must be equal
in the document too, and different ones different. Windows that are mostly placeholders
match only word for word, and questions shorter than a window only as whole lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from ..shipping import ship_package
from ..sources.tables import read_table

WINDOW = 10  # words; a shorter question is one window of its own length, found only as whole lines
LEAST_LITERAL = 0.5  # share of a window's words that must not be placeholders, else their values count too
FILTER_BITS = 22  # size of the table that tells most foreign windows apart before the join
ENDS = frozenset(".!?:;\n\"“”(")  # a capital behind one of these tells nothing
TOKEN = re.compile(rf"[^\W_]+(?:[.,]\d+)*|[%€$£°]|[{''.join(sorted(ENDS))}]")
UNITS = frozenset(
    "% € $ £ ° mm cm m km in ft yd mi inches feet foot yards miles metres meters kilometres kilometers "
    "mg g kg t oz lb lbs grams kilograms tonnes tons pounds ounces ml cl l litres liters gallons "
    "ms s sec min h hr hrs seconds minutes hours days weeks months years "
    "cents dollars euros usd eur gbp percent degrees w kw kwh v a hz khz mhz ghz kb mb gb tb kmh mph".split())
MIX = np.uint64(0x9E3779B97F4A7C15)
WORD, CAPITAL, NUMBER, END = range(4)  # the two lowest bits of a token's code; a number has no others
UNIT, NAME = 4, 8
LINE = END | 4  # the end of a line
KIND = np.uint64(3)
REMEMBERED = 500_000  # tokens
FIELDS = "hash long, slots array<string>"


class _Codes(dict):
    """The code of every token met lately."""

    def __missing__(self, token: str) -> int:
        if token in ENDS:
            code = LINE if token == "\n" else END
        elif token[0].isdigit():
            code = NUMBER
        else:
            kind = CAPITAL if token[0].isupper() and token[1:].islower() else WORD
            code = xxh3_64_intdigest(token.lower()) & ~3 | kind
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = code
        return code


_codes = _Codes()


def template(text: str | None) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """A text's words, the codes of its template, which of them are placeholders, and each word's line."""
    tokens = TOKEN.findall(text or "")
    codes = np.fromiter(map(_codes.__getitem__, tokens), np.uint64, len(tokens))
    ends = codes & KIND == END
    lines = (codes == LINE).cumsum()[~ends]
    opening = np.concatenate([[True], ends[:-1]])[:len(codes)][~ends]
    words, codes = [t for t in tokens if t not in ENDS] if ends.any() else tokens, codes[~ends]
    numbers, names = codes == NUMBER, (codes & KIND == CAPITAL) & ~opening
    units = np.zeros(len(codes), bool)
    for i in np.flatnonzero(numbers[:-1]) + 1:
        units[i] = words[i].lower() in UNITS
    codes = codes & ~KIND
    codes[numbers], codes[names], codes[units] = NUMBER, NAME, UNIT
    return words, codes, numbers | names | units, lines


def window_hashes(codes: np.ndarray, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the ascending ``lengths``, a hash for each run of so many words."""
    hashes, done = np.zeros(len(codes) + 1, np.uint64), 0
    for length in lengths:
        if length > len(codes):
            return
        for i in range(done, length):
            hashes = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))) * MIX + codes[i:]
        done = length
        yield length, ((hashes + np.uint64(length)) ^ (hashes >> np.uint64(32))) * MIX


def text_windows(words: list[str], codes: np.ndarray, slots: np.ndarray,
                 lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """As ``window_hashes``, but where placeholders prevail the hash is that of the words themselves."""
    before = np.concatenate([[0], slots.cumsum()])
    exact = None
    for at, (length, hashes) in enumerate(window_hashes(codes, lengths)):
        vague = length - (before[length:] - before[:-length]) < LEAST_LITERAL * length
        if vague.any():
            if exact is None:
                spelled = codes.copy()
                for i in np.flatnonzero(slots):
                    spelled[i] = xxh3_64_intdigest(words[i].lower()) & ~3
                exact = [h for _, h in window_hashes(spelled, lengths)]
            hashes = np.where(vague, ~exact[at], hashes)
        yield length, hashes


def whole_lines(lines: np.ndarray, length: int) -> np.ndarray:
    """Which windows of so many words begin and end where a line does."""
    edges = np.concatenate([[True], lines[1:] != lines[:-1], [True]])
    return edges[:-length] & edges[length:]


def _values(words: list[str], slots: np.ndarray, start: int, length: int) -> list[str]:
    """The values behind the placeholders of a window."""
    return [words[start + i].lower() for i in np.flatnonzero(slots[start:start + length])]


def _batch(rows: list[tuple], like: pa.RecordBatch, keys: list[str], more: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    at = pa.array([r[0] for r in rows], pa.int64())
    return pa.RecordBatch.from_arrays(
        [*(like.column(k).take(at) for k in keys), *(pa.array([r[i + 1] for r in rows], t) for i, (_, t) in enumerate(more))],
        [*keys, *(n for n, _ in more)])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``hash, slots, length`` and the least ``item_id`` of all windows of ``benchmark (item_id, text)``."""
    ship_package(benchmark.sparkSession)
    more = [("hash", pa.int64()), ("slots", pa.list_(pa.string())), ("length", pa.int32())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words, codes, slots, _ = template(text)
                for length, hashes in text_windows(words, codes, slots, [min(WINDOW, len(words))] if words else []):
                    for start, value in enumerate(hashes.view(np.int64)):
                        rows.append((i, value, _values(words, slots, start, length), length))
            yield _batch(rows, batch, ["item_id"], more)

    return (benchmark.select("item_id", "text").mapInArrow(cut, f"item_id long, {FIELDS}, length int")
            .groupBy("hash", "slots", "length").agg(F.min("item_id").alias("item_id")))


def consistent(one: Column, other: Column) -> Column:
    """Whether the values of two windows correspond one to one."""
    kinds = lambda a: F.size(F.array_distinct(a))
    pairs = kinds(F.arrays_zip(one.alias("one"), other.alias("other")))
    return (F.size(one) == F.size(other)) & (pairs == kinds(one)) & (pairs == kinds(other))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_hash, item_ids, windows`` of the rows of ``docs`` that hold benchmark text.

    ``item_ids`` names, for each window found, the least item with it. Empty and null texts,
    of either table, match nothing. Rows equal in id and text are one document.
    """
    ship_package(docs.sparkSession)
    asked = benchmark_windows(benchmark).checkpoint()
    lengths = sorted(r[0] for r in asked.select("length").distinct().collect())  # at most WINDOW values
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    present = np.zeros(1 << FILTER_BITS, bool)  # bounded, whatever the size of the benchmark
    present[asked.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    present = docs.sparkSession.sparkContext.broadcast(np.packbits(present))
    more = [("hash", pa.int64()), ("slots", pa.list_(pa.string()))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(present.value).view(bool)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words, codes, slots, lines = template(text)
                for length, hashes in text_windows(words, codes, slots, lengths):
                    found = known[hashes >> np.uint64(64 - FILTER_BITS)]
                    if length < WINDOW:
                        found &= whole_lines(lines, length)
                    for start in np.flatnonzero(found):
                        rows.append((i, hashes[start].view(np.int64), _values(words, slots, start, length)))
            yield _batch(rows, batch, ["doc_id", "text_hash"], more)

    held = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        cut, f"doc_id long, text_hash long, {FIELDS}")
    return (held.alias("d").join(asked.alias("b"), "hash").filter(consistent(F.col("d.slots"), F.col("b.slots")))
            .groupBy("doc_id", "text_hash")
            .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.count("*").alias("windows")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without benchmark text, with all their columns. An empty ``benchmark`` keeps every row."""
    found = contaminated(docs, benchmark).alias("c")
    return docs.alias("d").join(found, F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
                                & F.xxhash64("d.text").eqNullSafe(F.col("c.text_hash")), "left_anti")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold text of the benchmark, with the items they hold."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
                        ).select("doc_id", "item_ids", "windows")
