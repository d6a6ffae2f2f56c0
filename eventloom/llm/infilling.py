"""Fill-in-the-middle texts: a document is cut in three and its middle moved to the end.

The cuts fall between tokens. An indexable skip list over a text's tokens finds them: every
link of an express lane knows how many tokens and how many code points it spans, so going
down the lanes by accumulated widths reaches a token's rank, and with it the exact place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..shipping import ship_package
from ..sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
SEED = 42
CHANGED = 50  # per cent of documents that are rearranged
SUFFIX_FIRST = 80  # per cent of those that begin with their suffix
SPAN = 16  # links of a lane that one link of the lane above spans
SPACE = np.array([9, 10, 11, 12, 13, 32], np.uint32)
FIELDS = "n long, form string, prefix_chars long, middle_chars long, output string"


def token_widths(text: str) -> np.ndarray:
    """Code points of each token: a word with the white space before it, or white space that ends the text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    word = ~np.isin(points, SPACE)
    ends = np.flatnonzero(word & ~np.append(word[1:], False)) + 1
    if len(points) and not word[-1]:
        ends = np.append(ends, len(points))
    return np.diff(ends, prepend=0)


class SkipList:
    """Finds the code point at which a token begins, in steps that grow with the logarithm of their number."""

    def __init__(self, widths: np.ndarray):
        self.length = len(widths)
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(widths) > SPAN:
            starts = np.arange(0, len(widths), SPAN)
            units, widths = (np.add.reduceat(lane, starts) for lane in self.lanes[-1])
            self.lanes.append((units, widths))

    def place(self, rank: int) -> int:
        """Code points before the token of this rank; all of them for a rank behind the last."""
        passed = points = at = 0
        for units, widths in reversed(self.lanes):
            at *= SPAN
            while at < len(units) and passed + units[at] <= rank:
                passed, points, at = passed + int(units[at]), points + int(widths[at]), at + 1
        return points


def rearranged(doc_id: int | None, text: str | None, seed: int = SEED, changed: int = CHANGED,
               suffix_first: int = SUFFIX_FIRST) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text; the draw depends on seed and id alone."""
    text = text or ""
    tokens = SkipList(token_widths(text))
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, change, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or change % 100 >= changed or any(m in text for m in MARKS):
        return tokens.length, "plain", None, None, text
    first, last = sorted(tokens.place(draw % (tokens.length + 1)) for draw in (one, other))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if order % 100 < suffix_first:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return tokens.length, form, first, last - first, output


def fill_in_middle(docs: DataFrame, seed: int = SEED, changed: int = CHANGED,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every row of ``docs (doc_id, text)``.

    ``n`` counts tokens. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, the text as it was: so stay empty and null texts, and texts that spell a mark.
    Repeated rows give equal results, rows without id share one draw, and other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                rows = [rearranged(i, t, seed, changed, suffix_first)
                        for i, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())]
                types = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rearrange, f"doc_id {kind}, {FIELDS}")


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged, from the output and its form."""
    part = F.split(output, "|".join(MARKS))
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged and put together again: its form, its cuts and digests of both texts."""
    done = fill_in_middle(read_table(spark, data_dir, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
