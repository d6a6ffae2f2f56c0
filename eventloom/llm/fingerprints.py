"""Document fingerprints: a homomorphic multiset hash with a likeness measure.

Each paragraph is hashed to a wide vector and a document's fingerprint is the sum of its
paragraphs' vectors, lane by lane, modulo a power of two. So the order of paragraphs does
not matter, and a paragraph is added or removed by adding or subtracting its vector.

``SKETCH`` lanes of 64 bits hold signed counts of the paragraph's word pairs, and of a short
paragraph's groups of three bytes too, whose correlation estimates how much two texts share;
``IDENTITY`` lanes of 64 bits hold a strong hash of the whole paragraph and decide equality.
They are as wide as a sum must be so that nobody can find other paragraphs with the same one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..shipping import ship_package

SKETCH = 128
IDENTITY = 16
SHORT = 8  # words
MIX = np.uint64(0x9E3779B97F4A7C15)


def paragraph_vector(paragraph: str) -> tuple[np.ndarray, np.ndarray]:
    """Sketch (int64) and identity (uint64) lanes of one paragraph."""
    data = paragraph.encode("utf-8", "surrogatepass")
    words = np.fromiter(map(crc32, data.split()), np.uint64)
    pairs = words[:-1] * MIX + words[1:] if len(words) > 1 else words
    if len(words) <= SHORT:
        spelled = np.frombuffer(b"\2" + data + b"\3", np.uint8).astype(np.uint64)
        pairs = np.append(pairs, spelled[:-2] + 256 * spelled[1:-1] + 65536 * spelled[2:])
    pairs = (pairs ^ (pairs >> np.uint64(29))) * MIX >> np.uint64(40)
    lanes = np.bincount(pairs % np.uint64(2 * SKETCH), minlength=2 * SKETCH)
    identity = np.frombuffer(hashlib.shake_128(data).digest(8 * IDENTITY), np.uint64)
    return (lanes[:SKETCH] - lanes[SKETCH:]).astype(np.int64), identity


def add(fingerprint: str, other: str, sign: int = 1) -> str:
    """The fingerprint with the paragraphs of ``other`` added, or removed for ``sign=-1``."""
    (a, x), (b, y) = _unpack(fingerprint), _unpack(other)
    return _pack(a + np.int64(sign) * b, x + y if sign > 0 else x - y)


def fingerprint(text: str | None) -> str:
    """Base64 of the summed lanes. A text without any character, or a null, has all lanes zero."""
    sketch, identity = np.zeros(SKETCH, np.int64), np.zeros(IDENTITY, np.uint64)
    for paragraph in text.split("\n") if text else ():
        a, b = paragraph_vector(paragraph)
        sketch += a
        identity += b
    return _pack(sketch, identity)


def _pack(sketch: np.ndarray, identity: np.ndarray) -> str:
    return base64.b64encode(identity.tobytes() + sketch.tobytes()).decode()


def _unpack(value: str) -> tuple[np.ndarray, np.ndarray]:
    data = base64.b64decode(value)
    return np.frombuffer(data, np.int64, offset=8 * IDENTITY), np.frombuffer(data, np.uint64, IDENTITY)


def likeness(one: str, other: str) -> float:
    """1 for equal fingerprints, else the correlation of their sketches, from 0 to 1."""
    if one == other:
        return 1.0
    a, b = (_unpack(x)[0].astype(np.float64) for x in (one, other))
    scale = np.sqrt(a @ a) * np.sqrt(b @ b)
    return float(min(1.0, max(0.0, a @ b / scale))) if scale else 0.0


def add_fingerprints(docs: DataFrame, columns: dict[str, str], compared: dict[str, tuple[str, str]],
                     keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` with fingerprints and likenesses.

    ``columns`` names the fingerprint of each text column; ``compared`` names the
    likeness of two text columns. Only one batch of rows is in memory at a time.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(*keep, *dict.fromkeys([*columns.values(), *(c for pair in compared.values() for c in pair)]))
    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    schema = ", ".join([kept, *(f"`{c}` string" for c in columns), *(f"`{c}` double" for c in compared)])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = lru_cache(64)(fingerprint)  # neighbouring rows may hold the same text
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = {c: batch.column(c).to_pylist() for c in {*columns.values(), *sum(compared.values(), ())}}
                prints = {c: [] for c in texts}
                for i in range(batch.num_rows):
                    for c in texts:
                        prints[c].append(once(texts[c][i]))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keep), *(pa.array(prints[c], pa.string()) for c in columns.values()),
                     *(pa.array(list(map(likeness, prints[a], prints[b])), pa.float64())
                       for a, b in compared.values())],
                    [*keep, *columns, *compared])

    return rows.mapInArrow(compute, schema)
