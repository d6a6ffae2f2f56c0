"""Token ids as Parquet list columns that can be read selectively.

Documents are encoded, an end id is appended, and the ids are written in ascending order of
``doc_id``: dictionary or delta encoded, in row groups of a set size, with page indexes. A
reader can take lengths without ids, or a range of documents without the rest.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import run_dir
from ..shipping import ship_package
from ..sources.tables import read_table

END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
PARQUET = {
    "parquet.writer.version": "v2",  # delta encoding where the dictionary doesn't pay
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "compression": "zstd",
}
# A byte-level tokenizer ends a token before a single space, and between a letter or digit and a stop.
# So texts are cut there, and each distinct word is encoded once and remembered.
STOPS = ".,;:!?"
# Byte-level vocabularies name each byte by a printable character: its own, or else one from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)).difference(PRINTABLE)))}
REMEMBERED = 300_000  # words in each of two generations
BATCH_BYTES = 4 << 20  # of text encoded at once, or one longer text
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of the words met lately.

    When the younger generation of words is full it becomes the older one, whose words
    are forgotten unless they were met again since.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # Named tokens are found anywhere in a text, so texts that spell one are not cut.
        self.named = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.stops: dict[str, bytes] = {"": b""}
        self.line = self.plain("\n")

    def plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encodes words that follow a space or begin with a line's end. Letters alone are one piece for the model."""
        rest = []
        for word in words:
            lead, letters = (self.line, word[1:]) if word[0] == "\n" else (b"", word)
            if letters.isalpha():
                spelled = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_NAMES)
                ids = [token.id for token in self.model.tokenize(spelled if lead else "Ġ" + spelled)]
                self.young[word] = lead + array("i", ids).tobytes()
            elif lead:
                self.young[word] = self.plain(word)
            else:
                rest.append(word)
        for start in range(0, len(rest), 1000):  # in the joined text each word begins at the next token with a space
            part = rest[start:start + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0].ids, np.int32)
            ends = [*(4 * np.flatnonzero(self.after_space[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            for word, begin, end in zip(part, ends[:-1], ends[1:], strict=True):
                self.young[word] = data[begin:end]

    def _recall(self, words: set[str]) -> None:
        """Sees to it that the younger generation knows all ``words``."""
        if len(self.young) > REMEMBERED:
            self.young, self.old = {}, self.young
        young, old, parted, new = self.young, self.old, [], set()
        for word in words.difference(young):
            if word in old:
                young[word] = old[word]
                continue
            stem = word.rstrip(STOPS)
            if stem == word or not stem or not stem[-1].isalnum():
                new.add(word)
                continue
            parted.append((word, stem))
            if stem in old:
                young[stem] = old[stem]
            elif stem not in young:
                new.add(stem)
        if "" in new:  # a space that ends the text
            new.remove("")
            young[""] = self.plain(" ")
        self._learn(list(new))
        for word, stem in parted:
            stop = word[len(stem):]
            if stop not in self.stops:
                self.stops[stop] = self.plain(stop)
            young[word] = young[stem] + self.stops[stop]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """The ids of each text, equal to those of the tokenizer's own call, and ``end_id`` behind them."""
        texts = pc.fill_null(texts, "")
        # A line's end begins a word, unless empty lines make it part of a longer piece.
        lines = pc.if_else(pc.match_substring(texts, "\n\n"), texts, pc.replace_substring(texts, "\n", " \n"))
        whole = pc.or_(pc.match_substring(lines, "  "), pc.match_substring(texts, " \n"))
        for name in self.named:
            whole = pc.or_(whole, pc.match_substring(texts, name))
        split = pc.split_pattern(pc.if_else(whole, "", lines), " ")
        starts = split.offsets.to_numpy()
        words = split.values.dictionary_encode()
        distinct, used = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy().astype(np.int64)
        # A text's first word follows no space, so it has an entry of its own; a text that isn't cut is all first word.
        first = [self.plain(t) for t in pc.if_else(whole, texts, split.values.take(split.offsets[:-1])).to_pylist()]
        used[starts[:-1]] = len(distinct) + np.arange(len(texts))
        self._recall(set(distinct))
        known = [*map(self.young.__getitem__, distinct), *first, b"" if end_id is None else np.int32(end_id).tobytes()]
        used = np.insert(used, starts[1:], len(known) - 1)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        places = np.append(0, sizes.cumsum())[:-1][used]  # of each word's ids among those of the distinct words
        lengths = sizes[used]
        ends = lengths.cumsum()
        ids = np.frombuffer(b"".join(known), np.int32)[np.repeat(places - ends + lengths, lengths) + np.arange(lengths.sum())]
        texts_end = ends[starts[1:] + np.arange(len(texts))] if len(texts) else ends
        return pa.ListArray.from_arrays(pa.array(np.append(0, texts_end), pa.int32()), pa.array(ids))


def _encoder(definition: str) -> WordEncoder:
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every row of ``docs``; a null text has the end id alone."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
            cuts = np.flatnonzero(np.diff(size.cumsum() // BATCH_BYTES, prepend=0, append=1)).tolist()
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start < stop:
                    part = batch.slice(start, stop - start)
                    ids = encoder.encode(part.column("text"), end_id)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pc.list_value_length(ids).cast(pa.int64()), ids], ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")


def write_tokens(docs: DataFrame, target: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encodes ``docs`` and writes them under ``target``, every file a range of ``doc_id`` in order."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encode_documents(ordered, tokenizer_file, end_id).write.options(**PARQUET).parquet(target)


def place_documents(spark: SparkSession, source: str, summed: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens`` and ``ids`` of all documents; ``start`` counts the ids of all before.

    With ``summed``, ``ids_crc32`` stands for the ids: the CRC-32 of them as little-endian
    32-bit integers. Sums per file come from the lengths alone, a small part of each file.
    """
    rows = spark.read.parquet(source).select(
        "doc_id", "n_tokens", "ids", F.input_file_name().alias("file"), F.col("_metadata.row_index").alias("place"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("in_file"))
             .select("file", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("file_start")))
    if summed:
        ship_package(spark)
        rows = rows.mapInArrow(_checksums, "doc_id long, n_tokens long, file string, place long, ids_crc32 long")
    within = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("in_front", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(files, "file")
            .select("doc_id", (F.col("file_start") + F.col("in_front")).alias("start"), "n_tokens",
                    "ids_crc32" if summed else "ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        values, at = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
        sums = [crc32(values[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_tokens"), batch.column("file"),
                                          batch.column("place"), pa.array(sums, pa.int64())],
                                         ["doc_id", "n_tokens", "file", "place", "ids_crc32"])


def token_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                 target: str | None = None) -> DataFrame:
    """Writes every document's token ids, reads them back and gives their place, number and CRC-32.

    The tokenizer's folder defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    target = target or f"{run_dir(spark, 'tokens')}/ids"
    write_tokens(read_table(spark, data_dir, "documents"), target, tokenizer)
    return place_documents(spark, target, summed=True)
