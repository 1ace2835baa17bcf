"""Finding benchmark items inside documents, however long the documents are.

An item leaks into a document that holds at least `threshold` of the item's word shingles.
Items are partitioned by size, and each size has its own sketch: the smallest shingle hashes of
the item, one more than it may lack. A document that misses the whole sketch lacks too much, so
looking up its shingles in the sketches finds every leak; the exact share of shingles is then
computed for what was found. Items too short for a shingle have partitions of their own, with
shingles of the item's length. Documents are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from outreach.llm.texts import WordHashes, annotate, filter_texts, windows
from outreach.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Characters of item text per block; a larger benchmark is searched for in several blocks.
BLOCK_CHARS = 32 << 20
#: Punctuation counts as a space, so that quotes and commas do not hide a copy.
_LETTERS = bytes(32 if i < 128 and not chr(i).isalnum() else i for i in range(256))


def word_hashes(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """The text's words, without regard to case and punctuation."""
    return hashes.of((text or b"").translate(_LETTERS))


@dataclass
class SizePartition:
    """Items with similar numbers of shingles: which documents can hold them, and their sketches."""

    least: int
    values: np.ndarray
    owners: np.ndarray


class Items:
    """Items of one shingle length, ready to be looked up."""

    FILTER_BITS = 22

    def __init__(self, length: int, keys: list, sets: list[np.ndarray], threshold: float):
        self.length, self.keys, self.sets = length, keys, sets
        self.partitions = []
        self.seen = np.zeros(1 << self.FILTER_BITS, bool)
        sizes = np.array([len(s) for s in sets])
        for scale in np.unique(np.frexp(sizes)[1]):
            owners = np.flatnonzero(np.frexp(sizes)[1] == scale)
            sketches = [sets[i][:len(sets[i]) - int(np.ceil(threshold * len(sets[i]) - 1e-9)) + 1] for i in owners]
            self.partitions.append(SizePartition(
                int(np.ceil(threshold * sizes[owners].min() - 1e-9)), np.concatenate(sketches),
                np.repeat(owners, [len(s) for s in sketches])))
            self.seen[self._slot(self.partitions[-1].values)] = True

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return (values >> np.uint64(64 - self.FILTER_BITS)).astype(np.int64)

    def found_in(self, words: np.ndarray, threshold: float) -> list[tuple[object, float]]:
        """(item, share of its shingles) for each item of which a document of these words holds enough."""
        if len(words) < self.length:
            return []
        document = windows(words, self.length)
        known = document[self.seen[self._slot(document)]]
        if not len(known):
            return []
        out = []
        for part in self.partitions:
            if part.least <= len(document):
                for i in np.unique(part.owners[np.isin(part.values, known)]):
                    share = np.isin(self.sets[i], document).mean()
                    if share >= threshold - 1e-9:
                        out.append((self.keys[i], float(share)))
        return out


class Block(list):
    """One block of benchmark items, by shingle length."""

    def found_in(self, words: np.ndarray, threshold: float) -> list[tuple[object, float]]:
        return [hit for items in self for hit in items.found_in(words, threshold)]


def item_blocks(items: DataFrame, key: str, text: str, size: int, threshold: float) -> Iterator[Block]:
    """The items in blocks of about `BLOCK_CHARS`, so that what is sent to executors stays bounded.

    Tasks turn the items into shingles; the driver only puts a block together and hands it on.
    """
    def start():
        hashes = WordHashes()

        def cut(texts: list[bytes | None]) -> tuple[list[int], list[bytes]]:
            words = [word_hashes(t, hashes) for t in texts]
            lengths = [min(len(w), size) for w in words]
            return lengths, [np.unique(windows(w, n)).tobytes() if n else b"" for w, n in zip(words, lengths, strict=True)]
        return cut
    total = items.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = int(total // BLOCK_CHARS) + 1
    rows = items.select(F.col(key).alias("item"), F.col(text).alias("item_text"))
    cut = [StructField("length", LongType()), StructField("shingles", BinaryType())]
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("item", "item_text"), F.lit(blocks)) == block)
        found = annotate(own, "item_text", cut, start, ["item"]).where("length > 0").toArrow().to_pylist()
        by_length = {}
        for row in found:
            keys, sets = by_length.setdefault(row["length"], ([], []))
            keys.append(row["item"])
            sets.append(np.frombuffer(row["shingles"], np.uint64))
        yield Block(Items(length, *rows_of, threshold) for length, rows_of in sorted(by_length.items()))


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", size: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """(`key`, `item`, containment) for every document that holds an item.

    An item of fewer than `size` words is found wherever its words follow each other, so an item of one
    common word is found in most documents. NULL texts, and items without a word, match nothing.
    Repeated documents and items each give their own rows.
    """
    source = docs.select(key, text)
    schema = StructType([source.schema[key], items.schema[item], StructField("containment", DoubleType())])
    found = None
    for block in item_blocks(items, item, item_text, size, threshold):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            hashes, wanted = WordHashes(), shared.value
            for batch in batches:
                hits = [(i, *hit) for i, value in enumerate(batch.column(1))
                        for hit in wanted.found_in(word_hashes(_bytes(value), hashes), threshold)]
                rows, names, shares = zip(*hits, strict=True) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, item_type),
                     pa.array(shares, pa.float64())], names=schema.names)

        from pyspark.sql.pandas.types import to_arrow_type
        item_type = to_arrow_type(items.schema[item].dataType)
        part = source.mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def _bytes(value: pa.Scalar) -> bytes | None:
    return value.as_buffer().to_pybytes() if value.is_valid else None


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", size: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs`, all columns as given, whose text holds no item. Rows stay in place."""
    for block in item_blocks(items, item, item_text, size, threshold):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def start(shared=shared):
            hashes, wanted = WordHashes(), shared.value
            return lambda texts: [not wanted.found_in(word_hashes(t, hashes), threshold) for t in texts]
        docs = filter_texts(docs, text, start)
    return docs


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of document and benchmark item where the document holds the item."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, base, "benchmark"))
