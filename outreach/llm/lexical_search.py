"""Ranked keyword search: the best documents for each of many queries.

Every task reads its documents in blocks. Within a block, the documents that match a query are
grouped by the set of query terms they hold, kept as a bit mask. The highest score that a mask
allows is known from its terms alone, so masks are taken from the most promising down, and the
rest is left unread as soon as no document in it can still enter the query's best. Tasks hand on
their best documents only; the documents themselves are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from outreach.sources.tables import read_table

TOP = 20
#: Characters of query text searched for at once; more queries take several rounds over the documents.
ROUND_CHARS = 4 << 20
#: Documents scored together in a task.
BLOCK_ROWS = 8192
#: Bytes of a text taken apart at once.
PIECE_BYTES = 1 << 20
#: Letters and digits stay, A-Z as a-z; other ASCII characters end a term, and all others belong to it.
_TERM_BYTES = bytes(i if i > 127 else ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(256))


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of about a megabyte of text."""
    rest = (text or b"").translate(_TERM_BYTES)
    at = 0
    while at < len(rest):
        end = rest.find(b" ", at + PIECE_BYTES) if len(rest) - at > PIECE_BYTES else -1
        end = len(rest) if end < 0 else end
        yield rest[at:end].split()
        at = end


@dataclass
class Queries:
    """One round of queries: their terms as numbers, and how often each holds each of them."""

    keys: list = field(default_factory=list)
    words: dict[bytes, int] = field(default_factory=dict)
    terms: list[np.ndarray] = field(default_factory=list)
    repeats: list[np.ndarray] = field(default_factory=list)

    def add(self, key, text: str | None) -> None:
        own = [self.words.setdefault(w, len(self.words)) for part in terms((text or "").encode()) for w in part]
        numbers, repeats = np.unique(np.array(own, np.int64), return_counts=True)
        self.keys.append(key)
        self.terms.append(numbers)
        self.repeats.append(repeats)


def query_rounds(queries: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """The queries in rounds of at most `ROUND_CHARS` and one query, read one partition at a time."""
    current, chars = Queries(), 0
    for row in queries.select(key, text).toLocalIterator():
        current.add(row[0], row[1])
        chars += len(row[1] or "")
        if chars > ROUND_CHARS:
            yield current
            current, chars = Queries(), 0
    if current.keys:
        yield current


class Block:
    """How often each document of a block holds each term that some query asks for."""

    def __init__(self, words: dict[bytes, int]):
        self.words = words
        self.lengths: list[int] = []
        self.found: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, text: bytes | None) -> None:
        length, hits = 0, []
        for part in terms(text):
            numbers = np.fromiter(map(self.words.get, part, repeat(-1)), np.int64, len(part))
            length += len(part)
            hits.append(numbers[numbers >= 0])
        found, counts = np.unique(np.concatenate(hits), return_counts=True) if hits else (np.empty(0, np.int64),) * 2
        self.lengths.append(length)
        self.found.append(found)
        self.counts.append(counts)


@dataclass
class Corpus:
    """What scores depend on besides the document: its size in documents and terms, and term weights."""

    documents: int
    all_terms: int
    weights: np.ndarray

    @classmethod
    def measured(cls, texts: DataFrame, shared) -> Corpus:
        """One pass over the single column `texts`, with counts added up per task first."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = shared.value.words
            totals = np.zeros(len(words) + 2, np.int64)
            for batch in batches:
                for value in batch.column(0):
                    block = Block(words)
                    block.add(_bytes(value))
                    totals[block.found[0]] += 1
                    totals[-2] += block.lengths[0] > 0
                    totals[-1] += block.lengths[0]
            at = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], names=["at", "n"])

        size = len(shared.value.words)
        totals = np.zeros(size + 2, np.int64)
        sums = texts.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        totals[sums.column("at").to_numpy()] = sums.column("n").to_numpy()
        documents = int(totals[-2])
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in totals[:size]]
        return cls(documents, int(totals[-1]), np.array(weights, np.int64))


def _bytes(value: pa.Scalar) -> bytes | None:
    return value.as_buffer().to_pybytes() if value.is_valid else None


class Ranking:
    """The best documents so far for each query of a round, over all blocks of a task."""

    def __init__(self, queries: Queries, corpus: Corpus, top: int):
        self.queries, self.corpus, self.top = queries, corpus, top
        self.best: list[list[tuple[int, bool, object]]] = [[] for _ in queries.keys]

    def least(self, query: int) -> int:
        """The lowest score that may still enter; a tie may, by its smaller key."""
        best = self.best[query]
        return -best[-1][0] if len(best) == self.top else 1

    def take(self, block: Block, keys: pa.Array) -> None:
        """Rank the documents of a block, whose keys are `keys`."""
        if not sum(map(len, block.found)):
            return
        sizes = np.array([len(f) for f in block.found])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        found, tf = np.concatenate(block.found), np.concatenate(block.counts)
        lengths = np.array(block.lengths, np.int64)
        damping = 75 + 25 * lengths * self.corpus.documents // self.corpus.all_terms
        gains = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(damping, sizes))
        by_term = np.argsort(found, kind="stable")
        holders = np.repeat(np.arange(len(sizes)), sizes)[by_term]
        ends = np.searchsorted(found[by_term], np.arange(len(self.queries.words) + 1))
        most = np.zeros(len(self.queries.words), np.int64)
        np.maximum.at(most, found, gains)
        places = np.empty(len(keys), np.int64)
        places[pc.sort_indices(keys, null_placement="at_end").to_numpy()] = np.arange(len(keys))
        worth = np.zeros(len(self.queries.words), np.int64)
        for query, asked in enumerate(self.queries.terms):
            worth[asked] = self.queries.repeats[query] * self.corpus.weights[asked]
            present = [t for t in asked if ends[t] < ends[t + 1] and worth[t]]
            if present:
                self._rank(query, self._groups(present, ends, holders, len(sizes), worth * most),
                           lambda rows: _scores(rows, starts, found, gains, worth), keys, places)
            worth[asked] = 0

    @staticmethod
    def _groups(present: list[int], ends: np.ndarray, holders: np.ndarray, rows: int,
                limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents ordered by the highest score their mask allows, and that score for each."""
        masks = np.zeros((rows, (len(present) + 63) // 64), np.uint64)
        for bit, term in enumerate(present):
            masks[holders[ends[term]:ends[term + 1]], bit // 64] |= np.uint64(1 << bit % 64)
        matched = np.flatnonzero(masks.any(axis=1))
        distinct, group = np.unique(np.ascontiguousarray(masks[matched]).view(f"V{8 * masks.shape[1]}").ravel()
                                    if masks.shape[1] > 1 else masks[matched, 0], return_inverse=True)
        distinct = distinct.view(np.uint64).reshape(len(distinct), -1)
        highest = np.zeros(len(distinct), np.int64)
        for bit, term in enumerate(present):
            highest += (distinct[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)).astype(np.int64) * limits[term]
        order = np.argsort(-highest[group], kind="stable")
        return matched[order], highest[group][order]

    def _rank(self, query: int, groups: tuple[np.ndarray, np.ndarray], score, keys: pa.Array, places: np.ndarray) -> None:
        rows, highest = groups
        at, step = 0, 2 * self.top
        while at < len(rows) and highest[at] >= self.least(query):
            # Whole masks at a time: up to the end of the one that the step falls into.
            end = int(np.searchsorted(-highest, -highest[min(at + step, len(rows)) - 1], side="right"))
            scores = score(rows[at:end])
            good = np.flatnonzero(scores >= self.least(query))
            good = good[np.lexsort((places[rows[at:end][good]], -scores[good]))][:self.top]
            names = keys.take(pa.array(rows[at:end][good])).to_pylist()
            new = [(-int(s), name is None, name) for s, name in zip(scores[good], names, strict=True)]
            self.best[query] = sorted(self.best[query] + new, key=_order)[:self.top]
            at, step = end, 2 * step


def _order(entry: tuple[int, bool, object]) -> tuple:
    return entry[:2] if entry[1] else entry


def _scores(rows: np.ndarray, starts: np.ndarray, found: np.ndarray, gains: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """The scores of some documents; each of them holds at least one term."""
    sizes = starts[rows + 1] - starts[rows]
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    at = np.repeat(starts[rows] - first, sizes) + np.arange(sizes.sum())
    return np.add.reduceat(worth[found[at]] * gains[at], first)


def search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query: str = "item_id",
           query_text: str = "text", top: int = TOP) -> DataFrame:
    """(`query`, rank, `key`, score): the `top` documents with the highest scores for each query.

    A term counts more the fewer documents hold it, and less with each repetition and in longer
    documents. Equal scores go by ascending key, rows without a key last. Documents that share no
    term with a query are never listed; NULL and empty texts have no terms. Each row counts on its
    own: repeated documents take a rank each, and repeated queries each give their own ranking.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    own = StructType([StructField("round", IntegerType()), StructField("number", IntegerType()),
                      StructField("query", queries.schema[query].dataType),
                      StructField("key", docs.schema[key].dataType), StructField("score", LongType())])
    ranked = spark.createDataFrame([], own)
    for number, asked in enumerate(query_rounds(queries, query, query_text)):
        shared = spark.sparkContext.broadcast(asked)
        corpus = Corpus.measured(source.select("text"), shared)
        ranked = ranked.unionByName(source.mapInArrow(_ranker(number, shared, corpus, top, own), own))
    place = F.row_number().over(Window.partitionBy("round", "number").orderBy(
        F.desc("score"), F.asc_nulls_last("key"))).alias("rank")
    return ranked.select("*", place).where(F.col("rank") <= top).select(
        F.col("query").alias(query), "rank", F.col("key").alias(key), "score")


def _ranker(number: int, shared, corpus: Corpus, top: int, schema: StructType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        queries = shared.value
        ranking = Ranking(queries, corpus, top)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                block = Block(queries.words)
                for value in part.column(1):
                    block.add(_bytes(value))
                ranking.take(block, part.column(0))
        rows = [(number, i, queries.keys[i], name, -score)
                for i, best in enumerate(ranking.best) for score, _, name in best]
        columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
        types = to_arrow_schema(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types, strict=True)],
                                         names=schema.names)
    return run


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """For each benchmark item, the documents most like it by the terms they share."""
    return search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
