"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams. A text is given the language
whose profile orders the text's own most frequent n-grams most alike: the out-of-place distance
adds up, over these n-grams, how far apart their two ranks are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from outreach.llm.texts import annotate, filter_texts
from outreach.sources.tables import read_table

UNKNOWN = "und"
PROFILE_SIZE = 400
#: Characters of a text, and distinct n-grams of a language, that a task holds at a time.
BLOCK_CHARS = 1 << 18
FLUSH_GRAMS = 1 << 19
_EDGE = ord("_")
_BITS = np.uint64(21)
_NO_LETTER = re.compile(r"[\W\d_]")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _block_grams(text: str) -> np.ndarray:
    """Every n-gram of one to three characters within the words of `text`, their ends marked.

    An n-gram is its code points, 21 bits each, in one number.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.uint64)
    after = np.concatenate([[False], letter[:-1]])
    marked = np.where(letter, points, _EDGE)[letter | after]
    chars = np.concatenate([[_EDGE], marked, [_EDGE]]).astype(np.uint64)
    pairs = (chars[:-1] << _BITS) | chars[1:]
    triples = (pairs[:-1] << _BITS) | chars[2:]
    inner = chars != _EDGE
    return np.concatenate([chars[inner], pairs[inner[:-1] | inner[1:]], triples[inner[1:-1]]])


def count_grams(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a whole text, ascending, and how often each occurs."""
    value, found, at = text.decode("utf-8", "replace") if text else "", [], 0
    while at < len(value):
        gap = _NO_LETTER.search(value, at + BLOCK_CHARS) if len(value) > at + BLOCK_CHARS else None
        end = gap.start() if gap else len(value)
        found.append(np.unique(_block_grams(value[at:end]), return_counts=True))
        at = end
    return found[0] if len(found) == 1 else add_counts(found)


def add_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several tables of distinct n-grams and counts as one."""
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams, which = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(which, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Per language its `size` most frequent n-grams in order, counted over all labelled texts.

    Counts are added up within each task, then across tasks. Ties are broken by the n-gram.
    Texts without a label or a letter teach nothing. What reaches the driver is `size` numbers
    per language.
    """
    source = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def hand_on(name: str) -> pa.RecordBatch:
            grams, counts = totals.pop(name)
            return pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                                               pa.array(counts)], names=["lang", "gram", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                found: dict[str, list] = {}
                for name, value in zip(*(c.to_pylist() for c in batch.slice(at, 128).columns), strict=True):
                    found.setdefault(name, []).append(count_grams(value.encode() if value else None))
                for name, parts in found.items():
                    totals[name] = add_counts([*parts, *([totals[name]] if name in totals else [])])
                    if len(totals[name][0]) > FLUSH_GRAMS:
                        yield hand_on(name)
        for name in list(totals):
            yield hand_on(name)
    grams = source.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").toLocalIterator():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """All profiles as one table of ranks, one row per n-gram and one column per language."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.names = sorted(profiles)
        self.size = size
        self.grams = np.array(sorted(set().union(*profiles.values())), np.uint64)
        self.ranks = np.full((len(self.grams), len(self.names)), -1, np.int64)
        for at, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, np.array(profiles[name], np.uint64)), at] = range(len(profiles[name]))

    def identify(self, text: bytes | None) -> tuple[str, float]:
        """The nearest language and 1 minus its distance as a share of the largest possible one.

        `und` and 0 for texts without a letter, or if no language was learnt.
        """
        grams, counts = count_grams(text)
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        own = grams[np.argsort(-counts, kind="stable")[:self.size]]
        rows = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[rows] == own)[:, None], self.ranks[rows], -1)
        distance = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return self.names[best], float(1 - distance[best] / (self.size * len(own)))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text",
                       keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns `keep`, `lang_pred` and `score` for every whole text, without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(Profiles(profiles))

    def start():
        known = shared.value
        return lambda texts: list(zip(*map(known.identify, texts), strict=True)) or [[], []]
    return annotate(docs, text, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], start, keep)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the part that a model must not learn from, by its id alone."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents teaches nothing, to measure accuracy."""
    docs = read_table(spark, base, "documents")
    apart = held_out("doc_id", 4, 2)
    found = identify_languages(docs, learn_profiles(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


#: Texts in a language that was learnt score above this limit, other languages and random words below it.
KNOWN_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str, min_score: float = KNOWN_SCORE) -> DataFrame:
    """The documents written in a language that labelled documents teach; columns as given.

    Texts without a letter go, and texts whose n-grams resemble no profile. If no document has
    a label there is nothing to compare with, and all stay.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    shared = spark.sparkContext.broadcast(Profiles(profiles))

    def start():
        known = shared.value
        return lambda texts: [known.identify(t)[1] >= min_score for t in texts]
    return filter_texts(docs, "text", start)
