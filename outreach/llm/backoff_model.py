"""A Katz backoff language model over words, counted on the whole corpus.

The model predicts each token from the one before. Pairs seen in training get a Good-Turing
discounted share; what the discounts free is spread over all other tokens in proportion to
their own frequency, so that the chances after every token add up to one exactly.

Every word stands for itself, both as context and as the word predicted. Counts are tables that
grow with the corpus: the head of each, whose size has a fixed bound, goes to every task; the
rest is looked up by a join, so no count is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from outreach.llm.languages import held_out
from outreach.llm.storage import stored
from outreach.llm.texts import SLICE_ROWS, WordHashes, mix, returning_memory
from outreach.sources.tables import read_table

#: Entries per table that are sent to every task, 16 bytes each.
HEAD_ENTRIES = 1 << 20
#: Counts above this are taken as they are; lower ones are discounted.
RELIABLE = 5
#: Pairs of two words of the head have keys below _FAR, made of both ranks; all others have hashes from there on.
_SHIFT = 21
_FAR = 1 << 62
_WORD_BIT = np.uint64(1 << 63)
#: Stands after each text as a word of its own; UTF-8 never has this byte.
_STOP = b" \xff "
_END = WordHashes().of(_STOP)[0] | _WORD_BIT
#: Tokens or table rows that a task works on at once.
_PENDING = 1 << 19
#: Rows handed to Spark at once.
_BATCH_ROWS = 1 << 16


def token_windows(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """The tokens of about _PENDING words' worth of texts, and the rows they come from.

    Each text's words are followed by the end token. Tokens have their top bit set, which pair keys never have.
    """
    hashes = WordHashes()
    hashes.BLOCK = 1 << 16
    rows, pending, size = [], [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            texts = part.column(column).cast(pa.binary()).to_pylist()
            pending.append(hashes.of(b"".join([(t or b"") + _STOP for t in texts])) | _WORD_BIT)
            rows.append(part.drop_columns([part.schema.names[column]]))
            size += len(pending[-1])
            if size > _PENDING:
                yield np.concatenate(pending), pa.Table.from_batches(rows)
                rows, pending, size = [], [], 0
    if pending:
        yield np.concatenate(pending), pa.Table.from_batches(rows)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, a place of each, and how often it occurs."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[starts], order[starts], np.diff(starts, append=len(keys))


def tally(docs: DataFrame, text: str, start, others: tuple[str, ...] = ()) -> DataFrame:
    """(key, *others, n): how often `start()`'s function gives each 64-bit key over all texts.

    The function gets the tokens of many texts and returns an array of keys and one for each of
    `others`, which a key determines. Keys are added up within a window of texts, then by Spark.
    """
    names = ["key", *others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = start()
        for tokens, _ in token_windows(batches, 0):
            keys, *more = keys_of(tokens)
            keys, at, counts = distinct(keys)
            columns = [c.view(np.int64) for c in (keys, *(m[at] for m in more), counts)]
            for first in range(0, len(keys), _BATCH_ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(c[first:first + _BATCH_ROWS]) for c in columns], names=[*names, "n"])
    schema = ", ".join(f"{name} long" for name in [*names, "n"])
    return docs.select(text).mapInArrow(returning_memory(run), schema).groupBy(*names).agg(F.sum("n").alias("n"))


def head_of(table: DataFrame, *columns: str) -> tuple[int, pa.Table]:
    """The least count of the largest head with at most HEAD_ENTRIES entries, and these entries."""
    ranks = {r["n"]: r["entries"] for r in table.groupBy("n").agg(F.count(F.lit(1)).alias("entries"))
             .orderBy(F.desc("n")).limit(HEAD_ENTRIES).toLocalIterator()}
    least, taken = (max(ranks) + 1 if ranks else 1), 0
    for count in sorted(ranks, reverse=True):
        taken += ranks[count]
        if taken > HEAD_ENTRIES:
            break
        least = count
    return least, table.where(F.col("n") >= least).select("key", "n", *columns).toArrow()


@dataclass
class Vocabulary:
    """Word totals, and the words of the head: their sorted keys, the rank of each, and counts by rank.

    Ranks begin at 1. As a word, rank 0 is any word outside the head; as a context it is the start of a text.
    """

    total: int
    distinct: int
    keys: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, total: int, distinct: int, head: pa.Table) -> Vocabulary:
        keys, counts = head.column("key").to_numpy().view(np.uint64), head.column("n").to_numpy()
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        ranks, by_count = np.empty(len(keys), np.int64), np.argsort(-counts, kind="stable")
        ranks[by_count] = np.arange(1, len(keys) + 1)
        return cls(total, distinct, keys, ranks, np.append(0, counts[by_count]))

    @property
    def mass(self) -> float:
        """What word counts are divided by; half a count is added to each word, and to all unknown ones together."""
        return self.total + 0.5 * (self.distinct + 1)

    def look_up(self, tokens: np.ndarray) -> np.ndarray:
        """The rank of each token, 0 outside the head."""
        found, at = find(self.keys, tokens)
        return np.where(found, take(self.ranks, at), 0)

    def pairs(self, tokens: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per token the key of the pair it ends, the word before, its own, and the count of that.

        Both words are ranks, or hashes (below zero) outside the head, where counts are 0. For pairs of two
        words of the head all three are 0, as the key tells them.
        """
        own = np.where(ranks > 0, ranks, tokens.view(np.int64))
        before = np.append(0, np.where(tokens == _END, 0, own)[:-1])
        near = (before >= 0) & (own >= 0)
        hashed = mix(before.view(np.uint64) * np.uint64(WordHashes.BASE) + own.view(np.uint64)) >> np.uint64(2)
        keys = np.where(near, before << _SHIFT | own, hashed.view(np.int64) | _FAR)
        return keys, *(np.where(near, 0, c) for c in (before, own, self.counts[ranks]))


def take(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return values[at] if len(values) else np.zeros(len(at), values.dtype)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether sorted `keys` holds each wanted key, and where. Keys are looked up in their order, which is much faster."""
    order, at = np.argsort(wanted), np.empty(len(wanted), np.int64)
    at[order] = np.minimum(np.searchsorted(keys, wanted[order]), max(len(keys) - 1, 0))
    return (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)), at


def discounts(frequencies: dict[int, int]) -> dict[int, float]:
    """Katz's factor for counts 1 to RELIABLE, from how many pairs have each count.

    Where these numbers are too few or uneven for Good-Turing, half a count is taken off instead.
    """
    n = [frequencies.get(r, 0) for r in range(RELIABLE + 2)]
    top = (RELIABLE + 1) * n[-1] / n[1] if n[1] else 1.0
    out = {}
    for r in range(1, RELIABLE + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


def near_words(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranks of both words of pairs whose keys are below _FAR."""
    return keys >> _SHIFT, keys & ((1 << _SHIFT) - 1)


@dataclass
class BackoffModel:
    """What scoring needs in every task: the heads of the word and pair tables, and the weights of the
    contexts in the head.

    `backoff` is the log weight of backing off after a context, `seen` that weight plus the log of what
    the context's discounted counts are divided by.
    """

    words: Vocabulary
    factors: np.ndarray
    backoff: np.ndarray
    seen: np.ndarray
    pair_keys: np.ndarray
    pair_gains: np.ndarray

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Discounted pair counts."""
        return counts * self.factors[np.minimum(counts, RELIABLE + 1)]

    def gains(self, counts: np.ndarray, seen: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Log chance of pairs over that of backing off to their second word."""
        return np.log10(self.kept(counts)) - seen - np.log10((word_counts + 0.5) / self.words.mass)

    def fill_gains(self, keys: np.ndarray, counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """`gains`, computed where the key is a pair of two words of the head."""
        near, out = (keys >= 0) & (keys < _FAR), gains.copy()
        before, own = near_words(keys[near])
        out[near] = self.gains(counts[near], self.seen[before], self.words.counts[own])
        return out

    def score(self, tokens: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """n_tokens, n_known, base_score and score of each text; keys to look up in the rest of the tables, and the text of each.

        Tokens and pairs outside the heads are scored as unseen. Adding the gain of each looked-up
        key gives the exact scores.
        """
        ends = np.flatnonzero(tokens == _END)
        starts = np.append(0, ends[:-1] + 1)
        owners = np.repeat(np.arange(len(ends)), ends - starts + 1)
        ranks = self.words.look_up(tokens)
        known = ranks > 0
        base = np.log10((self.words.counts + 0.5) / self.words.mass)[ranks]
        pairs = self.words.pairs(tokens, ranks)[0]
        found, at = find(self.pair_keys, pairs)
        after = np.append(0, np.where(known, self.backoff[ranks], 0.0)[:-1])
        after[starts] = self.backoff[0]
        score = base + after + np.where(found, take(self.pair_gains, at), 0.0)
        sums = [np.add.reduceat(c, starts) for c in (known.astype(np.int64), base, score)]
        return ([ends - starts + 1, *sums], np.concatenate([tokens[~known].view(np.int64), pairs[~found]]),
                np.concatenate([owners[~known], owners[~found]]))


def columns_of(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [np.asarray(rows.column(n)) for n in names]


def weigh_contexts(pairs: DataFrame, model: BackoffModel) -> DataFrame:
    """(before, backoff, seen) of every context in `pairs` (key, before, n, word_n)."""
    shared, words = pairs.sparkSession.sparkContext.broadcast(model), model.words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            keys, before, n, word_n = columns_of(batch, "key", "before", "n", "word_n")
            near = keys < _FAR
            ranks, nexts = near_words(np.where(near, keys, 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (np.where(near, ranks, before), n, own.kept(n),
                                       np.where(near, own.words.counts[nexts], word_n))],
                names=["before", "n", "kept", "word_n"])
    sums = pairs.select("key", "before", "n", "word_n").mapInArrow(
        returning_memory(run), "before long, n long, kept double, word_n long").groupBy("before").agg(
        F.sum("n").alias("n"), F.sum("kept").alias("kept"), F.sum("word_n").alias("word_n"), F.count(F.lit(1)).alias("pairs"))
    # After a context whose counts are all reliable, one more count makes room for what was not seen.
    whole = F.col("n") + F.when(F.col("n") - F.col("kept") < 1e-6, 1.0).otherwise(0.0)
    unseen = (F.lit(words.total) - F.col("word_n") + 0.5 * (F.lit(words.distinct + 1) - F.col("pairs"))) / words.mass
    backoff = F.log10((1 - F.col("kept") / whole) / unseen)
    return sums.select("before", backoff.alias("backoff"), (backoff + F.log10(whole)).alias("seen"))


def far_gains(pairs: DataFrame, model: BackoffModel) -> DataFrame:
    """(key, n, gain) of `pairs` (key, before, n, word_n, seen); `seen` is NULL for contexts in the head."""
    shared = pairs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            before, n, word_n, seen = columns_of(batch, "before", "n", "word_n", "seen")
            seen = np.where(before >= 0, own.seen[np.maximum(before, 0)], seen)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n"), pa.array(own.gains(n, seen, word_n))],
                                             names=["key", "n", "gain"])
    return pairs.select("key", "before", "n", "word_n", "seen").mapInArrow(returning_memory(run), "key long, n long, gain double")


def outside_head(column: str) -> Column:
    """The hash in `column`, to join on. Rows with a rank there get their own key, which no word has, and so
    spread over all tasks."""
    return F.when(F.col(column) < 0, F.col(column)).otherwise(F.col("key"))


def train(docs: DataFrame, text: str = "text") -> tuple[BackoffModel, DataFrame]:
    """Count all of `docs` and return the model and its tables' rest (key, n, gain, backoff).

    Keys below zero are words, the others pairs. Pairs of two words of the head have no gain there; the
    model gives it from key and count.
    """
    spark = docs.sparkSession

    counts = stored(tally(docs, text, lambda: lambda tokens: (tokens,)), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least, head = head_of(counts)
    words = Vocabulary.of(total, distinct, head)
    rare = counts.where(F.col("n") < least)
    shared = spark.sparkContext.broadcast(words)

    def start_pairs():
        known = shared.value
        return lambda tokens: known.pairs(tokens, known.look_up(tokens))
    pairs = stored(tally(docs, text, start_pairs, ("before", "next", "word_n")), "pair-counts")
    rates = discounts({r["n"]: r["count"] for r in pairs.where(F.col("n") <= RELIABLE + 1).groupBy("n").count().collect()})
    size = len(words.counts)
    model = BackoffModel(words, np.array([1.0, *(rates[r] for r in range(1, RELIABLE + 1)), 1.0]), np.zeros(size),
                         np.zeros(size), np.empty(0, np.int64), np.empty(0))

    is_far, rare_n = F.col("key") >= _FAR, rare.select(F.col("key").alias("word"), F.col("n").alias("rare_n"))
    far = stored(pairs.where(is_far).join(rare_n, outside_head("next") == F.col("word"), "left").select(
        "key", "before", "n", F.coalesce("rare_n", "word_n").alias("word_n")), "rare-pairs")
    near = pairs.where(~is_far).select("key", "before", "n", "word_n")
    contexts = stored(weigh_contexts(near.unionByName(far), model), "contexts")
    top = contexts.where("before >= 0").toArrow()
    for name, weights in (("backoff", model.backoff), ("seen", model.seen)):
        weights[top.column("before").to_numpy()] = top.column(name).to_numpy()

    rare_contexts = contexts.where("before < 0").withColumnRenamed("before", "context")
    far = stored(far_gains(far.join(rare_contexts, outside_head("before") == F.col("context"), "left"), model), "rare-gains")
    least_pair, top = head_of(near)
    keys, n = columns_of(top, "key", "n")
    order = np.argsort(keys)
    model.pair_keys, model.pair_gains = keys[order], model.fill_gains(keys, n, np.zeros(len(keys)))[order]
    table = near.where(F.col("n") < least_pair).select("key", "n", F.lit(None).cast("double").alias("gain")).unionByName(far)
    known = rare.join(rare_contexts, F.col("key") == F.col("context"), "left").select(
        "key", "n", F.log10((F.col("n") + 0.5) / 0.5).alias("gain"), F.coalesce("backoff", F.lit(0.0)).alias("backoff"))
    return model, known.unionByName(table.withColumn("backoff", F.lit(0.0)))


def pack(numbers: np.ndarray) -> bytes:
    """Numbers, compressed with all first bytes together, then all second bytes, and so on."""
    return zstandard.compress(numbers.view("u1").reshape(len(numbers), -1).T.tobytes(), 1)


def unpack(packed: list[bytes], kind: type) -> np.ndarray:
    """The numbers of several packed lists one after another."""
    planes = [np.frombuffer(zstandard.decompress(p), "u1").reshape(np.dtype(kind).itemsize, -1) for p in packed]
    return np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(kind).ravel() if planes else np.empty(0, kind)


def deal(keys: np.ndarray, columns: list[np.ndarray], buckets: int) -> Iterator[tuple[int, list[bytes]]]:
    """Each bucket that has keys, with its keys as steps in ascending order and its part of `columns`, packed."""
    own = (mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(keys)
    order = order[np.argsort(own[order], kind="stable")]
    ends = np.cumsum(np.bincount(own, minlength=buckets))
    for bucket, (first, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
        if end > first:
            at = order[first:end]
            yield bucket, [pack(np.diff(keys[at], prepend=0)), *(pack(c[at]) for c in columns)]


def packed_table(rest: DataFrame, buckets: int) -> DataFrame:
    """The rows of `rest` as packed columns, many per bucket and row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0

        def close() -> pa.RecordBatch:
            keys, *columns = map(np.concatenate, zip(*pending, strict=True))
            dealt = [(bucket, *packed) for bucket, packed in deal(keys, columns, buckets)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*dealt, strict=True)], schema=arrow)
        arrow = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("keys", "n", "gain", "backoff"))])
        for batch in batches:
            pending.append(columns_of(batch, "key", "n", "gain", "backoff"))
            size += batch.num_rows
            if size > _PENDING:
                yield close()
                pending, size = [], 0
        if size:
            yield close()
    return rest.select("key", "n", F.coalesce("gain", F.lit(0.0)).alias("gain"), F.coalesce("backoff", F.lit(0.0)).alias("backoff")) \
        .mapInArrow(returning_memory(run), "bucket int, keys binary, n binary, gain binary, backoff binary")


def score_texts(docs: DataFrame, model: BackoffModel, rest: DataFrame, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """(`key`, n_tokens, n_known, train_tokens, base_score, score) for every whole text.

    Scores are log10 chances: `base_score` from word counts alone, `score` from the model. NULL
    and empty texts consist of the end token. Every row is scored on its own, whatever its key.

    Tasks score texts by the heads of the tables. What they did not find there goes, packed by
    key, to where the rest of the tables is; the gains come back as one sum per text and bucket.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sums = [StructField("row", LongType()), source.schema["key"], StructField("n_tokens", LongType()),
            StructField("n_known", LongType()), StructField("base_score", DoubleType()), StructField("score", DoubleType())]
    names = [f.name for f in sums]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        own, row = shared.value, TaskContext.get().partitionId() << 36
        for tokens, rows in token_windows(batches, 1):
            found, keys, owners = own.score(tokens)
            size, ids = rows.num_rows, row + np.arange(rows.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array((ids % buckets).astype(np.int32)), pa.array(ids), rows.column(0).combine_chunks(), *map(pa.array, found),
                 pa.nulls(size, pa.binary()), pa.nulls(size, pa.binary())], names=["bucket", *names, "keys", "owners"])
            dealt = [(bucket, *packed) for bucket, packed in deal(keys, [owners.astype(np.int32)], buckets)]
            if dealt:
                at, asked, asking = zip(*dealt, strict=True)
                size = len(dealt)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at, pa.int32()), pa.array([row] * size), pa.nulls(size, rows.schema.field(0).type),
                     *(pa.nulls(size, pa.int64()) for _ in range(2)), *(pa.nulls(size, pa.float64()) for _ in range(2)),
                     pa.array(asked, pa.binary()), pa.array(asking, pa.binary())], names=["bucket", *names, "keys", "owners"])
            row += rows.num_rows

    def look_up(asked: pa.Table, table: pa.Table) -> pa.Table:
        own, is_text = shared.value, asked.column("keys").is_null()
        parts = [asked.filter(is_text).select(names)]
        lists = [table.column(c).to_pylist() for c in ("keys", "n", "gain", "backoff")]
        keys = np.concatenate([np.empty(0, np.int64), *(np.cumsum(unpack([k], np.int64)) for k in lists[0])])
        n, gain, backoff = (unpack(c, kind) for c, kind in zip(lists[1:], (np.int64, np.float64, np.float64), strict=True))
        order = np.argsort(keys)
        keys, n, gain, backoff = keys[order], n[order], gain[order], backoff[order]
        gain = own.fill_gains(keys, n, gain)
        whole, is_word = gain + backoff, keys < 0
        for row, wanted, owners in zip(*(asked.filter(pc.invert(is_text)).column(c).to_pylist() for c in ("row", "keys", "owners")),
                                       strict=True):
            found, at = find(keys, np.cumsum(unpack([wanted], np.int64)))
            at, owners = at[found], unpack([owners], np.int32)[found]
            if len(at):
                words = is_word[at]
                texts = np.flatnonzero(np.bincount(owners))
                known, base, score = (np.bincount(owners, c)[texts] for c in (words, np.where(words, gain[at], 0.0), whole[at]))
                parts.append(pa.Table.from_arrays(
                    [pa.array(row + texts), pa.nulls(len(texts), parts[0].schema.field("key").type), pa.array(np.zeros(len(texts), np.int64)),
                     pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)], names=names))
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(parts)

    schema = StructType([StructField("bucket", IntegerType()), *sums, StructField("keys", BinaryType()), StructField("owners", BinaryType())])
    asked = source.mapInArrow(returning_memory(partial), schema)
    parts = asked.groupBy("bucket").cogroup(packed_table(rest, buckets).groupBy("bucket")).applyInArrow(look_up, StructType(sums))
    return parts.groupBy("row").agg(F.max("key").alias(key), *(F.sum(c).alias(c) for c in names[2:])).select(
        key, "n_tokens", "n_known", F.lit(model.words.total).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log chance of every document; a fifth of the documents teaches nothing, to measure the fit."""
    docs, apart = read_table(spark, base, "documents"), held_out("doc_id", 5, 1)
    scored = score_texts(docs, *train(docs.where(~apart)))
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
