"""Jaccard join of whole texts on word shingles, and the groups that its links form.

Texts with equal shingle sets are one set from the start. The others meet in tiles: a tile holds
the sets of one size band that agree on a few min-hashes. Within a tile, hashed bitmaps bound
the overlap of two sets from above, and only pairs that the bound leaves open are settled by
intersecting their sorted shingle arrays.

A tile's members are first compared with its smallest one. That links whole groups of near
copies in linear time. Only members that still belong to different groups are then compared
with each other, so a group of a thousand near copies never becomes a million pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from outreach.llm.storage import stored
from outreach.llm.texts import WordHashes, annotate, mix, windows
from outreach.operators.components import connected_components
from outreach.sources.tables import read_table

#: Min-hashes per text; the chance that two texts at the threshold share no tile stays below MISS.
HASHES = 120
MISS = 1e-6
BITMAP_WORDS = 16
#: Id tables up to this many rows (8 bytes each) are sent to every executor.
BROADCAST_IDS = 500_000
_WORDS = [f"w{i}" for i in range(BITMAP_WORDS)]


class Signer:
    """Size, set hashes, bitmap and tiles of shingle sets, for links of at least `percent` similarity."""

    def __init__(self, size: int, percent: int):
        self.size, self.share = size, percent / 100
        self.hashes = WordHashes()
        random = np.random.default_rng(11)
        self.factors = random.integers(1, 2**62, (HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        # As many min-hashes per tile as leave the chance of a miss below MISS.
        self.rows = max(r for r in range(1, 9) if (1 - self.share**r) ** (HASHES // r) < MISS)
        self.tiles = HASHES // self.rows
        self.ratio = 1 / self.share * 1.25

    def shingles(self, text: bytes | None) -> np.ndarray:
        return np.unique(windows(self.hashes.of(text or b""), self.size))

    def bands(self, count: int) -> list[int]:
        """The set's size band, and the one below if sets there can be similar enough."""
        band = math.floor(math.log(count, self.ratio) + 1e-9)
        least = math.floor(math.log(max(self.share * count, 1), self.ratio) - 1e-9)
        return [band] if least >= band else [band, band - 1]

    def sign(self, text: bytes | None) -> tuple:
        """(n_shingles, two set hashes, bitmap words..., tiles); no tiles without shingles.

        A bitmap bit is the parity of the shingles that fall on it.
        """
        own = self.shingles(text)
        if not len(own):
            return (0, 0, 0, *[0] * BITMAP_WORDS, [])
        bits = np.bincount((own >> np.uint64(54)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
        words = np.packbits(bits.astype(np.uint8)).view(np.int64)
        lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(own), 4096):
            part = own[None, at:at + 4096] * self.factors
            part ^= part >> np.uint64(29)
            np.minimum(lowest, part.min(axis=1), out=lowest)
        groups = windows_of(lowest, self.rows, self.tiles)
        tiles = [mix(groups + np.uint64((band + 8) * 1_000_003)) for band in self.bands(len(own))]
        sums = own.sum(), mix(own).sum()
        return (len(own), *(int(s.astype(np.int64)) for s in sums), *words.tolist(),
                np.concatenate(tiles).view(np.int64).tolist())


def windows_of(values: np.ndarray, rows: int, count: int) -> np.ndarray:
    """One hash per consecutive, disjoint run of `rows` values; each run's place is part of it."""
    runs = values[:rows * count].reshape(count, rows)
    total = np.arange(1, count + 1, dtype=np.uint64)
    for at in range(rows):
        total = mix(total + runs[:, at])
    return total


def sign_texts(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, bitmap words, tiles) per text."""
    fields = [StructField(n, LongType()) for n in ("n_shingles", "set_a", "set_b", *_WORDS)]

    def start():
        signer = Signer(size, percent)
        return lambda texts: list(zip(*map(signer.sign, texts), strict=True)) or [[]] * (len(fields) + 1)
    signed = annotate(docs, text, [*fields, StructField("tiles", ArrayType(LongType()))], start, [key])
    return signed.withColumnRenamed(key, "id")


def overlap_bound(left: str, right: str) -> Column:
    """The largest overlap that two sets can have: every bit in which their bitmaps differ stands
    for a shingle that only one of them holds."""
    apart = sum((F.bit_count(F.col(f"{left}.{w}").bitwiseXOR(F.col(f"{right}.{w}"))) for w in _WORDS), F.lit(0))
    sizes = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    return F.least(f"{left}.n_shingles", f"{right}.n_shingles", F.floor((sizes - apart) / 2))


def may_link(left: str, right: str, percent: int) -> Column:
    """Whether the bound leaves open that the two sets are similar enough."""
    bound, sizes = overlap_bound(left, right), F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    return 100 * bound >= percent * (sizes - bound)


def _small(ids: DataFrame) -> DataFrame:
    """The table, marked for broadcast if it was counted to be small."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def verify_pairs(pairs: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose exact Jaccard similarity is at least `percent`."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(_small(ids), "id", "left_semi")

    def start():
        signer = Signer(size, percent)
        return lambda values: [[signer.shingles(v).tobytes() for v in values]]
    sets = stored(annotate(texts, "text", [StructField("set", BinaryType())], start, ["id"]).dropDuplicates(["id"]),
                  "shingle-sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                joined = np.concatenate([left, right])
                joined.sort(kind="stable")
                shared = int((joined[1:] == joined[:-1]).sum())
                linked.append(100 * shared >= percent * (len(joined) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return both.select("a", "b", "set_a", "set_b").mapInArrow(run, pairs.select("a", "b").schema)


def link_sets(sets: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """(node, component) of the distinct shingle sets that are linked to another one."""
    signs = sets.drop("tiles")
    placed = sets.select(F.explode("tiles").alias("tile"), "id")
    centres = placed.groupBy("tile").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(placed.join(centres.drop("n"), "tile"), "tiles")

    def open_pairs(pairs: DataFrame) -> DataFrame:
        found = (pairs.join(signs.alias("x"), F.col("a") == F.col("x.id"))
                 .join(signs.alias("y"), F.col("b") == F.col("y.id")).where(may_link("x", "y", percent)))
        return stored(found.select("a", "b"), "open-pairs")

    first = open_pairs(members.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct())
    links = stored(verify_pairs(first, docs, key, text, size, percent), "links")
    groups = connected_components(links, "a", "b")

    grouped = members.join(groups, F.col("id") == F.col("node"), "left").select(
        "tile", "id", F.coalesce("component", "id").alias("component"))
    shares = grouped.groupBy("tile", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = shares.groupBy("tile").agg(F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("groups"))
    split = stored(grouped.join(mixed.where("groups > 1").select("tile", F.col("most.component").alias("main")), "tile"),
                   "mixed-tiles")
    if split.isEmpty():
        return groups
    signed = split.join(signs, "id")
    apart = F.col("x.component") != F.col("y.component")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    rest = signed.where("component <> main").alias("x").join(
        signed.alias("y"), (F.col("x.tile") == F.col("y.tile")) & apart & once & may_link("x", "y", percent))
    pairs = rest.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    second = stored(pairs.join(first, ["a", "b"], "left_anti"), "open-pairs")
    if second.isEmpty():
        return groups
    more = verify_pairs(second, docs, key, text, size, percent)
    return connected_components(links.unionByName(more), "a", "b")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                   percent: int = 80) -> DataFrame:
    """(`key`, n_shingles, component_id) for every row of `docs`.

    Two texts are linked when the distinct runs of `size` words of both (A-Z folded) have a
    Jaccard similarity of at least `percent`. `component_id` is the smallest key reachable over
    links. A text with fewer words is one shingle; one without words (NULL too) is linked to
    nothing. Rows that repeat a key count as one text if their texts are equal. A row without a key
    is in the group of the keyed rows with the same runs; if there are none, its `component_id` is NULL.
    """
    signed = stored(sign_texts(docs, key, text, size, percent), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    sets = signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", *_WORDS, "tiles"))).alias("first"))
    sets = sets.where("first is not null").select(*same, "first.*")
    sets = stored(sets.drop("set_a", "set_b"), "distinct-sets")
    groups = link_sets(sets, docs, key, text, size, percent)
    owners = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("owner"))
    owners = owners.join(groups, F.col("owner") == F.col("node"), "left").select(
        *same, F.coalesce("component", "owner").alias("component"))
    return signed.select("id", *same).join(owners, same, "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_similarity_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, base, "documents"), size=3, percent=90)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One row of each group of similar texts, the one with the smallest id; columns as given.

    Rows are told apart by their place too, so repeated rows and rows without an id count like any others.
    Rows without a word are similar to nothing and all stay.
    """
    # Stored first: only rows read from files have the same place each time.
    place = F.struct("doc_id", F.monotonically_increasing_id().alias("place"))
    placed = stored(docs.withColumn("__row", place), "placed-documents")
    groups = similar_groups(placed, key="__row")
    dropped = stored(groups.where("component_id <> __row").select("__row"), "duplicates")
    return placed.join(_small(dropped), "__row", "left_anti").select(*docs.columns)
