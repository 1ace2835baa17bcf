"""Byte-level BPE encoding and decoding where each distinct word is encoded once for the corpus.

Texts are cut into pre-tokens, kept as positions in blocks of documents. Pre-tokens that are
tokens themselves get their id at once from the rank table. All others are listed once per block
and dealt by word into buckets, encoded once each, sent back to the blocks that hold them, and
put in place by position. Word lists travel compressed, so the shuffles stay below the text's size.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from outreach.llm.texts import returning_memory
from outreach.llm.token_files import id_lists
from outreach.llm.vocabularies import read_ranks, split_at_spaces, tokenizer_file
from outreach.sources.tables import read_table

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text whose words are listed together. A worker holds a few times as much; smaller blocks list more words twice.
BLOCK_BYTES = 8 << 20


class BlockCodes(dict):
    """Codes of the text units of a block: what stands after a single space, up to the next one.

    A pre-token that is a token has its id as code, any other a number past all ids, given in
    order of appearance. Such a space starts a pre-token in any context, so a unit is cut once.
    """

    def __init__(self, tokens: dict[str, int], first: int):
        super().__init__()
        import regex
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.tokens, self.first = tokens, first
        self.codes: dict[str, int] = {}

    def _code(self, word: str) -> int:
        code = self.tokens.get(word)
        return self.first + self.codes.setdefault(word, len(self.codes)) if code is None else code

    def cut(self, text: str) -> bytes:
        return array("I", map(self._code, self.split(text))).tobytes()

    def __missing__(self, unit: bytes) -> bytes:
        codes = self[unit] = self.cut(" " + unit.decode())
        return codes

    def of(self, text: bytes) -> bytes:
        """The codes of a whole text as 32-bit integers."""
        first, *units = split_at_spaces(text)
        return self.cut(first.decode()) + b"".join(map(self.__getitem__, units))


def pack_numbers(numbers: bytes) -> bytes:
    """32-bit integers, compressed with all first bytes together, then all second bytes, and so on."""
    return zstandard.compress(np.frombuffer(numbers, "u1").reshape(-1, 4).T.tobytes(), 3)


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), "u1").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pretoken_positions(docs: DataFrame, text: str, keep: Sequence[str], ranks: bytes, buckets: int) -> DataFrame:
    """Per document `keep`, its block and its pre-tokens' codes in text order. After each block's
    documents, one row per bucket with the new codes (`__at`) and words that fall into it."""
    source = docs.select(*dict.fromkeys([*keep, text]))
    schema = StructType([StructField(c, source.schema[c].dataType) for c in keep] + [
        StructField("__block", LongType()), StructField("__codes", BinaryType()),
        StructField("__bucket", IntegerType()), StructField("__at", BinaryType()), StructField("__words", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        table = read_ranks(ranks)
        tokens = {t.decode(): i for t, i in table.items() if _is_text(t)}
        first = max(table.values(), default=-1) + 1
        block, size, codes, last = TaskContext.get().partitionId() << 32, 0, BlockCodes(tokens, first), None

        def close() -> pa.RecordBatch:
            codes.clear()
            new_words, dealt = list(codes.codes), {}
            for at, word in enumerate(new_words):
                dealt.setdefault(zlib.crc32(word.encode()) % buckets, []).append(at)
            own = [pa.nulls(len(dealt), c.type) for c in last.columns[:len(keep)]]
            places = [pack_numbers(np.diff(np.array(at, "<u4"), prepend=np.uint32(0)).tobytes()) for at in dealt.values()]
            words = [zstandard.compress(json.dumps([new_words[i] for i in at], ensure_ascii=False).encode(), 3)
                     for at in dealt.values()]
            return pa.RecordBatch.from_arrays(
                [*own, pa.array([block] * len(dealt)), pa.nulls(len(dealt), pa.binary()), pa.array(dealt, pa.int32()),
                 pa.array(places, pa.binary()), pa.array(words, pa.binary())], names=schema.names)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(part.schema.get_field_index(text)).cast(pa.binary()).to_pylist()
                packed = [pack_numbers(codes.of(value) if value else b"") for value in texts]
                size += sum(len(value or b"") for value in texts)
                none = pa.nulls(len(packed), pa.binary())
                last = pa.RecordBatch.from_arrays(
                    [*(part.column(part.schema.get_field_index(c)) for c in keep), pa.array([block] * len(packed)),
                     pa.array(packed, pa.binary()), pa.nulls(len(packed), pa.int32()), none, none], names=schema.names)
                yield last
                if size > BLOCK_BYTES:
                    if codes.codes:
                        yield close()
                    block, size, codes = block + 1, 0, BlockCodes(tokens, first)
        if codes.codes:
            yield close()

    return source.mapInArrow(returning_memory(run), schema)


def _is_text(token: bytes) -> bool:
    try:
        return bool(token.decode())
    except UnicodeDecodeError:
        return False


def encode_words(positions: DataFrame, ranks: bytes) -> DataFrame:
    """Per block and bucket, how many ids each listed word has and the ids; `digest` names the list.

    All lists of a bucket meet in one task, which encodes each distinct word once. It holds the
    words of one bucket at a time; a word that many blocks hold takes no more memory than another.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.filter(batch.column(batch.schema.get_field_index("__bucket")).is_valid())
            yield pa.RecordBatch.from_arrays(
                [lists.column(lists.schema.get_field_index(c)) for c in ("__block", "__bucket", "__words")],
                names=["block", "bucket", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})

        class Encoded(dict):
            def __missing__(self, word: str) -> bytes:
                ids = self[word] = np.array(coder.encode_ordinary(word), "<u4").tobytes()
                return ids

        current, known = None, Encoded()
        for batch in batches:
            digests, counts, ids = [], [], []
            for bucket, words in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if bucket != current:
                    current, known = bucket, Encoded()
                own = [known[word] for word in json.loads(zstandard.decompress(words))]
                digests.append(zlib.crc32(words))
                counts.append(pack_numbers(np.fromiter((len(i) // 4 for i in own), "<u4", len(own)).tobytes()))
                ids.append(pack_numbers(b"".join(own)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(digests, pa.int64()), pa.array(counts, pa.binary()), pa.array(ids, pa.binary())],
                names=["block", "bucket", "digest", "counts", "ids"])

    lists = positions.mapInArrow(returning_memory(pick), "block long, bucket int, words binary")
    return lists.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        returning_memory(run), "block long, bucket int, digest long, counts binary, ids binary")


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns `keep` and `tokens`, the token ids of every whole text, without special tokens.

    NULL and empty texts give an empty list. Rows are encoded one by one, so repeated rows and
    keys give as many results. Kept columns named `tokens` give way to the new one.

    `docs` should come from files or a checkpoint. If it does not, and a lost executor makes Spark
    compute a block again from rows in another order, the job ends in an error.
    """
    keep = [c for c in keep if c != "tokens"]
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both uses below read the same shuffle, so texts are cut once and positions are kept once.
    positions = pretoken_positions(docs, text, keep, ranks, buckets).repartition("__block")
    answers, first = encode_words(positions, ranks), max(read_ranks(ranks).values(), default=-1) + 1
    schema = StructType([StructField(c, positions.schema[c].dataType) for c in keep]
                        + [StructField("tokens", ArrayType(IntegerType()))])

    def assemble(rows: pa.Table, answered: pa.Table) -> pa.Table:
        is_list = rows.column("__bucket").is_valid()
        lists, rows = rows.filter(is_list).select(["__bucket", "__at", "__words"]).to_pylist(), rows.filter(pc.invert(is_list))
        found = {a["bucket"]: a for a in answered.to_pylist()}
        if {r["__bucket"]: zlib.crc32(r["__words"]) for r in lists} != {b: a["digest"] for b, a in found.items()}:
            raise RuntimeError("a block of documents changed while its words were encoded; store the documents first")
        # Ids of all codes one after another: tokens stand for themselves, then the words bucket by bucket.
        codes, counts, ids = [np.arange(first)], [np.ones(first, np.int64)], [np.arange(first, dtype="<u4")]
        for row in lists:
            answer = found[row["__bucket"]]
            codes.append(first + np.cumsum(unpack_numbers(row["__at"]), dtype=np.int64))
            counts.append(unpack_numbers(answer["counts"]).astype(np.int64))
            ids.append(unpack_numbers(answer["ids"]))
        codes, counts, ids = map(np.concatenate, (codes, counts, ids))
        sizes, starts = np.empty_like(counts), np.empty_like(counts)
        sizes[codes], starts[codes] = counts, np.cumsum(counts) - counts
        parts = []
        for at in range(0, rows.num_rows, 256):
            part, tokens = rows.slice(at, 256), []
            for packed in part.column("__codes").to_pylist():
                own = unpack_numbers(packed)
                size = sizes[own]
                begin = np.cumsum(size) - size
                tokens.append(ids[np.arange(size.sum()) + np.repeat(starts[own] - begin, size)].tobytes())
            parts.append(part.select(keep).append_column("tokens", id_lists(tokens)))
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(parts or [rows.select(keep).append_column("tokens", id_lists([]))])

    return positions.groupBy("__block").cogroup(answers.groupBy("block")).applyInArrow(assemble, schema)


def join_lists(values: pa.Array, lists: pa.Array, separator: bytes = b"") -> pa.Array:
    """Per list of numbers, the `values` they stand for, joined. NULL lists give empty bytes."""
    ends = lists.offsets.to_numpy().astype(np.int64)
    numbers = lists.values.slice(ends[0], ends[-1] - ends[0])
    found = pa.LargeListArray.from_arrays(pa.array(ends - ends[0]), values.take(numbers))
    return pc.binary_join(found, pa.scalar(separator, pa.large_binary()))


def token_table(ranks: bytes) -> pa.Array:
    """Token bytes by id; ids without a token are NULL."""
    table = {i: t for t, i in read_ranks(ranks).items()}
    return pa.array([table.get(i) for i in range(max(table, default=-1) + 1)], pa.large_binary())


def decode_lists(table: pa.Array, lists: pa.Array) -> pa.Array:
    texts = join_lists(table, lists)
    if texts.null_count:
        raise ValueError("a token id has no entry in the rank table")
    return texts


def decode_tokens(rows: DataFrame, ranks: bytes, keep: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """The columns `keep` and `decoded`, the bytes that each row's token ids stand for.

    The table of token bytes has one entry per rank and is joined inside the tasks. NULL lists
    decode to no bytes; an id that the table lacks is an error.
    """
    keep = [c for c in keep if c != "decoded"]
    source = rows.select(*dict.fromkeys([*keep, tokens]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = decode_lists(table, part.column(part.schema.get_field_index(tokens)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(part.schema.get_field_index(c)) for c in keep), texts.cast(pa.binary())],
                    names=[*keep, "decoded"])
    return source.mapInArrow(run, StructType([source.schema[c] for c in keep] + [StructField("decoded", BinaryType())]))


def token_digests(rows: DataFrame, ranks: bytes, key: str = "doc_id", tokens: str = "tokens") -> DataFrame:
    """Per row its key, number of ids, and SHA-256 of the ids in decimal and of the decoded bytes."""
    source = rows.select(key, tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(ranks)
        decimals = pa.array([str(i).encode() for i in range(len(table))], pa.large_binary())

        def hashes(texts: pa.Array) -> pa.Array:
            return pa.array([sha256(t).hexdigest() for t in texts.to_pylist()], pa.string())

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                own, lists = batch.slice(at, 256).columns
                yield pa.RecordBatch.from_arrays(
                    [own, pc.fill_null(pc.list_value_length(lists), 0).cast(pa.int64()),
                     hashes(join_lists(decimals, lists, b" ")), hashes(decode_lists(table, lists))],
                    names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])
    return source.mapInArrow(run, StructType([
        source.schema[key], StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
        StructField("decoded_sha256", StringType())]))


def document_byte_pairs(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of ids and of decoded bytes tell whether
    two runs, or the corpus and its tokens, agree."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return token_digests(encode_texts(read_table(spark, base, "documents"), ranks), ranks)


def add_token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents with their token ids as `tokens`."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep=docs.columns)
