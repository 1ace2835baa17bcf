"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

Most texts are encoded as they are. A huge one is cut into overlapping chunks that different
tasks encode with offsets. Two neighbouring chunks are spliced at the first position of their
overlap where both start a new pre-token: pre-tokens are found from left to right, so from
such a position on both agree. Where an overlap has no such position (one endless word), the
text is cut anew with longer chunks and overlaps, in the end into one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from outreach.llm.storage import stored
from outreach.llm.texts import annotate
from outreach.llm.vocabularies import tokenizer_file, word_encoder
from outreach.sources.tables import read_table

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
_CHUNKS = "key long, chunk long, part string, is_last boolean"
_SEAMS = "key long, chunk long, n long, head array<long>, head_counts array<long>, tail array<long>, tail_counts array<long>"


def cut_chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """(key, chunk, part, is_last) of `texts` (key, text): parts of `size` + `overlap` characters,
    each starting `size` after the one before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                count = max(1, -(-(len(text) - overlap) // size))
                for at in range(0, count, 16):
                    span = range(at, min(at + 16, count))
                    yield pa.RecordBatch.from_pydict({
                        "key": pa.array([key] * len(span), pa.int64()), "chunk": pa.array(span, pa.int64()),
                        "part": [text[i * size:(i + 1) * size + overlap] for i in span],
                        "is_last": [i == count - 1 for i in span]})
    return texts.select("key", "text").mapInArrow(run, _CHUNKS)


def encode_chunks(chunks: DataFrame, tokenizer: bytes, size: int, overlap: int) -> DataFrame:
    """Per chunk its number of tokens and, for both overlaps, where pre-tokens start and how many
    tokens precede each start.

    The end of a chunk is left out by the longest special token and one character: what stands
    there could still change how the text just before it is read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer
        reader = Tokenizer.from_str(tokenizer.decode())
        guard = 1 + max([len(t.content) for t in reader.get_added_tokens_decoder().values()], default=0)
        for batch in batches:
            rows = []
            for key, chunk, part, is_last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                encoded = reader.encode(part, add_special_tokens=False)
                starts, previous = [], None
                for i, (span, word) in enumerate(zip(encoded.offsets, encoded.word_ids, strict=True)):
                    if word is None or word != previous:
                        starts.append((span[0] + chunk * size, i))
                    previous = word
                low, high = chunk * size, (chunk + 1) * size
                head = [s for s in starts if chunk and s[0] < low + overlap]
                tail = [s for s in starts if not is_last and high <= s[0] <= low + len(part) - guard]
                rows.append((key, chunk, len(encoded.ids), *map(list, zip(*head)), *([[], []] if not head else []),
                             *map(list, zip(*tail)), *([[], []] if not tail else [])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.list_(pa.int64())] * 4)],
                names=["key", "chunk", "n", "head", "head_counts", "tail", "tail_counts"]) if rows else batch.slice(0, 0)
    return chunks.repartition("key", "chunk").mapInArrow(run, _SEAMS)


def splice_counts(seams: DataFrame) -> DataFrame:
    """(key, n_tokens): tokens of the spliced chunks; NULL where two chunks share no boundary."""
    following = Window.partitionBy("key").orderBy("chunk")
    joined = seams.select("*", F.lead("head").over(following).alias("next"),
                          F.lead("head_counts").over(following).alias("next_counts"))
    at = F.array_min(F.array_intersect("tail", "next"))
    seam = joined.withColumn("at", at).select(
        "key", "n", "next", "at",
        F.expr("tail_counts[int(array_position(tail, at)) - 1] - next_counts[int(array_position(next, at)) - 1]")
        .alias("before"))
    return seam.groupBy("key").agg(
        F.when(~F.bool_or(F.col("next").isNotNull() & F.col("at").isNull()),
               F.sum(F.when(F.col("next").isNull(), F.col("n")).otherwise(F.col("before")))).alias("n_tokens"))


def count_long_texts(texts: DataFrame, tokenizer: bytes, size: int, overlap: int) -> DataFrame:
    """(key, n_tokens) of `texts` (key, text), widening chunks and overlaps until all are spliced."""
    done = None
    while True:
        counts = stored(splice_counts(encode_chunks(cut_chunks(texts, size, overlap), tokenizer, size, overlap)),
                        "token-counts")
        found = counts.where(F.col("n_tokens").isNotNull())
        done = found if done is None else done.unionByName(found)
        left = counts.where(F.col("n_tokens").isNull()).select("key")
        if left.isEmpty():
            return done
        texts, size, overlap = texts.join(left, "key", "left_semi"), size * 8, overlap * 8


def count_tokens(docs: DataFrame, tokenizer: bytes, key: str = "doc_id", text: str = "text",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """(`key`, n_bytes, n_tokens) for every row of `docs`, special tokens in a text as the library reads them.

    NULL and empty texts have 0 bytes and 0 tokens. Rows with the same key each get their own count.
    """
    is_long = F.coalesce(F.length(text) > chunk_chars + overlap_chars, F.lit(False))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")

    def start():
        encoder = word_encoder(tokenizer)
        return lambda texts: [[len(t or b"") for t in texts], [len(e) // 4 for e in encoder.ids(texts)]]

    added = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    short = annotate(docs.where(~is_long), text, added, start, [key])
    long = docs.where(is_long).select(F.col(key), size, F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    counts = count_long_texts(long.select("key", "text").dropDuplicates(["key"]), tokenizer, chunk_chars, overlap_chars)
    return short.unionByName(long.drop("text").join(counts, "key").select(key, "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, base: str, tokenizer_dir: str | None = None,
                          token_limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of `token_limit` tokens."""
    counts = count_tokens(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > token_limit)
