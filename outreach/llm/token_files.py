"""Token ids of a corpus as Parquet files that can be read in parts.

Documents lie in ascending id order, one row each: its id, its number of tokens and the token
list. Small row groups and pages with column and offset indexes let a reader fetch the tokens
of a range of documents, or only the counts, without touching the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zlib
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField

from outreach.llm.storage import new_folder
from outreach.llm.texts import annotate
from outreach.llm.vocabularies import tokenizer_file, word_encoder
from outreach.sources.tables import read_table

#: Ids are dictionary-encoded within a row group; id order makes counts and ids small deltas.
FILE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Byte strings of 32-bit ids as one Arrow list column."""
    ends = np.cumsum([0] + [len(e) // 4 for e in encoded]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int = 0, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every text, append `end_id`, and write the rows in ascending `key` order to `folder`.

    Texts are range-partitioned by key before encoding, so only keys are sampled and each
    text is encoded once. NULL and empty texts give the end id alone. `key` must be unique
    for the order to be defined; rows with the same key stay together in any order.
    """
    def start():
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()

        def compute(texts):
            ids = [e + end for e in encoder.ids(texts)]
            return [[len(e) // 4 for e in ids], id_lists(ids)]
        return compute

    ordered = docs.select(key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key)
    added = [StructField("n_tokens", LongType()), StructField("tokens", ArrayType(IntegerType()))]
    annotate(ordered, text, added, start, [key]).write.options(**FILE_OPTIONS).parquet(folder)


def read_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of token files and the place of each, `file` and `row`, which no two rows share."""
    return spark.read.parquet(folder).select(
        "*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))


def document_starts(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """(`key`, file, row, start, n_tokens): where each document begins in the sequence of all ids.

    Only ids and counts are read, not the tokens. Running sums stay within a file; the sums of
    whole files, one row per file, are added up in key order and joined back.
    """
    rows = read_rows(spark, folder).select(key, "n_tokens", "file", "row")
    files = rows.groupBy("file").agg(F.min(key).alias("first"), F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return counts.join(files, "file").select(
        key, "file", "row", (F.col("inside") + F.col("offset")).alias("start"), "n_tokens")


def checksum_ids(rows: DataFrame, keep: list[str], tokens: str = "tokens") -> DataFrame:
    """`keep` and `ids_crc32`, the CRC-32 of each row's ids as little-endian 32-bit integers."""
    source = rows.select(*keep, tokens)

    def run(batches):
        for batch in batches:
            lists = batch.column(len(keep))
            ends = lists.offsets.to_numpy()
            ids = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(sums, pa.int64())],
                                             names=[*keep, "ids_crc32"])
    return source.mapInArrow(run, source.select(*keep).withColumn("ids_crc32", F.lit(0).cast("long")).schema)


def document_token_files(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents and return what they hold, read back."""
    folder = new_folder(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), folder,
                      tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    sums = checksum_ids(read_rows(spark, folder), ["file", "row"])
    return document_starts(spark, folder).join(sums, ["file", "row"]).select("doc_id", "start", "n_tokens", "ids_crc32")
