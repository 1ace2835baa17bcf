"""Text quality rules, judged per document and per host.

A document fails by its own text; a host fails when too many of its documents do. A host's
failure rate is shrunk towards the rate of all hosts, so a host seen twice is not condemned
for one bad page.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from outreach.llm.texts import WordHashes, annotate, filter_texts, windows
from outreach.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
WINDOW_WORDS = 5
MEASURES = [StructField(n, LongType()) for n in
            ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
#: Host tables up to this many rows (some 100 bytes each) are sent to every executor.
BROADCAST_HOSTS = 100_000


def repeated_words(hashes: np.ndarray, size: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of `size` words found at least twice in the text."""
    if len(hashes) < size + 1:
        return 0
    runs = windows(hashes, size)
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(runs, again))
    inside = np.zeros(len(hashes), bool)
    for at in range(size):
        inside[starts + at] = True
    return int(inside.sum())


def measure(text: bytes | None, hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """The five measures of one text; a NULL text counts as empty.

    Characters in words are code points. A repeated line is one that holds a word and equals
    an earlier line.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = hashes.of(text)
    points = len(text.decode("utf-8", "replace")) - (len(text) - len(text.translate(None, WHITE_SPACE)))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), points, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def measure_texts(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id", "source")) -> DataFrame:
    """The columns `keep` and the five measures of every text, in one pass without a shuffle."""
    def start():
        hashes = WordHashes(fold_case=False)
        return lambda texts: list(zip(*(measure(t, hashes) for t in texts), strict=True)) or [[]] * len(MEASURES)
    return annotate(docs, text, MEASURES, start, keep)


MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_HOST_FAILURE_RATE = 0.5


def fails_rules(n_words: Column | int, n_repeat_words: Column | int) -> Column | bool:
    """True for texts that are too short or repeat themselves too much."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def host_rates(judged: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    `judged` has `host` and the boolean `base_failed`. The prior's mean and strength come
    from the spread of the hosts' own rates (method of moments), so they follow the data.
    Documents without a host belong to none and are left out.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("host_docs"), F.count_if("base_failed").alias("host_failures")).checkpoint()
    n, failed = F.col("host_docs"), F.col("host_failures")
    total = hosts.agg(F.sum(n), F.sum(failed), F.sum(failed * failed / n), F.count(F.lit(1))).first()
    if not total[0]:
        return hosts.withColumn("host_failure_rate", F.lit(0.0))
    mean = total[1] / total[0]
    spread = max(total[2] / total[0] - mean * mean, 0.0)
    noise = mean * (1 - mean) * total[3] / total[0]
    own = max(spread - noise, 1e-6)
    strength = min(max(mean * (1 - mean) / own - 1, 1.0), 1e6)
    return hosts.withColumn("host_failure_rate", (failed + mean * strength) / (n + strength))


def small_side(table: DataFrame, rows: int = BROADCAST_HOSTS) -> DataFrame:
    """The table, marked for broadcast if it has at most `rows` rows."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", keep: Sequence[str] = ("doc_id",),
                    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """The columns `keep`, the measures, `base_failed`, `host_failure_rate` and the verdict `kept`.

    A document is kept when it passes the rules and its host's shrunk failure rate is at most
    `max_host_failure_rate`. Documents without a host are judged by their text alone. NULL and
    empty texts fail; repeated rows are judged alike; an empty table gives an empty result.
    """
    flags = measure_texts(docs, text, [*dict.fromkeys([*keep, host])]).withColumn("base_failed", fails_rules(F.col("n_words"), F.col("n_repeat_words")))
    lean = measure_texts(docs, text, [host]).select(host, fails_rules(F.col("n_words"), F.col("n_repeat_words")).alias("base_failed"))
    rates = host_rates(lean, host).select(F.col(host).alias("__host"), "host_failure_rate")
    joined = flags.join(small_side(rates), F.col(host) == F.col("__host"), "left").drop("__host")
    good_host = F.coalesce(F.col("host_failure_rate") <= max_host_failure_rate, F.lit(True))
    out = joined.withColumn("kept", ~F.col("base_failed") & good_host)
    return out if host in keep else out.drop(host)


def document_quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Rule measures and the verdict of text and host for every document."""
    judged = judge_documents(read_table(spark, base, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_failure_rate")


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that pass the rules and come from hosts that mostly do; columns as given."""
    flags = measure_texts(docs, keep=["source"]).select(
        "source", fails_rules(F.col("n_words"), F.col("n_repeat_words")).alias("base_failed"))
    bad_hosts = host_rates(flags, "source").where(F.col("host_failure_rate") > MAX_HOST_FAILURE_RATE).select("source")

    def start():
        hashes = WordHashes(fold_case=False)

        def passes(text):
            n_words, *_, n_repeat_words = measure(text, hashes)
            return not fails_rules(n_words, n_repeat_words)
        return lambda texts: [passes(t) for t in texts]
    return filter_texts(docs, "text", start).join(small_side(bad_hosts), "source", "left_anti").select(*docs.columns)
