"""The text operators against plain Python versions, on small rows made up for the tests."""

import base64
import collections
import hashlib
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from outreach.llm import archives, backoff_model, byte_pairs, decontamination, languages, quality_rules, quality_scores
from outreach.llm import similar_texts, token_counts, token_files
from outreach.llm.storage import new_folder, stored
from outreach.llm.texts import WordHashes
from outreach.llm.vocabularies import WordEncoder, read_ranks, tokenizer_file

ODD = [None, "", " \t\n", "one", "same same same same same same", "A b\nA b\n\na b ", "né 世界 don't  stop…", "x" * 3000,
       "one two three four five six seven eight nine ten eleven"]


def frame(spark, texts, extra="n_tokens"):
    """Rows with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, "h", None) for i, t in enumerate(texts)],
                                 f"doc_id long, text string, source string, {extra} string")


@pytest.fixture(scope="module")
def json_file():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_50k.tiktoken")


def test_word_hashes_tell_words_apart():
    hashes = WordHashes()
    hashes.BLOCK = 40
    text = b"The cat and the dog\vand a verylongwordthatcrossesablockofbytesforsure cat  "
    words = text.lower().split()
    got = hashes.of(text).tolist()
    assert len(got) == len(words) and len(set(zip(words, got))) == len(set(words)) == len(set(got))


def test_rule_measures(spark):
    rows = {r["doc_id"]: r for r in quality_rules.judge_documents(frame(spark, ODD)).collect()}
    assert [rows[4][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [6, 24, 0, 0, 6]
    assert rows[5]["n_dup_lines"] == 1 and rows[0]["n_words"] == 0 and rows[8]["base_failed"] is False
    assert quality_rules.judge_documents(frame(spark, ODD).limit(0)).count() == 0


def test_a_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, "bad" if i < 40 else "good", good if i % 40 == 0 or i >= 40 else "short") for i in range(80)] + [(99, None, good)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(spark, docs, "").collect()}
    assert kept == {*range(40, 80), 99}


def test_languages(spark):
    parts = {"en": "the quick thing over there with that", "es": "ñandú para todos los que están aquí también"}
    docs = spark.createDataFrame([(i, f"{parts[g]} {i}", g) for i, g in enumerate(["en", "es"] * 20)] + [(90, "123 !?", "en")],
                                 "doc_id long, text string, lang string")
    found = languages.identify_languages(docs, languages.learn_profiles(docs), keep=["doc_id", "lang"]).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 90 else "und") for r in found)
    assert {r["doc_id"] for r in languages.keep_known_languages(spark, docs, "").collect()} == set(range(40))
    assert languages.learn_profiles(docs.where("lang is null")) == {}


def test_languages_that_were_not_learnt_are_rejected(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    pick = random.Random(1)
    # Made up for the test, but for the first sentences of a well-known declaration.
    strangers = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
                 "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.", "Все люди рождаются свободными.",
                 "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar.",
                 " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 9))) for _ in range(3000))]
    known = "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience."
    more = spark.createDataFrame([(-i, t) for i, t in enumerate([*strangers, known], 1)], "doc_id long, text string")
    kept = languages.keep_known_languages(spark, docs.unionByName(more, allowMissingColumns=True), "")
    assert [r["doc_id"] for r in kept.where("doc_id < 0").collect()] == [-6]
    assert kept.count() > 0.99 * docs.count()


def groups_by_hand(texts, size, percent):
    sets, group = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        runs = [tuple(words[j:j + size]) for j in range(max(len(words) - size + 1, 1))] if words else []
        sets[i], group[i] = set(runs), i
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_texts_against_all_pairs(spark):
    pick = random.Random(5)
    texts = list(ODD) + ["ONE", "one"]
    for _ in range(12):
        words = [f"w{pick.randrange(500)}" for _ in range(pick.choice([3, 12, 30, 90]))]
        for _ in range(pick.choice([1, 3, 9])):
            copy = list(words)
            copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in similar_texts.similar_groups(frame(spark, texts), size=3, percent=90).collect()}
    assert got == groups_by_hand(texts, 3, 90)


def test_similar_texts_without_a_key(spark):
    words = [f"w{i}" for i in range(90)]
    same, near = " ".join(words), " ".join([*words[:-1], "changed"])
    docs = spark.createDataFrame([(None, same), (5, same), (6, same), (3, near), (None, "on its own")], "doc_id long, text string")
    got = similar_texts.similar_groups(docs, size=3, percent=90).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (5, 3), (6, 3)]


def test_one_row_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(90)]
    same, near = " ".join(words), " ".join([*words[:-1], "changed"])
    rows = [(1, same), (1, same), (1, "another text"), (None, same), (None, near), (None, "no id"), (None, None), (2, ""), (3, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_shingles", F.lit("clash"))
    kept = similar_texts.keep_one_of_each_group(spark, docs, "")
    texts = [r["text"] for r in kept.collect()]
    assert kept.columns == docs.columns and len(texts) == 5 and (same in texts) + (near in texts) == 1
    assert {"another text", "no id", None, ""} <= set(texts)
    assert similar_texts.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0


def leaks_by_hand(docs, items, size, threshold):
    """(document, item) where the document holds enough of the item's runs of words."""
    def words(text):
        return re.sub(r"[^\w]", " ", (text or "").lower()).split()

    def runs(own, length):
        return {tuple(own[i:i + length]) for i in range(len(own) - length + 1)}
    out = set()
    for item, text in enumerate(items):
        length = min(size, len(words(text)))
        wanted = runs(words(text), length) if length else set()
        out |= {(doc, item) for doc, other in enumerate(docs) if wanted and len(wanted & runs(words(other), length)) >= threshold * len(wanted)}
    return out


def test_leaks_against_comparing_everything(spark):
    pick = random.Random(4)
    items = [" ".join(f"q{pick.randrange(60)}" for _ in range(pick.choice([1, 2, 3, 4, 5, 6, 9, 14, 30, 80]))) for _ in range(60)] + [None, " ,"]
    docs = [None, "", "Q1", "q1, Q2"]
    for _ in range(80):
        words = [f"q{pick.randrange(60)}" for _ in range(pick.choice([3, 50, 400]))]
        at, own = pick.randrange(len(words)), items[pick.randrange(60)].split()
        for _ in range(pick.choice([0, 0, 1, 2])):
            own[pick.randrange(len(own))] = "changed"
        docs.append(", ".join([*words[:at], *own, *words[at:]]).upper())
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(frame(spark, docs), rows).collect()}
    assert found == leaks_by_hand(docs, items, 5, 0.8)
    clean = {r["doc_id"] for r in decontamination.without_leaks(frame(spark, docs), rows).collect()}
    assert clean == set(range(len(docs))) - {doc for doc, _ in found}
    assert decontamination.find_leaks(frame(spark, docs), rows.limit(0)).count() == 0


def test_quality_scores_on_texts_not_learnt_from(spark):
    pick = random.Random(2)
    def text(good):
        return " ".join(pick.choice(["the", "old", "house", "garden"]) + ("" if good else "###") for _ in range(12))
    docs = spark.createDataFrame([(i, text(i % 3 > 0)) for i in range(300)] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality_scores.learn_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_scores.score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)) and 0 <= scores[999] <= 1
    empty = quality_scores.learn_quality(docs, labels.limit(0))
    assert {r["score"] for r in quality_scores.score_quality(docs, empty).collect()} == {0.5}


def pair_chances(texts):
    """The chance of a word after another, and all words, by plain counting; None is the end of a text."""
    lists = [[*(t or "").lower().split(), None] for t in texts]
    words = collections.Counter(w for own in lists for w in own)
    pairs = collections.Counter(p for own in lists for p in zip(["^START", *own], own))
    factors = backoff_model.discounts(collections.Counter(pairs.values()))
    after = collections.defaultdict(dict)
    for (before, word), n in pairs.items():
        after[before][word] = n

    def alone(word):
        return (words[word] + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1))

    def chance(before, word):
        seen = after.get(before, {})
        if not seen:
            return alone(word)
        kept = {w: n * factors.get(n, 1) for w, n in seen.items()}
        whole = sum(seen.values()) + (sum(seen.values()) - sum(kept.values()) < 1e-6)
        if word in seen:
            return kept[word] / whole
        return (1 - sum(kept.values()) / whole) * alone(word) / (1 - sum(map(alone, seen)))
    return alone, chance, words


@pytest.mark.parametrize("head", [1 << 20, 4, 0])
def test_backoff_model_learns_pairs_of_rare_words_as_themselves(spark, monkeypatch, head):
    monkeypatch.setattr(backoff_model, "HEAD_ENTRIES", head)
    texts = ["a b a c", "a b b", "C a b d", "a a a a b", "x y", None, *["a b"] * 7, "never", "x y", "x d", "c y", "never x y"]
    docs = frame(spark, texts)
    alone, chance, counts = pair_chances(texts[:13])
    rows = {r["doc_id"]: r for r in backoff_model.score_texts(docs, *backoff_model.train(docs.where("doc_id < 13"))).collect()}
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), None]
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(words), sum(w in counts for w in words))
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10(alone(w)) for w in words))
        assert rows[i]["score"] == pytest.approx(sum(math.log10(chance(*p)) for p in zip(["^START", *words], words)))
    for before in ["^START", *counts, "never"]:
        assert sum(chance(before, w) for w in [*counts, "unknown"]) == pytest.approx(1)


def test_backoff_model_scores_rows_that_share_an_id_apart(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "c a b"), (None, "new"), (None, None)], "doc_id long, text string")
    model = backoff_model.train(docs.where("doc_id = 1"))
    got = sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"]) for r in backoff_model.score_texts(docs, *model).collect())
    assert got == [(0, 1, 1), (0, 2, 1), (1, 3, 3), (1, 4, 4)]


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    before = shuffle_files()
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "test-counts")
    end = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffle_files() - before and table.count() == 7


def test_byte_pairs_there_and_back(spark, ranks):
    import tiktoken
    coder = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    encoded = byte_pairs.encode_texts(frame(spark, ODD, "tokens"), ranks, keep=["doc_id", "source"])
    assert {r["doc_id"]: r["tokens"] for r in encoded.collect()} == {i: coder.encode_ordinary(t or "") for i, t in enumerate(ODD)}
    decoded = {r["doc_id"]: bytes(r["decoded"]) for r in byte_pairs.decode_tokens(encoded, ranks, ["doc_id"]).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(ODD)}


def test_words_encoded_apart_give_the_same_ids(json_file):
    encoder, pick = WordEncoder(json_file, limit=50), random.Random(1)
    pieces = [*" " * 8, *"ab1'.,\n\té世\x1c\x85\xa0 　\r", "<|endoftext|>", "'s", "  "]
    texts = ["".join(pick.choices(pieces, k=pick.randrange(14))) for _ in range(3000)]
    whole = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for size in (1, 300):
        ids = [i for at in range(0, len(texts), size) for i in encoder.ids([t.encode() for t in texts[at:at + size]])]
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == whole


def test_chunked_counts(spark, json_file):
    texts = [*ODD, "ab c " * 900, "x y" + "z" * 2500 + " foo " * 600, " " * 2500, "né<|endoftext|>!! " * 300]
    reader = WordEncoder(json_file).tokenizer
    rows = token_counts.count_tokens(frame(spark, texts), json_file, chunk_chars=500, overlap_chars=40).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {
        i: len(reader.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_token_files(spark, json_file):
    folder, encoder, before = new_folder(spark, "test-tokens"), WordEncoder(json_file), 0
    token_files.write_token_files(frame(spark, ODD), folder, json_file)
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.checksum_ids(spark.read.parquet(folder), ["doc_id"]).collect()}
    for row in token_files.document_starts(spark, folder).orderBy("doc_id").collect():
        ids = encoder.ids([(ODD[row["doc_id"]] or "").encode()])[0] + bytes(4)
        assert (row["start"], row["n_tokens"], sums[row["doc_id"]]) == (before, len(ids) // 4, zlib.crc32(ids))
        before += len(ids) // 4


def test_token_files_of_repeated_and_missing_ids(spark, scratch_dir):
    rows = [(1, "a b"), (1, "c"), (None, "d e f"), (2, "g"), (None, "h")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = sorted(token_files.document_token_files(spark, scratch_dir).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, None, 1, 1, 2] and len({r["ids_crc32"] for r in got}) == 5
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(got, got[1:]))


def test_archives_of_pages_without_an_id(spark, scratch_dir):
    rows = [(None, "http://h.example/a", "alone"), (None, "http://h.example/a", "alone"), (None, None, "shared"), (7, None, "shared")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    got = archives.page_archives(spark, scratch_dir).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0, r["payload_bytes"], r["n_requests"]) for r in got) == [
        (0, "response", 0, 5, 1), (0, "response", 0, 5, 1), (0, "revisit", 7, 6, 1), (7, "response", 0, 6, 1)]


def test_archives_there_and_back(spark):
    payloads = ["<p>a\r\n\r\nWARC/1.1\r\n</p>", "é", "é", None, "", "é"]
    pages = spark.createDataFrame([(i + 3, f"http://h.example/p q/{i}" if i else None, p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string")
    folder = new_folder(spark, "test-archives")
    archives.write_archives(pages, folder, "2026-01-01T00:00:00Z", records_per_file=4)
    rows = archives.assemble_captures(archives.read_records(spark, folder)).collect()
    got = {int(r["record_id"][13:-1]): r for r in rows}
    for i, payload in enumerate(payloads):
        data, first = (payload or "").encode(), [p or "" for p in payloads].index(payload or "")
        row = got[i + 3]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["payload_bytes"] == len(data) and len(row["request"]) == len(row["metadata"]) == 1
        assert row["refers_to"] == (None if first == i else f"<urn:capture:{first + 3}>")
        assert row["record_type"] == ("response" if first == i else "revisit")
        assert first != i or bytes(row["payload"]) == data


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    import corpus_pipeline
    base = os.path.join(data_root, "sf0.01")
    result = corpus_pipeline.run(spark, base)
    given = spark.read.parquet(f"{base}/documents.parquet")
    assert result.columns == [*given.columns, "tokens"]
    assert 0.7 * given.count() < result.count() < given.count()
