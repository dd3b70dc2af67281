"""The corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from geopulse.llm import (
    host_rules, language_mixture, near_duplicates, ngram_scores, packing, quality_model, repeated_passages, source_divergence,
    source_mix, token_cache, top_scores, vector_codes, warc_archives,
)
from geopulse.llm.elias_fano import MonotoneSequence, memory_mapped
from geopulse.llm.tokenization import Vocabulary
from geopulse.llm.words import split_words

from brute_texts import components, kept_words, lower, measures, plain_words

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghiklmnoprstuäé", k=RNG.randint(2, 8))) for _ in range(400)]
ODD_TEXTS = [None, "", "   \n\t", "one", "one", "one two three four five", "\x1c  ", "#" * 5000, "a " * 3000, "x퟿é😀 <|endoftext|> y"]


def words(n, rng=RNG):
    return [rng.choice(VOCABULARY) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Odd texts, near and exact copies, a shared passage and plain texts."""
    texts = list(ODD_TEXTS)
    base, passage = words(200), words(60)
    for edits in (0, 0, 2, 5, 9, 14, 30):
        copy = list(base)
        for at in RNG.sample(range(200), edits):
            copy[at] = RNG.choice(VOCABULARY)
        texts.append(" ".join(copy))
    texts += [" ".join(words(50) + passage + words(30)) for _ in range(4)]
    return texts + ["\n".join(" ".join(words(12)) for _ in range(8)) for _ in range(12)]


# Words

@given(st.text(max_size=200))
@settings(deadline=None)
def test_words_break_at_ascii_white_space_only(text):
    text = text.encode("utf-8", "replace").decode()
    assert [w.decode() for w in split_words(text)] == plain_words(text)


# Quality rules

def test_rule_measures(corpus):
    for text in [*corpus, "a b c d e f g h a b c d e f g h", "x\nx\n \nx y"]:
        assert host_rules.measure_text(text) == measures(text)


def test_host_record_decides_whether_a_rule_counts(documents):
    clean, noisy = [" ".join(words(60)) for _ in range(300)], " ".join(w + "###" for w in words(60))
    texts = clean + [noisy] + [noisy + str(i) for i in range(30)]
    sources = ["tidy"] * 301 + ["spam"] * 20 + [None] * 10
    kept = {r.doc_id for r in host_rules.keep_good_texts(documents(texts, sources)).collect()}
    assert kept == set(range(301)) | set(range(321, 331))  # only the spam host loses its noisy texts


def test_good_texts_keep_their_columns(documents, corpus):
    docs = documents(corpus)
    good = host_rules.keep_good_texts(docs)
    assert good.schema == docs.schema and 0 < good.count() < len(corpus)
    assert host_rules.keep_good_texts(docs.limit(0)).count() == 0


# Near-duplicates

def test_near_duplicates(documents, corpus):
    got = near_duplicates.near_duplicates(documents(corpus)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == components(corpus)


def test_near_duplicates_in_small_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BAND_BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", 4)
    base = words(80)
    texts = [" ".join(base[:i] + ["zz"] + base[i + 1:]) for i in range(0, 80, 4)]
    got = near_duplicates.near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == components(texts)


def test_one_of_each_group_stays(spark, documents, corpus):
    docs = documents(corpus)
    want = {i for i, (_, _, kept) in components(corpus).items() if kept}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == want
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    no_id = spark.createDataFrame([(None, "a b"), (None, None), (3, "a b")], "doc_id long, text string")
    assert sorted(r.kept for r in near_duplicates.near_duplicates(no_id).collect()) == [False, True, True]


def test_one_row_stays_of_repeated_rows_and_ids(spark):
    # Made-up documents: a load that came twice, rows without ids, and an id with two texts.
    twice, unnamed, copied, unique = [" ".join(words(60)) for _ in range(4)]
    near = " ".join([*copied.split()[:-1], "end"])
    rows = [(1, twice), (1, twice), (None, twice), (None, unnamed), (None, unnamed), (2, copied), (5, near), (5, unique), (6, ""), (6, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    want = [(1, twice), (2, copied), (5, unique), (6, ""), (None, unnamed), (None, None)]
    marked = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in marked) == Counter([
        (1, 1, True), (1, 1, False), (None, 1, False), (None, None, True), (None, None, False), (2, 2, True), (5, 2, False),
        (5, 5, True), (6, 6, True), (6, 6, False), (None, None, True)])
    kept = near_duplicates.keep_one_of_each(docs)
    assert Counter(map(tuple, kept.collect())) == Counter(want)
    assert Counter(map(tuple, repeated_passages.without_repeats(kept).collect())) == Counter(want)


# Repeated passages

def test_repeated_passages(documents, corpus, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(repeated_passages, "PART_NAMES", 500)
    texts = corpus + ["same " * 35, "same " * 36, " ".join(words(7) * 12), " ".join(corpus[-1].split()[:34])]
    got = repeated_passages.remove_repeats(documents(texts), only_words=True).select("row.doc_id", "n_words", "n_removed", "row.text").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text or "") for r in got} == dict(enumerate(kept_words(texts)))


def test_texts_without_repeats_stay_as_they_are(documents, corpus):
    docs = documents(corpus)
    got = repeated_passages.without_repeats(docs)
    assert got.columns == docs.columns
    removed = [gone for _, gone, _ in kept_words(corpus)]
    assert all(r.text == corpus[r.doc_id] for r in got.collect() if not removed[r.doc_id])
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


# Tokens and packing

def test_ids_equal_the_tokenizers_library(vocabulary, corpus):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(vocabulary.data.value.decode())
    for text in filter(None, [*corpus, "don't   stop \n\n  now ", "naïve 𝔘𝔫𝔦 １２ ৩", "a" + " " * 1_000_000 + "b"]):
        assert vocabulary.encoder().ids(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_counts_come_from_the_cache_the_second_time(spark, documents, vocabulary, corpus, tmp_path, monkeypatch):
    docs, cache = documents(corpus).select("doc_id", "text"), str(tmp_path / "counts")
    want = {i: (len((t or "").encode()), len(vocabulary.encoder().ids(t))) for i, t in enumerate(corpus)}
    for _ in range(2):
        got = token_cache.count_tokens(docs, cache, vocabulary).collect()
        assert {r.row.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
    assert spark.read.parquet(cache).count() == len({t or "" for t in corpus})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers(spark, documents, name, tmp_path):
    other = Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    got = token_cache.count_tokens(documents(["some words here", None]).select("doc_id", "text"), str(tmp_path / "c"), other)
    assert {r.row.doc_id: r.n_tokens > 0 for r in got.collect()} == {0: True, 1: False}


@given(st.lists(st.integers(1, 2048), max_size=60))
@settings(deadline=None)
def test_windows_are_full_and_place_every_token_once(lengths):
    windows = packing.fill_windows(lengths)
    placed = sorted(part for window in windows for part in window)
    at = dict.fromkeys(range(len(lengths)), 0)
    for piece, start, length in placed:
        assert start == at[piece] and length > 0
        at[piece] += length
    assert [at[i] for i in range(len(lengths))] == lengths
    sizes = [sum(length for _, _, length in window) for window in windows]
    assert all(size <= 2048 and size & (size - 1) == 0 for size in sizes)


def test_packed_pieces_hold_the_documents(documents, vocabulary, corpus):
    rows = packing.pack_documents(documents(corpus), vocabulary, end_id=1).orderBy("doc_id", "start").collect()
    for i, text in enumerate(corpus):
        pieces = [r for r in rows if r.doc_id == i]
        want = np.append(vocabulary.encoder().ids(text), 1).astype("<u4")
        assert b"".join(r.ids for r in pieces) == want.tobytes() and {r.doc_tokens for r in pieces} == {len(want)}
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (a, offset, length), (b, following, _) in zip(places, places[1:]):
        assert following == (offset + length if a == b else 0)
    assert packing.pack_documents(documents([]), vocabulary, end_id=1).count() == 0


# Source mix

def test_sources_meet_their_weights(documents):
    docs = documents([" ".join(words(5)) for _ in range(4000)], ["big"] * 3000 + ["small"] * 900 + [None] * 100)
    rows = source_mix.mix_sources(docs, weights={"big": 1.0, "small": 1.0}, epochs=2.0).select("row.source", "row.doc_id", "copy").collect()
    share = Counter(r.source for r in rows)
    assert set(share) == {"big", "small"} and abs(share["big"] / len(rows) - 0.5) < 0.05 and abs(len(rows) / 8000 - 1) < 0.06
    again = source_mix.mix_sources(docs, weights={"big": 1.0, "small": 1.0}, epochs=2.0).select("row.source", "row.doc_id", "copy").collect()
    assert rows == again and [r.doc_id for r in rows[:50]] != sorted(r.doc_id for r in rows[:50])


def test_high_rates_and_odd_rows(documents, corpus):
    rows = source_mix.mix_sources(documents(corpus), epochs=250.0).count()
    assert abs(rows / len(corpus) / 250 - 1) < 0.05
    mixed = source_mix.mixed_documents(documents(corpus))
    assert mixed.columns == documents(corpus).columns and source_mix.mixed_documents(documents([])).count() == 0


# Archives

def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: equal payloads, nulls and addresses that need quoting.
    html = ["<p>one</p>", "<p>two\r\n\r\nWARC/1.1</p>", "<p>one</p>", None, "", "é" * 3000]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://h/{i} ü\n", text) for i, text in enumerate(html)], "page_id long, url string, html string")
    folder = (tmp_path / "warc").as_uri()
    warc_archives.write_archives(pages, folder, roll_bytes=300)
    last = {text or "": i for i, text in enumerate(html)}
    want = {}
    for i, text in enumerate(html):
        data, first = (text or "").encode(), last[text or ""]
        want[i] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first == i else "revisit", None if first == i else first)
    got = warc_archives.read_archives(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
    names = [n for n in os.listdir(tmp_path / "warc") if n.endswith("gz")]
    assert len(names) > 1 and not [n for n in os.listdir(tmp_path / "warc") if n.endswith("part")]


def test_a_repeated_run_writes_equal_archives(spark, tmp_path):
    pages = spark.range(6000).selectExpr("id page_id", "concat('http://h/', sha1(string(id))) url", "string(id) html")
    written = []
    for parts in (3, 5):
        folder = tmp_path / str(parts)
        warc_archives.write_archives(pages.repartition(parts), folder.as_uri())
        written.append({file.name: file.read_bytes() for file in folder.glob("*.warc.gz")})
    assert written[0] == written[1] and len(written[0]) == 8
    firsts = [next(r for r in warc_archives.read_records(gzip.open(io.BytesIO(data))) if r[0]["WARC-Type"] != "warcinfo")[0]["WARC-Target-URI"]
              for _, data in sorted(written[0].items())]
    assert firsts == sorted(firsts)


def test_no_pages(spark, tmp_path):
    warc_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), (tmp_path / "w").as_uri())
    assert warc_archives.read_archives(spark, (tmp_path / "w").as_uri()).count() == 0


# Top scores

def test_top_scores_are_exact(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "QUERY_BLOCK", 3)
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(size=8).round(1)]) for i in range(150)]
    vectors += [(200 + i, vectors[3][1]) for i in range(15)]  # ties
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (None, vectors[0][1]), (304, [])]
    rows = top_scores.integer_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), 1024)
    got = top_scores.top_scores(rows, rows.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in vectors}
    want = []
    for query in sorted(i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in got] == want


def test_fewer_vectors_than_k(spark):
    rows = spark.createDataFrame([(0, [1]), (1, [2]), (2, [-3])], "vec_id long, v array<long>")
    assert [(r.vec_id, r.score) for r in top_scores.top_scores(rows, rows.where("vec_id = 0"), 10).orderBy("rank").collect()] == [(1, 2), (2, -3)]
    assert top_scores.top_scores(rows, rows.limit(0), 10).count() == 0


# Learned models

def test_quality_scores_tell_held_out_texts_apart(spark, documents):
    good = [" ".join(words(RNG.randint(20, 90))) for _ in range(300)]
    poor = [" ".join(words(3) * RNG.randint(8, 30)) for _ in range(150)] + [" | ".join(words(40)) for _ in range(150)]
    stats = quality_model.with_statistics(documents(good + poor + ODD_TEXTS).select("doc_id", "text")).cache()
    learning = stats.where("doc_id < 600 AND doc_id % 5 > 0").selectExpr("stats", "int(doc_id < 300) label", "doc_id % 5 = 4 calibrate")
    model = quality_model.fit_quality_model(learning)
    scores = {r.doc_id: r.score for r in stats.select("doc_id", quality_model.quality_score(model).alias("score")).collect()}
    stats.unpersist()
    held_out = [i for i in range(600) if i % 5 == 0]
    assert np.mean([(scores[i] >= 0.5) == (i < 300) for i in held_out]) > 0.95
    assert all(0 <= score <= 1 for score in scores.values()) and len(scores) == 600 + len(ODD_TEXTS)
    assert quality_model.fit_quality_model(learning.limit(0)) is None


def test_languages_and_mixtures(spark, documents):
    letters = {"aa": "abcdefgh", "bb": "ghijklmno"}
    text = {name: [" ".join("".join(RNG.choices(chars, k=5)) for _ in range(60)) for _ in range(40)] for name, chars in letters.items()}
    labelled = spark.createDataFrame([(t, name) for name, texts in text.items() for t in texts[:30]] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language_mixture.learn_languages(labelled)
    mixed = text["aa"][35] + " " + text["aa"][36] + " " + text["bb"][35]
    got = language_mixture.predict_languages(documents([text["aa"][37], text["bb"][37], mixed, None, "", "12 !"]).select("doc_id", "text"), model)
    rows = {r.doc_id: r for r in got.collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert len(rows[0].languages) == 1 and abs(rows[2].score - 2 / 3) < 0.1
    nothing = language_mixture.learn_languages(labelled.limit(0))
    assert language_mixture.predict_languages(documents(["abc"]).select("doc_id", "text"), nothing).first().lang_pred == "und"


def test_language_sets_are_as_good_as_any():
    rng = np.random.default_rng(3)
    names = [str(i) for i in range(6)]
    # Made-up languages: each prefers some trigrams, and all share a part.
    words_of = {name: ["".join(rng.choice(list("abcdefghijklmnopqrst"), 4)) for _ in range(30)] for name in names}
    counts = np.full((6, language_mixture.BUCKETS), 0.1)
    for i, name in enumerate(names):
        for word in words_of[name] * 20 + words_of["0"]:
            np.add.at(counts[i], language_mixture.trigrams(word), 1)
    model = language_mixture.LanguageModel(names, np.full(6, 1 / 6), counts / counts.sum(axis=1, keepdims=True))
    for sizes in ((40,), (3,), (60, 30), (30, 0, 50, 40), (1, 1), (20, 20, 20, 20, 20, 20)):
        text = " ".join(rng.choice(words_of[names[i]]) for i, size in enumerate(sizes) for _ in range(size))
        buckets, found = np.unique(language_mixture.trigrams(text), return_counts=True)
        likely = model.probabilities[:, buckets]
        worth = {some: model.fit(likely, found, np.array(some))[1] for n in range(1, 7) for some in itertools.combinations(range(6), n)}
        chosen = tuple(np.flatnonzero(model.mixture(text)).tolist())
        assert worth[chosen] >= max(worth.values()) - 1e-6


# N-gram model

@given(st.lists(st.integers(0, 2**45), max_size=200), st.lists(st.integers(0, 2**46), min_size=1, max_size=50))
@settings(deadline=None)
def test_monotone_sequences_find_what_they_hold(values, wanted):
    values = np.sort(np.array(values, np.int64))
    sequence = MonotoneSequence(values)
    room = memory_mapped([sequence])
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    wanted = np.concatenate([wanted, values, values + 1]).astype(np.int64)
    assert sequence.successor(wanted).tolist() == np.searchsorted(values, wanted).tolist() and len(room)


def log_probabilities(texts, learn, order):
    """Tokens, known tokens, and log10 probability by frequency and by the model, straight from counts."""
    tokens = [[w.encode() for w in plain_words(lower(text))] + ["end"] for text in texts]
    counts = Counter()
    for found in (t for t, flag in zip(tokens, learn, strict=True) if flag):
        padded = ["start", *found]
        counts.update(tuple(padded[i:i + n]) for n in range(1, order + 1) for i in range(len(padded) - n + 1))
    words = {gram[0]: n for gram, n in counts.items() if len(gram) == 1 and gram != ("start",)}
    total, out = sum(words.values()), []
    for found in tokens:
        padded, base, model = ["start", *found], 0.0, 0.0
        for i in range(1, len(padded)):
            p = (words.get(padded[i], 0) + 0.1) / (total + 0.1 * (len(words) + 1))
            base += math.log10(p)
            for length in range(1, min(order, i + 1)):
                context, trust = tuple(padded[i - length:i]), ngram_scores.TRUST[length - 1]
                p = (counts[(*context, padded[i])] + trust * p) / (counts[context] + trust)
            model += math.log10(p)
        out.append((len(found), sum(t in words for t in found), total, base, model))
    return out


@pytest.mark.parametrize("order", [2, 3])
def test_text_scores_follow_the_counts(documents, corpus, monkeypatch, order):
    for name, value in (("BLOCK_BYTES", 4000), ("SHARD_NAMES", 500), ("CONTEXT_CUT", 7)):
        monkeypatch.setattr(ngram_scores, name, value)
    learn = [i % 3 > 0 for i in range(len(corpus))]
    docs = documents(corpus).withColumn("learn", F.col("doc_id") % 3 > 0)
    rows = {r.row.doc_id: r for r in ngram_scores.score_texts(docs, "learn", order=order).collect()}
    for i, (n, known, total, base, model) in enumerate(log_probabilities(corpus, learn, order)):
        row = rows[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (n, known, total) and row.base_score == pytest.approx(base)
        # Stored probabilities are rounded down by a tenth at most.
        assert model - 0.05 * n <= row.score <= model + 1e-6


def test_text_scores_without_anything_to_learn(documents):
    docs = documents(["a b", None]).withColumn("learn", F.lit(None).cast("boolean"))
    rows = ngram_scores.score_texts(docs, "learn").collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert ngram_scores.score_texts(docs.limit(0), "learn").count() == 0


# Vector codes

def lloyd(whole, entries, rounds):
    """Codebooks, codes and errors by comparing every part with every entry."""
    books = np.stack(np.split(whole[:entries], vector_codes.PARTS, axis=1))
    parts = np.split(whole, vector_codes.PARTS, axis=1)
    nearest = lambda k: ((parts[k][:, None] - books[k][None]) ** 2).sum(2).argmin(1)
    for _ in range(rounds):
        for k, part in enumerate(parts):
            at = nearest(k)
            for entry in set(at.tolist()):
                books[k][entry] = part[at == entry].sum(0) // (at == entry).sum()
    codes = np.stack([nearest(k) for k in range(len(parts))], axis=1)
    errors = sum(((parts[k] - books[k][codes[:, k]]) ** 2).sum(1) for k in range(len(parts)))
    return books, codes, errors


def test_vector_codes_equal_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "ENTRIES", 12)
    monkeypatch.setattr(vector_codes, "TREE_VECTORS", 90)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [(i, (centres[i % 6] + rng.normal(size=8) * 0.05).tolist()) for i in range(300)] + [(300 + i, [0.5] * 8) for i in range(120)]
    odd = [(900, None), (901, [1.0] * 7 + [None]), (902, [float("nan")] * 8), (903, [float("-inf")] * 8)]
    docs = spark.createDataFrame([(*v, "own") for v in vectors + odd], "vec_id long, embedding array<float>, codes string").repartition(3)
    coded, books = vector_codes.compress_vectors(docs)
    got = {r.row.vec_id: (bytes(r.codes), r.error) for r in coded.collect()}
    whole = np.floor(np.array([v for _, v in vectors], np.float32).astype(float) * 1024).astype(np.int64)
    want_books, codes, errors = lloyd(whole, 12, vector_codes.ROUNDS)
    assert (books == want_books).all()
    assert got == {i: (codes[i].astype(np.uint8).tobytes(), errors[i]) for i in range(len(vectors))}


def test_few_and_no_vectors(spark):
    docs = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    coded, books = vector_codes.compress_vectors(docs)
    assert books.shape == (4, 2, 1) and {r.error for r in coded.collect()} == {0}
    assert vector_codes.compress_vectors(docs.limit(0))[0].count() == 0


# Source differences

def differences(rows):
    """The rows of ``source_differences`` for ``(text, lang, source)``, term by term."""
    counts, documents = {}, {}
    for text, lang, source in rows:
        found = Counter(re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        documents.setdefault(lang or "", Counter()).update(found.keys())
    out = set()
    for lang, sources in counts.items():
        kept = [term for term, n in documents[lang].items() if n >= 3]

        def shares(count):
            return {t: 1 + 10**9 * (count[t] + 1) // (sum(count[k] for k in kept) + len(kept)) for t in kept}

        p, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // b
        for source, own in p.items():
            pairs = [(-sum(far(own[t], other[t]) for t in kept), name.encode()) for name, other in p.items() if name != source]
            terms = [(-far(own[t], whole[t]), t.encode()) for t in kept if sources[source][t] and own[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found)[:200 if part == "term" else None]
                out |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


def test_source_differences(spark, corpus, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 300)
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", 50)
    rows = [(text, [None, "en", "é"][i % 3], [None, "a", "b", "c"][i % 4]) for i, text in enumerate(corpus * 3)]
    rows += [("Words words WORDS", "few", "a"), (None, "few", "b"), ("", "few", None), ("same day", "two", "x")] + [("same night", "two", "y")] * 3
    docs = spark.createDataFrame([(*row, "own") for row in rows], "text string, lang string, source string, term string")
    got = source_divergence.source_differences(docs).collect()
    assert {tuple(r) for r in got} == differences(rows) and len(got) == len(differences(rows))
    assert source_divergence.source_differences(docs.limit(0)).count() == 0


def test_shares_are_exact_beyond_64_bits():
    count, total = np.array([0, 10**9, 10**13, 2 * 10**14]), np.array([7, 3 * 10**9, 10**13 + 1, 2**48 - 1])
    assert source_divergence.share(count, total).tolist() == [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(count, total)]
