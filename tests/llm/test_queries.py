"""The corpus queries over whole tables against plain Python, on a small table with nulls."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pyarrow.parquet as pq
import pytest
from geopulse.llm import host_rules, queries
from geopulse.tables import read_table

from brute_texts import components, kept_words, lower, measures, plain_words


@pytest.fixture(scope="module")
def texts(odd):
    return {r["doc_id"]: r["text"] for r in pq.read_table(f"{odd}/documents.parquet").to_pylist()}


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def by_id(rows):
    out = {r.doc_id: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_quality_scores(spark, odd, texts):
    got = by_id(queries.quality_scores(spark, odd).collect())
    assert got.keys() == texts.keys()
    assert all(r.held_out == (fold(i, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for i, r in got.items())
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{odd}/labels.parquet").to_pylist() if r["quality"] is not None}
    held_out = [got[i].predicted == label for i, label in labels.items() if i in got and got[i].held_out]
    assert np.mean(held_out) > 0.9


def test_packed_sequences(spark, odd, texts, vocabulary):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, odd).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids = np.append(vocabulary.encoder().ids(text), 1).astype("<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048


def test_repeated_passages_removed(spark, odd, texts):
    got = by_id(queries.repeated_passages_removed(spark, odd).collect())
    for i, (n, gone, kept) in zip(texts, kept_words(texts.values()), strict=True):
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (n, gone, hashlib.sha256(kept.encode()).hexdigest())


def test_document_languages(spark, odd, texts):
    got = by_id(queries.document_languages(spark, odd).collect())
    langs = {r["doc_id"]: r["lang"] for r in pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "lang"]).to_pylist()}
    assert got.keys() == texts.keys() and all(r.held_out == (fold(i, 4) == 2) and 0 <= r.score <= 1 for i, r in got.items())
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[i] or "")) for i, r in got.items())
    assert np.mean([r.lang_pred == langs[i] for i, r in got.items() if r.held_out and langs[i] and r.lang_pred != "und"]) > 0.95


def test_mixed_sources(spark, odd, texts, tmp_path):
    rows = queries.mixed_sources(spark, odd).collect()
    assert {r.doc_id: r.text for r in rows}.items() <= texts.items() and 0.7 < len(rows) / len(texts) < 1.4
    copies = defaultdict(list)
    for r in rows:
        copies[r.doc_id].append(r.copy)
    assert all(sorted(found) == list(range(1, len(found) + 1)) for found in copies.values())
    # A column of the documents may have the name of the copy's number.
    read_table(spark, odd, "documents").selectExpr("*", "'own' copy").write.parquet(f"{tmp_path}/documents.parquet")
    again = queries.mixed_sources(spark, str(tmp_path))
    assert again.columns[-2:] == ["copy", "copy_number"]
    assert Counter((r.doc_id, r.copy_number) for r in again.collect()) == Counter((r.doc_id, r.copy) for r in rows)


def test_near_duplicate_documents(spark, odd, texts):
    ids = sorted(texts)
    want = {ids[i]: (n, ids[label], kept) for i, (n, label, kept) in components([texts[i] for i in ids]).items()}
    got = by_id(queries.near_duplicate_documents(spark, odd).collect())
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == want


def test_host_quality_rules(spark, odd, texts):
    got = by_id(queries.host_quality_rules(spark, odd).collect())
    for i, text in texts.items():
        n, chars, symbols, _, lines, repeated = measures(text)
        failed = n < 20 or 100 * repeated > 30 * n
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (n, chars, symbols, lines, repeated, failed)
        assert not (failed and r.kept)


def test_archived_pages(spark, odd):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in pq.read_table(f"{odd}/pages.parquet").to_pylist()}
    last = {}
    for page, payload in sorted(pages.items()):
        last[payload] = page
    got = {r.page_id: tuple(r) for r in queries.archived_pages(spark, odd).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()}
    assert got == {i: (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if last[p] == i else ("revisit", last[p])))
                   for i, p in pages.items()}


def test_token_counts(spark, odd, texts, vocabulary):
    got = by_id(queries.token_counts(spark, odd).collect())
    for i, text in texts.items():
        n = len(vocabulary.encoder().ids(text))
        assert tuple(got[i]) == (i, len((text or "").encode()), n, n > 1024)


def test_nearest_vectors(spark, odd):
    rows = {r["vec_id"]: r["embedding"] for r in pq.read_table(f"{odd}/embeddings.parquet").to_pylist()}
    usable = {i: np.floor(np.array(v, float) * 1024).astype(int) for i, v in rows.items() if v is not None and None not in v and np.isfinite(v).all()}
    want = set()
    for query in (i for i in usable if i % 100 == 0):
        best = sorted((-int(usable[query] @ v), i) for i, v in usable.items() if i != query)[:10]
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, odd).collect()} == want


def test_text_log_probabilities(spark, odd, texts):
    got = by_id(queries.text_log_probabilities(spark, odd).collect())
    counts = Counter()
    tokens = {i: [*plain_words(lower(text)), None] for i, text in texts.items()}
    for i, found in tokens.items():
        counts.update(found if fold(i, 10) else [])
    total = sum(counts.values())
    for i, found in tokens.items():
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in found)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i, 10) == 0, len(found), sum(counts[t] > 0 for t in found), total)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_compressed_vectors(spark, odd):
    labels = {r["vec_id"]: r["label"] for r in pq.read_table(f"{odd}/embeddings.parquet").to_pylist()}
    rows = queries.compressed_vectors(spark, odd).collect()
    errors = Counter()
    for r in rows:
        errors[labels[r.vec_id]] += r.error
    assert all(r.label_error == errors[labels[r.vec_id]] and len(r.code) == 8 for r in rows) and len({r.codebooks_sha256 for r in rows}) == 1


def test_pipeline_packs_what_the_stages_keep(spark, odd, vocabulary):
    good = sorted(host_rules.keep_good_texts(read_table(spark, odd, "documents")).select("doc_id", "text").collect())
    unique = [good[i] for i, (_, _, kept) in components([r.text for r in good]).items() if kept]
    want = {}
    for r, (_, gone, kept) in zip(unique, kept_words([r.text for r in unique]), strict=True):
        want[r.doc_id] = len(vocabulary.encoder().ids(kept if gone else r.text)) + 1
    pieces = corpus_pipeline.run(spark, odd).collect()
    held = Counter()
    for r in pieces:
        assert r.doc_tokens == want[r.doc_id]
        held[r.doc_id] += r.length
    # Sources are repeated or thinned, so a text comes whole any number of times.
    assert all(n % want[i] == 0 for i, n in held.items()) and 0.5 < len(held) / len(want) <= 1
