"""The corpus jobs over whole table folders, against plain recomputation."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from personflow.llm import byte_bpe, queries
from personflow.llm.support import read

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _texts(spark, tables: str) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in read(spark, tables, "documents").select("doc_id", "text").collect()}


def test_token_digests_are_those_of_whole_texts(spark, tables):
    encode = byte_bpe.encoding_of(byte_bpe.read_ranks(byte_bpe.default_ranks_path())).encode_ordinary
    expected = Counter()
    for doc_id, text in _texts(spark, tables).items():
        ids = encode(text)
        expected[doc_id, len(ids), _sha256(" ".join(map(str, ids)).encode()), _sha256(text.encode())] += 1
    assert Counter(map(tuple, queries.token_digests(spark, tables).collect())) == expected


def test_languages_are_learned_from_documents_not_held_out(spark, tables):
    docs = read(spark, tables, "documents").select("doc_id", "text", "lang").collect()
    held_out = {row.doc_id: zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in docs}
    learned = {row.lang for row in docs if row.lang is not None and not held_out[row.doc_id]}
    found = {row.doc_id: row for row in queries.document_languages(spark, tables).collect()}
    assert {doc_id: row.held_out for doc_id, row in found.items()} == held_out
    for doc in docs:
        row = found[doc.doc_id]
        assert 0 <= row.score <= 1
        if any(map(str.isalpha, doc.text or "")):
            assert row.lang_pred in learned
        else:
            assert row.lang_pred == "und"


def test_mixed_words_count_whole_documents(spark, tables):
    docs = read(spark, tables, "documents").select("doc_id", "text", "source").collect()
    size = {row.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", row.text or "")) for row in docs}
    source = {row.doc_id: row.source for row in docs}
    of_source = Counter()
    for doc_id, words in size.items():
        of_source[source[doc_id]] += words
    found = queries.mixed_words(spark, tables).collect()
    assert {row.doc_id: row.size for row in found} == size and len(found) == len(docs)
    targets = {}
    for row in found:
        assert row.source_size == of_source[source[row.doc_id]]
        assert row.taken in {copies * row.size for copies in range(4)}
        targets[source[row.doc_id]] = row.target
    assert sum(targets.values()) == pytest.approx(sum(of_source.values()))


def test_every_page_has_its_text_and_length(spark, tables):
    pages = {row.page_id: row.url for row in read(spark, tables, "pages").select("page_id", "url").collect()}
    found = queries.main_texts(spark, tables).collect()
    assert {row.page_id: row.url for row in found} == pages and len(found) == len(pages)
    assert all(row.n_chars == len(row.text) for row in found)
    assert all(line == " ".join(line.split()) for row in found for line in row.text.split("\n"))


def test_pipeline_takes_odd_and_empty_tables(spark, data_root, tmp_path):
    odd = f"{data_root}/odd"
    known = set(_texts(spark, odd))
    rows = corpus_pipeline.run(spark, odd).collect()
    assert rows and {row.doc_id for row in rows} <= known
    read(spark, odd, "documents").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
