"""Ids stay whole through every operator that works in Python: a large one
beside a null, one on two texts, and a conversation without one."""

from __future__ import annotations

import os

import pytest

from starlens.llm import importance, near_duplicates, packing, page_text, quality_rules
from starlens.llm.chat import digest_conversations, format_conversations

BIG = 2**53 + 1
TEXT = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(BIG, TEXT, "en", "a"), (None, TEXT + " x", "en", "a"), (7, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").coalesce(1)


def ids(rows, name="doc_id"):
    return {r[name] for r in rows.collect()}


def test_document_ids(spark, docs, tmp_path):
    every = {BIG, None, 7}
    labels = spark.createDataFrame([(BIG, 1, 0)], "doc_id long, quality int, toxic int")
    target = spark.createDataFrame([(BIG, True)], "doc_id long, is_target boolean")
    assert ids(near_duplicates.near_duplicates(docs)) == every
    assert ids(importance.resample(docs, target)) == every
    assert ids(packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])) == every
    assert ids(quality_rules.judge_documents(docs, labels)) == every
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = quality_rules.drop_low_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and ids(kept) == {BIG, None}


def test_page_ids(spark):
    pages = spark.createDataFrame([(BIG, "u", "<p>Text of a page, in full.</p>"), (None, None, None)],
                                  "page_id long, url string, html string").coalesce(1)
    assert {(r.page_id, r.text) for r in page_text.extract_pages(pages).collect()} == {
        (BIG, "Text of a page, in full."), (None, "")}


def test_one_id_on_two_texts_is_linked_by_each(spark):
    other = " ".join(f"term{i}" for i in range(60))
    docs = spark.createDataFrame([(1, TEXT), (1, other), (2, other + " more"), (3, TEXT + " more"), (4, "alone")],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4)}


def test_conversation_without_an_id(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(BIG, 0, "user", "Hello"), (BIG, 1, "assistant", "Hi"), (None, 0, "user", "Bye")],
                                  "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.n_turns) for r in digest_conversations(format_conversations(turns)).collect()}
    assert got == {(BIG, 2), (None, 1)}
