"""Exact duplicates and fill-in-the-middle texts against plain versions. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from emporium.llm import exact_dedup, infilling, queries

ODD = [None, "", " ", "a", "A", "é", "é", "漢字😀", "<P>x", "a" * 200_000, "a" * 200_001]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    long = "".join(draw.choices("abcdefgh \n", k=150_000))
    return ODD + [long, long, long + "x", "x" + long, long[:70_000] + "y" + long[70_001:]] + ["copy"] * 40


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_equal_texts_are_grouped(spark, texts):
    docs = documents(spark, texts).withColumn("kept", F.lit("clash")).withColumn("recipe", F.lit("stays"))
    found = exact_dedup.exact_duplicates(docs).collect()
    same = {i: [j for j, other in enumerate(texts) if (other or "") == (text or "")] for i, text in enumerate(texts)}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == {i: (s[-1], len(s)) for i, s in same.items()}
    assert sorted(r["doc_id"] for r in found if r["kept"]) == sorted({s[-1] for s in same.values()})
    assert len(found) == len(texts) and {r["recipe"] for r in found} == {"stays"}


def test_of_repeated_rows_one_stays(spark):
    rows = [(None, "a"), (3, "a"), (3, "a"), (1, "a"), (None, "b")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["keep_id"]) for r in found if r["kept"] and r["keep_id"]) == [(3, 3)]
    assert [r["kept"] for r in found if r["keep_id"] is None] == [True]
    assert exact_dedup.exact_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_chunks_that_share_an_identifier_get_new_ones(spark, monkeypatch):
    # Under the first salt, every chunk collides with every other of its length.
    plain = exact_dedup.identifier

    def weak(chunk, salt):
        return plain(chunk, salt) if salt else F.length(chunk).cast("string").cast("binary")

    monkeypatch.setattr(exact_dedup, "identifier", weak)
    found = exact_dedup.exact_duplicates(documents(spark, ["ab", "cd", "ab"])).collect()
    assert {r["doc_id"]: r["keep_id"] for r in found} == {0: 2, 1: 1, 2: 2}


def test_chunk_borders_follow_the_content():
    draw = np.random.default_rng(2)
    data = draw.integers(97, 123, 400_000).astype(np.uint8)

    def borders(shifted):
        return exact_dedup.text_borders(exact_dedup.pattern_hits(shifted).tolist(), len(shifted))

    plain, moved = borders(data), borders(np.r_[data[:7], data])
    assert len(plain) > 50 and len(set(plain) & {b - 7 for b in moved}) > 0.9 * len(plain)
    sizes = np.diff([0, *plain])
    assert sizes[:-1].min() >= exact_dedup.LEAST and sizes.max() <= exact_dedup.MOST


@pytest.mark.parametrize("unit", [None, r"\w+\s*", r"\X"])
def test_skip_list_finds_every_rank(unit):
    pattern = unit and regex.compile(unit)
    for text in ["", "a", "two  words", "éà x", "one two, three. " * 300]:
        ends = [m.end() for m in regex.finditer(f"(?s:{unit or '.'}|.)", text)]
        units = infilling.SkipList.over(text, pattern)
        assert [units.position(r) for r in range(len(units) + 1)] == [0, *ends]


def test_infilling_texts_are_rebuilt(spark, texts):
    docs = documents(spark, texts).withColumn("form", F.lit("clash"))
    made = infilling.fill_in_middle(docs).withColumn("again", infilling.restore("output", "form")).collect()
    assert len(made) == len(texts) and {r["form"] for r in made} == {"plain", "psm", "spm"}
    for r in made:
        text, a, m = texts[r["doc_id"]] or "", r["prefix_chars"], r["middle_chars"]
        assert r["again"] == text and r["n_units"] == len(text)
        if r["form"] == "plain":
            assert r["output"] == text and a is None and m is None
        else:
            prefix, middle, suffix = text[:a], text[a : a + m], text[a + m :]
            psm = f"<P>{prefix}<S>{suffix}<M>{middle}"
            assert r["output"] == (psm if r["form"] == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        if not text or re.search("<[PSM]>", text):
            assert r["form"] == "plain"
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_jobs_cover_every_document(spark, sf001):
    docs = queries.read(spark, sf001, "documents")
    expected = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    cut, groups = queries.infilling_documents(spark, sf001), queries.exact_duplicate_documents(spark, sf001)
    assert cut.select("doc_id", "restored_sha256").exceptAll(expected).isEmpty()
    assert groups.select("doc_id", "text_sha256").exceptAll(expected).isEmpty()
    largest = expected.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    assert groups.select("text_sha256", "keep_id", "group_size").distinct().exceptAll(largest).isEmpty()
    assert cut.count() == groups.count() == docs.count() and groups.where("kept").count() == largest.count()
