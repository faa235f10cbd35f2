"""Cuts and arrangement against plain slicing, and the way back to the text."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from citaflow.llm.fill_in_middle import SkipList, document_gaps, fill_in_middle, restored_text, unit_widths
from citaflow.sources.tables import read_table
from tests.helpers import scale_dir


def plain_example(number, text):
    text = text or ""
    code = hashlib.sha256(f"1:{number}".encode()).hexdigest()
    draws = [int(code[start : start + 8], 16) for start in (0, 8, 16, 24)]
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(text), "spm", start, end - start, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", start, end - start, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_odd_texts(spark):
    texts = [None, "", "a", "ñ𝄞é́", "has <M> inside", "almost <P <S> ", "<<", "$1 \\ $2\nnext\r\n", "x\0y", "long 𝄞 " * 30_000]
    rows = [(number, text, "clash", number) for number, text in enumerate(texts * 12)]
    frame = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, form string, draws long")
    found = fill_in_middle(frame).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) + 5
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    for row in found:
        assert tuple(row)[1:6] == plain_example(row.document.doc_id, row.document.text)
        assert row.restored == (row.document.text or "")
    assert fill_in_middle(frame.limit(0)).count() == 0


@pytest.mark.parametrize("length", [0, 1, 15, 16, 17, 256, 257, 5000])
def test_every_rank_of_a_skip_list(length):
    widths = np.random.default_rng(length).integers(1, 9, length)
    units = SkipList(widths)
    assert [units.code_points_before(rank) for rank in range(length + 1)] == [0, *np.cumsum(widths)]


def test_cuts_between_words(spark):
    assert unit_widths("  one two\nthree ", re.compile(r"\S+")).tolist() == [6, 4, 6]
    assert unit_widths("   ", re.compile(r"\S+")).tolist() == [3]
    frame = spark.createDataFrame([(number, "one two three four") for number in range(60)], "doc_id long, text string")
    rows = fill_in_middle(frame, unit=r"\S+").where("form <> 'plain'").collect()
    assert {row.prefix_chars for row in rows} == {0, 4, 8, 14, 18}
    assert {row.units for row in rows} == {4}


def test_all_documents(spark):
    rows = {row.doc_id: tuple(row)[1:] for row in document_gaps(spark, scale_dir()).collect()}
    documents = read_table(spark, scale_dir(), "documents").collect()
    assert len(rows) == len(documents)
    for document in documents:
        *expected, output = plain_example(document.doc_id, document.text)
        hashes = [hashlib.sha256(text.encode()).hexdigest() for text in (output, document.text or "")]
        assert list(rows[document.doc_id]) == [*expected, *hashes]
