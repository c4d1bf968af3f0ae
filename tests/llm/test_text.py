"""Hashes, shingles and n-gram counts against plain Python, over odd and very long texts."""

import numpy as np
import pyarrow as pa
import pytest

from glucoscope.llm import text

TEXTS = ["", None, "One two", "one  TWO\tthree\n", "é è É", "x" * 700_000 + " y", " a b" * 200_000, "!!! ---", "one two"]


def test_equal_words_have_equal_hashes():
    hashes, first = text.word_hashes(pa.array(TEXTS), text.WHITE_SPACE)
    words = [word for row in TEXTS for word in (row or "").split()]
    lower = ["".join(c.lower() if c.isascii() else c for c in word) for word in words]
    assert len(hashes) == len(words)
    assert list(np.diff(first)) == [len((row or "").split()) for row in TEXTS]
    by_word = {}
    for word, value in zip(lower, hashes.tolist()):
        assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word)


def test_slices_of_arrow_arrays():
    whole = pa.array(TEXTS)
    hashes, first = text.word_hashes(whole, text.WHITE_SPACE)
    part, _ = text.word_hashes(whole.slice(2, 3), text.WHITE_SPACE)
    assert part.tolist() == hashes[first[2] : first[5]].tolist()


def test_shingles_stay_within_a_text():
    words, first = text.word_hashes(pa.array(["a b c", "", "a b", "a b c d", "b c"]), text.WHITE_SPACE)
    hashes, rows = text.shingle_hashes(words, first, 3)
    by_row = [set(hashes[rows == i].tolist()) for i in range(5)]
    assert [len(x) for x in by_row] == [1, 0, 1, 2, 1]
    assert by_row[0] < by_row[3] and not by_row[2] & by_row[4]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_gram_counts(order):
    rows = ["abcab", "", "a", "ca", None, "b" * 300_000]
    codes = np.arange(256)
    counts = text.gram_counts(pa.array(rows), codes, order, 1 << 12)
    assert counts.sum(1).tolist() == [max(0, len(row or "") - order + 1) for row in rows]


def test_added_columns_replace_those_of_the_same_name(spark):
    rows = spark.createDataFrame([(1, "ab", "old"), (2, None, None)], "id int, text string, Size string")
    found = text.with_text_columns(rows, "text", "size long", lambda t: [[len(x or "") for x in t.to_pylist()]])
    assert found.columns == ["id", "text", "size"]
    assert sorted(map(tuple, found.collect())) == [(1, "ab", 2), (2, None, 0)]
