"""Ranked search and resampling against plain Python over all rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from glucoscope.llm import ranked_search, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def rank_all(docs, items, k):
    """Every document's score for every item, by the written formula."""
    bags = {i: Counter(words(text)) for i, text in docs if i is not None}
    holding = Counter(word for bag in bags.values() for word in bag)
    count, total = sum(1 for bag in bags.values() if bag), sum(sum(bag.values()) for bag in bags.values())
    out = []
    for item, text in items:
        scores = {}
        for doc, bag in bags.items():
            length = 50 + (50 * sum(bag.values()) * count) // total
            scores[doc] = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holding[w] + 1))) * ((10**9 * bag[w]) // (1000 * bag[w] + 20 * length))
                for w in set(words(text)) if w in bag
            )
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:k]
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return sorted(out)


def test_ranked_texts_equal_a_full_ranking(spark):
    """Made-up words of skewed frequency, repeated texts and odd rows; many ties and more documents than blocks hold."""
    rng = random.Random(5)
    line = lambda n: " ".join(f"W{int(rng.paretovariate(0.7))}é" for _ in range(n))
    docs = [(i, line(rng.randint(0, 60))) for i in range(700)] + [(i, "W1é, w2É x") for i in range(700, 790)]
    docs += [(800, None), (801, ""), (802, "?!"), (803, "w1é " * 30_000), (None, "w1é w2é")]
    items = [(i, line(rng.randint(1, 30))) for i in range(25)] + [(40, None), (41, ""), (42, "unheard"), (None, "w1é")]
    rows = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = rank_all(docs, items[:-1], 20)
    for pass_bytes in (1 << 20, 400):
        found = ranked_search.ranked_texts(rows, asked, 20, pass_bytes).collect()
        assert sorted(map(tuple, found)) == want
    assert ranked_search.ranked_texts(rows, asked.limit(0)).count() == 0
    assert ranked_search.ranked_texts(rows.limit(0), asked).count() == 0


def test_few_accumulators_lose_no_row():
    rng = np.random.default_rng(0)
    for _ in range(200):
        size, k = 300, int(rng.integers(1, 9))
        lists = []
        for share in sorted(rng.random(8) ** 3):
            rows = np.flatnonzero(rng.random(size) < share)
            lists.append((rows, rng.integers(0, 40, len(rows)) * int(1 + 9 * (share < 0.1))))
        total = np.zeros(size, np.int64)
        for rows, gains in lists:
            total[rows] += gains
        rows, scores = ranked_search.accumulate(lists, size, k)
        assert (scores == total[rows]).all()
        want, found = ranked_search.best(total, np.arange(size), k), rows[ranked_search.best(scores, rows, k)]
        assert [i for i in want if total[i]] == [i for i in found if total[i]]


def draw_all(docs, target, percent, least, order):
    bucket = lambda gram: zlib.crc32(" ".join(gram).encode()) % 10_000
    grams = lambda text: [tuple(w[i : i + n]) for w in [words(text)] for n in range(1, order + 1) for i in range(len(w) - n + 1)]
    held, wanted = (Counter(bucket(gram) for _, text in rows for gram in grams(text)) for rows in (docs, target))
    s_all, t_all = sum(held.values()), sum(wanted.values())
    out = []
    for doc, text in docs:
        found = grams(text)
        weight = sum(math.floor(1000 * math.log(
            (wanted[b] + 1) * (s_all + 10_000) / ((held[b] + 1) * (t_all + 10_000)))) for b in map(bucket, found))
        score = None
        if doc is not None:
            h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc, len(found), weight, score, None, len(words(text))])
    able = sorted((row for row in out if row[3] is not None and row[5] >= least), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return Counter(tuple(row[:5]) for row in out)


def test_resampling_equals_a_full_sort(spark, monkeypatch):
    """Made-up words; the selection runs to its end over few and over many keys."""
    rng = random.Random(6)
    line = lambda n: ", ".join(f"V{int(rng.paretovariate(0.6))}ü" for _ in range(n))
    docs = [(i, line(rng.randint(0, 60))) for i in range(900)] + [(1000, None), (1001, "?"), (1002, "x" * 90_000), (None, line(30))]
    docs += [docs[7], docs[7], docs[8]]
    target = [(i, line(12)) for i in range(30)] + [(77, None)]
    rows = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, rank int, row int").repartition(7)
    wanted = spark.createDataFrame(target, "item_id long, text string")
    for few, order, percent in ((4096, 1, 10), (3, 1, 35), (3, 2, 10)):
        monkeypatch.setattr(resampling, "FEW", few)
        found = Counter(map(tuple, resampling.resample(rows, wanted, percent, 20, order).collect()))
        assert found == draw_all(docs, target, percent, 20, order)
    assert {row.rank for row in resampling.resample(rows, wanted, 0).collect()} == {None}
    assert resampling.resample(rows.limit(0), wanted).count() == 0


def test_checksums_of_odd_spans():
    data = np.frombuffer("".join(random.Random(0).choices("aé1 ", k=5000)).encode(), np.uint8)
    begin = np.array([0, 5, 9, 9, 40, 100, 0])
    end = np.array([0, 6, 14, 73, 105, 4000, 64])
    assert resampling.checksums(data, begin, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(begin, end)]
    assert [len(x) for x in resampling.features(pa.array([None, ""], pa.string()), 3)] == [0, 0]
