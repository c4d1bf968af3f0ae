"""Trained operators: accuracy on held-out rows, and defined results for odd rows."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from glucoscope.llm import class_model, language, quality, text, toxicity

ODD = [(1, None), (2, ""), (3, "   \n"), (4, "!!! ???"), (5, "word " * 50_000), (6, "plain words"), (6, "plain words")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, 0.5) for i, t in ODD], "doc_id long, text string, score double")


def accuracy(found, truth):
    joined = found.filter("held_out").join(truth, "doc_id").toPandas()
    return (joined.iloc[:, -1] == joined.iloc[:, -2]).mean()


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = toxicity.toxicity_scores(spark, tables).select("doc_id", "held_out", "predicted")
    assert accuracy(found, labels.select("doc_id", "toxic")) > 0.95


def test_quality_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = quality.quality_scores(spark, tables).select("doc_id", "held_out", "predicted")
    assert accuracy(found, labels.select("doc_id", "quality")) > 0.95


def test_language_on_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.language_predictions(spark, sf001).select("doc_id", "held_out", "lang_pred")
    assert accuracy(found, documents.select("doc_id", "lang")) > 0.98


def test_scores_of_odd_rows(spark, odd, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    bad = toxicity.with_toxicity(odd, toxicity.fit(documents, labels)).collect()
    good = quality.with_quality(odd, quality.fit(documents, labels)).collect()
    for rows in (bad, good):
        assert len(rows) == len(ODD) and all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in good if not row.text} == {0.0}
    found = language.with_language(odd, language.fit(documents)).collect()
    assert {row.doc_id: row.lang_pred for row in found if row.doc_id < 5} == dict.fromkeys((1, 2, 3, 4), "und")


def test_models_without_training_rows(spark, odd, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").limit(0)
    assert {row.score for row in toxicity.with_toxicity(odd, toxicity.fit(odd, labels)).collect()} == {0.5}
    assert quality.with_quality(odd, quality.fit(odd, labels)).count() == len(ODD)
    elsewhere = spark.createDataFrame([(77, 1), (78, 0)], "doc_id long, quality int")
    for docs in (odd, odd.limit(0)):
        model = quality.fit(docs, elsewhere)
        assert {row.score for row in quality.with_quality(odd, model).filter("text LIKE '%word%'").collect()} == {0.5}
    nothing = language.fit(odd.withColumn("lang", odd.text).limit(0))
    assert {row.lang_pred for row in language.with_language(odd, nothing).collect()} == {"und"}


def test_quality_risk_and_prior_over_all_profiles(spark):
    rng = np.random.default_rng(1)
    good = rng.random(3000) < 0.7
    texts = ["".join(rng.choice(list("ab c" if kind else "7?! "), 60)) for kind in good]
    rows = [(t, bool(kind and i % 5 == 0)) for i, (t, kind) in enumerate(zip(texts, good))]
    stored = pa.array(quality.profiles(pa.array(texts)))
    table = spark.createDataFrame([(p.as_py(), t) for p, (_, t) in zip(stored, rows)], "profile binary, trusted boolean").repartition(3)
    dense = np.hstack([quality.features(pa.array(texts)), np.ones((len(texts), 1))]).astype(np.float16).astype(float)
    trusted, weights, prior = np.array([t for _, t in rows]), rng.normal(size=quality.BUCKETS + 1), 0.6

    def plain(w):
        z = dense @ w
        known = z[trusted]
        as_negative = np.logaddexp(0, z).mean() - prior * np.logaddexp(0, known).mean()
        return prior * np.logaddexp(0, -known).mean() + max(as_negative, 0)

    value, slope = quality.non_negative_risk(table, prior)(weights)
    assert value == pytest.approx(plain(weights))
    for _ in range(3):
        way = rng.normal(size=len(weights)) * 1e-4
        assert slope @ way == pytest.approx((plain(weights + way) - plain(weights - way)) / 2, rel=1e-3, abs=1e-9)
    found = quality.class_prior(table, quality.minimise(quality.trusted_or_not(table), 6))
    assert found == pytest.approx(good.mean(), abs=0.03)


def test_ftrl_keeps_only_the_telling_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400).astype(float)
    rows = [np.append(rng.choice(np.arange(1000, 3000), 30, replace=False), 7 if label else 8) for label in labels]
    model = toxicity.ftrl(rows, labels)
    weights = dict(zip(model.buckets.tolist(), model.weights))
    assert weights[7] > 0 > weights[8] and len(weights) < 200


def test_codewords_stand_apart():
    for classes in (2, 3, 5, 7, 12):
        code = language.codewords(classes)
        apart = (code.shape[1] - code @ code.T) / 2
        assert code.shape[0] == classes and apart[~np.eye(classes, dtype=bool)].min() >= max(1, code.shape[1] // 4)


def test_class_model_base_score_and_probabilities(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    rows = documents.toPandas()
    tokens = [
        re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"] for text in rows.text
    ]
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in rows.doc_id]
    counts = Counter(word for line, out in zip(tokens, held_out) if not out for word in line)
    total, distinct = sum(counts.values()), len(counts)
    want = Counter()
    for number, line in zip(rows.doc_id, tokens):
        base = sum(math.log10((counts[word] + 1) / (total + distinct + 1)) for word in line)
        want[number, len(line), sum(counts[word] > 0 for word in line), round(base, 4)] += 1
    found = class_model.class_model_scores(spark, f"{data_root}/odd").toPandas()
    assert set(found.train_tokens) == {total}
    got = Counter(zip(found.doc_id, found.n_tokens, found.n_known, found.base_score.round(4)))
    assert got == want
    out = found[found.held_out]
    assert out.score.sum() > out.base_score.sum() and (found.score < 0).all()


def test_exchange_separates_word_groups():
    """Two made-up languages whose words only follow their own end in different classes."""
    pairs = np.zeros((21, 21))
    pairs[1:11, 1:11] = pairs[11:, 11:] = 50
    pairs[0, 1:] = pairs[1:, 0] = 5
    classes = class_model.exchange(pairs, classes=3)
    assert classes[0] == 0 and len(set(classes[1:11])) == 1 and len(set(classes[11:])) == 1 and classes[1] != classes[11]


def test_neighbours_of_a_word_travel_in_one_row(spark):
    """However many classes stand beside a word, a stretch of texts yields one row for it."""
    names = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(" ".join(f"the {name}" for name in names),)] * 3, "text string").coalesce(1)
    words = np.unique(np.append(text.word_hashes(pa.array(["the", *names]), text.WHITE_SPACE)[0], class_model.END))
    beside = class_model.neighbour_counts(docs, words, np.arange(len(words)), len(words), lambda word, known: word != class_model.END)
    rows = beside.filter("word <> 0").collect()
    assert len(rows) == len({row.word for row in rows}) == 41
    assert sorted(sum(row.n) for row in rows) == [6] * 40 + [240]


@pytest.mark.parametrize("share", [class_model.KNOWN_SHARE, 1 / 1600])
def test_words_are_clustered_by_their_neighbours(spark, monkeypatch, share):
    """Made-up nouns and verbs with the same endings, each too rare to lead, end in different classes."""
    monkeypatch.setattr(class_model, "KNOWN_SHARE", share)
    rng = np.random.default_rng(0)
    texts = [" ".join(f"the n{a}x v{b}x now" for a, b in rng.integers(0, 400, (50, 2))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = class_model.word_counts(docs)
    model = class_model.fit(docs, counts)
    label = dict(zip(model.words.view(np.int64).tolist(), model.labels.tolist()))
    label |= {row.word: row.label for row in model.others.collect()}
    found = []
    for kind in "nv":
        words = pa.array([f"{kind}{i}x" for i in range(400)])
        found.append({label[int(word)] for word in text.word_hashes(words, text.WHITE_SPACE)[0].view(np.int64)})
    assert not found[0] & found[1]
    scores = class_model.with_class_scores(docs, model).toPandas()
    assert (scores.n_known == 201).all() and (scores.score > scores.base_score).all()
