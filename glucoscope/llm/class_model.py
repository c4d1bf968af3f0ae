"""Language-model scores from Brown word classes: class transitions times word emissions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.llm.text import WHITE_SPACE, slices, with_text_columns, words_and_endings
from glucoscope.runtime import cut_lineage

LEAST_CLASSES = 32
#: The most frequent words, up to four for each class, are clustered first and give the others their neighbours.
MOST_LEADING = 2048
#: Words above this share of all tokens, at most a million, travel to every task with their class; the others are joined.
KNOWN_SHARE = 1 / 1_000_000
#: After all words have a class, each of so many parts of them moves once more, beside neighbours that stay.
PARTS = 3
#: Counts of neighbours that a task adds up before it passes them on.
MOST_HELD = 1 << 21
END = np.uint64(0)
#: The class of words that have none yet.
NONE = -1


@dataclass(frozen=True)
class ClassModel:
    """Word classes with their statistics.

    ``words`` (sorted hashes), ``counts`` and ``labels`` hold the frequent words, ``others`` is the table
    ``(word, n, label)`` of the rest. Words that were never seen count to the class ``unseen``.
    """

    words: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    others: DataFrame
    unseen: int
    transitions: np.ndarray
    emission_totals: np.ndarray
    tokens: int
    distinct: int


def class_count(distinct: int) -> int:
    """Number of classes for a vocabulary; it grows with the square root."""
    return max(LEAST_CLASSES, isqrt(distinct) // 4)


def _line(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts in order, an end after each text, and the text of each word."""
    words, first, _ = words_and_endings(texts, WHITE_SPACE)
    return np.insert(words, first[1:], END), np.repeat(np.arange(len(texts)), np.diff(first) + 1)


def _places(line: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands in the sorted ``words``, and whether it does."""
    at = np.minimum(np.searchsorted(words, line), len(words) - 1)
    return at, words[at] == line


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word hash occurs over all texts; the end of a text is word 0."""

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 21, 1 << 12):
                distinct, n = np.unique(_line(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _cell_lists(word: np.ndarray, cell: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row for each word with its cells and their summed counts; equal words and cells are added up."""
    distinct, place = np.unique(word, return_inverse=True)
    width = int(cell.max(initial=0)) + 1
    codes, place = np.unique(place * width + cell, return_inverse=True)
    offsets = pa.array(np.searchsorted(codes, np.arange(len(distinct) + 1) * width).astype(np.int32))
    lists = [(codes % width).astype(np.int32), np.bincount(place, n, len(codes)).astype(np.int64)]
    arrays = [distinct.view(np.int64), np.zeros(len(distinct), np.int64)]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(x) for x in arrays), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists)],
        names=["word", "other", "cells", "n"],
    )


def neighbour_counts(
    docs: DataFrame, words: np.ndarray, labels: np.ndarray, classes: int, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """``(word, other, cells, n)``: how often ``wanted`` words stand beside each class, in parts that add up.

    ``wanted`` gets words, and whether they are among ``words``. A cell is the class that follows, or ``classes`` plus the class
    before. A word has one row with all its cells for each stretch of texts. Two wanted neighbours outside ``words`` are the
    pair ``word``, ``other`` without cells. The rows of word 0 are the class bigrams, with the first class times ``classes``
    plus the second as cell.
    """

    def count(batches):
        between, held = np.zeros(classes * classes, np.int64), []
        for batch in batches:
            for part in slices(batch, "text", 1 << 21, 1 << 12):
                line, _ = _line(part.column("text"))
                at, known = _places(line, words)
                label = np.where(known, labels[at], NONE)
                others, at[~known] = np.unique(line[~known], return_inverse=True)
                at[~known] += len(words)
                chosen = wanted(line, known)
                left, right = chosen[1:], chosen[:-1]
                after, before = label[1:], label[:-1]
                both = (after >= 0) & (before >= 0)
                between += np.bincount(before[both] * classes + after[both], minlength=len(between))
                # The end before the first text.
                between[label[0]] += label[0] >= 0
                first = np.flatnonzero(chosen[:1])
                right, pair = right & (after >= 0), left & right & ~known[1:] & ~known[:-1]
                left = left & (before >= 0)
                codes = np.concatenate((
                    at[:-1][right] * (2 * classes) + after[right], at[1:][left] * (2 * classes) + classes + before[left],
                    at[first] * (2 * classes) + classes,
                ))
                codes, n = np.unique(codes, return_counts=True)
                held.append((np.concatenate((words, others))[codes // (2 * classes)], codes % (2 * classes), n))
                if sum(len(n) for _, _, n in held) > MOST_HELD:
                    yield _cell_lists(*map(np.concatenate, zip(*held)))
                    held = []
                if pair.any():
                    pairs, none = [line[:-1][pair], line[1:][pair]], pa.nulls(int(pair.sum()))
                    arrays = [*(pa.array(x.view(np.int64)) for x in pairs), none.cast(pa.list_(pa.int32())), none.cast(pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(arrays, names=["word", "other", "cells", "n"])
        if held:
            yield _cell_lists(*map(np.concatenate, zip(*held)))
        seen = np.flatnonzero(between)
        yield _cell_lists(np.zeros(len(seen), np.uint64), seen, between[seen])

    return cut_lineage(docs.select("text").mapInArrow(count, "word long, other long, cells array<int>, n array<long>"))


def _class_bigrams(beside: DataFrame, classes: int) -> np.ndarray:
    """The matrix of class bigrams in a table of :func:`neighbour_counts`."""
    cells = beside.filter("word = 0").select(F.explode(F.arrays_zip(F.col("cells").alias("cell"), F.col("n").alias("n"))).alias("x"))
    return _matrix(cells.select("x.*"), classes, classes)


def _matrix(cells: DataFrame, rows: int, columns: int) -> np.ndarray:
    """The matrix whose entries are ``(cell, n)``."""
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(rows * columns)
    matrix[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return matrix.reshape(rows, columns)


def exchange(pairs: np.ndarray, classes: int = LEAST_CLASSES, sweeps: int = 12) -> np.ndarray:
    """A class for each unit by exchange clustering.

    Units start in classes by turns in order of frequency. Each is moved to the class that gives the
    highest likelihood of the class bigrams, until no unit moves. Unit 0 keeps class 0 to itself.
    """
    def entropy(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        found = np.log(np.maximum(x, 1, out=out), out=out)
        found *= x
        return found

    size, pairs = len(pairs), np.asarray(pairs, float)
    turned = np.ascontiguousarray(pairs.T)
    class_of = np.zeros(size, int)
    order = 1 + np.argsort(-pairs[1:].sum(1), kind="stable")
    class_of[order] = 1 + np.arange(size - 1) % (classes - 1)
    cells = class_of[:, None] * classes + class_of
    between = np.bincount(cells.ravel(), pairs.ravel(), classes * classes).reshape(classes, classes)
    # The bigrams by their first and by their second class, each with its entropies; a move changes few of them.
    sides = [between, np.ascontiguousarray(between.T)]
    held = [entropy(side) for side in sides]
    own = np.arange(classes)
    # Reused for every unit: fresh memory of this size costs more than the sums in it.
    follows, leads, gained, led = np.empty((4, classes, classes))

    def add(place: int, after: np.ndarray, before: np.ndarray, loop: float) -> None:
        for side, values, row, column in ((sides[0], held[0], after, before), (sides[1], held[1], before, after)):
            side[place] += row
            side[:, place] += column
            side[place, place] += loop
            values[place], values[:, place] = entropy(side[place]), entropy(side[:, place])

    for _ in range(sweeps):
        moved = 0
        for unit in order:
            old, loop = class_of[unit], pairs[unit, unit]
            after, before = (np.bincount(class_of, x[unit], classes) for x in (pairs, turned))
            after[old] -= loop
            before[old] -= loop
            add(old, -after, -before, -loop)
            np.add(sides[0], after, out=follows)
            np.add(sides[1], before, out=leads)
            follows[own, own] += before + loop
            leads[own, own] = sides[0][own, own]
            np.subtract(entropy(follows, gained), held[0], out=gained)
            gained += entropy(leads, led)
            gained -= held[1]
            gains = gained.sum(1)
            for total, added in ((sides[0].sum(1), after.sum() + loop), (sides[1].sum(1), before.sum() + loop)):
                gains -= entropy(total + added) - entropy(total)
            new = old if gains[old] >= gains[1:].max() - 1e-9 else int(gains[1:].argmax()) + 1
            add(new, after, before, loop)
            class_of[unit] = new
            moved += new != old
        if not moved:
            break
    return class_of


def _log_share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Logarithm of the smoothed share of each class; the last axis has all classes."""
    return np.log((np.maximum(n, 0) + 0.5) / (np.maximum(total, 0) + 0.5 * n.shape[-1]))


def class_gains(between: np.ndarray) -> np.ndarray:
    """For each neighbour, a class that follows and then a class before, how well it suits each class.

    ``between`` are the class bigrams.
    """
    return np.vstack((_log_share(between, between.sum(1, keepdims=True)).T, _log_share(between, between.sum(0, keepdims=True))))


def best_classes(word: np.ndarray, cell: np.ndarray, n: np.ndarray, old: np.ndarray, between: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """The class in which each word's neighbours are likeliest.

    ``word`` (0, 1, ... in order), ``cell`` and ``n`` are the neighbours' counts, ``gains`` come from :func:`class_gains`. A
    word's own counts are taken out of its ``old`` class, so that they do not hold it there.
    """
    classes, has = len(between), np.flatnonzero(old >= 0)
    if not len(has) and len(cell) < len(old) * classes // 8:
        # Few neighbours each: adding up their rows is far less work than a product with mostly zeros.
        total = np.add.reduceat(gains[cell] * n[:, None], np.searchsorted(word, np.arange(len(old))))
        return total[:, 1:].argmax(1) + 1
    beside = np.bincount(word * (2 * classes) + cell, n, len(old) * 2 * classes).reshape(-1, 2 * classes)
    total = beside @ gains
    total[has, old[has]] = 0
    for counts, whole in ((beside[has, :classes], between), (beside[has, classes:], between.T)):
        rest = whole[old[has]] - counts
        total[has, old[has]] += (counts * _log_share(rest, rest.sum(1, keepdims=True))).sum(1)
    return total[:, 1:].argmax(1) + 1


def _moves(beside: DataFrame, words: np.ndarray, labels: np.ndarray, between: np.ndarray) -> DataFrame:
    """``(word, label, n)``: the best class of each word in a table of :func:`neighbour_counts`.

    The rows of word 0 count the neighbours of those outside ``words``: ``label`` is their class times twice the classes plus
    the cell.
    """
    classes = len(between)
    gains = class_gains(between)

    def choose(batches):
        sides = np.zeros(2 * classes * classes)
        none = np.zeros(0, np.int64)
        word, cell, n = none, none, none
        for batch in chain(batches, [None]):
            end = len(word)
            if batch is not None:
                cells, counts = batch.column("cells"), batch.column("n")
                more = np.repeat(batch.column("word").to_numpy(), cells.value_lengths().to_numpy())
                word, cell, n = (np.concatenate(x) for x in ((word, more), (cell, cells.flatten().to_numpy()), (n, counts.flatten().to_numpy())))
                # The last word may go on in the next batch.
                end = int(np.searchsorted(word, word[-1])) if len(word) else 0
            starts = np.flatnonzero(np.diff(word[:end], prepend=word[:1] - 1))
            for low in range(0, len(starts), 512):
                first = starts[low : low + 512]
                run = slice(first[0], starts[low + 512] if low + 512 < len(starts) else end)
                place = np.repeat(np.arange(len(first)), np.diff(np.append(first, run.stop)))
                at, known = _places(word[first].view(np.uint64), words)
                best = best_classes(place, cell[run], n[run], np.where(known, labels[at], NONE), between, gains)
                fresh = ~known[place]
                np.add.at(sides, best[place[fresh]] * (2 * classes) + cell[run][fresh], n[run][fresh])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (word[first], best, np.zeros(len(first), np.int64))], names=["word", "label", "n"])
            sums = np.bincount(cell[end:], n[end:])
            cell = np.flatnonzero(sums)
            word, n = np.repeat(word[-1:], len(cell)), sums[cell]
        seen = np.flatnonzero(sides)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.zeros(len(seen), np.int64), seen, sides[seen].astype(np.int64))], names=["word", "label", "n"])

    lists = beside.filter("word <> 0 AND other = 0").select("word", "cells", "n").repartition("word").sortWithinPartitions("word")
    return lists.mapInArrow(choose, "word long, label long, n long")


def fit(docs: DataFrame, counts: DataFrame) -> ClassModel:
    """Cluster the words of ``docs`` and gather class statistics; ``counts`` is their :func:`word_counts` table.

    The leading words are clustered by exchange. All others then take the class that suits their neighbours
    best, and the frequent ones move again, a part of them at a time.
    """
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = (F.col("n") >= max(tokens * KNOWN_SHARE, 1)) | (F.col("word") == 0)
    known = counts.filter(frequent).select("word", "n").toArrow()
    words, n = np.append(known["word"].to_numpy().view(np.uint64), END), np.append(known["n"].to_numpy(), 0)
    words, first = np.unique(words, return_index=True)
    n, classes = n[first], class_count(distinct)

    leading = 1 + np.argsort(-n[1:], kind="stable")[: min(4 * classes, MOST_LEADING)]
    labels = np.full(len(words), NONE)
    labels[0], labels[leading] = 0, 1 + np.arange(len(leading))
    size, nobody = 1 + len(leading), lambda word, known: np.zeros(len(word), bool)
    pairs = _class_bigrams(neighbour_counts(docs, words, labels, size, nobody), size)
    labels[np.append(0, leading)] = exchange(pairs, classes)
    for part in range(-1, PARTS):
        moving = lambda word, known, part=part: known & (word != END) & ((word % np.uint64(PARTS) == part) | (part < 0))
        beside = neighbour_counts(docs, words, labels, classes, moving)
        between = _class_bigrams(beside, classes)
        moves = _moves(beside, words, labels, between).filter("word <> 0").toArrow()
        at, _ = _places(moves["word"].to_numpy().view(np.uint64), words)
        labels[at] = moves["label"].to_numpy()
    unseen = int(np.bincount(labels[labels > 0], minlength=2).argmax()) or 1
    labels[labels < 0] = unseen

    beside = neighbour_counts(docs, words, labels, classes, lambda word, known: ~known)
    between = _class_bigrams(beside, classes)
    moves = cut_lineage(_moves(beside, words, labels, between))
    others = cut_lineage(
        counts.filter(~frequent).join(moves.filter("word <> 0").select("word", "label"), "word", "left")
        .select("word", "n", F.coalesce("label", F.lit(unseen)).cast("long").alias("label"))
    )
    sides = _matrix(moves.filter("word = 0").select(F.col("label").alias("cell"), "n"), classes, 2 * classes)
    first = others.select("word", "label")
    second = others.select(F.col("word").alias("other"), F.col("label").alias("next"))
    both = beside.filter("other <> 0").select("word", "other").join(first, "word").join(second, "other")
    both = both.select((F.col("label") * classes + F.col("next")).alias("cell"), F.lit(1).alias("n"))
    between += sides[:, :classes] + sides[:, classes:].T + _matrix(both, classes, classes)

    types = np.bincount(labels[1:], minlength=classes).astype(float)
    for row in others.groupBy("label").count().collect():
        types[row.label] += row["count"]
    share = (between.sum(0) + 1) / (between.sum() + classes)
    weight = 20.0
    transitions = np.log10((between + weight * share) / (between.sum(1, keepdims=True) + weight))
    return ClassModel(words, n, labels, others, unseen, transitions, np.log10(between.sum(0) + types + 1), tokens, distinct)


def with_class_scores(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id`` with token counts, the unigram base score and the class model's log10 probability of each whole text.

    Frequent words are scored in the pass over the texts; the others are joined with their counts and classes.
    A null text is an empty one, of a single end token.
    """
    words, counts, labels = model.words, model.counts, model.labels
    transitions, emission_totals = model.transitions, model.emission_totals
    base_total = np.log10(model.tokens + model.distinct + 1)

    def score(texts: pa.Array) -> list:
        size = len(texts)
        line, owner = _line(texts)
        at, known = _places(line, words)
        label = np.where(known, labels[at], NONE)
        before = np.append(0, label[:-1])
        seen = np.log10(np.where(known, counts[at], 0) + 1)
        step = np.where((label >= 0) & (before >= 0), transitions[before, label], 0)
        rest = np.flatnonzero(~known)
        offsets = pa.array(np.append(0, np.cumsum(np.bincount(owner[rest], minlength=size))).astype(np.int32))
        following = np.where(known[rest + 1], END, line[rest + 1]).view(np.int64)
        fields = {"word": line[rest].view(np.int64), "before": before[rest], "after": label[rest + 1], "next": following}
        return [
            np.bincount(owner, minlength=size),
            np.bincount(owner[known & (counts[at] > 0)], minlength=size),
            np.bincount(owner, seen - base_total, size),
            np.bincount(owner, seen + step - np.where(known, emission_totals[label], 0), size),
            pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x) for x in fields.values()], list(fields))),
        ]

    def score_others(batches):
        for batch in batches:
            label, before, after, n = (batch.column(name).to_numpy() for name in ("label", "before", "after", "n"))
            steps = np.where(before >= 0, transitions[before, label], 0) + np.where(after >= 0, transitions[label, after], 0)
            seen = np.log10(n + 1)
            arrays = [batch.column("_row"), pa.array((n > 0).astype(np.int64)), pa.array(seen), pa.array(seen + steps - emission_totals[label])]
            yield pa.RecordBatch.from_arrays(arrays, names=["_row", "known", "seen", "score"])

    scored = cut_lineage(with_text_columns(
        docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row")), "text",
        "n_tokens long, n_known long, base_score double, score double, "
        "others array<struct<word: long, before: long, after: long, next: long>>", score, drop_text=True,
    ))
    unseen = F.lit(model.unseen).cast("long")
    others = cut_lineage(
        scored.select("_row", F.inline("others")).join(model.others, "word", "left")
        .withColumns({"label": F.coalesce("label", unseen), "n": F.coalesce("n", F.lit(0))})
    )
    following = model.others.select(F.col("word").alias("next"), F.col("label").alias("next_label"))
    paired = others.filter("next <> 0").join(following, "next", "left").withColumn("after", F.coalesce("next_label", unseen))
    columns = ["_row", "label", "before", "after", "n"]
    rest = others.filter("next = 0").select(columns).union(paired.select(columns))
    rest = rest.mapInArrow(score_others, "_row long, known long, seen double, score double").groupBy("_row").agg(
        F.sum("known").alias("_known"), F.sum("seen").alias("_seen"), F.sum("score").alias("_score")
    )
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(rest, "_row", "left").select(
        "doc_id", "n_tokens", added("n_known", "_known"), F.lit(int(model.tokens)).cast("long").alias("train_tokens"),
        added("base_score", "_seen"), added("score", "_score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def score_corpus(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of all ``docs`` under a class model learned from those for which ``training`` holds."""
    learn = docs.filter(training)
    counts = cut_lineage(word_counts(learn))
    return with_class_scores(docs, fit(learn, counts))


def class_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of each document, learned from six sevenths of the ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_corpus(documents, ~held_out).withColumn("held_out", held_out)
