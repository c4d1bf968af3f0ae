"""Unigram token counts by dynamic programming shared over the trie of distinct pre-tokens."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.llm.text import slices, with_text_columns
from glucoscope.runtime import cut_lineage

MODEL_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
PASSES = 4
#: Added to the expected count of each piece, so that none becomes impossible.
LEAST_COUNT = 0.1


def piece_scores(tokenizer_dir: str | None = None, file: str = MODEL_FILE) -> dict[str, float]:
    """The written pieces of a vocabulary file, all with the same log-probability.

    The folder defaults to the one that TOKENIZER_DIR names. Merge vocabularies hold no probabilities;
    :func:`learned_scores` gathers them from texts.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    written = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): -math.log(len(written)) for i in written}


class PieceTable:
    """Scores by piece, with every ending of a piece, so that a search from the right knows when to stop."""

    def __init__(self, scores: dict[str, float]):
        self.endings: dict[str, float] = {}
        for piece in scores:
            for i in range(1, len(piece)):
                self.endings.setdefault(piece[i:], -math.inf)
        self.endings |= scores
        self.byte = min(scores.values(), default=0.0) - 1.0

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """Number of pieces in the likeliest segmentation of each distinct word.

        Sorted words visit their trie depth first: the forward scores of the prefix that a word shares
        with the one before are kept, and each trie node is scored once. A character that no piece covers
        costs one token for each of its bytes. On equal scores the shorter last piece wins.
        """
        endings, lowest = self.endings, -math.inf
        best, tokens, before, out = [0.0], [0], "", {}
        for word in sorted(set(words)):
            path = WORD_START + word
            shared, most = 0, min(len(path), len(before))
            while shared < most and path[shared] == before[shared]:
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(path) + 1):
                top, count, start = lowest, 0, end - 1
                while start >= 0:
                    score = endings.get(path[start:end])
                    if score is None:
                        break
                    if best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                    start -= 1
                if top == lowest:
                    size = len(path[end - 1].encode())
                    top, count = best[end - 1] + size * self.byte, tokens[end - 1] + size
                best.append(top)
                tokens.append(count)
            out[word] = tokens[-1]
            before = path
        return out
    def add_expected(self, word: str, n: int, into: dict[str, float]) -> None:
        """Add how often each piece is expected in ``n`` times ``word``, over all its segmentations by their probability.

        Works with logarithms, for words of any length.
        """
        path, total, steps = WORD_START + word, [0.0], [[]]
        for end in range(1, len(path) + 1):
            found, start = [], end - 1
            while start >= 0:
                piece = path[start:end]
                score = self.endings.get(piece)
                if score is None:
                    break
                if score > -math.inf:
                    found.append((start, piece, total[start] + score))
                start -= 1
            if found:
                top = max(score for _, _, score in found)
                total.append(top + math.log(sum(math.exp(score - top) for _, _, score in found)))
            else:
                found = [(end - 1, None, total[-1] + len(path[end - 1].encode()) * self.byte)]
                total.append(found[0][2])
            steps.append(found)
        reached = [0.0] * len(path) + [float(n)]
        for end in range(len(path), 0, -1):
            if reached[end]:
                for start, piece, score in steps[end]:
                    share = reached[end] * math.exp(score - total[end])
                    reached[start] += share
                    if piece is not None:
                        into[piece] = into.get(piece, 0.0) + share


class ExpectedCounts:
    """How often each piece is expected in counted words, over all segmentations by their probability.

    Words come in order, so they visit their trie depth first. A node's forward probability is computed once
    for all words below it. When the visit leaves a node, all words below have passed their share back to
    it, and its own total goes back to the nodes before its pieces, again once for all of them.
    """

    #: Keeps the products of a word of up to ``LONGEST`` characters within the number range; it cancels out.
    LIFT, LONGEST = 4.0, 64
    def __init__(self, table: PieceTable):
        weight = lambda piece, score: math.exp(score + self.LIFT * len(piece)) if score > -math.inf else 0.0
        self.endings = {piece: weight(piece, score) for piece, score in table.endings.items()}
        self.table, self.byte = table, table.byte
        self.found: dict[str, float] = {}
        self.path, self.forward, self.back, self.steps = "", [1.0], [0.0], [[]]

    def leave(self, depth: int) -> None:
        """Pass back what the nodes below ``depth`` have gathered, the deepest first."""
        forward, back, found = self.forward, self.back, self.found
        while len(forward) > depth + 1:
            total, gathered = forward.pop(), back.pop()
            for start, piece, part in self.steps.pop():
                share = gathered * (part / total)
                back[start] += share
                if piece is not None:
                    found[piece] = found.get(piece, 0.0) + share

    def add(self, word: str, n: int) -> None:
        if len(word) > self.LONGEST:
            self.table.add_expected(word, n, self.found)
            return
        path, before, endings, forward = WORD_START + word, self.path, self.endings, self.forward
        shared, most = 0, min(len(path), len(before))
        while shared < most and path[shared] == before[shared]:
            shared += 1
        self.leave(shared)
        for end in range(shared + 1, len(path) + 1):
            steps, total, start = [], 0.0, end - 1
            while start >= 0:
                piece = path[start:end]
                weight = endings.get(piece)
                if weight is None:
                    break
                if weight:
                    part = forward[start] * weight
                    total += part
                    steps.append((start, piece, part))
                start -= 1
            if not total:
                # No piece covers this character: bytes do.
                total = forward[end - 1] * math.exp(len(path[end - 1].encode()) * self.byte + self.LIFT)
                steps = [(end - 1, None, total)]
            forward.append(total)
            self.back.append(0.0)
            self.steps.append(steps)
        self.back[-1] += n
        self.path = path


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each run without white space occurs over all texts."""

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 23, 1 << 13):
                found = Counter()
                for text in part.column("text").to_pylist():
                    found.update((text or "").split())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"]
                )

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learned_scores(docs: DataFrame, scores: dict[str, float], passes: int = PASSES) -> dict[str, float]:
    """Log-probabilities of the pieces in ``scores`` by expectation maximisation over all words of ``docs``.

    Each pass weighs every segmentation of each distinct word by its probability so far. A piece that no
    word needs keeps a small share. The words are laid out in order, so that those with a common start share a trie.
    """
    words = cut_lineage(word_counts(docs).repartitionByRange("word").sortWithinPartitions("word"))
    for _ in range(passes):
        shared = docs.sparkSession.sparkContext.broadcast(scores)

        def expect(batches, shared=shared):
            expected = ExpectedCounts(PieceTable(shared.value))
            for batch in batches:
                for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                    expected.add(word, n)
            expected.leave(0)
            found = expected.found
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.float64())], names=["piece", "n"]
            )

        rows = words.mapInArrow(expect, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        expected = {row.piece: row.n for row in rows}
        total = math.log(sum(expected.values()) + LEAST_COUNT * len(scores))
        scores = {piece: math.log(expected.get(piece, 0.0) + LEAST_COUNT) - total for piece in scores}
    return scores


def with_token_counts(docs: DataFrame, scores: dict[str, float], drop_text: bool = False) -> DataFrame:
    """``docs`` with ``n_words`` (runs without white space) and ``n_tokens`` of each whole text; null texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)
    tables: list[PieceTable] = []

    def count(texts: pa.Array) -> list:
        if not tables:
            tables.append(PieceTable(shared.value))
        split = [(text or "").split() for text in texts.to_pylist()]
        of_word = tables[0].counts({word for words in split for word in words})
        return [[len(words) for words in split], [sum(map(of_word.__getitem__, words)) for words in split]]

    return with_text_columns(
        docs, "text", "n_words long, n_tokens long", count, drop_text, slice_rows=1 << 13, slice_bytes=1 << 23
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of words and unigram tokens of each document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = learned_scores(documents, piece_scores())
    return with_token_counts(documents.select("doc_id", "text"), scores, drop_text=True)
