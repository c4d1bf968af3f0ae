"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder."""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from glucoscope.llm.text import with_text_columns

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 200_000
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (i for i in range(256) if i not in printable)
    stand_in = {byte: chr(256 + i) for i, byte in enumerate(others)}
    return [chr(byte) if byte in printable else stand_in[byte] for byte in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: dict[int, int]) -> int:
    """Symbols after a token's end that can still change it, for a merge list in order of rank.

    A token is taken by its right neighbour's merge only if that neighbour forms and is not taken to the
    right first, by an earlier merge; so each merge extends the reach of its left part by the length of its
    right part and whatever could have changed that part by then. ``merges`` has (left, right, merged).
    """
    reach: dict[int, int] = {}
    formed: dict[int, int] = {}
    for left, right, merged in merges:
        on_right = max(reach.get(right, 0), formed.get(right, 0))
        on_left = max(reach.get(left, 0), formed.get(left, 0)) - lengths[right]
        reach[left] = max(reach.get(left, 0), lengths[right] + on_right)
        formed[merged] = max(formed.get(merged, 0), on_right, on_left)
    return max(chain(reach.values(), formed.values()), default=0)


class MergeTransducer:
    """Turns a stream of symbol ids into token ids, keeping only a window of symbols.

    A token is emitted once the symbols read after it are as many as the merge list's sufficient lookahead,
    or the stream has ended.
    """

    def __init__(self, merges: list[tuple[int, int, int]], symbols: Iterable[int]):
        self.lengths = dict.fromkeys(symbols, 1)
        for left, right, merged in merges:
            self.lengths[merged] = self.lengths[left] + self.lengths[right]
        self.ranks: dict[int, int] = {}
        for rank, (left, right, merged) in enumerate(merges):
            self.ranks.setdefault(left << ID_BITS | right, rank << ID_BITS | merged)
        self.lookahead = sufficient_lookahead(merges, self.lengths)
        self.window = 2 * self.lookahead + max(self.lengths.values(), default=1)

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the merges to a window, lowest rank first, equal ranks from the left."""
        get = self.ranks.get
        never = 1 << 62
        pairs = [get(a << ID_BITS | b, never) for a, b in zip(tokens, tokens[1:])]
        while pairs:
            best = min(pairs)
            if best == never:
                break
            i, merged = pairs.index(best), best & ID_MASK
            tokens[i] = merged
            del tokens[i + 1], pairs[i]
            if i:
                pairs[i - 1] = get(tokens[i - 1] << ID_BITS | merged, never)
            if i < len(pairs):
                pairs[i] = get(merged << ID_BITS | tokens[i + 1], never)
        return tokens

    def __call__(self, symbols: Iterable[int]) -> Iterator[int]:
        source = iter(symbols)
        held = list(islice(source, self.window + 1))
        while len(held) > self.window:
            stable, used = len(held) - self.lookahead, 0
            for token in self.merge(held.copy()):
                if used + self.lengths[token] > stable:
                    break
                used += self.lengths[token]
                yield token
            held = held[used:] + list(islice(source, used))
        yield from self.merge(held)


class WordTokens(dict):
    """Token ids by pre-token. Short ones are remembered, up to a fixed number, after which it starts afresh."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self.encode(word)
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found


class Codec:
    """Encodes and decodes texts with a byte-level BPE vocabulary in the JSON format of public tokenizers.

    Supported: a lower-casing NFC normaliser, a split pattern, word-end suffixes and special tokens.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [""] * (1 + max(chain(self.vocabulary.values(), self.special.values())))
        for piece, number in chain(self.vocabulary.items(), self.special.items()):
            self.pieces[number] = piece
        self.ids = list(range(len(self.pieces)))  # one object for each id, however many words hold it
        self.numbers = [str(i) for i in range(len(self.pieces))]
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        letters = byte_letters()
        self.inner = [self.vocabulary[x] for x in letters]
        self.final = [self.vocabulary[x + self.suffix] for x in letters]
        self.transducer = MergeTransducer(
            [(self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in merges], {*self.inner, *self.final}
        )
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        self.letter_bytes = {x: i for i, x in enumerate(letters)}
        self.words = WordTokens(self._word)

    def _word(self, word: str) -> tuple[int, ...]:
        """Token ids of one pre-token, whose last byte carries the word end."""
        data = word.encode()
        if len(data) <= self.transducer.window:
            symbols = list(map(self.inner.__getitem__, data))
            symbols[-1] = self.final[data[-1]]
            ids = self.transducer.merge(symbols)
        else:
            ids = self.transducer(chain(map(self.inner.__getitem__, data[:-1]), (self.final[data[-1]],)))
        return tuple(map(self.ids.__getitem__, ids))

    def _plain(self, text: str) -> Iterator[int]:
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return chain.from_iterable(map(self.words.__getitem__, self.split.findall(lowered)))

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; a null text has none. Special tokens' strings become those tokens."""
        if not text:
            return []
        ids: list[int] = []
        low = 0
        for found in self.specials.finditer(text) if self.special else ():
            ids.extend(self._plain(text[low : found.start()]))
            ids.append(self.special[found[0]])
            low = found.end()
        ids.extend(self._plain(text[low:] if low else text))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """Vocabulary pieces joined by one space, as a tokenizer without a decoder step gives them."""
        return " ".join(map(self.pieces.__getitem__, ids))

    def stream_text(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text, piece by piece: bytes wait until they complete a character; a word end becomes a space."""
        special = set(self.special.values())
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for number in ids:
            piece = self.pieces[number]
            if number in special:
                yield state.decode(b"", True) + piece
                state.reset()
                continue
            ends = bool(self.suffix) and piece.endswith(self.suffix)
            letters = piece.removesuffix(self.suffix) if ends else piece
            yield state.decode(bytes(map(self.letter_bytes.__getitem__, letters)), ends) + " " * ends
        yield state.decode(b"", True)


def read_definition(tokenizer_dir: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """The text of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as source:
        return source.read()


def _codec_of_task(docs: DataFrame, definition: str) -> Callable[[], Codec]:
    """Builds the codec once in each task, and lets its remembered words go with the task."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    built: list[Codec] = []

    def get() -> Codec:
        if not built:
            built.append(Codec(shared.value))
        return built[0]

    return get


def with_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``tokens``, the token ids of each whole text; a null text has an empty list."""
    own_codec = _codec_of_task(docs, definition)

    def encode(texts: pa.Array) -> list:
        own = own_codec()
        return [pa.array([np.array(own.encode(text), np.int32) for text in texts.to_pylist()], pa.list_(pa.int32()))]

    return with_text_columns(docs, "text", "tokens array<int>", encode)


def with_round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` without their texts, with the number of tokens and digests of the ids and of the decoded ids."""
    own_codec = _codec_of_task(docs, definition)

    def measure(texts: pa.Array) -> list:
        own, rows = own_codec(), []
        for text in texts:
            ids = own.encode(text.as_py())
            written = " ".join(map(own.numbers.__getitem__, ids))
            rows.append((len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (written, own.decode(ids)))))
        return [list(column) for column in zip(*rows)]

    return with_text_columns(docs, "text", "n_tokens long, ids_sha256 string, decoded_sha256 string", measure, drop_text=True)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of its token ids and of the text they decode to."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return with_round_trip(documents.select("doc_id", "text"), read_definition())
