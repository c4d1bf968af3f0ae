"""Vectorised word hashes, shingles and byte n-gram counts over Arrow text columns.

Every function reads whole texts. Work is done in blocks of a quarter megabyte,
so memory for a very long text is a few bytes per word, not per character.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 18
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 10
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER_ASCII = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offset at which each text begins (one more than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``size`` - 1 of the hash base and of its inverse."""
    both = []
    for base in (BASE, BASE_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def word_hashes(texts: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the index of each text's first word (one more than texts).

    Words are the longest runs of bytes for which ``separators`` is false; A-Z count as a-z.
    """
    return words_and_endings(texts, separators)[:2]


def word_blocks(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Iterator[tuple]:
    """``(low, block, begin, end)``: runs of the bytes that split no word, with the bounds of the words inside.

    ``offsets`` are the starts of the texts; a word ends with its text.
    """
    low = 0
    while low < len(data):
        high = min(low + BLOCK_BYTES, len(data))
        while high < len(data) and not separators[data[high]]:
            step = np.flatnonzero(separators[data[high : high + BLOCK_BYTES]])
            high = high + int(step[0]) if len(step) else min(high + BLOCK_BYTES, len(data))
        block = data[low:high]
        inside = ~separators[block]
        fresh = np.zeros(len(block) + 1, bool)
        fresh[0] = fresh[-1] = True
        fresh[offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low] = True
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:], [False]))
        yield low, LOWER_ASCII[block], np.flatnonzero(inside & (~before | fresh[:-1])), np.flatnonzero(inside & (~after | fresh[1:])) + 1
        low = high


def words_and_endings(texts: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`word_hashes`, and each word's last two bytes as one number."""
    data, offsets = text_bytes(texts)
    hashes, starts, endings = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for low, block, begin, end in word_blocks(data, offsets, separators):
        power, inverse = _powers(max(2 * BLOCK_BYTES, 1 << (len(block) - 1).bit_length()))
        endings.append(block[end - 1] * np.int32(256) + block[np.maximum(end - 2, begin)])
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * power[: len(block)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * inverse[begin]))
        starts.append(begin + low)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets), np.concatenate(endings)


def combine(*hashes: np.ndarray) -> np.ndarray:
    """One hash for each tuple of hashes; order matters."""
    total = np.zeros(len(hashes[0]), np.uint64)
    for part in hashes:
        total = (total + part) * np.uint64(BASE)
    return mix(total)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, with the row of each.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = np.flatnonzero(np.arange(len(words)) + width <= first[1:][owner]) if len(words) else np.zeros(0, np.int64)
    hashes, rows = [combine(*(words[whole + i] for i in range(width)))], [owner[whole]]
    for size in range(1, width):
        short = np.flatnonzero(counts == size)
        if len(short):
            hashes.append(combine(*(words[first[short] + i] for i in range(size))))
            rows.append(short)
    return np.concatenate(hashes), np.concatenate(rows)


def gram_counts(texts: pa.Array, codes: np.ndarray, order: int, buckets: int) -> np.ndarray:
    """A row of hashed byte n-gram counts for each text.

    ``codes`` maps each byte to a small number; an n-gram of zeros alone is not counted.
    """
    data, offsets = text_bytes(texts)
    counts = np.zeros(len(texts) * buckets)
    for low in range(0, len(data), BLOCK_BYTES):
        block = codes[data[low : low + BLOCK_BYTES + order - 1]].astype(np.uint64)
        size = len(block) - order + 1
        if size <= 0:
            break
        grams = np.zeros(size, np.uint64)
        for i in range(order):
            grams = grams * np.uint64(257) + block[i : i + size]
        rows = np.repeat(np.arange(len(texts)), np.diff(np.clip(offsets, low, low + size)))
        keep = grams > 0
        for i in range(1, order):
            last = offsets[1:] - i - low
            keep[last[(last >= 0) & (last < size)]] = False
        slots = (grams[keep] * np.uint64(BASE)) >> np.uint64(64 - int(buckets).bit_length() + 1)
        counts += np.bincount(rows[keep] * buckets + slots.astype(np.int64), minlength=len(counts))
    return counts.reshape(len(texts), buckets)


def free_name(columns: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column is called so."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batch in runs of at most ``rows`` rows and about ``size`` bytes of ``column``; a longer text stands alone."""
    _, offsets = text_bytes(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1
        high = min(max(high, low + 1), low + rows, batch.num_rows)
        yield batch.slice(low, high - low)
        low = high


def with_text_columns(
    rows: DataFrame, text: str, fields: str, compute: Callable[[pa.Array], list], drop_text: bool = False,
    slice_rows: int = SLICE_ROWS, slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``rows`` with columns computed from the whole text of each row.

    ``fields`` is the schema of the new columns; columns of those names that
    ``rows`` already has are replaced. ``compute`` gets the texts of some rows
    and returns one list or array for each new column.
    """
    added = T.StructType.fromDDL(fields)
    taken = {field.name.lower() for field in added} | ({text.lower()} if drop_text else set())
    kept = [field for field in rows.schema if field.name.lower() not in taken]
    text_type = rows.schema[text]
    names = [field.name for field in kept]
    whole = free_name(names, "_text")
    source = rows.select(*(f"`{name}`" for name in names), rows[text].alias(whole))
    out = T.StructType([*kept, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, whole, slice_bytes, slice_rows):
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part.column(whole))]
                columns = [part.column(i) for i in range(len(names))]
                yield pa.RecordBatch.from_arrays([*columns, *new], names=[*names, *added.names])

    assert isinstance(text_type.dataType, T.StringType)
    return source.mapInArrow(run, out)
