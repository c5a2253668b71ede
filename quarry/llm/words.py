"""Words and word n-grams of whole Arrow batches as 64-bit hashes, without a Python loop over words.

A word is a run of ASCII letters, digits and non-ASCII characters, in lower case. Equal words get
equal hashes in every task and every run; different ones collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NGRAM = 5
_BASE = 0x9E3779B97F4A7C15 | 1
#: Texts are hashed in runs of about this many bytes, so that the work arrays stay small.
_RUN_BYTES = 1 << 18


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    v = values.copy()
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _byte_values() -> np.ndarray:
    """A random value for each byte that belongs to words, 0 for separators."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    code = np.arange(256)
    in_word = (code >= 0x80) | ((code >= 48) & (code <= 57)) | ((code >= 97) & (code <= 122))
    return np.where(in_word, values, np.uint64(0))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(size, _BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each text (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = column.buffers()
    if not len(column) or buffers[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(buffers[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_hashes(
    data: np.ndarray, offsets: np.ndarray, table: np.ndarray, spans: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and starts of spans of bytes, and how many spans lie before each text.

    ``table`` gives each byte its value; ``spans`` finds the starts and stops of the spans in some
    whole texts, given their bytes and offsets.
    """
    up, down = powers(max(_RUN_BYTES, int(np.diff(offsets).max(initial=0))) + 1)
    hashes, places, counts, first = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _RUN_BYTES, "right")) - 1)
        part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, stops = spans(part, own) if len(part) else (places[0], places[0])
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * up[: len(part)], out=sums[1:])
        hashes.append(mixed((sums[stops] - sums[starts]) * down[starts]))
        places.append(starts + offsets[first])
        counts.append(np.searchsorted(starts, own[1:]) + counts[-1][-1])
        first = last
    return np.concatenate(hashes), np.concatenate(places), np.concatenate(counts)


def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = (_byte_values() != 0)[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(texts: pa.Array, lower: Callable = pc.utf8_lower) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and the offsets of each text's words (null: none).

    With ``pc.ascii_lower``, upper and lower case of other letters than A to Z are different.
    """
    data, offsets = text_bytes(lower(texts))
    hashes, _, counts = span_hashes(data, offsets, _byte_values(), _word_spans)
    return hashes, counts


def prefix_hashes(texts: pa.Array, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """For every word, the hash of the word and of its first bytes for each of the lengths.

    Returns them word by word with the offsets of each text's hashes. A word that is not longer than
    a length has its own hash there.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    found = []
    for length in (None, *lengths):

        def spans(part: np.ndarray, own: np.ndarray, length: int | None = length) -> tuple[np.ndarray, np.ndarray]:
            starts, stops = _word_spans(part, own)
            return starts, stops if length is None else np.minimum(stops, starts + length)

        hashes, _, counts = span_hashes(data, offsets, _byte_values(), spans)
        found.append(hashes)
    return np.stack(found, axis=1).ravel(), counts * len(found)


def ngram_hashes(texts: pa.Array, n: int = NGRAM, whole_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word n-gram of each text in order, and the offsets of each text's n-grams.

    A text of 1 to n - 1 words has no n-gram; with ``whole_short`` all its words make one.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    odd = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    for j in range(n):
        grams += words[j : j + len(grams)] * odd[j]
    left = np.repeat(offsets[1:], counts) - np.arange(len(words))
    keep = left[: len(grams)] >= n
    grams, sizes = mixed(grams[keep]), np.maximum(counts - n + 1, 0)
    if whole_short and (short := np.flatnonzero((counts > 0) & (counts < n))).size:
        whole = np.array([np.sum(words[offsets[i] : offsets[i + 1]] * odd[: counts[i]]) for i in short], np.uint64)
        grams = np.insert(grams, np.concatenate([[0], np.cumsum(sizes)])[short], mixed(whole + counts[short].astype(np.uint64)))
        sizes[short] = 1
    return grams, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def distinct_per_text(grams: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of each text, and their offsets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    keep = np.ones(len(grams), bool)
    keep[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[keep], np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=len(offsets) - 1))]).astype(np.int64)
