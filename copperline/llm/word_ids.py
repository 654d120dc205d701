"""Token ids of many texts at once, worked out once for each distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words whose ids a worker remembers; bounds its memory.
WORDS_KEPT = 300_000
BYTES_AT_ONCE = 4 << 20


def runs(texts: pa.Array, most_bytes: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts of up to ``most_bytes`` together; a
    longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most_bytes:
            yield start, i - start
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield start, len(sizes) - start


class WordEncoder:
    """Encodes texts that can be cut at every space without changing their
    ids, and remembers the words' ids. ``encode_words`` gives new words
    with their ids as 32-bit integers, in any order. With ``spaced``, each word
    but a text's first has its space before it; otherwise spaces are dropped."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[tuple[str, bytes]]], spaced: bool = False,
                 words_kept: int = WORDS_KEPT):
        self.encode_words, self.spaced, self.words_kept = encode_words, spaced, words_kept
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts without nulls, and the number of ids of each."""
        words = pc.split_pattern(texts, " ")
        coded = pc.dictionary_encode(words.flatten())
        distinct, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        edges = words.offsets.to_numpy() - words.offsets[0].as_py()
        if self.spaced:
            kind = at.astype(np.int64) * 2 + 1
            kind[edges[:-1]] -= 1
            used, at = np.zeros(2 * len(distinct), np.int64), kind
            used[kind] = 1
            distinct = [" " * (k & 1) + distinct[k >> 1] for k in np.nonzero(used)[0].tolist()]
            at = (np.cumsum(used) - 1)[kind]
        if len(self.known) > self.words_kept:
            self.known.clear()
        new = [w for w in distinct if w not in self.known]
        self.known.update(self.encode_words(new))
        ids = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        store = np.frombuffer(b"".join(ids), np.int32)
        taken = sizes[at]
        ends = np.concatenate([[0], np.cumsum(taken)])
        begins = (np.cumsum(sizes) - sizes)[at] - ends[:-1]
        flat = store[np.repeat(begins, taken) + np.arange(ends[-1])]
        return flat, np.diff(ends[edges])
