"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of some bytes, exactly one token can end its encoding. That
token is found from shorter prefixes: it is the token that ends the prefix,
and that byte pair merging would leave apart from the last token of what
stands before it. The last tokens of all prefixes give the encoding by walking
back from the end. Appending bytes leaves them as they are, and after an edit
they have to be found anew only until they agree with the old ones.

The result is the same as that of merging the pairs of lowest rank first, but
the time grows in proportion to the length.
"""

from __future__ import annotations

import base64
import itertools
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from copperline.llm.word_ids import WordEncoder, runs

# Texts are split by this pattern first; each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] "
# Entries a worker remembers of each kind; bounds its memory.
PIECES_KEPT = 300_000
PREFIXES_KEPT = 200_000
PAIRS_KEPT = 300_000
# Pieces up to this length share the last tokens of their common prefixes.
SHORT_PIECE = 40
NEVER = 1 << 60


def parse_ranks(text: str) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())}


class PrefixEncoder:
    """Encodes and decodes by the ranks of a vocabulary that has all bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = dict(zip(ranks.values(), ranks.keys()))
        self.longest = max(map(len, ranks))
        listed = [self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)]
        self.sizes = np.array([len(t) for t in listed], np.int32)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.store = np.frombuffer(b"".join(listed), np.uint8)
        self.pieces_of = regex.compile(pattern).findall
        self.halves: dict[int, tuple[int, int]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.last_of: dict[bytes, int] = {}
        self.known: dict[str, list[int]] = {}

    def merged(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``."""
        if token not in self.halves:
            parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                joined = [self.ranks.get(self.tokens[a] + self.tokens[b], NEVER) for a, b in zip(parts, parts[1:])]
                at = joined.index(min(joined))
                parts[at:at + 2] = [joined[at]]
            self.halves[token] = (parts[0], parts[1])
        return self.halves[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two.

        Goes back through the merges that made them, the latest first. No
        pair of tokens that ever met at the border may have been due to merge
        before the next merge on either side. Equal merges happen from left
        to right."""
        known = self.apart.get((left, right))
        if known is not None:
            return known
        tokens, made = self.tokens, lambda token: token if len(self.tokens[token]) > 1 else -1
        a, b, a_ends, b_ends, result = left, right, NEVER, NEVER, True
        while True:
            across = self.ranks.get(tokens[a] + tokens[b], NEVER)
            if across < a_ends and across <= b_ends and across != NEVER:
                result = False
                break
            if made(a) < 0 and made(b) < 0:
                break
            if made(a) > made(b):
                a_ends, a = a, self.merged(a)[1]
            else:
                b_ends, b = b, self.merged(b)[0]
        if len(self.apart) >= PAIRS_KEPT:
            self.apart.clear()
        self.apart[left, right] = result
        return result

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The token that ends the encoding of ``data[:end]``; ``last`` has
        those of all shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = self.ranks.get(data[start:end])
            if token is not None and (start == 0 or self.stay_apart(last[start], token)):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def walk_back(self, last: list[int]) -> list[int]:
        ids, at = [], len(last) - 1
        while at:
            ids.append(last[at])
            at -= len(self.tokens[last[at]])
        return ids[::-1]

    def last_of_short(self, prefix: bytes) -> int:
        """The same for a short prefix, whose own prefixes are looked at only
        as far as needed, and remembered for other pieces that begin so."""
        found = self.last_of.get(prefix)
        if found is None:
            for start in range(len(prefix)):
                found = self.ranks.get(prefix[start:])
                if found is not None:
                    if start == 0:
                        break
                    pair = self.last_of_short(prefix[:start]), found
                    apart = self.apart.get(pair)
                    if apart or apart is None and self.stay_apart(*pair):
                        break
            else:
                raise ValueError("the vocabulary lacks a byte")
            self.last_of[prefix] = found
        return found

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern."""
        data = piece.encode("utf-8", "replace")
        if len(data) > SHORT_PIECE:
            last = [-1]
            for end in range(1, len(data) + 1):
                last.append(self.last_token(data, end, last))
            return self.walk_back(last)
        ids, left = [], data
        while left:
            token = self.last_of_short(left)
            ids.append(token)
            left = left[:len(left) - len(self.tokens[token])]
        ids.reverse()
        if len(self.known) >= PIECES_KEPT:
            self.known.clear()
        if len(self.last_of) >= PREFIXES_KEPT:
            self.last_of.clear()
        self.known[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        ids: list[int] = []
        known, encode_piece = self.known.get, self.encode_piece
        for piece in self.pieces_of(text):
            ids += known(piece) or encode_piece(piece)
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.store[np.repeat(self.begins[ids] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()


class EditableEncoding:
    """The encoding of one piece that is being appended to and edited."""

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data, self.last = encoder, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes; the last tokens of earlier prefixes don't change."""
        self.data += data
        for end in range(len(self.last), len(self.data) + 1):
            self.last.append(self.encoder.last_token(self.data, end, self.last))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes ``start:stop``. Returns how
        many prefixes were looked at again."""
        old, shift = self.last, start + len(data) - stop
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = old[:start + 1]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self.encoder.last_token(self.data, end, self.last))
            same = same + 1 if end > start + len(data) and self.last[end] == old[end - shift] else 0
            if same >= self.encoder.longest:  # a token can't depend on anything further back
                self.last += old[end - shift + 1:]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        return self.encoder.walk_back(self.last)


@lru_cache(maxsize=2)
def prefix_encoder(ranks: str, pattern: str) -> PrefixEncoder:
    """The encoder for a ranks file's text, kept for a worker's later tasks."""
    return PrefixEncoder(parse_ranks(ranks), pattern)


@lru_cache(maxsize=2)
def word_encoder(ranks: str) -> WordEncoder:
    """The same for many texts, by their words."""
    encode = prefix_encoder(ranks, SPLIT_PATTERN).encode
    return WordEncoder(lambda words: ((w, array("i", encode(w)).tobytes()) for w in words), spaced=True)


def encode_texts(texts: pa.Array, ranks: str) -> pa.Array:
    """The ids of each text as a list; an empty list if null or empty."""
    flat, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    texts = pc.fill_null(texts, "")
    # The split pattern always cuts before a space that follows no other.
    whole = pc.match_substring_regex(texts, SPACES).to_numpy(zero_copy_only=False)
    for start, length in runs(texts):
        for odd, group in itertools.groupby(range(start, start + length), whole.__getitem__):
            group = list(group)
            if odd:
                ids = [prefix_encoder(ranks, SPLIT_PATTERN).encode(texts[i].as_py()) for i in group]
                flat += [np.array(x, np.int32) for x in ids]
                sizes.append(np.array([len(x) for x in ids]))
            else:
                ids, counts = word_encoder(ranks).encode(texts.slice(group[0], len(group)))
                flat.append(ids)
                sizes.append(counts)
    edges = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(flat)))


def decode_ids(lists: pa.Array, ranks: str) -> pa.Array:
    """The bytes that each list of ids stands for; null if it is null."""
    encoder = prefix_encoder(ranks, SPLIT_PATTERN)
    return pa.array([encoder.decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.binary())


def encode_column(text: str | Column, ranks: str) -> Column:
    """The ids of ``text`` as an array; an empty array if null or empty.
    ``ranks`` is the text of a ranks file. No text is taken for a special
    token."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, ranks)
    return encode(text)


def decode_column(ids: str | Column, ranks: str) -> Column:
    """The bytes that an array of ids stands for; null if it is null."""
    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return decode_ids(lists, ranks)
    return decode(ids)


def round_trip_column(text: str | Column, ranks: str) -> Column:
    """A struct of the ``ids`` of ``text`` and the bytes ``decoded`` from
    them, worked out together so that each text is encoded once."""
    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, ranks)
        return pa.StructArray.from_arrays([ids, decode_ids(ids, ranks)], ["ids", "decoded"])
    return both(text)
