"""Byte-level byte-pair encoding as a finite-state transducer, and its decoder.

The encoding of a piece of text is the only sequence of tokens in which every
token, and every two neighbours, are what merging by rank makes of their bytes.
So the last token of each prefix's encoding follows from those of shorter prefixes,
and a machine can read the piece once.  Its state is the set of places where a token
that is not complete yet may have begun; each byte yields the tokens that may end there,
of which the one that may follow the token before it is taken.  What all places in the
state agree on is emitted after a bounded number of bytes.  States and transitions are
made when first needed and kept; there are no more states than beginnings of tokens.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache, partial

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import bound_batches

#: The split pattern of the vocabulary: each match is encoded on its own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded in one go; longer texts are cut where a piece must end.
WINDOW = 1 << 20
#: Bytes of a piece after which the tokens that can no longer change are emitted.
LOOKAHEAD = 4096
#: Transitions, neighbours and short pieces that are kept, together about 100 MB, before they are forgotten.
MAX_KEPT = 200_000
MAX_PIECES, MAX_PIECE_LENGTH = 400_000, 64

_CUT = regex.compile(r"(?<=\S)(?=\s)")


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks by token, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Kept(dict):
    """A dictionary that makes a missing value when it is first asked for."""

    __slots__ = ("make",)

    def __init__(self, make: Callable):
        self.make = make

    def __missing__(self, key):
        out = self[key] = self.make(key)
        return out


class Transducer:
    """Encodes a piece in one pass over its bytes.

    ``states`` holds, by the bytes read since the first place where an unfinished token may have
    begun, a state's transitions by byte: the next such bytes' state and the tokens that may end there.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self.follows = Kept(lambda pair: not pair[0] or self.stay_apart(*pair))
        self.borders: dict[tuple[bytes, bool], list[tuple[bytes, float]] | None] = {}
        self.states = Kept(lambda since: Kept(partial(self.advance, since)))

    def merged(self, data: bytes, left: int = 1) -> list[bytes]:
        """What merging the pair of lowest rank, leftmost first, leaves of ``data``, or its last ``left`` parts."""
        parts = [data[i:i + 1] for i in range(len(data))]
        none = len(self.ranks) + 1
        ranks = [self.ranks.get(data[i:i + 2], none) for i in range(len(data) - 1)]
        while len(parts) > left:
            rank = min(ranks)
            if rank == none:
                break
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get(parts[at - 1] + parts[at], none)
            if at < len(ranks):
                ranks[at] = self.ranks.get(parts[at] + parts[at + 1], none)
        return parts

    def border(self, token: bytes, end: bool) -> list[tuple[bytes, float]] | None:
        """The parts that stand at the token's end (or start) while it is merged, each with the rank that ends it.

        None if a part has a higher rank than the token, so that ranks don't tell the order of merges.
        """
        key = token, end
        if key not in self.borders:
            parts = self.merged(token, 2)
            inner = self.border(parts[end], end) if len(parts) > 1 else []
            rank = self.ranks[token]
            if inner is None or len(parts) > 1 and any(len(x) > 1 and self.ranks[x] > rank for x in parts):
                self.borders[key] = None
            else:
                self.borders[key] = [*inner[:-1], *([(inner[-1][0], rank)] if inner else []), (token, float("inf"))]
        return self.borders[key]

    def stay_apart(self, before: bytes, token: bytes) -> bool:
        """Whether merging never joins bytes of two tokens that stand next to each other."""
        left, right = self.border(before, True), self.border(token, False)
        if left is None or right is None:
            return self.merged(before + token) == [before, token]
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            joined = self.ranks.get(x + y)
            if joined is not None and joined < x_ends and joined <= y_ends:
                return False
            if i + 1 == len(left) and j + 1 == len(right):
                return True
            if x_ends <= y_ends:  # of equal ranks, the leftmost pair is merged first
                i += 1
            else:
                j += 1

    def advance(self, since: bytes, byte: int) -> tuple[Kept, tuple[tuple[int, bytes], ...]]:
        """The state after one more byte, and the tokens that may end with it and their lengths, the longest first."""
        read = since + bytes((byte,))
        ends = [read[k:] for k in range(len(read))]
        begun = next((end for end in ends if end in self.beginnings), b"")
        return self.states[begun], tuple((len(end), end) for end in ends if end in self.ranks and self.merged(end) == [end])

    def agreed(self, since: bytes, last: list[bytes]) -> int:
        """Up to which byte all places where an unfinished token may have begun have the same tokens."""
        end = len(last) - 1
        places = {end, *(end - len(since) + k for k in range(len(since)) if since[k:] in self.beginnings)}
        while len(places) > 1:
            furthest = max(places)
            places.remove(furthest)
            places.add(furthest - len(last[furthest]))
        return places.pop()

    def encode(self, piece: bytes) -> bytes:
        """The packed ids of a piece."""
        packed = self.packed.get(piece)
        if packed:
            return packed
        follows = self.follows
        if len(follows) > MAX_KEPT:
            follows.clear()
        out: list[bytes] = []
        # The last token of the encoding of what was read up to each byte, after the last one emitted.
        last, at, state = [b""], 0, self.states[b""]
        for low in range(0, len(piece), LOOKAHEAD):
            for byte in piece[low:low + LOOKAHEAD]:
                state, ending = state[byte]
                at += 1
                for size, token in ending:
                    if size <= at and follows[last[at - size], token]:
                        break
                else:
                    raise ValueError("the vocabulary lacks single bytes")
                last.append(token)
            if low + LOOKAHEAD < len(piece):
                agreed = self.agreed(state.make.args[0], last)
                out.append(self._tokens(last, agreed))
                last = last[agreed:]
                at -= agreed
        return b"".join((*out, self._tokens(last, at)))

    def _tokens(self, last: list[bytes], end: int) -> bytes:
        found = []
        while end > 0:
            token = last[end]
            found.append(self.packed[token])
            end -= len(token)
        found.reverse()
        return b"".join(found)


class Encoding(dict):
    """Encodes whole texts; as a dictionary, holds the packed ids of pieces seen before."""

    def __init__(self, ranks: dict[bytes, int], pieces: str = PIECES):
        super().__init__()
        self.ranks = ranks
        self.pieces = regex.compile(pieces)
        self.tokens = {rank: token for token, rank in ranks.items()}

    @cached_property
    def transducer(self) -> Transducer:
        return Transducer(self.ranks)

    def __missing__(self, piece: str) -> bytes:
        packed = self.transducer.encode(piece.encode("utf-8", "replace"))
        if len(piece) <= MAX_PIECE_LENGTH:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        text, out, low = text or "", [], 0
        while low < len(text):
            # No piece reaches from a character over white space behind it.
            cut = _CUT.search(text, low + WINDOW) if len(text) > low + WINDOW else None
            high = cut.start() if cut else len(text)
            out.append(b"".join(map(self.__getitem__, self.pieces.findall(text[low:high]))))
            low = high
        return b"".join(out)

    def decode(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Text of packed ids that arrive in chunks of whole ids.

        A character whose bytes are spread over tokens or chunks comes out when its
        last byte has arrived; bytes that are no UTF-8 become U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            yield machine.decode(b"".join(map(self.tokens.__getitem__, np.frombuffer(chunk, "<u4").tolist())))
        yield machine.decode(b"", final=True)

    def text(self, ids: bytes | None) -> str:
        """The whole text of packed ids."""
        ids = ids or b""
        return "".join(self.decode(ids[k:k + 4 * WINDOW] for k in range(0, len(ids), 4 * WINDOW)))


@lru_cache(maxsize=2)
def _encoding(lines: bytes, pieces: str) -> Encoding:
    return Encoding(parse_ranks(lines), pieces)


class BytePairs:
    """Column functions for one vocabulary, whose file is read here and sent to the tasks (about 1 MB)."""

    def __init__(self, spark: SparkSession, ranks_file: str, pieces: str = PIECES):
        bound_batches(spark)
        with open(os.fspath(ranks_file), "rb") as f:
            self.sent = spark.sparkContext.broadcast(f.read())
        self.pieces = pieces

    def encode(self, text: Column | str) -> Column:
        """Packed ids (little-endian unsigned 32-bit) of each whole text; a null text is empty."""
        sent, pieces = self.sent, self.pieces

        @F.pandas_udf("binary")
        def encoded(texts: pd.Series) -> pd.Series:
            encoding = _encoding(sent.value, pieces)
            return pd.Series([encoding.encode(text) for text in texts], dtype=object)

        return encoded(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of packed ids; null ids are an empty text."""
        sent, pieces = self.sent, self.pieces

        @F.pandas_udf("string")
        def decoded(packed: pd.Series) -> pd.Series:
            encoding = _encoding(sent.value, pieces)
            return pd.Series([encoding.text(ids) for ids in packed], dtype=object)

        return decoded(ids)

    def round_trip(self, text: Column | str) -> Column:
        """``ids`` of each text and the ``text`` that they decode to, in one pass."""
        sent, pieces = self.sent, self.pieces

        @F.pandas_udf("ids binary, text string")
        def both(texts: pd.Series) -> pd.DataFrame:
            encoding = _encoding(sent.value, pieces)
            ids = [encoding.encode(text) for text in texts]
            return pd.DataFrame({"ids": ids, "text": [encoding.text(x) for x in ids]})

        return both(text)
