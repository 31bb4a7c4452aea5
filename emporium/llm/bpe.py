"""Byte-level BPE encoding by a transducer, and streaming decoding.

The merge ranks are compiled into a finite-state transducer whose states are
made when a text first needs them. It rests on two facts about BPE: the
encoding of a prefix ends in exactly one token, and a sequence of tokens is an
encoding exactly if each neighbouring pair encodes to itself. A state therefore
holds the last tokens of the few latest prefixes after which a longer token
could still begin, and reading a byte gives the last token of the new prefix.
What the encodings of all these prefixes share can no longer change and is
emitted after a bounded lookahead.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern of the vocabulary; each match is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Transitions and pieces kept in memory; beyond it they are forgotten and made again.
CACHE_SIZE = 400_000
PIECES_KEPT = 200_000
#: Texts whose results are held at once.
_TEXTS = 256
_DECODE_CHUNK = 4096
#: Bytes after which what is sure of a long piece is emitted.
_LOOKAHEAD = 1024
#: Most tokens that are tried out to find last tokens with the same effect.
_COMPARED = 32
_BYTES = [bytes([i]) for i in range(256)]
_BORDER = re.compile(r"\S(?= \S)")
#: White space too long for tiktoken's stack.
_BLANKS = re.compile(r"\s{50000}")
#: Pieces too long to be worth remembering.
_LONG = re.compile(r".{64}", re.DOTALL).match


class Transducer:
    """Encodes bytes to token ids for one table of merge ranks (token bytes -> id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.names = {rank: token for token, rank in ranks.items()}
        #: The longer tokens that begin with some bytes.
        self.longer: dict[bytes, list[bytes]] = {}
        for token in ranks:
            for n in range(1, len(token)):
                self.longer.setdefault(token[:n], []).append(token)
        self.borders: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self._forget()

    def _forget(self) -> None:
        #: Transitions: state * 256 + byte -> next state.
        self.steps: dict[int, int] = {}
        #: A state's number by its description, and by number the description and the last token's id and length.
        self.numbers: dict[tuple, int] = {(b"", b""): 0}
        self.descriptions: list[tuple] = [(b"", b"")]
        self.lasts: list[tuple[int, int]] = [(0, 0)]
        #: By last token and the bytes since: the token that stands for it in descriptions.
        self.stands: dict[tuple[bytes, bytes], bytes | None] = {}
        self.alike: dict[tuple[bytes, tuple], bytes] = {}

    def encode(self, piece: bytes) -> list[int]:
        """The ids of ``piece``, as merging by rank gives them."""
        if len(self.steps) > CACHE_SIZE:
            self._forget()
        steps, state = self.steps, 0
        out: list[int] = []
        passed: list[int] = []
        for byte in piece:
            state = steps.get(state << 8 | byte) or self._step(state, byte)
            passed.append(state)
            if len(passed) > _LOOKAHEAD:
                passed = self._emit(passed, len(self.descriptions[state][0]), out)
        self._emit(passed, 0, out)
        return out

    def _emit(self, passed: list[int], open_bytes: int, out: list[int]) -> list[int]:
        """Append the ids that no later byte can change; the states after them are returned.

        A later token begins after one of the latest ``open_bytes`` prefixes
        or the whole. What the encodings of all these share is sure.
        """
        ends = set(range(len(passed) - open_bytes, len(passed) + 1))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - self.lasts[passed[end - 1]][1])
        (sure,) = ends
        ids, end = [], sure
        while end:
            token, length = self.lasts[passed[end - 1]]
            ids.append(token)
            end -= length
        ids.reverse()
        out += ids
        return passed[sure:]

    def _step(self, state: int, byte: int) -> int:
        """Make a transition.

        A state is described by its recent bytes, which are the longest suffix
        that may still begin a longer token, and by the last tokens of the
        prefixes before, between and after these bytes. Last tokens that allow
        the same longer tokens count as one, and those that allow none are
        left out, so that few states cover many texts.
        """
        recent, *before = self.descriptions[state]
        recent += _BYTES[byte]
        for begin, last in enumerate(before):
            if last is not None:
                token = recent[begin:]
                rank = self.ranks.get(token)
                if rank is not None and (not last or self._neighbours(last, token)):
                    break
        kept = [None if last is None else self._stand_in(last, recent[i:]) for i, last in enumerate(before)]
        begin = next((i for i, last in enumerate(kept) if last is not None), len(kept))
        description = (recent[begin:], *kept[begin:], self.names[rank])
        following = self.numbers.get(description)
        if following is None:
            following = self.numbers[description] = len(self.descriptions)
            self.descriptions.append(description)
            self.lasts.append((rank, len(token)))
        self.steps[state << 8 | byte] = following
        return following

    def _stand_in(self, last: bytes, since: bytes) -> bytes | None:
        """A token after which the same tokens beginning with ``since`` can follow as after ``last``.

        None if none can. Where many tokens begin so, comparing them all would
        cost more than it saves, and each last token stands for itself.
        """
        longer = self.longer.get(since)
        if longer is None:
            return None
        if not last or len(longer) > _COMPARED:
            return last
        if (last, since) not in self.stands:
            possible = tuple(token for token in longer if self._neighbours(last, token))
            self.stands[last, since] = self.alike.setdefault((since, possible), last) if possible else None
        return self.stands[last, since]

    def _neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay as they are when encoded together.

        Merges happen in the order of their ranks. So the parts that meet at
        the border grow step by step to the whole tokens, unless at some step
        merging across the border ranks before the next step on either side
        (at equal rank, what is further left merges first).
        """
        lefts, rights = self._border(left, -1), self._border(right, 0)
        rank_of, never, i, j = self.ranks.get, len(self.ranks), 0, 0
        while True:
            next_left = lefts[i + 1][1] if i + 1 < len(lefts) else never
            next_right = rights[j + 1][1] if j + 1 < len(rights) else never
            across = rank_of(lefts[i][0] + rights[j][0], never)
            if across < next_left and across <= next_right and across < never:
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _border(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts at one end (-1: last, 0: first) of ``token`` while it is merged, with their ranks."""
        known = self.borders.get((token, side))
        if known is None:
            inner = self._border(self._halves(token)[side], side) if len(token) > 1 else []
            known = self.borders[token, side] = [*inner, (token, self.ranks[token])]
        return known

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts whose merge makes ``token``, by the definition of BPE."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class Encoder:
    """Splits texts by ``PATTERN`` and encodes each piece; frequent pieces are remembered."""

    def __init__(self, rank_lines: bytes):
        self.transducer = Transducer(parse_ranks(rank_lines))
        self.pattern = regex.compile(PATTERN)
        #: Ids of pieces as the bytes of 32-bit integers.
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``."""
        return np.concatenate([self._encode(part) for part in cut(text or "")])

    def _encode(self, text: str) -> np.ndarray:
        found = self.pattern.findall(text)
        if len(self.pieces) > PIECES_KEPT:
            self.pieces.clear()
        for piece in set(found).difference(self.pieces):
            self.pieces[piece] = array("i", self.transducer.encode(piece.encode())).tobytes()
        ids = np.frombuffer(b"".join(map(self.pieces.__getitem__, found)), np.int32)
        for piece in filter(_LONG, found):
            self.pieces.pop(piece, None)
        return ids


def cut(text: str, size: int = 1 << 20) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters.

    Cuts lie before a single space between other characters, where a piece
    begins in any case, so that a long text's pieces never fill the memory.
    """
    start = 0
    while len(text) - start > size and (border := _BORDER.search(text, start + size)):
        yield text[start : border.end()]
        start = border.end()
    yield text[start:]


def parse_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Token bytes -> id from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines() or ())}


def decode_stream(ids: Iterable[int], tokens: list[bytes]) -> Iterator[str]:
    """Text of ``ids`` chunk by chunk; a character split over tokens is held back until complete.

    Bytes that are no UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    found = map(tokens.__getitem__, ids)
    while chunk := list(islice(found, _DECODE_CHUNK)):
        yield decoder.decode(b"".join(chunk))
    yield decoder.decode(b"", final=True)


def read_ranks(path: str) -> bytes:
    """The rank file's lines (about 1 MB), read on the driver and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(rank_lines: bytes) -> Encoder:
    """One encoder for all tasks of a Python worker, so that they share its states."""
    return Encoder(rank_lines)


@lru_cache(maxsize=2)
def library_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """The same encoding by the tiktoken library, which is faster where only the number of tokens counts."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=parse_ranks(rank_lines), special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(rank_lines: bytes) -> list[bytes]:
    """The tokens by id."""
    ranks = parse_ranks(rank_lines)
    return sorted(ranks, key=ranks.get)


def encode(spark: SparkSession, text: Column | str, rank_lines: bytes) -> Column:
    """Array of the token ids of each text; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(rank_lines)

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        known = encoder(shared.value)
        return pd.Series([known.encode(t) for t in texts], dtype=object)

    return ids(text)


def token_count(spark: SparkSession, text: Column | str, rank_lines: bytes) -> Column:
    """Number of tokens of each text; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(rank_lines)

    def count(part: str) -> int:
        if _BLANKS.search(part):
            return len(encoder(shared.value).encode(part))
        return len(library_encoding(shared.value).encode_ordinary(part))

    @F.pandas_udf("long")
    def lengths(texts: pd.Series) -> pd.Series:
        return pd.Series([sum(map(count, cut(t or ""))) for t in texts], dtype="int64")

    return lengths(text)


def decode(spark: SparkSession, ids: Column | str, rank_lines: bytes) -> Column:
    """Text of each array of token ids; null for null."""
    shared = spark.sparkContext.broadcast(rank_lines)

    @F.pandas_udf("string")
    def texts(arrays: pd.Series) -> pd.Series:
        tokens = token_bytes(shared.value)
        return pd.Series([None if a is None else "".join(decode_stream(a.tolist(), tokens)) for a in arrays], dtype=object)

    return texts(ids)


def encode_documents(docs: DataFrame, rank_lines: bytes, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids``, its texts' token ids, and ``decoded``, the text made from them again.

    Null texts encode as empty ones. Columns of these names are replaced, all
    others and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_lines)

    @F.pandas_udf("ids array<int>, decoded string")
    def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, tokens = encoder(shared.value), token_bytes(shared.value)
        for texts in batches:
            for start in range(0, len(texts), _TEXTS):
                ids = [known.encode(t) for t in texts[start : start + _TEXTS]]
                decoded = ["".join(decode_stream(i.tolist(), tokens)) for i in ids]
                yield pd.DataFrame({"ids": ids, "decoded": decoded})

    both = round_trip(text_column)
    return docs.withColumns({"ids": both["ids"], "decoded": both["decoded"]})
