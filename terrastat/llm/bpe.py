"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Every prefix of a text piece has one byte-pair encoding, hence one last
token. A suffix automaton of the vocabulary, fed the piece byte by byte,
lists the tokens that end at each position. The right one is the token that
can follow the last token of the prefix before it: two tokens can stand side
by side if merging their joined bytes gives just these two. Following the
stored last tokens back from the end yields the exact ids, in time linear in
the length of the piece.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.llm.automata import SuffixAutomaton
from terrastat.llm.texts import ChunkTable, with_computed
from terrastat.llm.workers import keep_latest
from terrastat.sources.tables import read_table

# The vocabulary's own split of text into pieces, from its public description.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A lone space between two visible characters always begins a piece.
CUT = re.compile(r" (?=\S)(?<=\S )")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_of_symbol() -> dict[str, int]:
    """The printable symbol that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


# Stands for the token before the first one; ids of a vocabulary lie below it.
BEGIN = 0xFFFF
# Slots that remember tested token pairs (16 MB).
PAIR_SLOTS = 1 << 21
# Words of up to so many characters are encoded together, so many pieces at a time.
LEARNT = 32
BATCH = 16_384


class UnevenSpace(Exception):
    """A space next to other white space, where a text can't be cut at every space."""


class Matches:
    """Positions that the automaton can reach, numbered as they come up, as tables for many pieces at once.

    ``step`` leads from a position and a byte to the next position (-1: not
    known yet); ``tokens`` and ``sizes`` list the tokens that end there,
    longest first.
    """

    def __init__(self, automaton: SuffixAutomaton):
        self.automaton = automaton
        depth = [0] * len(automaton.size)
        for state in sorted(range(1, len(depth)), key=automaton.size.__getitem__):
            depth[state] = depth[automaton.link[state]] + (automaton.value[state] >= 0)
        self.number, self.reached = {(0, 0): 0}, [(0, 0)]
        self.step = np.full((1 << 12, 256), -1, dtype=np.int32)
        self.tokens = np.full((1 << 12, max(depth)), -1, dtype=np.int64)
        self.sizes = np.zeros((1 << 12, max(depth)), dtype=np.int64)

    def after(self, position: int, byte: int) -> int:
        """The position of the longest match after one more byte."""
        if self.step[position, byte] < 0:
            automaton, (state, length) = self.automaton, self.reached[position]
            while state and byte not in automaton.moves[state]:
                state = automaton.link[state]
                length = automaton.size[state]
            state = automaton.moves[state].get(byte, 0)
            self.step[position, byte] = self._numbered(state, length + 1 if state else 0)
        return int(self.step[position, byte])

    def _numbered(self, state: int, length: int) -> int:
        if (state, length) in self.number:
            return self.number[state, length]
        automaton, number = self.automaton, len(self.reached)
        self.number[state, length] = number
        self.reached.append((state, length))
        if number == len(self.step):
            self.step = np.concatenate([self.step, np.full_like(self.step, -1)])
            self.tokens = np.concatenate([self.tokens, np.full_like(self.tokens, -1)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        whole, at = automaton.whole[state if length == automaton.size[state] else automaton.link[state]], 0
        while whole > 0:
            self.tokens[number, at], self.sizes[number, at] = automaton.value[whole], automaton.size[whole]
            whole, at = automaton.whole[automaton.link[whole]], at + 1
        return number

    def after_all(self, positions: np.ndarray, bytes_: np.ndarray) -> np.ndarray:
        found = self.step[positions, bytes_]
        for at in np.flatnonzero(found < 0).tolist():
            found[at] = self.after(int(positions[at]), int(bytes_[at]))
        return found


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merge rules of one file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        as_byte = byte_of_symbol()

        def raw(symbols: str) -> bytes:
            return bytes(as_byte[s] for s in symbols)

        self.ids = {raw(token): n for token, n in content["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.bytes_of = {n: token for token, n in self.ids.items()}
        self.bytes_of |= {n: text.encode("utf-8") for text, n in self.special.items()}
        self.rank: dict[int, int] = {}  # of a merge, by its two tokens
        self.made = {n: -1 for token, n in self.ids.items() if len(token) == 1}  # rank of the merge that makes a token
        if len(self.made) < 256:
            raise ValueError(f"{path} lacks tokens for some bytes")
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = map(raw, merge if isinstance(merge, list) else merge.split(" "))
            token, left, right = self.ids[left + right], self.ids[left], self.ids[right]
            # Of several merges that could make a token, one does.
            if left in self.made and right in self.made and token not in self.made and self._fits(left << 16 | right):
                self.made[token], self.halves[token] = rank, (left, right)
            self.rank[left << 16 | right] = rank
        self.sizes = np.zeros(max(self.bytes_of) + 1, dtype=np.int64)
        self.sizes[list(self.bytes_of)] = [len(token) for token in self.bytes_of.values()]
        self.tested = np.full(PAIR_SLOTS, -1, dtype=np.int64)  # token pairs, each doubled, plus 1 if they fit
        self.pieces = ChunkTable(self._encode_piece)
        self.chunks = ChunkTable(self._encode_word)

    @cached_property
    def byte_table(self) -> np.ndarray:
        table = np.full(max(self.bytes_of) + 1, b"", dtype=object)
        table[list(self.bytes_of)] = list(self.bytes_of.values())
        return table

    @cached_property
    def automaton(self) -> SuffixAutomaton:
        return SuffixAutomaton({self.bytes_of[n]: n for n in self.made})

    @cached_property
    def matches(self) -> Matches:
        return Matches(self.automaton)

    def _fits(self, pair: int) -> bool:
        """Whether the token in the low 16 bits can follow the one above them.

        Takes back the merges at the border, latest first. The tokens can't
        stand side by side if two parts that met there would have merged with
        each other before they merged within their own tokens.
        """
        left, right = pair >> 16, pair & 0xFFFF
        if left == BEGIN:
            return True
        rank, made, halves = self.rank, self.made, self.halves
        left_until = right_until = never = len(self.bytes_of) + len(rank)
        while True:
            across = rank.get(left << 16 | right, never)
            # Of equal merges, the leftmost comes first.
            if across < left_until and across <= right_until and across < never:
                return False
            if made[left] > made[right]:
                left_until, left = made[left], halves[left][1]
            elif made[right] >= 0:
                right_until, right = made[right], halves[right][0]
            else:
                return True

    def _fit_all(self, pairs: np.ndarray) -> np.ndarray:
        """``_fits`` of many pairs; the latest pair of each slot is remembered."""
        slots = (pairs * 0x9E3779B1 >> 12) % PAIR_SLOTS
        known = self.tested[slots]
        new = np.flatnonzero(known >> 1 != pairs)
        if len(new):
            distinct, back = np.unique(pairs[new], return_inverse=True)
            known[new] = (distinct << 1 | np.array([self._fits(pair) for pair in distinct.tolist()]))[back]
            self.tested[slots[new]] = known[new]
        return (known & 1).astype(bool)

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of one piece of any length."""
        text, matches = piece.encode("utf-8"), self.matches
        last, position = array("i", [BEGIN]), 0
        for end, byte in enumerate(text, 1):
            position = matches.after(position, byte)
            last.append(next(token for token, size in zip(matches.tokens[position].tolist(), matches.sizes[position].tolist())
                             if self._fits(last[end - size] << 16 | token)))
        found, end = array("i"), len(text)
        while end:
            found.append(last[end])
            end -= len(self.bytes_of[last[end]])
        found.reverse()
        return found.tobytes()

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many short pieces, a prefix of each at a time."""
        pieces.sort(key=len, reverse=True)
        lengths = np.array([len(piece) for piece in pieces])
        width = int(lengths[0])
        text = np.frombuffer(b"".join([piece.ljust(width) for piece in pieces]), dtype=np.uint8).reshape(-1, width)
        last = np.full((len(pieces), width + 1), BEGIN, dtype=np.int64)
        positions, matches = np.zeros(len(pieces), dtype=np.int32), self.matches
        for end in range(1, width + 1):
            rows = np.arange(np.searchsorted(-lengths, -end, side="right"))
            positions = matches.after_all(positions[:len(rows)], text[:len(rows), end - 1])
            for candidate in range(matches.tokens.shape[1]):
                at = positions[rows]
                tokens = matches.tokens[at, candidate]
                fit = self._fit_all(last[rows, end - matches.sizes[at, candidate]] << 16 | tokens)
                last[rows[fit], end] = tokens[fit]
                rows = rows[~fit]
                if not len(rows):
                    break
        # Back from the ends, marking where tokens end.
        ends, rows = np.zeros(last.shape, dtype=bool), np.arange(len(pieces))
        left = lengths
        while len(rows):
            ends[rows, left] = True
            left = left - self.sizes[last[rows, left]]
            rows, left = rows[left > 0], left[left > 0]
        ids = last[ends].astype(np.int32).tobytes()
        cuts = [0, *(4 * ends.sum(axis=1).cumsum()).tolist()]
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]

    def learn(self, texts: list[str | None]) -> None:
        """Encode the new words of some texts together, which is faster than one by one."""
        words = set()
        for text in texts:
            words.update((text or "").split(" "))
        split = {word: PIECES.findall(" " + word) for word in words
                 if word not in self.chunks and 0 < len(word) <= LEARNT and not (word[0].isspace() or word[-1].isspace())}
        self.pieces.make_room()
        self.chunks.make_room()
        new = {piece.encode("utf-8"): piece for pieces in split.values() for piece in pieces if piece not in self.pieces}
        order = list(new)
        for first in range(0, len(order), BATCH):
            batch = order[first:first + BATCH]
            ids = self._encode_pieces(batch)
            self.pieces.update(zip([new[piece] for piece in batch], ids, strict=True))
        for word, pieces in split.items():
            self.chunks[word] = b"".join([self.pieces[piece] for piece in pieces])

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join([self.pieces[piece] for piece in PIECES.findall(chunk)])

    def _encode_word(self, chunk: str) -> bytes:
        """Ids of a chunk after a lone space, if the chunk begins and ends with a visible character."""
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise UnevenSpace
        return self._encode_chunk(" " + chunk)

    def _encode_plain(self, text: str) -> list[bytes]:
        first, *rest = text.split(" ")
        try:
            if first and not first[-1].isspace():
                return [self._encode_chunk(first), *map(self.chunks.__getitem__, rest)]
        except UnevenSpace:
            pass
        first, *rest = CUT.split(text)
        return [self._encode_chunk(first), *[self._encode_chunk(" " + chunk) for chunk in rest]]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; null counts as empty."""
        found = []
        texts = self.special_cut.split(text or "") if self.special_cut else [text or ""]
        for plain in texts:
            if plain in self.special:
                found.append(array("i", [self.special[plain]]).tobytes())
            elif plain:
                found += self._encode_plain(plain)
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids) -> str:
        """The text of an array of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(self.byte_table[np.asarray(ids, dtype=np.int64)].tolist()).decode("utf-8", "replace")


@keep_latest
def codec(path: str) -> BytePairCodec:
    """One codec per Python worker and vocabulary file."""
    return BytePairCodec(path)


def encode_texts(df: DataFrame, vocabulary: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the byte-pair ids of every whole text; null and empty texts get an empty array.

    ``vocabulary`` is a file that every executor can open. Rows, repeated rows
    and other columns stay; a column already named ``ids`` is replaced.
    """
    path = vocabulary or default_vocabulary()

    def start():
        codec_ = codec(path)

        def encode(texts):
            codec_.learn(texts)
            return [[codec_.encode(text) for text in texts]]

        return encode

    return with_computed(df, text, {ids: "array<int>"}, start)


def decode_ids(df: DataFrame, vocabulary: str | None = None, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of every array of ids, special tokens included; null gives an empty text."""
    path = vocabulary or default_vocabulary()

    def start():
        decode = codec(path).decode
        return lambda rows: [[decode(() if r is None else r) for r in rows]]

    return with_computed(df, ids, {text: "string"}, start)


def encoding_round_trip(spark, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return decode_ids(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
