"""Packing tokenised examples into training sequences.

Vector bin packing: a sequence has limits on tokens, on segments and on
tokens that bear loss. Of the examples that still fit, the one whose demands
point most in the direction of the room left (the largest dot product) goes
in next. When none fits, the longest is cut to fill the gap. Full sequences
hold exactly ``max_tokens``; what is left at the end of a partition goes into
sequences whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenizers import Tokenizer

from terrastat.llm.bpe import byte_of_symbol
from terrastat.llm.texts import SLICE_ROWS, ChunkTable
from terrastat.llm.workers import keep_latest, return_memory, share_package, small_batches
from terrastat.sources.tables import read_table

PIECE_SCHEMA = ("start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")
# Words for which lower case and a split into letters, single digits and signs are all the tokenizer does.
PLAIN = re.compile(r"[!-~\u00a1-\u012f\u0131-\u017e]*")
LETTERS, DIGITS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u017e", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^{LETTERS}{DIGITS}]+")
# Sequence numbers of a partition follow its number times this.
PER_PARTITION = 1 << 40


class WordTokenizer:
    """Ids of whole texts by a tokenizer that drops white space, remembered by word."""

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.symbols = {byte: symbol for symbol, byte in byte_of_symbol().items()}
        self.end = np.array([end_id], dtype="<u4").tobytes()
        self.pieces = ChunkTable(self._encode_piece, limit=400_000)
        self.words = ChunkTable(self._encode_word, limit=500_000)

    def _encode_word(self, word: str) -> bytes:
        """Ids of a text without white space.

        Latin words need no more than lower case, so their pieces go straight
        to the tokenizer's model; any other text takes the whole tokenizer.
        """
        if word.isascii() and word.isalpha():
            return self._ids(word.lower())
        if "<|" in word or not PLAIN.fullmatch(word) or not (word.isascii() or is_normalized("NFC", word)):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(word.lower())))

    def _encode_piece(self, piece: str) -> bytes:
        return self._ids(piece.encode("utf-8").decode("latin-1").translate(self.symbols))

    def _ids(self, symbols: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Unsigned 32-bit ids of each text, then the end id; null counts as empty."""
        return [np.frombuffer(b"".join([*map(self.words.__getitem__, (text or "").replace("\n", " ").split(" ")), self.end]), dtype="<u4")
                for text in texts]

    def forget(self) -> None:
        """Give back the memory of all words; common ones are soon learnt again."""
        self.words.clear()
        self.pieces.clear()


@keep_latest
def word_tokenizer(path: str, end_id: int) -> WordTokenizer:
    return WordTokenizer(path, end_id)


class Packer:
    """Fills sequences from a pool of examples.

    An example is a (tokens, first token that bears loss) pair; pieces come
    out as (example, start, end).
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int):
        self.limits = np.array([max_tokens, max_segments, max_loss], dtype=float)
        self.example = np.empty(0, dtype=np.int64)
        self.start = np.empty(0, dtype=np.int64)
        self.end = np.empty(0, dtype=np.int64)
        self.loss_from = np.empty(0, dtype=np.int64)

    def add(self, examples, lengths, loss_from) -> None:
        self.example = np.concatenate([self.example, examples])
        self.start = np.concatenate([self.start, np.zeros(len(examples), dtype=np.int64)])
        self.end = np.concatenate([self.end, lengths])
        self.loss_from = np.concatenate([self.loss_from, loss_from])

    def _demands(self) -> np.ndarray:
        loss = np.maximum(self.end - np.maximum(self.start, self.loss_from), 0)
        return np.stack([self.end - self.start, np.ones(len(self.end)), loss], axis=1)

    def _fill(self) -> list[tuple[int, int]]:
        """(pool position, end) of what the next sequence takes; only its last piece may be cut."""
        demands, room, taken = self._demands(), self.limits.copy(), []
        scaled = demands / self.limits**2
        free = np.ones(len(demands), dtype=bool)
        while room[0] > 0 and room[1] > 0:
            fits = free & (demands <= room).all(axis=1)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, scaled @ room, -1.0)))
            taken.append((best, int(self.end[best])))
            free[best] = False
            room -= demands[best]
        if room[0] > 0 and room[1] > 0 and free.any():
            longest = int(np.argmax(np.where(free, demands[:, 0], -1)))
            start = int(self.start[longest])
            without_loss = max(int(self.loss_from[longest]) - start, 0)
            size = int(min(room[0], without_loss + room[2], demands[longest, 0]))
            if size > 0:
                taken.append((longest, start + size))
        return taken

    def sequences(self, last: bool) -> Iterator[list[tuple[int, int, int]]]:
        """Full sequences; with ``last`` also those that use up the pool."""
        full = int(self.limits[0])
        while len(self.end) and (last or (self.end - self.start).sum() >= 8 * full):
            taken = self._fill()
            total = sum(end - int(self.start[at]) for at, end in taken)
            target = full if total == full else 1 << (total.bit_length() - 1)
            pieces = []
            for at, end in taken:
                start = int(self.start[at])
                end = min(end, start + target)
                if end > start:
                    pieces.append((int(self.example[at]), start, end))
                    self.start[at] = end
                    target -= end - start
            rest = self.start < self.end
            self.example, self.start = self.example[rest], self.start[rest]
            self.end, self.loss_from = self.end[rest], self.loss_from[rest]
            yield pieces


def pack_texts(df: DataFrame, tokenizer: str | None = None, end_id: int = 1, text: str = "text",
               key: str = "doc_id", loss_from: str | None = None, max_tokens: int = 2048,
               max_segments: int = 512, max_loss_tokens: int = 2048) -> DataFrame:
    """Pieces of tokenised texts, placed gaplessly in sequences of at most ``max_tokens``.

    Returns ``key``, start (tokens of the text before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (place
    in the sequence). Each text is encoded whole and ends with ``end_id``; null
    and empty texts have that id alone. ``loss_from`` names a column with the
    first token that bears loss (null or no column: all do). Repeated rows are
    packed as often as they occur. Each partition packs its own rows, holding a
    few sequences' worth at a time. ``max_tokens`` has to be a power of two.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
                     (F.col(f"`{loss_from}`").cast("long") if loss_from else F.lit(0)).cast("long").alias("loss_from"))
    names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    @return_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(path, end_id)
        packer = Packer(max_tokens, max_segments, max_loss_tokens)
        held: dict[int, list] = {}  # number of an example: its key, ids and tokens not yet placed
        sequence = TaskContext.get().partitionId() * PER_PARTITION
        count = 0

        def place(last: bool) -> list[tuple]:
            nonlocal sequence
            found = []
            for pieces in packer.sequences(last):
                offset = 0
                for example, start, end in pieces:
                    name, ids, left = held[example]
                    found.append((name, start, end - start, ids[start:end].tobytes(), len(ids), sequence, offset))
                    offset += end - start
                    held[example][2] = left - (end - start)
                    if not held[example][2]:
                        del held[example]
                sequence += 1
            return found

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [[]] * len(names)
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=names)

        key_type = None
        for batch in batches:
            key_type = batch.schema.field("key").type
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                ids = words.encode(part.column("text").to_pylist())
                numbers = np.arange(count, count + len(ids))
                count += len(ids)
                held.update({n: [k, i, len(i)] for n, k, i in zip(numbers.tolist(), part.column("key").to_pylist(), ids, strict=True)})
                packer.add(numbers, np.array([len(i) for i in ids]),
                           np.array([n or 0 for n in part.column("loss_from").to_pylist()], dtype=np.int64))
                yield batch_of(place(last=False))
        if key_type is not None:
            yield batch_of(place(last=True))
        words.forget()

    share_package(df.sparkSession)
    small_batches(df.sparkSession)
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, {PIECE_SCHEMA}").withColumnRenamed("key", key)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, one row per piece with a checksum of its ids."""
    pieces = pack_texts(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
