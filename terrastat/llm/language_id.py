"""Language identification by cross-parsing.

For each language a suffix automaton holds some text known to be in it. A new
text is read against every automaton in the longest phrases that occur in
that language's text. The fewer phrases a language needs, normalised by text
lengths into bits a character, the closer the text is to it.
"""

from __future__ import annotations


import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.llm.automata import SuffixAutomaton
from terrastat.llm.texts import with_computed
from terrastat.llm.workers import keep_latest
from terrastat.sources.tables import read_table

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Texts are parsed in blocks of this many characters side by side; no phrase crosses blocks.
BLOCK = 256
# Bits a character add up over this many characters to a language's weight in the score.
SCORE_CHARS = 8


class CrossParser:
    """Phrase counts of texts against reference texts, one per language."""

    def __init__(self, references: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in references]
        texts = [" ".join(text.lower().split()) for _, text in references]
        letters = sorted({c for text in texts for c in text if c.isalpha()})
        # Symbols: 0 pads, 1 is everything but letters, 2 a letter unseen in the references.
        self.width = len(letters) + 3
        self.symbol = np.ones(0x110000, dtype=np.uint16)
        for code in range(0x30000):
            if chr(code).isalpha():
                self.symbol[code] = 2
        self.symbol[[ord(c) for c in letters]] = np.arange(3, self.width)
        tables, self.roots, self.bits, first = [], [], [], 0
        for text in texts:
            symbols = self._symbols(text)
            moves = SuffixAutomaton({tuple(symbols.tolist()): 0} if len(symbols) else {}).moves
            # Where no phrase goes on, the next begins with the same symbol; bit 0 counts it.
            table = np.zeros((len(moves), self.width), dtype=np.int64)
            restart = [moves[0].get(symbol, 0) for symbol in range(self.width)]
            table[:] = ((np.array(restart) + first) * self.width << 1) | 1
            for state, onward in enumerate(moves):
                table[state, list(onward)] = (np.array(list(onward.values()), dtype=np.int64) + first) * self.width << 1
            table[:, 0] = first * self.width << 1
            tables.append(table)
            self.roots.append(first * self.width)
            self.bits.append(np.log2(len(symbols) + 2))
            first += len(moves)
        self.table = np.concatenate(tables).astype(np.int32).ravel() if tables else np.empty(0, np.int32)

    def _symbols(self, text: str) -> np.ndarray:
        """Symbols of a lower-case text, with one for each run of other characters than letters."""
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        symbols = self.symbol[codes]
        other = symbols == 1
        return symbols[~(other & np.concatenate([[False], other[:-1]]))] if len(symbols) else symbols

    def bits_per_character(self, texts: list[str]) -> np.ndarray:
        """A row per text, a column per language."""
        symbols = [self._symbols(text.lower()) for text in texts]
        blocks = [-(-len(s) // BLOCK) for s in symbols]
        padded = np.zeros(sum(blocks) * BLOCK, dtype=np.int32)
        at = 0
        for s, n in zip(symbols, blocks, strict=True):
            padded[at:at + len(s)] = s
            at += n * BLOCK
        columns = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
        phrases = np.zeros((len(self.roots), columns.shape[1]), dtype=np.int32)
        for language, root in enumerate(self.roots):
            state, count = np.full(columns.shape[1], root, dtype=np.int32), phrases[language]
            for column in columns:
                onward = self.table[state + column]
                count += onward & 1
                state = onward >> 1
        starts = np.concatenate([[0], np.cumsum(blocks)])
        summed = np.concatenate([np.zeros((len(self.roots), 1)), np.cumsum(phrases, axis=1)], axis=1)
        total = (summed[:, starts[1:]] - summed[:, starts[:-1]]).T + np.array(blocks)[:, None]
        return total * np.array(self.bits) / np.maximum([len(s) for s in symbols], 1)[:, None]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The best language and its weight among all; ``und`` and 0 for texts without letters."""
        known = [i for i, text in enumerate(texts) if text and self.languages and LETTER.search(text)]
        found = [(UNKNOWN, 0.0)] * len(texts)
        if known:
            bits = self.bits_per_character([texts[i] for i in known])
            weights = np.exp2(SCORE_CHARS * (bits.min(axis=1, keepdims=True) - bits))
            shares = weights / weights.sum(axis=1, keepdims=True)
            for i, best, share in zip(known, bits.argmin(axis=1), shares.max(axis=1), strict=True):
                found[i] = (self.languages[best], float(share))
        return found


@keep_latest
def parser(references: tuple[tuple[str, str], ...]) -> CrossParser:
    """One parser per Python worker and set of references."""
    return CrossParser(references)


def reference_texts(labelled: DataFrame, excerpts: int = 48, excerpt_chars: int = 400) -> tuple[tuple[str, str], ...]:
    """Sample text of every language from labelled texts (doc_id, text, lang).

    At most ``excerpts`` documents a language, chosen by hash, give at most
    ``excerpt_chars`` characters each, so the sample is bounded by the number
    of languages. Rows without text or language don't count.
    """
    order = F.xxhash64("doc_id", "text")
    chosen = (labelled.where(F.col("lang").isNotNull() & (F.length(F.trim("text")) > 0))
              .groupBy("lang", F.pmod(order, F.lit(excerpts)).alias("part"))
              .agg(F.min_by(F.substring("text", 1, excerpt_chars), order).alias("excerpt")))
    rows = chosen.collect()
    languages = sorted({row.lang for row in rows})
    return tuple((language, "\n".join(r.excerpt for r in sorted(rows, key=lambda r: r.part) if r.lang == language))
                 for language in languages)


def identify_languages(df: DataFrame, references: tuple[tuple[str, str], ...], text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) from every whole text.

    Null texts and texts without a letter get ``und`` and 0, as do all texts
    when there are no references. Ties go to the first language by name. Rows
    and other columns stay; columns named like a result are replaced.
    """
    def start():
        parse = parser(references)
        return lambda texts: list(zip(*parse.predict(texts), strict=True)) or [[], []]

    return with_computed(df, text, {"lang_pred": "string", "score": "double"}, start)


def held_out(parts: int, part: int) -> Column:
    """Documents kept from training: a fixed share by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from the references."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", held_out(4, 2))
    references = reference_texts(documents.where(~F.col("held_out")))
    return (identify_languages(documents.select("doc_id", "text", "held_out"), references)
            .select("doc_id", "held_out", "lang_pred", "score"))
