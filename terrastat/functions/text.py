"""Text cleaning: Unicode-aware trimming, NFC normalisation, literal removal."""

from __future__ import annotations

import functools
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F

from terrastat.session import ship_with_tasks

# Leading or trailing white space of any Unicode kind (tabs, no-break spaces);
# Spark's trim only removes the ASCII space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def _nfc_values(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


@functools.cache
def _nfc_udf():
    return F.pandas_udf(_nfc_values, "string")


def nfc(col: Column | str) -> Column:
    """Unicode NFC normal form, so combining accents equal composed letters.

    Spark has no built-in normaliser; this Arrow-batched helper is applied
    to distinct names or small dimension tables, never to raw fact rows.
    """
    return _nfc_udf()(F.col(col) if isinstance(col, str) else col)


def clean_name(col: Column | str) -> Column:
    """Trimmed, NFC-normalised name."""
    return nfc(strip_space(col))


def _plain_letters() -> tuple[str, str]:
    """Accented Latin capitals and the letters beneath their accents."""
    capitals = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]) if c == c.upper()}
    changed = {c: plain for c, plain in capitals.items() if plain != c}
    return "".join(changed), "".join(changed.values())


def search_form(col: Column) -> Column:
    """Text for comparison: capitals without accents, with one space for all between letters and digits."""
    plain = F.translate(F.regexp_replace(F.upper(col), r"\p{M}", ""), *_plain_letters())
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))


def digit_runs(col: Column) -> Column:
    """The runs of digits in a text, in order, with spaces between."""
    return F.array_join(F.regexp_extract_all(col, F.lit(r"([0-9]+)")), " ")


def remove_literals(col: Column, tokens: list[str]) -> Column:
    """Remove every occurrence of each token, in the given order, case-sensitively."""
    import re

    out = col
    for token in tokens:
        out = F.regexp_replace(out, re.escape(token), "")
    return out


def remove_words(col: Column, words: list[str]) -> Column:
    """Remove the words where they stand alone, between white space, commas or the text's ends."""
    import re

    out = col
    for word in words:
        out = F.regexp_replace(out, rf"(?U)(?<![^\s,]){re.escape(word)}(?![^\s,])", "")
    return out


def leading_integer(col: Column) -> Column:
    """The integer formed by the leading digits of a text, NULL if none."""
    digits = F.regexp_extract(col, r"^(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


ship_with_tasks(sys.modules[__name__])
