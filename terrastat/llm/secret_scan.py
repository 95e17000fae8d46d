"""Finding secrets in text: fixed patterns, then strings that a compressor finds new.

The patterns report assignments to secret-like names, access keys and long
hexadecimal strings. Beyond them, any long unbroken string that stands near a
sensitive word is a candidate. A zstandard dictionary of common identifiers
and code, together with the text around the candidate, predicts ordinary
names well: the bytes that the candidate adds to the compressed context are
then few. Keys and passwords stay incompressible and are reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.llm.texts import with_computed
from terrastat.llm.workers import keep_latest
from terrastat.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

# Words after which an unbroken string may be a secret.
SENSITIVE = re.compile(r"password|passwd|secret|token|api[_-]?key|credential|private[_ -]?key|bearer|authorization"
                       r"|access[_ -]?key|client[_-]?id|signature|passphrase", re.IGNORECASE | re.ASCII)
SHORTEST = 16
UNBROKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
EQUALS = re.compile("=+")
DIGIT = re.compile("[0-9]")
NO_DIGIT = re.compile("[^0-9]")
# Longer strings are judged in overlapping windows of this size, so no part hides another.
WINDOW = 4096
# Names and code that often stand where secrets do.
IDENTIFIERS = """
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 11111111 12345678 XXXXXXXX
import os from typing public static final String private protected const let var function return class def self
getPassword setPassword password_hash password_reset_token reset_password forgot_password change_password
access_token refresh_token token_type token_expires csrf_token auth_token session_token bearer_token_value
client_id client_secret client_credentials secret_key secret_name secretKeyRef secretsmanager api_key_name
your_api_key_here your-secret-here example_password placeholder changeme redacted not_a_real_key test_key_value
AWS_ACCESS_KEY_ID AWS_SECRET_ACCESS_KEY DATABASE_URL PRIVATE_KEY_PATH authorization_header Authorization: Bearer
environment variable configuration application/json content-type https://example.com/path/to/resource index.html
username user_name user_id email address created_at updated_at timestamp description identifier parameter value
""".encode()

# A string that fills its line, as wrapped keys do, goes on in the next line; ``\\n`` may stand for the line break.
WRAPPED = 64
FILLS_LINE = re.compile(r"(?:^|[\r\n]|\\n?)[ \t]*\Z")
NEXT_LINE = re.compile(r"""(?:\r?\n|(?:\\r)?\\n)[ \t]*([A-Za-z0-9+/_=-]+)(?=[ \t]*(?:[\r\n\\"']|\Z))""")


class Novelty:
    """Compressed bytes that a string adds to what stands before it."""

    def __init__(self):
        dictionary = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=dictionary, write_content_size=False,
                                                   write_checksum=False, write_dict_id=False)

    def added(self, before: str, string: str) -> int:
        context = before.encode("utf-8")
        return len(self.compressor.compress(context + string.encode("utf-8"))) - len(self.compressor.compress(context))


@keep_latest
def novelty() -> Novelty:
    return Novelty()


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of the fixed patterns, in code points."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def following_lines(text: str, start: int, end: int) -> list[tuple[int, int, int]]:
    """The further lines of a wrapped string whose first line is given; the last can be shorter."""
    spans, width = [], end - start
    if width < WRAPPED or not FILLS_LINE.search(text[max(0, start - WRAPPED):start]):
        return spans
    while (line := NEXT_LINE.match(text, end)) and len(line[1]) <= width:
        end = line.end(1)
        spans.append((line.start(1), 3, end))
        if len(line[1]) < WRAPPED:
            break
    return spans


def is_novel(text: str, start: int, end: int, reach: int, least: float) -> bool:
    """Whether the string, or one window of a long one, adds at least ``least`` bytes a character."""
    for at in range(start, max(end - WINDOW, start) + WINDOW // 2, WINDOW // 2):
        part = text[at:min(end, at + WINDOW)]
        if novelty().added(text[max(0, at - reach):at], part) >= least * len(part):
            return True
    return False


def merged_spans(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that sorted spans cover together."""
    starts, ends = [], []
    for first, _, last in spans:
        if ends and first <= ends[-1]:
            ends[-1] = max(ends[-1], last)
        else:
            starts.append(first)
            ends.append(last)
    return starts, ends


def novel_spans(text: str, base: list[tuple[int, int, int]], reach: int = 64,
                least: float = 0.6) -> list[tuple[int, int, int]]:
    """Strings near a sensitive word whose novelty is at least ``least`` bytes a character.

    Only strings that mix digits with other characters and lie outside the base
    spans count; ``reach`` is how far before the string the sensitive word may
    stand, counted anew from the end of every string reported. In NAME=value the
    value can be a secret by itself, whatever the name. The lines of a wrapped
    string are reported down to its last one, however short.
    """
    words = [word.end() for word in SENSITIVE.finditer(text)]
    spans, near, passed, done = [], -reach - 1, 0, 0
    starts, ends = merged_spans(base)
    for m in UNBROKEN.finditer(text) if words else ():
        end = m.end()
        if end <= done:
            continue
        for start in (m.start(), *(sign.end() for sign in EQUALS.finditer(text, m.start(), end - SHORTEST))):
            while passed < len(words) and words[passed] <= start:
                near = max(near, words[passed])
                passed += 1
            if start > near + reach:
                continue
            before = bisect_left(starts, end)
            if before and ends[before - 1] > start:
                continue
            if not DIGIT.search(text, start, end) or not NO_DIGIT.search(text, start, end):
                continue
            # After an equals sign the first window decides: the rest was judged with the whole string.
            if is_novel(text, start, end if start == m.start() else min(end, start + WINDOW), reach, least):
                lines = [(start, 3, end), *following_lines(text, start, end)]
                spans += lines
                near = done = lines[-1][2]
                break
    return spans


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the secrets of every whole text.

    New columns: base_spans and spans (``kind:start:end`` by start, in code
    points, end exclusive; spans also has the novel strings), n_assign,
    n_access and n_hex. Null and empty texts have no spans. All rows and other
    columns stay; columns with these names are replaced.
    """
    def scan(texts):
        rows = []
        for text in texts:
            base = base_spans(text or "")
            kinds = [kind for _, kind, _ in base]
            every = sorted(base + novel_spans(text or "", base))
            rows.append((written(base), written(every), *(kinds.count(k) for k in range(3))))
        return list(zip(*rows, strict=True)) or [[]] * 5

    return with_computed(df, text, {"base_spans": "string", "spans": "string", "n_assign": "bigint",
                                    "n_access": "bigint", "n_hex": "bigint"}, lambda: scan)


def mask_secrets(df: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the texts by ``mask``; rows, columns and null texts stay."""
    order = df.columns

    def scan(texts):
        masked = []
        for text in texts:
            base = base_spans(text or "")
            parts, at = [], 0
            for start, _, end in sorted(base + novel_spans(text or "", base)):
                if end > at:
                    parts += [text[at:start], mask] if start >= at else []
                    at = end
            masked.append(None if text is None else "".join([*parts, text[at:]]))
        return [masked]

    copy = df.withColumn("text to mask", F.col(f"`{text}`"))
    return with_computed(copy, "text to mask", {text: "string"}, lambda: scan).select(*[f"`{c}`" for c in order])


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Counts, a digest and all spans of the secrets of every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
