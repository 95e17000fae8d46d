"""Replacing personal numbers and dates by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format among themselves:
a card number becomes another valid card number, a date another date. Equal
values get equal pseudonyms in every document, so records stay linked, and
only the holder of the key can undo the change.
"""

from __future__ import annotations

import datetime
import ipaddress
import math
import re
import secrets
from hashlib import blake2b
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.llm.texts import with_computed
from terrastat.sources.tables import read_table

KEY_CONF = "spark.terrastat.pseudonym.key"
KINDS = ("email", "card", "iban", "phone", "id", "ip", "date", "named")
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")
MONTH = "(?:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTHS) + ")"
PATTERNS = re.compile(
    r"(?P<email>(?<![\w.+\u00C0-\u024F-])[A-Za-z0-9\u00C0-\u024F][A-Za-z0-9\u00C0-\u024F._+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<iban>\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b)"
    r"|(?P<phone>(?<![\w+])\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}(?!\w)"
    r"|(?<!\w)\([0-9]{2,4}\)[ \u00A0]?[0-9]{3,5}[ \u00A0-][0-9]{4}(?![\w-]))"
    r"|(?P<id>(?<![\w.-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![\w-]))"
    rf"|(?P<named>(?<![\w.-])(?:[0-9]{{1,2}}\x20{MONTH}\x20|{MONTH}\x20[0-9]{{1,2}},?\x20)[0-9]{{4}}(?![\w-]))"
    r"|(?P<date>(?<![\w.-])(?:[0-9]{4}(?P<sign>[-/])[0-9]{2}(?P=sign)[0-9]{2}|[0-9]{1,2}(?P<mark>[./])[0-9]{1,2}(?P=mark)[0-9]{4})(?![\w-]))"
    r"|(?P<ip>(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])"
    r"|(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:]))"
    r"|(?P<card>(?<![\w-])[0-9](?:[ \u00A0-]?[0-9]){12,18}(?![\w-]))", re.ASCII)
# What may stand for a letter or digit in an address, by kind; other signs stay.
ALPHABETS = {"0": "0123456789", "a": ascii_lowercase,
             "é": "".join(c for c in map(chr, range(0xDF, 0x250)) if c.isalpha() and c == c.lower() and c.upper().lower() == c)}
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY


class Permutation:
    """A keyed permutation of 0 .. size - 1 for every size and format name."""

    def __init__(self, key: bytes, rounds: int = 8):
        self.key, self.rounds = key, rounds

    def __call__(self, value: int, size: int, name: str) -> int:
        left_size = math.isqrt(size - 1) + 1 if size > 1 else 1
        right_size = -(-size // left_size)
        while True:  # values beyond ``size`` are permuted on until one lies within
            left, right = divmod(value, right_size)
            for turn in range(self.rounds):
                if turn % 2:
                    right = (right + self._mix(turn, left, name)) % right_size
                else:
                    left = (left + self._mix(turn, right, name)) % left_size
            value = left * right_size + right
            if value < size:
                return value

    def _mix(self, turn: int, half: int, name: str) -> int:
        return int.from_bytes(blake2b(f"{name}:{turn}:{half}".encode(), key=self.key, digest_size=64).digest(), "big")


def digits_of(string: str) -> str:
    return re.sub(r"[^0-9]", "", string)


def refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order; spaces and signs stay."""
    rest = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(rest), pattern)


def luhn_sum(digits: str) -> int:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total


def iban_rest(string: str) -> int:
    return int("".join(str(int(c, 36)) for c in string[4:] + string[:4])) % 97


def new_digits(digits: str, name: str, permute: Permutation) -> str:
    return str(permute(int(digits), 10 ** len(digits), f"{name}{len(digits)}")).zfill(len(digits)) if digits else ""


def new_card(string: str, permute: Permutation) -> str | None:
    digits = digits_of(string)
    if luhn_sum(digits) % 10 or len(set(digits)) == 1:
        return None
    head = new_digits(digits[:-1], "card", permute)
    return refill(string, head + str(-luhn_sum(head + "0") % 10))


def new_iban(string: str, permute: Permutation) -> str | None:
    plain = string.replace(" ", "")
    if iban_rest(plain) != 1:
        return None
    body = refill(plain[4:], new_digits(digits_of(plain[4:]), "iban", permute))
    check = 98 - iban_rest(plain[:2] + "00" + body)
    fresh = iter(f"{plain[:2]}{check:02d}{body}")
    return "".join(c if c == " " else next(fresh) for c in string)


def new_phone(string: str, permute: Permutation) -> str | None:
    country = re.match(r"(?:\+[0-9]{1,3})?", string)[0]
    local = digits_of(string[len(country):])
    if not 6 <= len(local) <= 14:
        return None
    return country + refill(string[len(country):], new_digits(local, "phone", permute))


def person_check(digits: str) -> str:
    """The two check digits behind the nine of a Brazilian taxpayer number."""
    for weight in (10, 11):
        rest = sum(int(digit) * (weight - place) for place, digit in enumerate(digits)) * 10 % 11
        digits += str(rest % 10)
    return digits[9:]


def issued(digits: str) -> bool:
    """Whether a US social security number may exist."""
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def new_id(string: str, permute: Permutation) -> str | None:
    """Taxpayer numbers with dots keep valid check digits; social security numbers stay among those that may exist."""
    digits = digits_of(string)
    if "." in string:
        if person_check(digits[:9]) != digits[9:] or len(set(digits)) == 1:
            return None
        fresh = new_digits(digits[:9], "person", permute)
        return refill(string, fresh + person_check(fresh))
    if not issued(digits):
        return None
    digits = new_digits(digits, "security", permute)
    while not issued(digits):
        digits = new_digits(digits, "security", permute)
    return refill(string, digits)


def new_ip(string: str, permute: Permutation) -> str | None:
    try:
        address = ipaddress.ip_address(string)
    except ValueError:
        return None
    if address.version == 6 and (len(re.findall(r"[0-9A-Fa-f]+", string)) < 2 or not digits_of(string)):
        return None  # such as a::b in program text
    return str(type(address)(permute(int(address), 1 << address.max_prefixlen, "ip" if address.version == 4 else "ip6")))


def new_date(string: str, permute: Permutation) -> str | None:
    """Year first, or day, month and year (month first where only that is a date)."""
    numbers = [int(n) for n in re.findall(r"[0-9]+", string)]
    orders = [(0, 1, 2)] if re.match("[0-9]{4}", string) else [(2, 1, 0), (2, 0, 1)]
    for order in orders:
        try:
            day = datetime.date(*(numbers[i] for i in order)).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < DAYS:
            fresh = datetime.date.fromordinal(permute(day, DAYS, "date") + FIRST_DAY)
            parts = dict(zip(order, (f"{fresh.year:04d}", f"{fresh.month:02d}", f"{fresh.day:02d}"), strict=True))
            return re.search(r"[^0-9]", string)[0].join(parts[i] for i in range(3))
    return None


def new_named_date(string: str, permute: Permutation) -> str | None:
    """Dates with an English month name get the day that the same date gets in numbers."""
    name, (day, year) = re.search("[A-Za-z]+", string)[0], re.findall("[0-9]+", string)
    month = next(n for n, known in enumerate(MONTHS, 1) if known.startswith(name))
    fresh = new_date(f"{year}-{month:02d}-{int(day):02d}", permute)
    if fresh is None:
        return None
    year, month, day = fresh.split("-")
    word = MONTHS[int(month) - 1]
    numbers = iter((str(int(day)), year))
    return re.sub("[A-Za-z]+|[0-9]+", lambda part: next(numbers) if part[0].isdigit() else word[:3] if len(name) == 3 and name != "May" else word, string)


def new_email(string: str, permute: Permutation) -> str | None:
    """Letters and digits before the @ change within their kind; the domain stays."""
    local, _, domain = string.partition("@")
    kinds = [next((kind for kind in ALPHABETS if c in ALPHABETS[kind]), c) for c in local.lower()]
    value, size = 0, 1
    for c, kind in zip(local.lower(), kinds, strict=True):
        letters = ALPHABETS.get(kind, c)
        value, size = value * len(letters) + letters.index(c), size * len(letters)
    value, fresh = permute(value, size, "email" + "".join(kinds)), []
    for kind in reversed(kinds):
        letters = ALPHABETS.get(kind, kind)
        value, place = divmod(value, len(letters))
        fresh.append(letters[place])
    return "".join(reversed(fresh)) + "@" + domain


CHANGE = {"email": new_email, "card": new_card, "iban": new_iban, "phone": new_phone, "id": new_id, "ip": new_ip, "date": new_date,
          "named": new_named_date}
# Every value has an @, two colons or two digits with at most one sign between them; texts without are left at once.
POSSIBLE = re.compile(r"@|[0-9][ \u00A0.-]?[0-9]|:[0-9A-Fa-f]{0,4}:")
# Formats with spaces can run on into a number or word that stands behind the value.
SPACED = {"card": re.compile("[ \u00A0-]"), "iban": re.compile(" "), "phone": re.compile("[ .-]")}


# Usual ways to write whole card numbers and IBANs.
USUAL = re.compile(r"[0-9]{13,19}|[0-9]{4}(?P<sign>[ \u00A0-])(?:[0-9]{4}(?P=sign)[0-9]{4}(?P=sign)[0-9]{4}|[0-9]{6}(?P=sign)[0-9]{4,5})"
                   r"|[A-Z]{2}[A-Z0-9]{13,}")


def ends_to_try(text: str, match: re.Match) -> list[int]:
    """Where a value that starts like the match may end: after a usual form first, then the longest first."""
    kind, start = match.lastgroup, match.start()
    if kind not in SPACED:
        return [match.end()]
    marks = (m.start() for m in SPACED[kind].finditer(text, start, match.end()))
    shorter = [end for end in marks if (part := PATTERNS.fullmatch(text, start, end)) and part.lastgroup == kind]
    return sorted([*shorter, match.end()], key=lambda end: (not USUAL.fullmatch(text, start, end), -end))


def grouped_like_card(string: str) -> bool:
    """Whether no group of digits is shorter than three, as in lists of small numbers."""
    return all(len(group) >= 3 for group in re.split("[ \u00A0-]", string))


def pseudonymise(text: str, permute: Permutation) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not POSSIBLE.search(text):
        return text, 0
    parts, done, at, tried, count = [], 0, 0, 0, 0
    while match := PATTERNS.search(text, at):
        kind, start = match.lastgroup, match.start()
        for end in ends_to_try(text, match):
            string = text[start:end]
            if kind == "card" and (end < match.end() or start < tried) and not grouped_like_card(string):
                continue
            fresh = CHANGE[kind](string, permute)
            if fresh is not None:
                parts += [text[done:start], fresh]
                done = at = end
                count += 1
                break
        else:
            # A value can also start behind a number or word that the match began with.
            mark = SPACED[kind].search(text, start, match.end()) if kind in SPACED else None
            at, tried = mark.end() if mark else match.end(), max(tried, match.end())
    return "".join([*parts, text[done:]]), count


def pseudonymise_texts(df: DataFrame, key: bytes, text: str = "text", result: str = "text",
                       count: str = "n_replaced") -> DataFrame:
    """Replace validated personal values in every whole text.

    Card numbers and IBANs are changed if their check digits hold, addresses
    and dates if they exist; other digits stay. Null texts stay null with
    count 0. Rows, repeated rows and other columns stay; columns named like a
    result are replaced.
    """
    def start():
        permute = Permutation(key)

        def compute(texts):
            found = [(None, 0) if t is None else pseudonymise(t, permute) for t in texts]
            return list(zip(*found, strict=True)) or [[], []]

        return compute

    copy = df.withColumn("text to change", F.col(f"`{text}`"))
    return with_computed(copy, "text to change", {result: "string", count: "bigint"}, start).drop("text to change")


def pseudonymised_documents(spark, data_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses under pseudonyms.

    The key comes from ``spark.terrastat.pseudonym.key``; without it each call draws a new one.
    """
    key = (spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)).encode()[:64]
    return pseudonymise_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
