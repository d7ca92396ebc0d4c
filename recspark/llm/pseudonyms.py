"""Replacing personal data by pseudonyms of the same format.

Every value found is checked, turned into a number within its format's range, and moved by a keyed permutation of
that range: a Feistel network over two halves, repeated until the result is in the range. So card numbers stay valid card
numbers and dates stay dates, equal values get equal pseudonyms in all documents, and different values different
ones. Who holds the key can undo it.
"""

from __future__ import annotations

import datetime
import os
import re
import secrets
from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.texts import map_texts, read_table

FEISTEL_ROUNDS = 8
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73049  # up to the end of 2099


class Permutation:
    """A keyed permutation of 0 .. size - 1 for each size and kind of value."""

    def __init__(self, key: bytes):
        self.key = key

    def _mix(self, kind: str, turn: int, half: int, size: int) -> int:
        data = f"{kind}:{size}:{turn}:{half}".encode()
        return int.from_bytes(blake2b(data, key=self.key, digest_size=64).digest()) % size

    def _turns(self, value: int, size: int, kind: str, order: range, sign: int) -> int:
        a = isqrt(size - 1) + 1
        sides = (a, -(-size // a))
        while True:
            halves = list(divmod(value, sides[1]))
            for turn in order:
                i = turn % 2
                halves[i] = (halves[i] + sign * self._mix(kind, turn, halves[1 - i], sides[i])) % sides[i]
            value = halves[0] * sides[1] + halves[1]
            if value < size:
                return value

    def move(self, value: int, size: int, kind: str) -> int:
        return self._turns(value, size, kind, range(FEISTEL_ROUNDS), 1)

    def undo(self, value: int, size: int, kind: str) -> int:
        return self._turns(value, size, kind, range(FEISTEL_ROUNDS)[::-1], -1)


Move = Callable[[int, int, str], int]


def _characters(text: str, kind: str, move: Move) -> str:
    """Each digit becomes a digit and each letter a to z a letter, in its own case; other characters stay."""
    sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in text]
    bases = ["0" if c.isdigit() else "a" if c.islower() else "A" for c in text]
    value, size = 0, 1
    for c, n, base in zip(text, sizes, bases):
        value, size = value * n + (ord(c) - ord(base) if n > 1 else 0), size * n
    if size == 1:
        return text
    value, out = move(value, size, kind), []
    for c, n, base in zip(text[::-1], sizes[::-1], bases[::-1]):
        value, digit = divmod(value, n)
        out.append(chr(ord(base) + digit) if n > 1 else c)
    return "".join(out[::-1])


def _refill(shape: str, digits: str) -> str:
    """The digits in place of those of ``shape``."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in shape)


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(digits[::-1])]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _card(text: str, move: Move) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or _check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    # The first digit, which names the network, stays.
    moved = digits[0] + str(move(int(digits[1:-1]), 10 ** (len(digits) - 2), "card")).zfill(len(digits) - 2)
    return _refill(text, moved + _check_digit(moved))


def _card_places(text: str) -> list[tuple[int, int]]:
    """Where card numbers may stand in a run of digits and separators, with other numbers before or after them.

    If the run as a whole is none, its parts between separators are tried, the longest first. There all groups of digits
    but the last have four or more, or else columns of short numbers would often pass the check.
    """
    keep = lambda value, size, kind: value
    if _card(text, keep):
        return [(0, len(text))]
    groups, places, at = [m.span() for m in re.finditer("[0-9]+", text)], [], 0
    while at < len(groups):
        for end in range(min(at + 5, len(groups)), at, -1):
            part = groups[at:end]
            if all(b - a >= 4 for a, b in part[:-1]) and _card(text[part[0][0] : part[-1][1]], keep):
                places.append((part[0][0], part[-1][1]))
                at = end
                break
        else:
            at += 1
    return places


def _phone(text: str, move: Move) -> str | None:
    digits = re.sub(r"\D", "", text)
    country, area, office, line = digits[:-10], int(digits[-10:-7]), int(digits[-7:-4]), digits[-4:]
    if area < 200 or office < 200:  # never assigned, but written as a phone number; these move among themselves
        value = move(int(digits[-10:]), 10**10, "phone")
        while value // 10**7 >= 200 and value // 10**4 % 1000 >= 200:
            value = move(value, 10**10, "phone")
        return _refill(text, f"{country}{value:010}")
    value = move(((area - 200) * 800 + office - 200) * 10000 + int(line), 800 * 800 * 10000, "phone")
    value, line = divmod(value, 10000)
    return _refill(text, f"{country}{value // 800 + 200}{value % 800 + 200}{line:04}")


def _address(text: str, move: Move) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, move(int.from_bytes(bytes(parts)), 1 << 32, "ip").to_bytes(4)))


def _social(text: str, move: Move) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(move(value, 898 * 99 * 9999, "ssn"), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _account(text: str, move: Move) -> str | None:
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    moved = _characters(plain[4:], "iban", move)
    full = iter(f"{plain[:2]}{98 - number(moved + plain[:2] + '00') % 97:02}{moved}")
    return "".join(c if c == " " else next(full) for c in text)


def _account_places(text: str) -> list[tuple[int, int]]:
    """Where account numbers stand in a run of groups that may go on with other words: each is as long as possible."""
    keep, places, at = lambda value, size, kind: value, [], 0
    while match := _PATTERNS["iban"][0].search(text, at):
        start, end = match.span()
        while end > start and _account(text[start:end], keep) is None:
            end = text.rfind(" ", start, end)
        if end > start:
            places.append((start, end))
        at = max(end, start + 1)
    return places


def _date(text: str, move: Move) -> str | None:
    for shape in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"):
        try:
            day = datetime.datetime.strptime(text, shape).date().toordinal() - FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < DAYS:
            return datetime.date.fromordinal(move(day, DAYS, "date") + FIRST_DAY).strftime(shape)
    return None


def _mail(text: str, move: Move) -> str:
    name, dot, top = text.lower().rpartition(".")
    return _characters(name, "email", move) + dot + top


def _secret(text: str, move: Move) -> str:
    start = "AKIA" if text.startswith("AKIA") else ""  # marks the kind of key
    return start + _characters(text.removeprefix(start), "secret", move)


# What each kind of value looks like, the most specific first, and what checks and moves it.
KINDS = {
    "email": (r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _mail),
    "iban": (r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account),
    "secret": (
        r"\bAKIA[A-Z0-9]{16}\b|(?<![A-Za-z])(?i:password|passwd|secret|token|api_?key)(?=\s*[=:])(?:\s*[=:]\s*[\"']?)"
        r"(?P<value>[A-Za-z0-9_+/-]{8,})",
        _secret,
    ),
    "ip": (r"(?<![0-9.])(?:(?:0|[1-9][0-9]{0,2})\.){3}(?:0|[1-9][0-9]{0,2})(?!\.?[0-9])", _address),
    "date": (r"(?<![0-9/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\1[0-9]{4})(?![0-9/-])", _date),
    "ssn": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _social),
    "card": (r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}(?![0-9])", _card),
    "phone": (r"(?<![0-9+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", _phone),
}
_PATTERNS = {kind: (re.compile(pattern), change) for kind, (pattern, change) in KINDS.items()}
_HINT = re.compile(rb"[0-9@=:]")


def _places(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Where values of a kind may stand in the text."""
    if kind == "iban":
        yield from _account_places(text)
        return
    pattern = _PATTERNS[kind][0]
    for match in pattern.finditer(text):
        if kind == "card":
            yield from ((match.start() + a, match.start() + b) for a, b in _card_places(match[0]))
        else:
            yield match.span("value" if pattern.groupindex and match["value"] is not None else 0)


def pseudonymise(text: str, move: Move) -> tuple[str, list[dict]]:
    """The text with each value replaced, and the kinds and pseudonyms in order of their places."""
    taken: list[tuple[int, int, str, str]] = []
    for kind, (_, change) in _PATTERNS.items():
        for start, end in _places(kind, text):
            if any(a < end and start < b for a, b, _, _ in taken):
                continue
            if (new := change(text[start:end], move)) is not None:
                taken.append((start, end, kind, new))
    out, at = [], 0
    taken.sort()
    for start, end, _, new in taken:
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), [{"kind": kind, "pseudonym": new} for _, _, kind, new in taken]


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("pseudonym", pa.string())]))


def replace_personal_data(docs: DataFrame, key: str, text: str, secret: bytes) -> DataFrame:
    """One row for each row of ``docs``: (key, clean_text, found). Null texts stay null, with nothing found."""
    permutation = Permutation(secret)

    def replace(texts):
        done = [
            pseudonymise(t.decode(), permutation.move) if t and _HINT.search(t) else (t and t.decode(), []) for t in texts
        ]
        clean = ["" if t == b"" else new for t, (new, _) in zip(texts, done)]
        return {"clean_text": clean, "found": pa.array([f for _, f in done], _FOUND)}

    return map_texts(
        docs, {key: F.col(key)}, F.col(text), replace, "clean_text string, found array<struct<kind: string, pseudonym: string>>"
    )


def documents_without_personal_data(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Every document with pseudonyms for personal data.

    The key comes from PSEUDONYM_KEY unless given. Without either, each run makes its own: values stay linked within the
    result, but not with that of another run.
    """
    secret = secret or os.environ.get("PSEUDONYM_KEY", "").encode()[:64] or secrets.token_bytes(32)
    found = replace_personal_data(read_table(spark, data_dir, "documents"), "doc_id", "text", secret)
    return found.withColumnRenamed("clean_text", "text")
