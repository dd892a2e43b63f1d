"""Personal data in texts, also when it is disguised, with spans in the source text.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers as
written.  A second pass reads a normalised copy in which look-alike characters
are Latin again, spelled digits are digits, and "at"/"dot" disguises are signs;
a record of every replacement maps what is found there back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind string, start int, end int>>"

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match always starts with a run of digits, so starts inside a run need no try.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = free if found else at + 1


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _is_ip(address: str) -> bool:
    parts = [p.lstrip("0") for p in address.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def plain_spans(text: str) -> list[Span]:
    """Spans found as written, by start and then by kind; offsets are code points."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if _is_ip(m[0])]
    for found in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", found[0]) if len(found[0]) >= 14 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *found.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans, key=_place)


def _place(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip(
    "АВЕКМНОРСТУХаеорсухіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν",
    "ABEKMHOPCTYXaeopcyxijsdhqwABEZHIKMNOPTYXoav"))
SIGNS = {"\ufe6b": "@", "\u3002": ".", "\u2024": ".", "\ufe52": ".", "\u2010": "-", "\u2011": "-",
         "\u2012": "-", "\u2013": "-", "\u2212": "-", "\u00a0": " ", "\u2007": " ", "\u202f": " ",
         "\u207a": "+", "\ufe62": "+"}


def _one_for_one() -> dict[int, str]:
    """Characters that stand for one ASCII character: full-width forms, decimal digits, look-alikes."""
    table = {code: chr(code - 0xFEE0) for code in range(0xFF01, 0xFF5F)}
    table |= {code: str(unicodedata.decimal(chr(code))) for code in range(0x80, 0x1FC00)
              if unicodedata.category(chr(code)) == "Nd"}
    return table | {ord(k): v for k, v in (LOOK_ALIKES | SIGNS).items()}


ONE_FOR_ONE = _one_for_one()
STAND_IN = re.compile(f"[{re.escape(''.join(map(chr, ONE_FOR_ONE)))}]")
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
# Zero-width spaces and joiners, byte-order mark, soft hyphen.
INVISIBLE = "\u200b\u200c\u200d\u2060\ufeff\u00ad"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
_HOST = r"[a-z0-9-]+"
# White space before a bracket is taken from its start only: otherwise a long run would be tried from every place in it.
# A bare word "at" is a sign before a host name whose dots are disguised too, and before a plain one after a mailbox.
DISGUISE = re.compile(
    rf"(?P<at>(?:(?<!\s)\s+)?[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|(?<=[a-z0-9])\s+at\s+(?={_HOST}{_DOT}{_HOST}))"
    rf"|(?P<bare>(?<=[a-z0-9])\s+at\s+(?=(?:{_HOST}\.)+[a-z]{{2,}}\b))"
    rf"|(?P<dot>(?<=[a-z0-9]){_DOT}(?=[a-z0-9]))"
    rf"|(?P<plus>\bplus\s+(?=(?:[0-9]|{'|'.join(DIGIT_WORDS)})\b))"
    rf"|\b(?P<digit>{'|'.join(DIGIT_WORDS)})\b|(?P<none>[{INVISIBLE}]+)", re.ASCII | re.IGNORECASE)
# A text without any of these holds no disguise.  "one" is left out: a number has other digits too.
HINTS = ("dot", "[", "(", "{", "<", *INVISIBLE, *(w for w in DIGIT_WORDS if w != "one"))
BARE_AT = re.compile(r"at\s+[a-z0-9-]+\.[a-z0-9]")
MAILBOX = re.compile(r"(?=[^a-z]*[a-z])[a-z0-9%+-]*[._0-9][a-z0-9._%+-]*")
# Words that announce a mailbox, words that may stand between, and words that name none: "contact us at example.com".
CUES = frozenset(("mail", "email", "e-mail", "contact", "write", "reach"))
FILLERS = frozenset(("to", "me", "us", "is", "address", "-"))
NO_MAILBOX = FILLERS | CUES | frozenset(("him", "her", "them", "it", "you", "form", "page", "details", "information"))


def _ends_in_mailbox(before: str) -> bool:
    """Whether the last word looks like a mailbox (a dot, digit or underscore beside letters) or follows a cue."""
    *earlier, word = before.lower().split()[-4:]
    word = word.lstrip("(<[{\"':,;")
    if MAILBOX.fullmatch(word):
        return True
    earlier = [w.strip("(<[{\"':,;") for w in earlier]
    while earlier and earlier[-1] in FILLERS:
        earlier.pop()
    return bool(earlier) and earlier[-1] in CUES and word not in NO_MAILBOX


class Normalized:
    """A text with disguises undone, and the way back to source offsets."""

    def __init__(self, source: str):
        plain = source.translate(ONE_FOR_ONE) if not source.isascii() and STAND_IN.search(source) else source
        parts, self.at, self.back, done, length = [], [0], [0], 0, 0
        lower = plain.lower()
        for found in DISGUISE.finditer(plain) if any(h in lower for h in HINTS) or BARE_AT.search(lower) else ():
            kind = found.lastgroup
            if kind == "bare" and not _ends_in_mailbox(plain[max(0, found.start() - 100):found.start()]):
                continue
            new = {"at": "@", "bare": "@", "dot": ".", "plus": "+", "none": ""}.get(kind)
            new = DIGIT_WORDS[found[0].lower()] if new is None else new
            parts += plain[done:found.start()], new
            length += found.start() - done
            self.at += length, length + len(new)
            self.back += found.start(), found.end()
            length, done = length + len(new), found.end()
        self.text = "".join([*parts, plain[done:]]) if parts else plain
        self.changed = self.text != source

    def source_start(self, offset: int) -> int:
        i = bisect_right(self.at, offset) - 1
        return self.back[i] + offset - self.at[i]

    def source_end(self, offset: int) -> int:
        after = bisect_right(self.at, offset - 1)
        replaced = after % 2 == 0  # the last character was put in for a disguise
        return self.back[after] if replaced else self.source_start(offset - 1) + 1


def all_spans(text: str, plain: list[Span]) -> list[Span]:
    """The plain spans and those of the normalised text that no plain one of their kind covers entirely.

    A disguised span may overlap a plain one: a disguise in an address often leaves a shorter address as written.
    """
    normal = Normalized(text)
    if not normal.changed:
        return plain
    found = ((kind, normal.source_start(start), normal.source_end(end))
             for kind, start, end in plain_spans(normal.text))
    new = [s for s in found if not any(s[0] == p[0] and p[1] <= s[1] and s[2] <= p[2] for p in plain)]
    return sorted(plain + new, key=_place) if new else plain


def find(text: Column) -> Column:
    """Struct of ``plain`` and ``spans``: personal data as written, and with disguised cases added.

    Null texts count as empty and have no spans.
    """
    @F.pandas_udf(f"plain {SPANS}, spans {SPANS}")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain = plain_spans(text or "")
            spans = all_spans(text or "", plain)
            rows.append([[dict(zip(("kind", "start", "end"), s)) for s in part] for part in (plain, spans)])
        return pd.DataFrame(rows, columns=["plain", "spans"])
    return found(text)


def _redacted(text: str) -> str:
    parts, done = [], 0
    for kind, start, end in all_spans(text, plain_spans(text)):
        if end > done:
            parts += text[done:max(start, done)], f"[{kind.upper()}]" if start >= done else ""
            done = end
    return "".join([*parts, text[done:]])


def redact(text: Column) -> Column:
    """The text with each span replaced by its kind in brackets; null stays null."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _redacted(t) for t in texts], dtype=object)
    return redacted(text)
