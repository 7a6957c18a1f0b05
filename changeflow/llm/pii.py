"""Personal data in texts, plain or disguised, with its place in the source.

Plain identifiers are matched in the text as it stands. For disguised ones, the
text is rewritten piece by piece: look-alike letters and digits become ASCII,
spelled digits become digits, and worded or bracketed "at", "dot" and "plus"
become their signs, each on its own and in English, German, French and Spanish.
The patterns of plain identifiers then decide. Every character of the rewritten text remembers the source
characters it came from, so what is detected there is reported as a span of the
source. A disguised span is reported if no plain span overlaps it, or if it
reaches further than the plain one.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from changeflow.llm.rows import append_columns, texts_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+").match
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A number or its dotted parts are always taken from their first digit to their last, so each run of digits is tried once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++").finditer
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer

#: Cyrillic, then Greek letters that look like ASCII letters.
LOOKALIKES = dict(zip("аеорсухіјѕАВЕКМНОРСТХαονιρΑΒΕΟΡΤΧ", "aeopcyxijsABEKMHOPCTXaovipABEOPTX"))
DIGIT_WORDS = {
    word: str(digit)
    for digit, words in enumerate(("zero oh null zéro cero", "one eins un uno", "two zwei zwo deux dos", "three drei trois tres", "four vier quatre cuatro", "five fünf fuenf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve"))
    for word in words.split()
}
SIGN_WORDS = {"at": "@", "ät": "@", "klammeraffe": "@", "arobase": "@", "arroba": "@", "dot": ".", "punkt": ".", "point": ".", "punto": ".", "plus": "+", "más": "+"}

DISGUISED_CHARACTERS = re.compile(f"[{''.join(LOOKALIKES)}·․。！-～٠-٩۰-۹०-९‐-―−​-‍⁠﻿\U0001d7ce-\U0001d7ff]")
BRACKETED = re.compile(rf"[\[({{<]\s?({'|'.join(SIGN_WORDS)}|[@.+])\s?[\])}}>]", re.IGNORECASE)
SPOKEN = re.compile(rf"\b(?:{'|'.join([*SIGN_WORDS, *DIGIT_WORDS])})\b", re.IGNORECASE)
GAP_BEFORE_DIGIT = re.compile(rf"[\s,-]{{1,2}}(?=[0-9]|(?:{'|'.join(DIGIT_WORDS)})\b)", re.IGNORECASE).match
#: The plain word "at" stands for the sign only in an address that also has a disguised dot. "At this point" has none.
PLAIN_AT = re.compile(r"\s[aä]t\s", re.IGNORECASE).search
CLEAR_DOT = re.compile(r"\b(?:dot|punkt|punto)\b|[\[({<]|\bpoint\s+(?:fr|com|org|net|eu|be|ch|ca|info)$", re.IGNORECASE).search


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def identifiers(text: str) -> list[Span]:
    """All plain identifiers as (start, end, kind); matches of one kind don't overlap."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN(text, at) if start < at else None
        if match:
            found.append((start, match.end(), "email"))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    for m in ADDRESS(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), m.end(), "ip"))
    for m in NUMBER(text):
        if 12 <= m.end() - m.start() <= 37 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
    for m in PHONE(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return found


def _edits(text: str) -> list[tuple[int, int, str]]:
    """Replacements (start, end, new text) that undo disguises, in order and without overlaps."""
    edits: list[tuple[int, int, str]] = []
    if not text.isascii():
        for m in DISGUISED_CHARACTERS.finditer(text):
            c = m[0]
            if unicodedata.category(c) == "Pd" or c == "−":
                new = "-"
            elif unicodedata.category(c) == "Cf":
                new = ""
            elif c in "·․。":
                new = "."
            elif c.isdigit():
                new = str(unicodedata.digit(c))
            else:
                new = LOOKALIKES.get(c) or unicodedata.normalize("NFKC", c)
            edits.append((m.start(), m.end(), new))
    signs = [(*m.span(), SIGN_WORDS.get(m[1].lower(), m[1])) for m in BRACKETED.finditer(text)]
    for m in SPOKEN.finditer(text):
        word, (start, end) = m[0].lower(), m.span()
        if word in SIGN_WORDS:
            signs.append((start, end, SIGN_WORDS[word]))
            continue
        edits.append((start, end, DIGIT_WORDS[word]))
        if gap := GAP_BEFORE_DIGIT(text, end):
            edits.append((*gap.span(), ""))
        before = start
        while before > max(0, start - 2) and text[before - 1] in " ,-":
            before -= 1
        if 0 < before < start and text[before - 1] in "0123456789":
            edits.append((before, start, ""))
    for start, end, sign in signs:
        low, high = start, end
        while low and text[low - 1].isspace():
            low -= 1
        while high < len(text) and text[high].isspace():
            high += 1
        edits += [(low, start, "")] * (low < start) + [(start, end, sign)] + [(end, high, "")] * (end < high)
    edits.sort()
    kept: list[tuple[int, int, str]] = []
    for edit in edits:
        if not kept or edit[0] >= kept[-1][1]:
            kept.append(edit)
    return kept


def disguised(text: str) -> list[Span]:
    """Identifiers that show only once disguises are undone, as spans of `text`."""
    edits = _edits(text)
    if not edits:
        return []
    parts, at, size = [], 0, 0
    pieces: list[tuple[int, int, int, bool]] = []  # start in the new text, source start, source end, copied as is
    for start, end, new in [*edits, (len(text), len(text), "")]:
        if start > at:
            pieces.append((size, at, start, True))
            parts.append(text[at:start])
            size += start - at
        if new:
            pieces.append((size, start, end, False))
            parts.append(new)
            size += len(new)
        at = end
    starts = [p[0] for p in pieces]

    def source(i: int, last: bool) -> int:
        begin, low, high, copied = pieces[bisect_left(starts, i + 1) - 1]
        return low + i - begin + last if copied else high if last else low

    edited = [e[0] for e in edits]
    found = []
    for start, end, kind in identifiers("".join(parts)):
        low, high = source(start, False), source(end - 1, True)
        first = bisect_left(edited, low)
        if kind == "email" and PLAIN_AT(text, low, high) and not CLEAR_DOT(text[low:high]):
            continue
        if first < len(edited) and edited[first] < high:
            found.append((low, high, kind))
    return found


def find_pii(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and disguised ones that overlap no plain span or reach further; both by start, then kind.

    A single word beside a plain number, as in "call 555 one day", is not part of it.
    """
    order = lambda s: (s[0], KINDS.index(s[2]), s[1])
    plain = sorted(identifiers(text), key=order)
    starts, reach = [p[0] for p in plain], list(accumulate((p[1] for p in plain), max))
    more = []
    for span in sorted(disguised(text), key=order):
        # of the plain spans that start before this one ends, those that reach into it
        over = [p for p in plain[bisect_right(reach, span[0]) : bisect_left(starts, span[1])] if span[0] < p[1]]
        beyond = text[span[0] : over[0][0]] + text[max(p[1] for p in over) : span[1]] if over else ""
        if not over or len(beyond.split()) > 1:
            more.append(span)
    return plain, more


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("plain", pa.bool_())]))


def add_pii_spans(df: DataFrame, text: str = "text") -> DataFrame:
    """Append `pii`, the identifiers of each whole text as an array of (start, end, kind, plain).

    Offsets count code points, the end excluded; spans are in order of start,
    then kind. Null and empty texts have none.
    """

    def row(text: str) -> list[dict]:
        plain, more = find_pii(text)
        spans = [(*s, True) for s in plain] + [(*s, False) for s in more]
        return [dict(zip(("start", "end", "kind", "plain"), s)) for s in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))]

    fields = "pii array<struct<start:int,end:int,kind:string,plain:boolean>>"
    return append_columns(df, text, fields, lambda: lambda column: [pa.array([row(t) for t in texts_of(column)], SPANS)])


def mask_pii(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace every identifier in `text`, plain or disguised, by its kind in angle brackets; a null text stays null.

    Of overlapping identifiers, one mark stands for all, with the kind of the first.
    """

    def masked(value: str | None) -> str | None:
        plain, more = find_pii(value or "")
        parts, at = [], 0
        for start, end, kind in sorted(plain + more, key=lambda s: (s[0], KINDS.index(s[2]))):
            if start >= at:
                parts += [value[at:start], f"<{kind.upper()}>"]
            at = max(at, end)
        return "".join(parts) + value[at:] if parts else value

    order = df.columns
    return append_columns(df, text, f"`{text}` string", lambda: lambda column: [pa.array([masked(t) for t in column.to_pylist()], pa.string())]).select(*(f"`{c}`" for c in order))
