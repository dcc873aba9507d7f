"""Secrets in texts: fixed key formats, and values in credential context that
would take many guesses.

The guess cost of a value is the cheapest way to split it into common words,
dates, repeated parts, keyboard walks and brute-force spans, found by dynamic
programming over its positions; costs are powers of ten."""

from __future__ import annotations

import re
from math import log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import derive, quoted

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")

# Words that introduce a credential, with the sign or quotation mark that a value follows.
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer")
CONTEXT = re.compile(
    r"""(?:(?:\bpass|pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private|auth)[_\x20-]?key|credentials?)"""
    r"""["'\])]{0,2}\s{0,4}(?:(?:=>|:=|[:=]|\bis\b)\s{0,4}["'`]?|["'`])|\bbearer\s{1,4})(?=[^\s"'`<>,;]{8})""",
    re.IGNORECASE | re.ASCII)
VALUE = re.compile(r"""[^\s"'`<>,;]+""")
# Ordinary words and numbers, single or joined by signs: no credentials.
PART_OF_PROSE = r"(?:[^\W\d_A-Z]+|[A-Z][^\W\d_A-Z]*|[A-Z]+|\d+)"
PROSE = re.compile(rf"{PART_OF_PROSE}(?:[\W_]{{1,3}}{PART_OF_PROSE})*[\W_]*")

# Common words of passwords, most frequent first: the place is the number of guesses.
WORDS = ("password pass love admin welcome monkey dragon master hello login princess qwerty sunshine "
         "football baseball shadow michael jordan superman hunter freedom letmein trust secret summer "
         "winter spring autumn monday friday january march april june july august september october "
         "november december flower cookie ginger pepper cheese computer internet service server test "
         "guest root user default change example sample token value none null true false string your "
         "my the and for with from this that key api data base home house happy angel baby lucky star "
         "money music soccer hockey tiger eagle silver golden black white green blue red orange purple").split()
RANKS = {word: log10(rank + 2) for rank, word in enumerate(WORDS)}
LONGEST_WORD = max(map(len, WORDS))
WALKS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz",
         "qazwsxedcrfvtgbyhnujm", "1q2w3e4r5t6y7u8i9o0p")
NEXT = {(a, b): step for row in WALKS for step, line in ((1, row), (-1, row[::-1])) for a, b in zip(line, line[1:])}
DATE = re.compile(r"(?:19|20)\d\d(?:([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?"
                  r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
SHAPES = (("a", "z", 26), ("A", "Z", 26), ("0", "9", 10))
PART = log10(4)     # another part: one more choice of what comes next


def guess_cost(value: str) -> float:
    """Power of ten of the guesses for ``value`` by its cheapest segmentation; 0 for
    an empty value."""
    if not value:
        return 0.0
    alphabet = sum(size for low, high, size in SHAPES if any(low <= c <= high for c in value))
    free = log10(alphabet + 33 * any(not c.isalnum() or c > "\x7f" for c in value))
    low, n = value.lower(), len(value)
    spans: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]     # by end: start, cost

    for start in range(n):
        for end in range(start + 2, min(n, start + LONGEST_WORD) + 1):
            if (rank := RANKS.get(low[start:end])) is not None:
                spans[end].append((start, rank + (log10(2) if value[start:end] != low[start:end] else 0)))
        if match := DATE.match(value, start):
            spans[match.end()].append((start, log10(150 * (366 if match.end() - start > 4 else 1))))
        for width in (1, 2, 3, 4):      # the same part again and again, from its first place on
            if start >= width and value[start - width:start] == value[start:start + width]:
                continue
            end = start + width
            while value[end:end + width] == value[start:start + width] and end + width <= n:
                end += width
            if end - start >= max(3, 2 * width):
                spans[end].append((start, width * free + log10((end - start) // width)))
    start = 0
    while start < n - 1:                # maximal walks in one direction along a keyboard row
        end, step = start + 1, NEXT.get((low[start], low[start + 1]))
        while step and end < n and NEXT.get((low[end - 1], low[end])) == step:
            end += 1
        if end - start >= 3:
            spans[end].append((start, log10(len(NEXT) * (end - start))))
        start = max(end - 1, start + 1)

    best = [0.0] * (n + 1)
    for end in range(1, n + 1):
        best[end] = min([best[end - 1] + free, *(best[start] + cost + PART for start, cost in spans[end])])
    return best[n]


def secret_spans(text: str | None, least_cost: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) by start and kind; kinds as in KINDS, ends exclusive."""
    if not text:
        return []
    low, found = text.lower(), []
    if any(word in low for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(word in low for word in CONTEXT_WORDS):
        found += guessed_spans(text, sorted((start, end) for start, _, end in found), least_cost)
    return sorted(found)


def guessed_spans(text: str, fixed: list[tuple[int, int]], least_cost: float) -> list[tuple[int, int, int]]:
    """Values in credential context that are hard to guess.  ``fixed`` has the sorted
    finds of fixed formats, which may cover a value or only its beginning.

    A value reaches to the end of its unbroken run of characters, so that each run is
    judged once, with all credentials in it."""
    found, near = [], 0
    at = covered = 0        # where the search goes on; end of the fixed finds before it
    while m := CONTEXT.search(text, at):
        start = m.end()
        at = end = VALUE.match(text, start).end()
        while near < len(fixed) and fixed[near][0] <= start:
            covered = max(covered, fixed[near][1])
            near += 1
        if covered < end and not PROSE.fullmatch(text, start, end) and guess_cost(text[start:end]) >= least_cost:
            found.append((start, 3, end))
    return found


KINDS = ("assign", "access", "hex", "guess")


def find_secrets(docs: DataFrame, text_col: str = "text", least_cost: float = 12.0) -> DataFrame:
    """``docs`` with ``secrets``: kind:start:end of each find, in code points, by start.

    Kinds: assign (a key name, a sign, a value of 6 or more characters), access
    (access key ids), hex (24 or more digits), guess (other values after a credential
    word and a sign or quotation mark that are not prose and whose guess cost reaches
    10 ** ``least_cost``).  Null and empty texts
    have none."""
    def make():
        def work(texts):
            return ([[f"{KINDS[kind]}:{start}:{end}" for start, kind, end in secret_spans(t, least_cost)]
                     for t in texts],)
        return work

    return derive(docs, [quoted(text_col)], {"secrets": "array<string>"}, make)


def of_kind(secrets: Column, kind: str) -> Column:
    return F.filter(secrets, lambda x: F.startswith(x, F.lit(kind + ":")))


def without_secrets(docs: DataFrame, text_col: str = "text", least_cost: float = 12.0,
                    mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; overlapping finds become one
    mask.  Texts without a secret, null ones among them, stay as they are."""
    def make():
        def work(texts):
            return ([masked(t, secret_spans(t, least_cost), mask) for t in texts],)
        return work

    names = docs.columns
    clean = derive(docs, [quoted(text_col)], {"__clean": "string"}, make)
    return clean.withColumn(text_col, F.col("__clean")).select(*map(quoted, names))


def masked(text: str | None, spans: list[tuple[int, int, int]], mask: str) -> str | None:
    if not spans:
        return text
    kept, at = [], 0
    for start, _, end in spans:
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join([*kept, text[at:]])
