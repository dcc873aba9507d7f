"""License notices in texts, found also where they are misspelt or cut.

A notice that may hold k errors is split into k + 1 seeds: however the errors
fall, one seed stands exactly (pigeonhole).  Exact seeds locate candidates in the
normalised text, and bounded-error matching of the ``regex`` library confirms
each and reports its edits and span."""

from __future__ import annotations

import regex
from pyspark.sql import DataFrame

from .rows import derive, quoted, word_list

# Phrases whose words are matched exactly.
PHRASES = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit",
}

# Short notices in normalised words, with the label each one proves.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons attribution": "creative-commons",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}


class Notice:
    """A notice with its seeds and its error-tolerant pattern: one error for every
    ``spacing`` characters."""

    def __init__(self, words: str, label: str, spacing: int):
        self.text, self.label = words.encode(), label
        self.errors = len(self.text) // spacing
        size, parts = len(self.text), self.errors + 1
        cuts = [size * k // parts for k in range(parts + 1)]
        self.seeds = [(self.text[a:b], a) for a, b in zip(cuts, cuts[1:])]
        # (?e) takes matches from left to right; (?b) would jump to the best and lose those before it
        self.pattern = regex.compile(b"(?e)(?:%s){e<=%d}" % (regex.escape(self.text), self.errors))

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, end, edits) in the normalised text, disjoint, from left to right."""
        windows: list[list[int]] = []
        near = []
        for seed, offset in self.seeds:
            at = text.find(seed)
            while at >= 0:
                near.append(at - offset)
                at = text.find(seed, at + 1)
        for start in sorted(near):
            low, high = max(0, start - self.errors), start + len(self.text) + self.errors
            if windows and low <= windows[-1][1]:
                windows[-1][1] = high
            else:
                windows.append([low, high])
        return [(low + m.start(), low + m.end(), sum(m.fuzzy_counts))
                for low, high in windows for m in self.pattern.finditer(text[low:high])]


def find_licenses(docs: DataFrame, text_col: str = "text", spacing: int = 12) -> DataFrame:
    """``docs`` with the license phrases and notices of every text:

    n_words; phrases (label:first word, one for every place where a phrase of PHRASES
    stands exactly); notices (label:first word:last word:edits of every notice of
    NOTICES, with at most one edit for every ``spacing`` characters); license_score
    (1 for an exact phrase or notice, less by the share of edited characters, 0
    without any).  Words count from 0.  Null and empty texts have no words."""
    def make():
        exact = [(b" %s " % words.encode(), label) for words, label in PHRASES.items()]
        fuzzy = [Notice(words, label, spacing) for words, label in NOTICES.items()]

        def scan(text):
            words = word_list(text)
            flat = b" %s " % b" ".join(words)
            phrases, notices, score = [], [], 0.0
            for phrase, label in exact:
                at = flat.find(phrase)
                while at >= 0:
                    phrases.append((flat.count(b" ", 0, at), label))
                    at = flat.find(phrase, at + 1)
            for notice in fuzzy:
                for start, end, edits in notice.find(flat):
                    first = max(0, flat.count(b" ", 0, start + 1) - 1)
                    last = max(first, flat.count(b" ", 0, end) - 1)
                    notices.append((first, min(last, len(words) - 1), notice.label, edits))
                    score = max(score, 1 - edits / len(notice.text))
            taken, best = set(), []
            for edits, a, b, label in sorted((edits, a, b, label) for a, b, label, edits in notices):
                if taken.isdisjoint(range(a, b + 1)):       # the notice with fewest edits has the place
                    taken.update(range(a, b + 1))
                    best.append((a, b, label, edits))
            return (len(words), [f"{label}:{at}" for at, label in sorted(phrases)],
                    [f"{label}:{a}:{b}:{edits}" for a, b, label, edits in sorted(best)],
                    1.0 if phrases else score)

        return lambda texts: tuple(zip(*map(scan, texts)))

    return derive(docs, [quoted(text_col).cast("binary")],
                  {"n_words": "bigint", "phrases": "array<string>", "notices": "array<string>",
                   "license_score": "double"}, make)
