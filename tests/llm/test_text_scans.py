"""Statistics, secrets, benchmark overlaps and licenses against plain loops."""

import re

import pytest

from lodestar.llm.benchmark_overlap import  overlaps
from lodestar.llm.license_scan import Notice
from lodestar.llm.rows import word_list
from lodestar.llm.secret_scan import guess_cost, masked, secret_spans

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_prose_about_credentials_stays_whole(spark):
    """Made-up sentences with the words that introduce credentials."""
    prose = ["They will pass legislation about token classification.", "The bearer certificates and secret negotiations",
             "the key is understanding, the secret is well-seasoned vegetables", "a token of appreciation/gratitude",
             "The secret is international-cooperation-2024.", "compass headings", "pass\n\nchapter-seventeen", "'token' occurrences"]
    for text in prose:
        assert [s for s in secret_spans(text, 12.0) if s[1] == 3] == [], text
    kept = "Authorization: Bearer vK8#qz!Rw2pLm9"
    assert masked(kept, secret_spans(kept, 12.0), "[secret]") == "Authorization: Bearer [secret]"


def test_scan_time_grows_with_the_text():
    """Made-up assignments in one unbroken run, and with breaks."""
    from time import process_time
    for part in ("token=aB3$xY9!", "pwd=aaaaaaaaaaaa&", "secret: aB3$xY9!kk "):
        taken = []
        for size in (100_000, 1_000_000):
            text = part * (size // len(part))
            start = process_time()
            secret_spans(text, 12.0)
            taken.append(process_time() - start)
        assert taken[1] < 30 * taken[0] + 0.2, part


def test_guess_cost_orders_values():
    assert guess_cost("") == 0
    weak = ["password", "password2024", "qwertyuiop", "aaaaaaaaaaaa", "20240131", "abcabcabcabc"]
    assert max(map(guess_cost, weak)) < 9 < guess_cost("vK8#qz!Rw2pL")
    assert guess_cost("x" * 50_000) < 20


def test_values_beyond_a_fixed_format_are_judged():
    """The credentials are made up for the test."""
    for text, clean in [("password: Tr0ub4d$or&3xyzQ end", "[secret] end"),
                        ("/a?token=abcdef12&pwd=Zx9!kQ2#vL end", "/a?[secret] end"),
                        ("token=abcdef12,pwd=Zx9!kQ2#vL end", "[secret],pwd=[secret] end"),
                        ("token=abcdef12 end", "[secret] end")]:
        assert masked(text, secret_spans(text, 12.0), "[secret]") == clean
    assert secret_spans("token=abcdef12 end", 12.0) == [(0, 0, 14)]


def test_misspelt_notice_is_found():
    notice = Notice("licensed under the apache license version 2 0", "apache-2.0", 12)
    text = b" " + b" ".join(word_list(b"Code licenced under the Apache Licence, version 2.0 or so")) + b" "
    (start, end, edits), = notice.find(text)
    assert text[start:end].strip() == b"licenced under the apache licence version 2 0" and edits == 2
    assert notice.find(b" licensed under another kind of law ") == []


def test_every_notice_is_found():
    """A misspelt notice right before an exact one counts too."""
    from lodestar.llm.license_scan import Notice
    notice = Notice("all rights reserved", "x", 12)
    found = notice.find(b"all rights reservd all rights reserved")
    assert [(start, edits) for start, _, edits in found] == [(0, 1), (19, 0)]
