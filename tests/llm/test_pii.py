"""Personal data spans against the plain patterns, and the estimates of labeler reliability."""

from __future__ import annotations

import random
import re

from claimscore.llm.pii import BASE_KINDS, KINDS, base_spans, candidates, fit_votes, with_personal_data
from tests.llm.texts import ODD, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    found = [
        (m.start(), BASE_KINDS.index(kind), m.end())
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if fits(kind, m.group())
    ]
    return sorted(found)


# Made-up contact data, card numbers and secrets.
SAMPLES = [
    "mail a.b@c.de, x@y@z.org @a.b a@b..c a@b.c.d@e.f", "1.2.3.4.5 300.1.1.1 1.2.3.4 001.2.3.4 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1111", "call +1 (555) 010-9999 or +44 20 7946 0018.", "4111111111111111 4111111111111111",
]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(4)
    noise = ["".join(rng.choice("a1 .@+-()%0é4") for _ in range(rng.randint(1, 60))) for _ in range(4000)]
    for text in [*ODD, *SAMPLES, *noise]:
        assert base_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "a@" * 150_000, "1." * 150_000, "+1 " * 100_000):
        base_spans(run)


def test_found_and_redacted(spark):
    secret = 'set token = "24be64439e3e49cf46b2d7c90f3602a3" now'
    texts = [*ODD, *SAMPLES, *[secret] * 20, *[f"see section: {'a' * 20} and 1234567"] * 20]
    docs = documents(spark, texts).selectExpr("*", "1 AS pii")
    got = {r.doc_id: r for r in with_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        spans = [(s.start, KINDS.index(s.kind), s.end) for s in got[i].pii]
        assert [s for s in spans if s[1] < 4] == plain_spans(text) and got[i].text == text
    at = len(ODD) + len(SAMPLES)
    assert [text_of(secret, s) for s in got[at].pii] == [("secret", "24be64439e3e49cf46b2d7c90f3602a3")]
    assert got[len(texts) - 1].pii == [] and got[None].pii == [] and len(got) == len(texts) + 1
    clean = {r.doc_id: r.text for r in with_personal_data(docs, redact=True).collect()}
    assert clean[at] == 'set token = "[secret]" now' and clean[0] is None and clean[4] == "one"
    assert clean[len(ODD) + 3] == "call [phone] or [phone]."
    assert with_personal_data(docs.where("false")).count() == 0


def test_common_forms_are_found_and_look_alikes_left(spark):
    # Made-up people, numbers and passwords; the bank account is a documented example.
    wanted = [
        ("call (212) 555-0199 after six", "number", "(212) 555-0199"),
        ("my phone is 212-555-0199, ring twice", "number", "212-555-0199"),
        ("his ssn 078-05-1120 was printed", "number", "078-05-1120"),
        ("pay to account DE89 3704 0044 0532 0130 00 today", "iban", "DE89 3704 0044 0532 0130 00"),
        ("the password: hunter2", "secret", "hunter2"),
        ("with password = sTr0ng!pass, then log in", "secret", "sTr0ng!pass"),
        ("Dear Maria Lopez, thank you", "name", "Maria Lopez"),
        ("signed Thomas A. Keller", "name", "Thomas A. Keller"),
    ]
    plain = [
        "released on 2020-01-02 as planned", "about 10 000 000 people", "from 1990 - 1995 only", "note: something important",
        "see chapter: introduction", "the Golden Gate Bridge is long", "version 1.2.3-4567890", "FR12 is a road", "ratio 3:4 or 12:30:45",
        "Paul said no", "pages 100-105, 200-210", "a list: alpha, beta", "https://example.org/page",
    ]
    texts = [text for text, *_ in wanted] + plain
    got = {r.doc_id: r.pii for r in with_personal_data(documents(spark, texts)).collect()}
    found = [[text_of(texts[i], span) for span in got[i]] for i in range(len(texts))]
    assert [(*pair, value) for pair, value in zip(found, texts)][: len(wanted)] == [((kind, value), text) for text, kind, value in wanted]
    assert not any(found[len(wanted) :])


def test_a_digit_elsewhere_changes_nothing(spark):
    secret = 'api_key = "made-up-correct-horse-battery"'
    docs = documents(spark, [secret, f"{secret} 1"])
    one, other = (r.pii for r in with_personal_data(docs).where("doc_id IS NOT NULL").orderBy("doc_id").collect())
    assert one == other


def test_long_texts_of_candidates_take_linear_time():
    for run in ("= a" * 100_000, ":" * 300_000, "A" * 300_000, "Ab " * 100_000, "AB12" * 70_000, "1 (" * 100_000, "=" + "!" * 300_000):
        candidates(run, [])


def text_of(text: str, span) -> tuple[str, str]:
    return span.kind, text[span.start : span.end]


def test_reliable_labelers_outvote_a_random_one():
    rng, patterns = random.Random(1), {}
    for _ in range(5000):
        truth = rng.random() < 0.3
        votes = tuple(int(truth if rng.random() < p else not truth) for p in (0.95, 0.9, 0.85, 0.5))
        patterns[4, votes] = patterns.get((4, votes), 0) + 1
    found = fit_votes(patterns)
    assert found[4, (1, 1, 1, 0)] > 0.9 > 0.1 > found[4, (0, 0, 0, 1)] and fit_votes({}) == {}
