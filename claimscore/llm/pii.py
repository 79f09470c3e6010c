"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers that fit their patterns
are always reported. Looser candidates (assigned secrets, numbers in any
grouping, bank accounts and names of persons) are judged by labelers that look at their
form, at lists of known prefixes and names, at the words before them and at how varied they are.
No labeler is trusted: expectation-maximisation estimates from their agreement
how reliable each one is, and a logistic regression trained on the resulting
probabilities decides on each candidate from the votes and from traits of the span and its surroundings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "number", "iban", "name")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"""[=:][ ]{0,3}["'`]?([A-Za-z0-9!#$%&*+@^_~-][^\s"'`<>()\[\]{},;:=]{5,}+)""")
_NUMBER = re.compile(r"(?<![0-9A-Za-z.,/_-])\(?[0-9](?:[ .()-]{0,2}[0-9]){6,18}+(?![0-9A-Za-z_/]|[.,-][0-9])")
_IBAN = re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]){11,30}+(?![0-9A-Za-z])")
_DIGIT = re.compile("[0-9]")

# Names under which secrets are assigned, and words that announce a personal number.
SECRET_NAMES = frozenset("token secret password passwd pwd key apikey api_key auth credential bearer".split())
NUMBER_NAMES = frozenset(
    "account iban card phone tel mobile cell fax call ssn social passport member customer patient id no number".split()
)
PERSON_NAMES = frozenset("mr mrs ms miss dr prof name contact dear signed sincerely regards patient customer employee".split())
_TITLES = "|".join(sorted(word.capitalize() for word in PERSON_NAMES))
_NAME = re.compile(rf"(?<![^\W_])(?!(?:{_TITLES})\b)([A-Z][a-zà-öø-ÿ]+)(?: [A-Z]\.)?(?:[ -][A-Z][a-zà-öø-ÿ]+){{1,2}}(?![^\W_])")
# Common first names in English, German, French and Spanish.
FIRST_NAMES = frozenset(
    """Alice Anna Antonio Carlos Carmen Charles Charlotte Christine Claire Daniel David Elena Elizabeth Emily Emma Eva
    Francisco Frank George Hans Isabel James Jean Jennifer John Jonas Jose Joseph Juan Julia Julie Karl Klaus Laura Linda
    Louis Lucas Lucia Luis Manuel Marco Maria Marie Mark Martin Mary Matthew Michael Miguel Nicolas Patricia Paul Pedro
    Peter Philippe Pierre Robert Sarah Sofia Sophie Stefan Susan Thomas Ursula Werner William""".split()
)
# Countries whose bank accounts have an IBAN, the most frequent ones.
IBAN_COUNTRIES = frozenset("AT BE BG CH CZ DE DK EE ES FI FR GB GR HR HU IE IT LT LU LV NL NO PL PT RO SE SI SK".split())
# Groupings of telephone and social security numbers, and of dates, amounts, years and versions.
PERSONAL_NUMBER = re.compile(r"\([0-9]{3}\)[ -]?[0-9]{3}[ -][0-9]{4}|[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
PLAIN_NUMBER = re.compile(
    r"[0-9]{4}[.-][0-9]{2}[.-][0-9]{2}|[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4}|[0-9]{1,3}(?:[ .][0-9]{3})+"
    r"|(?:19|20)[0-9]{2}[ -]+(?:19|20)[0-9]{2}|[0-9]{1,3}(?:\.[0-9]{1,3}){2,}[.-][0-9]+"
)
# First digits of payment cards.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@domain``, found from each @ backwards, in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def base_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all e-mail, IP, card and phone matches, in order; a kind is its place in KINDS."""
    if not text:
        return []
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m.group().split("."))):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m.group()) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _votes(kind: int, value: str, before: list[str], quoted: bool) -> tuple[int, int, int, int]:
    """What the labelers of form, lists, surroundings and variety say of a candidate: 1, 0 or -1 for no opinion."""
    digits = "".join(c for c in value if "0" <= c <= "9")
    varied = int(len(set(value)) >= min(8, len(value) // 2 + 1))
    if kind == 4:
        mixed = bool(digits) and any(c.isalpha() for c in value)
        return int(mixed), int(bool(SECRET_NAMES & set(before))), int(quoted), varied
    if kind == 5:
        form = 1 if PERSONAL_NUMBER.fullmatch(value) else 0 if PLAIN_NUMBER.fullmatch(value) else -1
        if len(digits) >= 12:
            form = int(_luhn(digits))
        known = int(digits.startswith(CARD_PREFIXES)) if 12 <= len(digits) <= 19 else -1
        return form, known, int(bool(NUMBER_NAMES & set(before))), int(len(set(digits)) >= min(5, len(digits) // 2 + 1))
    if kind == 6:
        plain = value.replace(" ", "")
        check = int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
        return int(check), int(value[:2] in IBAN_COUNTRIES), int(bool(NUMBER_NAMES & set(before))), varied
    first, last = re.split("[ -]", value)[:: len(re.split("[ -]", value)) - 1]
    return -1, int(first in FIRST_NAMES), int(bool(PERSON_NAMES & set(before))), int(last not in FIRST_NAMES)


def _traits(value: str, text: str, start: int, end: int) -> tuple[int, ...]:
    """Yes-or-no traits of a span and its surroundings, for the classifier alone."""
    return (
        int(len(value) >= 16),
        int(not value.isalnum()),
        int(value.lower() != value != value.upper()),
        int(text[max(0, start - 2) : start].endswith((": ", "= ", ":", "="))),
        int(text[end : end + 1] in ("", "\n")),
    )


def candidates(text: str | None, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int, tuple]]:
    """Looser spans outside ``base``: (start, kind, end, pattern), the pattern being the votes followed by the traits."""
    if not text:
        return []
    places = [(*m.span(1), 4) for m in _SECRET.finditer(text)]
    if _DIGIT.search(text):
        places += [(*m.span(), 5) for m in _NUMBER.finditer(text)] + [(*m.span(), 6) for m in _IBAN.finditer(text)]
    names = ((m, text[max(0, m.start() - 12) : m.start()].lower()) for m in _NAME.finditer(text))
    places += [(*m.span(), 7) for m, before in names if m[1] in FIRST_NAMES or PERSON_NAMES & set(re.findall("[a-z]+", before))]
    found, after, free = [], 0, 0
    # Where candidates overlap, the first counts, and of those that begin together the most particular.
    for start, end, kind in sorted(places, key=lambda p: (p[0], -p[2])):
        while after < len(base) and base[after][2] <= start:
            after += 1
        if start < free or after < len(base) and base[after][0] < end:
            continue
        value = text[start:end]
        if kind == 4:
            value = value.rstrip(".!?")
            end = start + len(value)
        before = re.findall("[a-z_]+", text[max(0, start - 30) : start].lower())[-2:]
        votes = _votes(kind, value, before, text[start - 1 : start] in ("'", '"', "`"))
        found.append((start, kind, end, (votes, *_traits(value, text, start, end))))
        free = end
    return found


def fit_votes(patterns: dict[tuple, int], rounds: int = 50, trust: float = 0.1) -> dict[tuple, float]:
    """The probability that a candidate with each pattern (kind, votes, traits...) is personal data.

    Expectation-maximisation starts at the share of labelers in favour and estimates,
    per kind, how often there is personal data and how each labeler votes on
    it and on other text. Labelers are taken to be right four times in five to begin with, which counts as
    much as ``trust`` times the candidates; so where no text holds personal data, none is made up. The
    classifier is then fitted to those probabilities, each pattern weighted by its count.
    """
    if not patterns:
        return {}
    keys = sorted(patterns)
    count = np.array([patterns[k] for k in keys], float)
    kind, votes = np.array([k[0] for k in keys]), np.array([k[1] for k in keys])
    truth = (votes == 1).mean(axis=1) * 0.9 + 0.05
    for _ in range(rounds):
        odds = np.zeros(len(keys))
        for own in (kind == k for k in np.unique(kind)):
            yes, no = count[own] * truth[own], count[own] * (1 - truth[own])
            odds[own], prior = np.log((yes.sum() + 1) / (no.sum() + 1)), 1 + trust * count[own].sum()
            for vote in votes[own].T:
                for value in (0, 1):
                    chosen = vote == value
                    right = (yes[chosen].sum() + prior * (0.8 if value else 0.2)) / (yes[vote >= 0].sum() + prior)
                    wrong = (no[chosen].sum() + prior * (0.2 if value else 0.8)) / (no[vote >= 0].sum() + prior)
                    odds[np.flatnonzero(own)[chosen]] += np.log(right / wrong)
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    traits = np.array([k[2:] for k in keys], float).reshape(len(keys), -1)
    general = np.column_stack([np.ones(len(keys)), *(votes.T == 1), *(votes.T == 0), traits])
    # Each kind has weights of its own.
    features = np.hstack([general * (kind == k)[:, None] for k in np.unique(kind)])
    weights, share = np.zeros(features.shape[1]), count / count.sum()
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-features @ weights))
        curve = (features.T * (share * guess * (1 - guess))) @ features + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, features.T @ (share * (truth - guess)) - 1e-3 * weights)
    return dict(zip(keys, (1 / (1 + np.exp(-features @ weights))).tolist()))


def fit_classifier(docs: DataFrame, text: str = "text") -> dict[tuple, float]:
    """The span classifier for ``docs``, from the votes on all its candidates.

    The driver receives the number of candidates of each pattern; four kinds of candidates, three answers
    from each of four labelers and five traits bound the patterns, whatever the size of ``docs``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen.update((kind, *pattern) for _, kind, _, pattern in candidates(value, base_spans(value)))
        columns = [pa.array([[*k[1], *k[2:]] for k in seen], pa.list_(pa.int32())), pa.array(seen.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], pa.int32()), *columns], ["kind", "pattern", "n"])

    counts = docs.select(text).mapInArrow(count, "kind int, pattern array<int>, n long").groupBy("kind", "pattern").sum("n")
    return fit_votes({(r[0], tuple(r[1][:4]), *r[1][4:]): r[2] for r in counts.collect()})


def with_personal_data(
    docs: DataFrame, classifier: dict[tuple, float] | None = None, text: str = "text", redact: bool = False
) -> DataFrame:
    """``docs`` with ``pii``: the kind, start and end (code points, end exclusive) of each span, in order.

    ``classifier`` comes from ``fit_classifier``; it is fitted on ``docs`` if not given. With
    ``redact`` each span's text is replaced by its kind in brackets; the spans still point into the given text.
    A null text has no spans and stays null. A column ``pii`` of ``docs`` is replaced.
    """
    docs = docs.drop("pii")
    known = fit_classifier(docs, text) if classifier is None else classifier
    at, names = docs.columns.index(text), [*docs.columns, "pii"]
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def redacted(value: str | None, spans: list[tuple[int, int, int]]) -> str | None:
        parts, done = [], 0
        for start, kind, end in spans:
            if end > done:
                parts += [value[done:start], f"[{KINDS[kind]}]" if start >= done else ""]
                done = end
        return "".join([*parts, value[done:]]) if spans else value

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = batch.column(at).to_pylist(), []
            for value in texts:
                base = base_spans(value)
                more = [(s, k, e) for s, k, e, pattern in candidates(value, base) if known.get((k, *pattern), 0.0) >= 0.5]
                rows.append(sorted(base + more))
            columns = list(batch.columns)
            if redact:
                columns[at] = pa.array(map(redacted, texts, rows), columns[at].type)
            found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in own] for own in rows]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, spans_type)], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(find, f"{schema}, pii array<struct<kind:string,start:int,end:int>>")
