"""Personal data in texts: patterns, and a span classifier trained without labels.

Patterns find e-mail addresses, IPv4 addresses, payment card numbers and
international phone numbers.  They also give *doubtful* candidates: strings of
the right shape that fail the pattern's check (an address part above 255, a
wrong check digit, too few digits) and long values assigned to a name, which
may be secrets.

Four labelers vote on every candidate: the strict pattern, a gazetteer (known
prefixes, reserved ranges, telling names), the context (neighboring characters
and words) and the make-up of the characters.  Expectation-maximisation over
the votes of the whole corpus estimates how reliable each labeler is per kind,
and gives each combination of votes a probability.  A logistic classifier on
votes, kind and length learns from these and decides about the doubtful
candidates.  Pattern matches that pass their check always stay.

Only counts of vote combinations reach the driver: at most a few thousand
rows, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind:int,start:int,end:int,sure:boolean,code:int>>"

#: Log odds of personal data given the strict pattern's vote.
PATTERN_ODDS = {-1: math.log(0.01 / 0.9), 0: 0.0, 1: math.log(0.99 / 0.1)}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive runs keep these linear on long strings of digits; a match never starts inside a run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"[=:] ?[\"']?([A-Za-z0-9_/+-]{16,}+)")
_TELLING = {
    "email": ("mail", "contact", "write", "@"), "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "pay", "credit"), "phone": ("phone", "call", "tel", "fax", "mobile"),
    "secret": ("token", "key", "secret", "password", "passwd", "credential"),
}


def passes_luhn(digits: str) -> bool:
    """The check of payment card numbers: every second digit from the right doubled, sum divisible by 10."""
    values = [int(c) for c in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches found from the ``@`` outwards, so that text without one costs nothing."""
    at, free = text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _candidates(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """``(kind, start, end, passes its check)``; matches of one kind never overlap."""
    for start, end in _emails(text):
        yield "email", start, end, True
    for m in _IP.finditer(text):
        yield "ip", m.start(), m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19:
            yield "card", m.start(), m.end(), passes_luhn(digits)
    for m in _PHONE.finditer(text):
        n = sum(c.isdigit() for c in m[0])
        if n >= 5:
            yield "phone", m.start(), m.end(), 9 <= n <= 15
    for m in _SECRET.finditer(text):
        yield "secret", m.start(1), m.end(1), False


def _gazetteer(kind: str, value: str, before: str) -> int:
    if kind == "email":
        return 1 if re.search(r"\.(com|org|net|edu|gov|info|io|[a-z]{2})$", value.lower()) else -1
    if kind == "ip":
        return -1 if value.split(".")[0] in ("0", "127", "255") else 1
    if kind == "card":
        return 1 if value[0] in "3456" else -1
    if kind == "phone":
        return 1 if value[1] in "123456789" else -1
    return 1 if any(w in before for w in _TELLING[kind]) else -1


def _votes(text: str, kind: str, start: int, end: int, passes: bool) -> tuple[int, int, int, int]:
    """Votes of pattern, gazetteer, context and make-up: 1 for, -1 against, 0 for no opinion."""
    value, before = text[start:end], text[max(0, start - 24):start].lower()
    pattern = 0 if kind == "secret" else 1 if passes else -1
    if (start and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum()):
        context = -1
    else:
        context = 1 if any(w in before for w in _TELLING[kind]) else 0
    signs = {c for c in value if c.isalnum()}
    mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
    makeup = (1 if mixed and len(signs) >= 8 else -1) if kind == "secret" else (1 if len(signs) >= 3 else -1)
    return pattern, _gazetteer(kind, value, before), context, makeup


def encode_signs(kind: int, votes: tuple[int, ...], length: int) -> int:
    """One number for kind, votes and length class: all that the classifier sees of a candidate."""
    code = kind
    for v in votes:
        code = code * 3 + v + 1
    return code * 4 + min(3, length // 12)


def decode_signs(code: int) -> tuple[int, list[int], int]:
    code, length = divmod(code, 4)
    votes = []
    for _ in range(4):
        code, v = divmod(code, 3)
        votes.append(v - 1)
    return code, votes[::-1], length


def find_spans(text: str) -> list[dict]:
    """All candidates of a text in order of kind and start; doubtful ones never overlap sure ones."""
    found = [(KINDS.index(k), a, b, ok, encode_signs(KINDS.index(k), _votes(text, k, a, b, ok), b - a))
             for k, a, b, ok in _candidates(text)]
    sure = sorted((s for s in found if s[3]), key=lambda s: s[1])
    starts, reach = [s[1] for s in sure], np.maximum.accumulate([s[2] for s in sure] or [0])
    free = lambda s: not (k := int(np.searchsorted(starts, s[2]))) or reach[k - 1] <= s[1]
    names = ("kind", "start", "end", "sure", "code")
    return [dict(zip(names, s)) for s in sorted(found) if s[3] or free(s)]


def _searcher(text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("sure", pa.bool_()), ("code", pa.int32())]))
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                spans = [find_spans(t) if t else [] for t in part.column(text_at).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, kind)], ["id", "spans"])
    return run


def candidate_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)``: the candidates of every text, one row per row; none for a null text."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_searcher(1), f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}")


def reliabilities(codes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a candidate with each code is personal data, by expectation-maximisation.

    Per kind there are two classes.  Each labeler votes with its own
    probabilities in each class, independently of the others.  Those of the
    strict pattern are known: one random number in ten has the right check
    digit, and a real one hardly ever has a wrong one.  The others are
    estimated, starting from the pattern's vote or, where it has none, from
    the balance of the rest.
    """
    parts = [decode_signs(int(c)) for c in codes]
    kinds, votes = np.array([p[0] for p in parts]), np.array([p[1] for p in parts]).reshape(-1, 4)
    truth = np.where(votes[:, 0] == 0, 0.5 + votes.sum(1) / 8, 0.5 + 0.45 * votes[:, 0])
    for kind in np.unique(kinds):
        own = kinds == kind
        v, n, p = votes[own], counts[own].astype(float), truth[own]
        for _ in range(rounds):
            odds = np.log((n * p).sum() + 1) - np.log((n * (1 - p)).sum() + 1)
            for k in range(4):
                for vote in (-1, 0, 1):
                    # Prior counts keep "for" the sign of the class that labelers are meant to find.
                    has = v[:, k] == vote
                    if k == 0:
                        odds = odds + has * PATTERN_ODDS[vote]
                        continue
                    true = ((n * p)[has].sum() + 2 + 2 * vote + 1) / ((n * p).sum() + 9)
                    false = ((n * (1 - p))[has].sum() + 2 - 2 * vote + 1) / ((n * (1 - p)).sum() + 9)
                    odds = odds + has * (np.log(true) - np.log(false))
            p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        truth[own] = p
    return truth


def _features(codes: np.ndarray) -> np.ndarray:
    rows = np.zeros((len(codes), len(KINDS) * 13 + 5))
    for r, code in enumerate(codes):
        kind, votes, length = decode_signs(int(code))
        rows[r, [kind * 13 + 3 * k + v + 1 for k, v in enumerate(votes)]] = 1
        rows[r, [kind * 13 + 12, len(KINDS) * 13 + length, len(KINDS) * 13 + 4]] = 1
    return rows


def train_classifier(codes: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Probability per code from a logistic model fitted to the estimated labels, weighted by counts."""
    target, x = reliabilities(codes, counts), _features(codes)
    share = np.log1p(counts) / np.log1p(counts).sum()
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += 8 * (x.T @ (share * (target - p)) - 1e-4 * weights)
    return 1 / (1 + np.exp(-x @ weights))


def accepted_codes(candidates: DataFrame, least: float = 0.5) -> list[int]:
    """Codes of the doubtful candidates that the classifier takes for personal data."""
    spans = candidates.select(F.explode("spans").alias("s")).select("s.code", "s.sure")
    rows = spans.groupBy("code").agg(F.count(F.lit(1)).alias("n"), F.bool_and("sure").alias("sure")).collect()
    if not rows:
        return []
    rows.sort(key=lambda r: r.code)
    p = train_classifier(np.array([r.code for r in rows]), np.array([r.n for r in rows]))
    return [r.code for r, q in zip(rows, p) if q >= least and not r.sure]


def _is_accepted(codes: list[int]):
    return lambda s: s["sure"] | F.array_contains(F.lit(codes).cast("array<int>"), s["code"])


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    kind = lambda s: F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def personal_data(candidates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, spans)`` with the accepted spans of each row of :func:`candidate_spans`.

    Positions are code points, ends exclusive; ``sure`` marks spans that a
    pattern and its check found.  ``candidates`` is read twice.
    """
    codes = accepted_codes(candidates)
    return candidates.select(F.col("id").alias(id_col), F.filter("spans", _is_accepted(codes)).alias("spans"))


def _redactor(at: int, codes: frozenset[int]):
    def clean(text: str | None) -> str | None:
        if not text:
            return text
        out, done = [], 0
        for s in sorted(find_spans(text), key=lambda s: (s["start"], -s["end"])):
            if (s["sure"] or s["code"] in codes) and s["end"] > done:
                if s["start"] >= done:
                    out += [text[done:s["start"]], f"<{KINDS[s['kind']].upper()}>"]
                done = s["end"]
        return "".join(out) + text[done:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                texts = pa.array([clean(t) for t in part.column(at).to_pylist()], pa.string())
                yield part.set_column(at, batch.schema.names[at], texts)
    return run


def redact(docs: DataFrame, codes: list[int], text_col: str = "text") -> DataFrame:
    """``docs`` with every accepted span replaced by its kind, such as ``<EMAIL>``; null stays null.

    ``codes`` are those of :func:`accepted_codes`.  Overlapping spans become one.
    """
    return docs.mapInArrow(_redactor(docs.columns.index(text_col), frozenset(codes)), docs.schema)
