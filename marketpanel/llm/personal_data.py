"""Personal data in texts: fixed patterns, and spans that weak labelers vote for.

Emails, IP addresses, payment cards and phone numbers follow fixed patterns.
Credentials have no such form. For them, several weak labelers - patterns, a
list of words, the context - vote on every candidate in the corpus. An
expectation-maximisation run over all votes estimates how reliable each
labeler is, and a classifier trained on the resulting labels decides.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "secret")
ANY = re.compile("[0-9@]")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Without the look-behind, a long run of digits would be tried from each of them, in vain.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, index in KINDS, end


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, ``@`` and a domain with a dot, in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start, then kind; matches that fail their check are dropped."""
    if not ANY.search(text):
        return []
    spans = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m.group().split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(m.group().count, "0123456789")) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


# Candidates for credentials: unbroken strings of 8 or more characters that hold a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*[0-9])[A-Za-z0-9_/+-]{8,}")
KEY_FORMAT = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,}|[0-9a-f]{32,}")
NAMED = re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api_?key|access_?key|auth|credential)s?$")
ASSIGNED = re.compile(r"[=:]\s{0,3}[\"']?$")


def votes(text: str, start: int, end: int) -> tuple[int, ...]:
    """Each labeler's vote on a candidate: 1 a credential, -1 none, 0 abstains."""
    word, before = text[start:end], text[max(0, start - 24) : start]
    assigned = ASSIGNED.search(before)
    name = before[: assigned.start()].rstrip() if assigned else before.rstrip()
    letters = sum(map(str.isalpha, word[:64]))
    digits = sum(map(str.isdigit, word[:64]))
    spread = len(set(word[:64])) / min(len(word), 64)
    return (
        1 if KEY_FORMAT.fullmatch(word) else 0,
        1 if NAMED.search(name) else 0,
        1 if assigned else 0,
        1 if letters > 2 and digits > 2 else -1,
        1 if len(word) >= 16 and spread > 0.3 else -1 if len(word) < 12 else 0,
    )


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Candidates that touch no fixed span, with the votes on each."""
    if ANY.search(text):
        taken = sorted((a, b) for a, _, b in taken)
        at = 0
        for m in CANDIDATE.finditer(text):
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            if at == len(taken) or taken[at][0] >= m.end():
                yield m.start(), m.end(), votes(text, m.start(), m.end())


# Shares of the votes -1, 0 and 1 expected of a labeler on a credential; reversed, on anything else.
EXPECTED = np.array([0.1, 0.3, 0.6])


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of a credential for each vote pattern, by expectation-maximisation.

    Labelers are taken as independent given the truth. The start is the
    majority of their votes, and ``EXPECTED`` adds a fifth as many imagined
    votes as there are: a corpus whose candidates are nearly all credentials
    is then not split in two for lack of others.
    """
    truth = 1 / (1 + np.exp(-patterns.sum(axis=1).astype(float)))
    for _ in range(rounds):
        odds = 0.0
        for label, weight in ((1, counts * truth), (0, counts * (1 - truth))):
            log = math.log(weight.sum() + 1) + np.zeros(len(patterns))
            for j in range(patterns.shape[1]):
                imagined = 0.2 * counts.sum() * EXPECTED[:: 1 if label else -1]
                share = imagined + [weight[patterns[:, j] == v].sum() for v in (-1, 0, 1)]
                log += np.log(share / share.sum())[patterns[:, j] + 1]
            odds = odds + log if label else odds - log
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def features(patterns: np.ndarray) -> np.ndarray:
    """A one for each labeler and vote, and a constant."""
    ones = [(patterns == v).astype(float) for v in (-1, 0, 1)]
    return np.hstack([*ones, np.ones((len(patterns), 1))])


def train_classifier(docs: DataFrame, text_column: str) -> np.ndarray | None:
    """Weights of the span classifier, trained on the votes on all candidates of the corpus.

    Only the distinct vote patterns and their counts reach the driver, at most
    3 to the number of labelers. None if the corpus has no candidates.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[int, ...]] = Counter()
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                seen.update(v for *_, v in candidates(text, fixed_spans(text)))
        yield pa.RecordBatch.from_arrays([pa.array([" ".join(map(str, k)) for k in seen], pa.string()), pa.array(list(seen.values()), pa.int64())], ["votes", "n"])

    rows = docs.select(text_column).mapInArrow(count, "votes string, n bigint").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: r["votes"])
    patterns, counts = np.array([r["votes"].split() for r in rows], int), np.array([r["n"] for r in rows], float)
    truth, x = estimate_labels(patterns, counts), features(patterns)
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(2000):
        miss = 1 / (1 + np.exp(-x @ weights)) - truth
        weights -= 2.0 * (x.T @ (share * miss) + 1e-4 * weights)
    return weights


SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sure: float = 0.5, row: Column | None = None) -> DataFrame:
    """Every document's spans of personal data.

    Returns id, ``fixed`` (spans of the fixed patterns) and ``spans`` (these
    and the credentials that the classifier finds with probability ``sure`` or
    more), each an array of kind, start and end in code points, end exclusive,
    by start and then kind. A null or empty text has no spans. One result per
    input row; ``row`` is carried along if given, other columns are ignored.
    """
    weights = train_classifier(docs, text_column)
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf(f"struct<fixed: {SPANS}, spans: {SPANS}>")
    def find(texts: pa.Array) -> pa.Array:
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
        rows = []
        for value in texts:
            text = value.as_py() or ""
            fixed = spans = fixed_spans(text)
            if weights is not None and (more := list(candidates(text, fixed))):
                likely = 1 / (1 + np.exp(-features(np.array([v for *_, v in more])) @ weights)) >= sure
                spans = sorted([*fixed, *((a, 4, b) for (a, b, _), yes in zip(more, likely) if yes)])
            rows.append({"fixed": named(fixed), "spans": named(spans)})
        return pa.array(rows, pa.struct([("fixed", spans_type), ("spans", spans_type)]))

    carried = [] if row is None else [row.alias("row")]
    found = docs.select(F.col(id_column).alias("id"), *carried, find(F.col(text_column)).alias("found"))
    return found.select("id", *["row"] * len(carried), "found.*")


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts with ``<KIND>`` in place of each span; overlapping spans become one of the first's kind."""
    return pa.array([redact(t.as_py(), s.as_py()) if len(s.as_py() or ()) else t.as_py() for t, s in zip(texts, spans)], pa.string())


def redact(text: str, spans: list[dict]) -> str:
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"<{span['kind'].upper()}>"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])
