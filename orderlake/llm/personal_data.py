"""Personal data in texts: exact patterns, spread to like tokens by a skip-chain random field.

Patterns find emails, IP addresses, payment cards and phone numbers. They miss the same data where it
is written in another form, such as a phone number without its plus sign or an email with a slash.
The tokens of a text form a conditional random field: what a pattern says speaks for a kind,
neighbours in the text are linked in a chain, and tokens with the same letters and digits, near or
far, are linked by skip edges that reward equal labels. Loopy message passing settles the labels;
tokens that end up with a kind become spans in addition to those of the patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_EMAIL_TAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")  # a match never starts inside a number
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\s,;|<>\"]+")
_TELLING = re.compile(r"[0-9@]")
_PLAIN = re.compile(r"[^a-z0-9]+")

#: Evidence, in log odds, that a token has the label of the pattern that covers it.
COVERED = 6.0
#: Log odds against each kind, for any token.
PRIOR = 2.0
#: Reward for equal labels of neighbours in the text, and of like tokens anywhere in it.
CHAIN, SKIP = 0.3, 4.0
ROUNDS = 6

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int(d) * 2 - 9 * (d > "4") for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches in a row, found from each ``@`` so that long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        # The name is the longest run of its characters that ends at the @ and begins after the last match.
        start = at
        while start > done:
            block = text[max(done, start - 64):start]
            run = _EMAIL_NAME.search(block)
            if not run:
                break
            start -= len(block) - run.start()
            if run.start():
                break
        tail = _EMAIL_TAIL.match(text, at) if start < at else None
        if tail:
            yield start, 0, tail.end()
            done = tail.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns, each kind on its own, in order of start and kind."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = re.sub("[^0-9]", "", match[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _normal(x: np.ndarray) -> np.ndarray:
    return x - np.logaddexp.reduce(x, axis=-1, keepdims=True)


def field_labels(own: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Labels of a text's tokens: 0 for none, else 1 + kind.

    ``own`` has a row of log odds a token, ``groups`` the number of its group of like tokens. Tokens of a
    group are linked through one shared variable with the group's label, which carries the same
    agreement as links between all pairs at a cost that grows with the tokens alone.
    """
    n, labels = own.shape
    same = CHAIN * np.eye(labels)
    agree = SKIP * np.eye(labels)
    ahead, back = np.zeros((2, n, labels))
    to_group, from_group = np.zeros((2, n, labels))
    for _ in range(ROUNDS):
        heard = own + ahead + back + from_group
        # Along the chain, then through the groups; a message leaves out what its receiver said.
        out = np.logaddexp.reduce((heard - back)[:, :, None] + same, axis=1)
        ahead[1:] = _normal(out)[:-1]
        out = np.logaddexp.reduce((heard - ahead)[:, :, None] + same, axis=1)
        back[:-1] = _normal(out)[1:]
        to_group = _normal(np.logaddexp.reduce((own + ahead + back)[:, :, None] + agree, axis=1))
        total = np.zeros((groups.max() + 1, labels))
        np.add.at(total, groups, to_group)
        from_group = _normal(np.logaddexp.reduce((total[groups] - to_group)[:, :, None] + agree, axis=1))
    return np.argmax(own + ahead + back + from_group, axis=1)


def _form(text: str) -> str:
    return _PLAIN.sub("", text.lower())


def spread_spans(text: str, known: list[Span]) -> list[Span]:
    """Further spans: tokens that the field labels like the pattern spans they resemble.

    The field's tokens are the pattern spans and the words between them. A word takes part when it has
    a digit or an ``@``, or the letters and digits of a pattern span.
    """
    if not known:
        return []  # without evidence for any kind, every label stays at none
    forms = {_form(text[start:end]) for start, _, end in known}
    tokens = [(start, end, kind) for start, kind, end in known]
    at = 0
    for match in _WORD.finditer(text):
        start, end = match.span()
        while at < len(known) and known[at][2] <= start:
            at += 1
        if all(end <= a or b <= start for a, _, b in known[at:at + len(KINDS)]) and (
                _TELLING.search(match[0]) or _form(match[0]) in forms):
            tokens.append((start, end, -1))
    tokens.sort()
    if all(kind >= 0 for *_, kind in tokens):
        return []
    own = np.zeros((len(tokens), 1 + len(KINDS)))
    own[:, 1:] = -PRIOR
    numbers: dict[str, int] = {}
    groups = np.zeros(len(tokens), np.int64)
    for n, (start, end, kind) in enumerate(tokens):
        if kind >= 0:
            own[n, 1 + kind] = COVERED
        form = _form(text[start:end])
        # Short forms (a year, a house number) are like many others by chance and stay alone.
        groups[n] = numbers.setdefault(form if len(form) >= 7 else f"{n} alone", len(numbers))
    found = field_labels(own, groups).tolist()
    return [(start, label - 1, end) for (start, end, kind), label in zip(tokens, found, strict=True) if label and kind < 0]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, spans = [], [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            known = pattern_spans(text)
            counts.append(np.bincount([kind for _, kind, _ in known], minlength=len(KINDS)))
            digests.append(sha256(_joined(known).encode()).hexdigest())
            spans.append(_joined(known + spread_spans(text, known)))
        columns = np.array(counts, np.int64).reshape(-1, len(KINDS)).T
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c) for c in columns), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
            ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` to one row per input row with the personal data in its text.

    ``n_email, n_ip, n_card, n_phone`` count the pattern spans, ``base_sha256`` is the hash of their
    list, and ``spans`` lists all spans as ``kind:start:end`` in code points, end exclusive, by start
    and kind. Null and empty texts have no spans; repeated rows stay; other columns are ignored.
    """
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _report, f"doc_id long, {counts}, base_sha256 string, spans string")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents of a data folder."""
    return personal_data(read_table(spark, data_dir, "documents"))
