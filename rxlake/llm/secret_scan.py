"""Secrets in texts: known formats, and literals that reach a name which tells of a secret.

Known formats are found by patterns. All other secrets look like any string, so only the
name that they are given tells them apart. A small lexer reads assignments of source code
and configuration files (``name = "value"``, ``"name": 'value'``, ``NAME := $OTHER + "x"``)
as pairs of a name and the terms of its value. A term is a literal or another name.
Literals flow along names, so that in ``a = "x7Gk2pQz"; password = a`` the literal counts as
a password. What the name says and how random the literal looks make up its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.llm.store import small_batches

THRESHOLD = 0.7
KINDS = ("assign", "access", "hex", "literal")
FORMATS = KINDS[:3]
SPANS = "array<struct<start int, rank int, end int, kind string, name string, score double, found string>>"

# In all patterns, loops that can't give back a character are possessive: time stays in
# proportion to the text's length.
_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                       re.ASCII | re.IGNORECASE)
_ASSIGNED_SIGNS = ("passw", "secret", "token", "api")
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}+")
_HEX = re.compile("(?<![0-9a-f])[0-9a-f]{24,}+")

_QUOTED = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`)"""
_BARE = r"""[^\s"'`,;+(){}\[\]<>$]++"""
_TERM = rf"(?:{_QUOTED}|\$\{{?[A-Za-z_][A-Za-z0-9_.]*+\}}?|{_BARE})"
_TYPE = r"(?:[ \t]*+:[ \t]*+[A-Za-z_][A-Za-z0-9_.\[\]]*+(?=[ \t]*+=))?+"
_STATEMENT = re.compile(
    rf"""(?<![A-Za-z0-9_.-])([A-Za-z_][A-Za-z0-9_.-]*+)["'\]]?+{_TYPE}[ \t]*+(?::=|=>|=(?!=)|:(?!//))[ \t]*+"""
    rf"""({_TERM}(?:[ \t]*+\+[ \t]*+{_TERM})*+)""")
_TERMS = re.compile(_TERM)
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.]*")

# Parts of names that speak for a secret, and those that say that the value only describes one.
_SECRET_NAME = re.compile(
    r"passw|passwd|pwd|passphrase|secret|token|credential|private_?key|access_?key|api_?key|auth_?key|signing_?key|"
    r"encryption_?key|bearer", re.ASCII | re.IGNORECASE)
_DESCRIBES = re.compile(r"(?:name|url|uri|path|file|type|length|size|count|hint|label|field|policy|expiry|ttl|id|limit)s?$",
                        re.ASCII | re.IGNORECASE)
_SECRET_SIGNS = ("passw", "pwd", "passphrase", "secret", "token", "credential", "key", "bearer")
_PLACEHOLDER = re.compile(r"^(?:<.*>|\$.*|%.*%|\{.*\}|x+|\*+|\.+|none|null|true|false|changeme|example.*|your.*|.*placeholder.*|todo)$",
                          re.ASCII | re.IGNORECASE)


def name_score(name: str) -> float:
    """How strongly a name tells that its value is a secret, from 0 to 0.5."""
    if not _SECRET_NAME.search(name):
        return 0.0
    return 0.1 if _DESCRIBES.search(name) else 0.5


def literal_score(literal: str) -> float:
    """How much a literal looks like a secret and not like a word or a placeholder, from 0 to 0.5."""
    n = len(literal)
    if n < 6 or literal.isspace() or _PLACEHOLDER.match(literal):
        return 0.0
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    classes = sum(map(bool, (re.search("[a-z]", literal), re.search("[A-Z]", literal), re.search("[0-9]", literal),
                             re.search("[^A-Za-z0-9 ]", literal))))
    return min(0.2, entropy / 20) + 0.1 * min(classes - 1, 3) - (0.2 if " " in literal else 0.0)


def assignments(text: str) -> list[tuple[str, list[tuple[int, int]], list[str]]]:
    """Each assignment's name, the spans of its literals and the names in its value."""
    found = []
    for statement in _STATEMENT.finditer(text):
        literals, names = [], []
        for term in _TERMS.finditer(text, *statement.span(2)):
            start, end = term.span()
            if text[start] in "\"'`":
                literals.append((start + 1, end - 1))
            elif text[start] == "$":
                names.append(text[start:end].strip("${}"))
            else:
                if _NAME.fullmatch(text, start, end):
                    names.append(text[start:end])
                literals.append((start, end))
        found.append((statement[1], literals, names))
    return found


def assigned_secrets(text: str) -> Iterator[tuple[int, int, str, float]]:
    """Literals that reach the name of a secret, directly or over other names: start, end, name and score.

    A name stands for its last assignment before it is used, or else for its first one.
    """
    lowered = text.lower()
    if not any(sign in lowered for sign in _SECRET_SIGNS):
        return
    found = assignments(text)
    first: dict[str, int] = {}
    for i, (name, _, _) in enumerate(found):
        first.setdefault(name, i)
    last: dict[str, int] = {}
    sources = []
    for i, (name, _, names) in enumerate(found):
        sources.append([last.get(n, first.get(n)) for n in names if n in first])
        last[name] = i
    best: dict[int, tuple[float, str]] = {}
    for wanted in sorted({name_score(name) for name, _, _ in found} - {0.0}, reverse=True):
        for i, (name, _, _) in enumerate(found):
            todo = [i] if name_score(name) == wanted else []
            while todo:
                at = todo.pop()
                if at not in best:
                    best[at] = wanted, name
                    todo += sources[at]
    for i in sorted(best):
        score, name = best[i]
        for start, end in found[i][1]:
            if text[start - 1] in "\"'`" or text[start:end] not in first:
                total = score + literal_score(text[start:end])
                if total >= THRESHOLD:
                    yield start, end, name, round(total, 3)


def secrets_of(text: str) -> list[dict]:
    """All spans of one text in order of start and kind."""
    spans = []

    def add(rank: int, start: int, end: int, name: str | None, score: float, found: str) -> None:
        spans.append({"start": start, "rank": rank, "end": end, "kind": KINDS[rank], "name": name, "score": score,
                      "found": found})

    lowered = text.lower()
    if any(sign in lowered for sign in _ASSIGNED_SIGNS):
        for m in _ASSIGNED.finditer(text):
            if len(m[2]) >= 6:
                add(0, *m.span(), m[1], 1.0, m[2])
    for rank, pattern in ((1, _ACCESS), (2, _HEX)):
        for m in pattern.finditer(text):
            add(rank, *m.span(), None, 1.0, m[0])
    for start, end, name, score in assigned_secrets(text):
        add(3, start, end, name, score, text[start:end])
    spans.sort(key=lambda s: (s["start"], s["rank"]))
    return spans


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                               ("name", pa.string()), ("score", pa.float64()), ("found", pa.string())]))
    for batch in batches:
        spans = [secrets_of(text.as_py() or "") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in each text.

    Returns one row for each row of ``docs``: ``doc_id`` and ``spans``, an array of structs
    (start, rank, end, kind, name, score, found) ordered by start and then by kind. Kinds are

    - ``assign``: a value of six or more characters after a word like password, secret or token
    - ``access``: an access key id of a cloud service
    - ``hex``: 24 or more hexadecimal digits
    - ``literal``: a literal that reaches the name of a secret over assignments

    Positions count code points; the end is exclusive. Spans of different kinds may overlap.
    NULL and empty texts have no spans. Rows are independent of each other, so NULL and
    repeated ids are kept as they are.
    """
    ids = docs.schema[id_col].dataType.simpleString()
    return (small_batches(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(_scan, f"doc_id {ids}, spans {SPANS}"))


def known_formats(spans: Column) -> Column:
    return F.filter(spans, lambda span: span["rank"] < len(FORMATS))
