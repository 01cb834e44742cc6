"""Spans of personal data in texts, with DataFrame functions only.

For each kind, a regular expression proposes spans. A validator then confirms
them (Luhn for cards, mod-97 for IBANs, ranges and digit counts for the rest).
Every kind has a base score. Words near a span that speak for its kind raise the
score, words that speak against it lower it, and spans below the threshold go.

Email, IP, card and phone spans start at the threshold and context can only raise
them, so a valid one always stays. The weaker patterns (a bank account's IBAN, a
social security number, a date of birth) may need context.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CHUNK = 500  # characters; texts are cut into chunks to read the context of a span from
BLOCK = 256  # matches whose places are found together


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes; ``score`` is what a valid span has without context.

    A text without ``sign`` can't match and isn't searched.
    """

    name: str
    sign: str
    pattern: str
    score: float
    supports: str
    opposes: str = ""


# The patterns' loops are possessive and begin only where a run of their characters
# begins (or where the last match ended, \G). Neither changes what they match: nothing
# after a loop can use a character it took. Both keep long runs from being searched
# again from each position, or from being matched recursively. The card pattern takes
# a whole run of digits, with single spaces or hyphens between them, or nothing.
BASE_KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.8, "mail|contact|write"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|server|host"),
    Kind("card", "", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])", 0.7, "card|credit|visa|payment|karte|tarjeta|carte"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, r"phone|call|mobile|\btel|fax"),
)
MORE_KINDS = (
    Kind("iban", "", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", 0.6,
         "iban|bank|account|konto|cuenta|compte"),
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3,
         r"\bssn\b|social security|taxpayer", "order|part|serial|ticket|invoice"),
    Kind("birth_date", "-", r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])", 0.2,
         r"\bborn\b|birth|\bdob\b|geboren|nacid|naissance", "posted|published|updated|version"),
)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def iban_valid(span: Column) -> Column:
    """Whether an IBAN's length is possible and its number leaves 1 when divided by 97."""
    bare = F.replace(span, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(bare, F.lit(5), F.length(bare)), F.substring(bare, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        sign = F.substring(turned, place, F.lit(1))
        letter = F.ascii(sign) - 55
        return F.when(sign.between("0", "9"), (rest * 10 + sign.cast("int")) % 97).otherwise(
            (rest * 100 + letter) % 97)

    rest = F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add)
    return F.length(bare).between(15, 34) & (rest == 1)


def _valid(kind: str, span: Column) -> Column:
    digits = _digits(span)
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
        return span.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return luhn_valid(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return iban_valid(span)
    if kind == "ssn":
        return ~span.rlike("^(?:000|666|9)|-00-|-0000$")
    if kind == "birth_date":
        return F.try_to_date(span, "yyyy-MM-dd").isNotNull()
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(lengths: Column, first: Column) -> Column:
    """``first`` plus the sum of all lengths before each. Copies its result for each length."""
    def step(done: Column, length: Column) -> Column:
        return F.struct((done["end"] + length).alias("end"), F.concat(done["ends"], F.array(done["end"])).alias("ends"))

    none = F.struct(first.alias("end"), F.array().cast("array<int>").alias("ends"))
    return F.aggregate(lengths, none, step, lambda done: done["ends"])


def _starts(pieces: Column, matches: Column) -> Column:
    """Where each match begins, in code points, from the matches and the pieces between them.

    Lengths are added up in blocks, and blocks in turn, so that texts with very many
    matches don't copy long arrays for each.
    """
    before = F.slice(pieces, F.lit(1), F.size(matches))
    lengths = F.zip_with(before, matches, lambda piece, match: F.length(piece) + F.length(match))
    cut = lambda all_of: F.transform(F.sequence(F.lit(0), F.size(all_of) - 1, F.lit(BLOCK)),
                                     lambda i: F.slice(all_of, i + 1, F.lit(BLOCK)))
    total = lambda block: F.aggregate(block, F.lit(0), lambda x, y: x + y)
    ends = _let(_let(lengths, cut), lambda blocks: F.flatten(
        F.zip_with(blocks, _running(F.transform(blocks, total), F.lit(0)), _running)))
    return F.zip_with(ends, before, lambda end, piece: end + F.length(piece))


def _part(chunks: Column, first: Column, length: Column) -> Column:
    """Characters of a text from ``first`` on, at most CHUNK, read from its chunks."""
    chunk = F.floor(first / CHUNK).cast("int")
    return F.substring(F.concat_ws("", F.get(chunks, chunk), F.get(chunks, chunk + 1)), first % CHUNK + 1, length)


def _scored(chunks: Column, rank: int, kind: Kind, start: Column, found: Column) -> Column:
    end = start + F.length(found)
    first = F.greatest(start - CONTEXT_CHARS, F.lit(0))
    near = F.lower(F.concat_ws(" ", _part(chunks, first, start - first), _part(chunks, end, F.lit(CONTEXT_CHARS))))
    score = F.lit(kind.score) + F.when(near.rlike(kind.supports), 0.3).otherwise(0.0)
    if kind.opposes:
        score = score - F.when(near.rlike(kind.opposes), 0.3).otherwise(0.0)
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
                    F.when(_valid(kind.name, found), score).otherwise(0.0).alias("score"), found.alias("found"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in each text.

    Returns one row for each row of ``docs``: ``doc_id`` and ``spans``, an array of
    structs (start, rank, end, kind, score, found) ordered by start and then by kind.
    Positions count code points; the end is exclusive. Spans of one kind don't
    overlap. NULL and empty texts have no spans. Rows are independent of each other,
    so NULL and repeated ids are kept as they are.
    """
    kinds = BASE_KINDS + MORE_KINDS
    out = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    out = out.select("doc_id", "text", *[
        F.when(F.contains("text", F.lit(k.sign)), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)))
        .otherwise(none).alias(k.name) for k in kinds])
    out = out.select("*", *[
        F.when(F.size(k.name) > 0, F.split("text", k.pattern, -1)).alias(f"{k.name}_pieces") for k in kinds])
    out = out.select("*", *[
        F.when(F.size(k.name) > 0, _starts(F.col(f"{k.name}_pieces"), F.col(k.name))).alias(f"{k.name}_starts")
        for k in kinds], F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK}}}+"), F.lit(0)).alias("chunks"))

    def spans(rank: int, kind: Kind) -> Column:
        found = F.zip_with(F.coalesce(f"{kind.name}_starts", F.array().cast("array<int>")), kind.name,
                           lambda start, match: _scored(F.col("chunks"), rank, kind, start, match))
        return F.filter(found, lambda span: span["score"] >= THRESHOLD)

    return out.select("doc_id", F.sort_array(F.concat(*[spans(i, k) for i, k in enumerate(kinds)])).alias("spans"))


def count_kind(spans: Column, name: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == name)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_only(spans: Column) -> Column:
    return F.filter(spans, lambda span: span["rank"] < len(BASE_KINDS))
