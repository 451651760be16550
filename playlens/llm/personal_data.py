"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything runs as built-in column expressions. The pieces of text between the matches give the
positions of the matches and the words around them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, the words that often stand near it, and its score without them.

    Patterns start only where a run of their first characters starts or the last match ended, and
    never give characters back, so their time is linear in the text and long runs need no stack.
    """

    name: str
    pattern: str
    context: str
    score: float


KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "mail|contact|write", 0.9),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|host|server|address", 0.7),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "card|visa|credit|payment", 0.8),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|tel|mobile|fax", 0.7),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "iban|bank|account|konto|cuenta|compte", 0.8),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "ssn|social|security", 0.3),
)


def _digit_at(text: Column, i: Column) -> Column:
    return F.substring(text, i, F.lit(1)).cast("int")


def passes_luhn(digits: Column) -> Column:
    """Luhn's check: from the right, every second digit doubled, the digit sum divides by ten."""
    turned = F.reverse(digits)

    def value(i: Column) -> Column:
        digit = _digit_at(turned, i)
        doubled = digit * 2
        return F.when(i % 2 == 0, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def passes_mod97(code: Column) -> Column:
    """The account number's check: country and check digits moved behind, letters as 10 to 35, remainder 1 by 97."""
    turned = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, F.lit(1), F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        char = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(char >= 65, rest * 100 + char - 55).otherwise(rest * 10 + char - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return passes_mod97(F.regexp_replace(value, " ", ""))
    return F.lit(True)


def _starts(found: Column, gaps: Column) -> Column:
    """Where the matches ``found`` start, from the ``gaps`` of text before them."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("starts"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["before"]
        return F.struct((begin + pair["own"]).alias("at"), F.concat(state["starts"], F.array(begin)).alias("starts"))

    lengths = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda value, before: F.struct(
        F.length(before).alias("before"), F.length(value).alias("own")))
    return F.aggregate(lengths, start, add, lambda state: state["starts"])


def _spans(found: Column, gaps: Column, starts: Column, kind: Kind) -> Column:
    """The matches ``found`` of a kind that are confirmed and score high enough with the words around them."""

    def span(value: Column, i: Column) -> Column:
        near = F.lower(F.concat(F.substring(F.get(gaps, i), -CONTEXT_CHARS, CONTEXT_CHARS), F.lit(" "),
                                F.substring(F.get(gaps, i + 1), 1, CONTEXT_CHARS)))
        score = F.when(near.rlike(kind.context), min(1.0, kind.score + CONTEXT_BONUS)).otherwise(kind.score)
        begin = F.get(starts, i)
        return F.struct(F.lit(kind.name).alias("kind"), begin.alias("start"), (begin + F.length(value)).alias("end"),
                        value.alias("value"), score.cast("double").alias("score"))

    return F.filter(F.transform(found, span), lambda s: _confirmed(kind.name, s["value"]) & (s["score"] >= MIN_SCORE))


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``spans``, an array of (kind, start, end, value, score).

    Spans are ordered by kind as in :data:`KINDS`, then by start. Positions count code points, the
    end is exclusive. A null or empty text has no spans; other columns are ignored.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    rows = rows.withColumns({f"_{k.name}": F.regexp_extract_all("_text", F.lit(k.pattern), 0) for k in KINDS})
    # As columns of their own the gaps are split once, not for each match.
    rows = rows.withColumns({f"_{k.name}_gaps": F.when(F.size(f"_{k.name}") > 0, F.split("_text", k.pattern, -1)) for k in KINDS})
    rows = rows.withColumns({f"_{k.name}_starts": F.when(F.size(f"_{k.name}") > 0, _starts(
        F.col(f"_{k.name}"), F.col(f"_{k.name}_gaps"))) for k in KINDS})
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string,score:double>>)")
    return rows.select(id_col, F.concat(*[
        F.when(F.size(f"_{k.name}") > 0, _spans(*[F.col(f"_{k.name}{part}") for part in ("", "_gaps", "_starts")], k)).otherwise(none)
        for k in KINDS]).alias("spans"))
