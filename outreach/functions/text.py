"""Text cleaning for identifiers and debtor names, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mis-decoded byte sequences (UTF-8 read as Windows-1252) and the letter they stand for,
# longest first so a short sequence never eats part of a longer one.
MISDECODED_LETTERS: tuple[tuple[str, str], ...] = (
    ("\u00c3\u0192\u00c2\u2018", "N"),
    ("\u00c3\u201a\u00c2\u00a6", "N"),
    ("\u00c3\u0192\u00c2\u008d", "I"),
    ("\u00c3\u2018", "N"),
    ("\u00c3\u2021", "A"),
)
# Honorifics removed from names as whole words, with an optional trailing dot.
HONORIFICS: tuple[str, ...] = ("SR(A)", "SRA", "SR", "SENOR(A)", "SENORES", "SENORA", "SENOR")
# Characters deleted from names after honorifics are gone (digits are deleted too).
NAME_DELETED_CHARS = ".#$/<>*¡!?¿_-{}+"

_HONORIFIC_ALTERNATION = "|".join(h.replace("(", r"\(").replace(")", r"\)") for h in HONORIFICS)
HONORIFIC_PATTERN = rf"(?<![\p{{L}}\p{{N}}])({_HONORIFIC_ALTERNATION})\.?(?![\p{{L}}\p{{N}}])"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c: str | Column, chars: str) -> Column:
    """Delete every character of `chars` from the text."""
    return F.translate(col_(c), chars, "")


def campaign_account(c: str | Column) -> Column:
    """Account id as campaigns write it: dashes removed."""
    return strip_chars(c, "-")


def intake_id(c: str | Column) -> Column:
    """Customer or account id as the intake writes it: dots and dashes removed."""
    return strip_chars(c, ".-")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with empty text read as NULL."""
    t = F.trim(col_(c))
    return F.when(t != "", t)


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or only spaces."""
    return F.coalesce(F.trim(col_(c)) == "", F.lit(True))


def clean_name(c: str | Column) -> Column:
    """Standard debtor name.

    Repairs mis-decoded letters, upper-cases, turns Ñ into N, drops honorifics such as
    SR, SRA or SENORA as whole words, deletes digits and stray punctuation, and collapses
    spaces. A name that cleans to nothing stays empty text.
    """
    s = col_(c)
    for bad, good in MISDECODED_LETTERS:
        s = F.replace(s, F.lit(bad), F.lit(good))
    s = F.translate(F.upper(s), "Ñ", "N")
    s = F.regexp_replace(s, HONORIFIC_PATTERN, "")
    s = F.regexp_replace(s, r"[0-9.#$/<>*¡!?¿_\-{}+]", "")
    return F.trim(F.regexp_replace(s, r"\s+", " "))


def short_name(clean: str | Column) -> Column:
    """Greeting name: the first of tokens 2, 3, 1, 4 longer than three letters, else token 2.

    Tokens are the space-separated words of an already cleaned name, so for
    "JUAN DE LA CRUZ" the greeting is JUAN and for "ANA MARIA PAZ" it is MARIA.
    """
    parts = F.split(col_(clean), " ")
    tok = [F.get(parts, i) for i in range(4)]
    long_enough = [F.coalesce(F.length(t) > 3, F.lit(False)) for t in tok]
    return (
        F.when(long_enough[1], tok[1])
        .when(long_enough[2], tok[2])
        .when(long_enough[0], tok[0])
        .when(long_enough[3], tok[3])
        .otherwise(tok[1])
    )
