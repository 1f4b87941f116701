"""String rules of the shop as native Column expressions: search terms,
emails, wallet addresses, prices and the headerless catalog CSV."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An email: two or more lower-case ASCII letters or digits with at most one
# inner '.' or '_', '@', one label of word characters, '.', and two or three
# word characters. `\z` ends the match so a trailing newline never passes.
EMAIL_PATTERN = r"^[a-z0-9]+[._]?[a-z0-9]+@[\p{L}\p{N}_]+\.[\p{L}\p{N}_]{2,3}\z"

# A wallet address: lower-case '0x' and exactly 40 hex digits of either case.
ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}\z"

# A price text after trimming: a plain decimal number, optionally signed, with
# an optional exponent; no 'nan', 'inf' or digit separators.
PRICE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# One field of a headerless CSV line (comma separator, double-quote quoting,
# doubled quotes inside): a quoted field, possibly unterminated or followed by
# literal text up to the next comma, or an unquoted field. The line is read
# with a leading comma so every field is matched together with the comma
# before it (no empty matches), and `\G` chains each match to the end of the
# previous one, so the fields tile the whole line. Possessive repeats keep the
# matcher from recursing once per character of a long field.
CSV_FIELD_PATTERN = r'\G,("(?:[^"]|"")*+(?:"[^,]*+)?|[^,"][^,]*+|)'


def like_contains_pattern(term: str) -> str:
    """Turn a shop search term into a LIKE pattern that matches names
    containing it.

    '%' and '_' stay wildcards; a backslash makes the next character literal.
    Spark's LIKE only accepts a backslash before '%', '_' or another
    backslash, so an escaped ordinary character is written plainly and a
    trailing lone backslash becomes a literal backslash.
    """
    out = []
    i = 0
    while i < len(term):
        c = term[i]
        if c == "\\":
            if i + 1 < len(term):
                nxt = term[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(c)
        i += 1
    return "%" + "".join(out) + "%"


def matches_term(name: Column, term: str | None) -> Column:
    """Whether `name` contains the search term, ignoring letter case only.
    An empty term matches every name, including null-free empty names."""
    if not term:
        return F.lit(True)
    return F.like(F.lower(name), F.lower(F.lit(like_contains_pattern(term))), F.lit("\\"))


def is_valid_email(email: Column) -> Column:
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))


def is_valid_address(address: Column) -> Column:
    return F.coalesce(address.rlike(ADDRESS_PATTERN), F.lit(False))


def parse_price(text: Column) -> Column:
    """A price text as DECIMAL(18,2), rounded half-up to cents, or null when
    it is not a number above 0 after rounding (or does not fit)."""
    trimmed = F.trim(text)
    value = trimmed.try_cast("decimal(18,2)")
    ok = trimmed.rlike(PRICE_PATTERN)
    return F.when(ok & (value > F.lit(0)), value)


def split_categories(field: Column) -> Column:
    """The category field split on every '|', untrimmed, empty pieces kept."""
    return F.split(field, r"\|", -1)


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its unquoted fields; a blank line has none.

    Quoted fields lose their quotes, doubled quotes become one, and text after
    a closing quote is kept literally, as common CSV readers do.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, r'^"((?:[^"]|"")*+)', 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, r'^"(?:[^"]|"")*+"(.*)$', 1),
            ),
        ).otherwise(f),
    )
    return F.when(line == F.lit(""), F.array().cast("array<string>")).otherwise(unquoted)


def escrow_amount(price: Column) -> Column:
    """An order price in whole currency units, the fraction dropped."""
    return F.floor(price).cast("bigint")


def order_timestamp(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
