"""Column expressions that parse the text cells of the raw exports.

All of them are built-in Spark expressions (regex, higher-order array functions,
casts), so they run inside the JVM with no Python round trip and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A characters cell is well formed when it is braces around comma-separated
# entries, each a double-quoted name, a colon and a whole number, with optional
# white space around tokens. `\z` anchors at the true end of the text.
# Possessive repeats (`*+`) never back up, so a cell may list any number of entries.
CHARACTERS_WELL_FORMED = (
    r'^\s*+\{\s*+(?:"[^"]*+"\s*+:\s*+[0-9]++\s*+(?:,\s*+"[^"]*+"\s*+:\s*+[0-9]++\s*+)*+)?+\}\s*+\z'
)
CHARACTER_ENTRY = r'"([^"]*)"\s*:\s*([0-9]+)'
# Prefix the export puts before every character name.
CHARACTER_PREFIX = "ultimate/"
# Text the exports use for a missing value in text columns.
MISSING_TEXT = "NaN"
# The two-character text the player export writes when it has no character data.
NO_CHARACTERS = '""'
# Optional recoding of host country codes into country names.
COUNTRY_NAMES = {
    "JP": "Japan",
    "FR": "France",
    "US": "United States",
    "CA": "Canada",
    "MX": "Mexico",
    "GB": "United Kingdom",
}


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def character_entries(cell: Column) -> Column:
    """Parse a characters cell into ``array<struct<position, character, played>>``.

    Listing order is kept and a name listed twice gives two entries. The result is
    NULL when the cell is NULL or not well formed, and an empty array for ``{}``.
    """
    names = F.regexp_extract_all(cell, F.lit(CHARACTER_ENTRY), 1)
    counts = F.regexp_extract_all(cell, F.lit(CHARACTER_ENTRY), 2)
    entries = F.zip_with(
        names, counts,
        lambda n, c: F.named_struct(
            F.lit("character"), strip_ws(F.replace(n, F.lit(CHARACTER_PREFIX), F.lit(""))),
            F.lit("played"), c.try_cast("int"),
        ),
    )
    numbered = F.transform(
        entries,
        lambda e, i: F.named_struct(F.lit("position"), i + 1, F.lit("character"), e["character"],
                                    F.lit("played"), e["played"]),
    )
    return F.when(cell.rlike(CHARACTERS_WELL_FORMED), numbered)


def main_by_max(entries: Column) -> Column:
    """Entry with the largest positive ``played``; ties go to the smallest name.

    ``array_min`` over ``(-played, character)`` picks it in one pass per row.
    """
    positive = F.filter(entries, lambda e: e["played"] > 0)
    best = F.array_min(F.transform(positive, lambda e: F.named_struct(
        F.lit("neg"), -e["played"], F.lit("character"), e["character"])))
    return F.when(F.size(positive) > 0,
                  F.named_struct(F.lit("character"), best["character"], F.lit("played"), -best["neg"]))


def main_by_last_positive(entries: Column) -> Column:
    """The last listed entry whose ``played`` is positive."""
    positive = F.filter(entries, lambda e: e["played"] > 0)
    last = F.get(positive, F.size(positive) - 1)
    return F.when(F.size(positive) > 0,
                  F.named_struct(F.lit("character"), last["character"], F.lit("played"), last["played"]))


def characters_state(cell: Column) -> Column:
    """Classify a characters cell: ``missing`` (NULL, ``""`` or an empty map),
    ``malformed`` or ``ok``."""
    well_formed = cell.rlike(CHARACTERS_WELL_FORMED)
    empty_map = well_formed & (F.size(F.regexp_extract_all(cell, F.lit(CHARACTER_ENTRY), 1)) == 0)
    return (F.when(cell.isNull() | (cell == NO_CHARACTERS) | empty_map, "missing")
            .when(~well_formed, "malformed").otherwise("ok"))


#: A decimal number as people write it; a cast alone would also take ``12d``, ``2f`` or ``0x1p3``.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def truncated_int(text: Column) -> Column:
    """Read text as a decimal number and truncate toward zero.

    NULL, ``NaN``, infinities, out-of-range values and other text give NULL.
    """
    return _decimal(text).try_cast("int")


def first_quoted(text: Column) -> Column:
    """Characters between the first and second double quote, without unescaping.

    NULL when the text is NULL or has fewer than two double quotes (``[]``).
    """
    pattern = r'^[^"]*"([^"]*)"'
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def null_if_missing(text: Column) -> Column:
    """NULL for NULL, empty text or exactly ``NaN`` (case-sensitive); else unchanged."""
    return F.when(text.isNull() | (text == "") | (text == MISSING_TEXT), F.lit(None)).otherwise(text)


def float_or_null(value: Column) -> Column:
    """A double as a 32-bit float, with NaN turned into NULL."""
    return F.when(F.isnan(value), F.lit(None)).otherwise(value).cast("float")


def recode_country(country: Column, mapping: dict | None = None) -> Column:
    """Replace whole, case-sensitive country codes by names; other values pass through."""
    mapping = COUNTRY_NAMES if mapping is None else mapping
    expr = country
    for code, name in mapping.items():
        expr = F.when(country == code, F.lit(name)).otherwise(expr)
    return expr


def numeric_or_null(text: Column) -> Column:
    """Read id text as a finite double; letters, NaN, infinities and empty text give NULL."""
    value = _decimal(text)
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(None)).otherwise(value)


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
