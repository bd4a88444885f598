"""Text cleaning and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from call signs: every Unicode white-space character
# (tab, line feed, vertical tab, form feed, carriage return, space, U+0085,
# U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000)
# plus the information separators U+001C to U+001F.
WHITESPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Placeholders: the preview's missing call sign, and the table's missing value.
MISSING_CALLSIGN = "YOK"
MISSING_DISPLAY = "-"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space; inner characters and case stay."""
    return F.regexp_replace(text, _EDGE_WHITESPACE, "")


def cleaned_callsign(callsign: Column) -> Column:
    """Preview form: NULL or empty gives 'YOK', otherwise stripped.  The test
    for emptiness comes first, so a call sign of spaces gives ''."""
    return F.when(callsign.isNull() | (F.length(callsign) == 0), F.lit(MISSING_CALLSIGN)).otherwise(
        strip_whitespace(callsign)
    )


def display_text(text: Column) -> Column:
    """Table form: NULL or empty gives '-', otherwise unchanged, padding kept."""
    return F.when(text.isNull() | (F.length(text) == 0), F.lit(MISSING_DISPLAY)).otherwise(text)


def grouped_digits(count: Column, separator: str = ",") -> Column:
    """A count as digits grouped in threes (commas by default, another
    separator for other locales); a missing count is '0'."""
    text = F.format_number(F.coalesce(count.cast("bigint"), F.lit(0)), 0)
    return text if separator == "," else F.translate(text, ",", separator)


def round_half_up(x: Column) -> Column:
    """Round a finite double to the nearest integer, halves upward (2.5 -> 3,
    -2.5 -> -2).  Computed in double arithmetic, which is exact for integral
    values, so large magnitudes do not overflow."""
    whole = x - F.pmod(x, F.lit(1.0))
    return whole + F.when(x - whole >= F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))


def rounded_with_unit(x: Column, unit: str) -> Column:
    """A measure as display text: NULL, zero or non-finite gives '-',
    otherwise the value rounded half up in plain digits followed by the unit."""
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    # The rounded value is a whole double: below 2^63 a BIGINT cast gives its
    # exact digits; beyond, '%.0f' gives plain digits that read back as the
    # same double.
    r = round_half_up(x)
    digits = F.when(F.abs(r) < F.lit(9.2e18), r.cast("bigint").cast("string")).otherwise(F.format_string("%.0f", r))
    return F.when(finite & (x != F.lit(0.0)), F.concat(digits, F.lit(" " + unit))).otherwise(F.lit(MISSING_DISPLAY))
