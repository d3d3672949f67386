"""Column expressions for postcodes and addresses. Only ASCII letters and digits are significant."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    translate,
    trim,
    upper,
    when,
)

# Outward code, one space and inward code. Unlike $, \z rejects a trailing newline.
POSTCODE_PATTERN = r"\A[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}\z"
AREA_PATTERN = r"\A([A-Z]{1,2})[0-9]"
# Runs of anything but ASCII letters and digits; Java matches this form several times faster.
SEPARATORS = r"[\W_]+"


def is_blank(text: Column | str) -> Column:
    """Check whether text is empty or contains only ASCII spaces. Null input returns null."""
    return trim(text) == ""


def ascii_upper(text: Column | str) -> Column:
    """Convert a-z to upper case, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def postcode_status(postcode: Column, pattern: str = POSTCODE_PATTERN) -> Column:
    """Classify a postcode as ``missing``, ``valid`` or ``malformed`` based on format only."""
    return (
        when(postcode.isNull() | is_blank(postcode), "missing")
        .when(postcode.rlike(pattern), "valid")
        .otherwise("malformed")
    )


def tidy_postcode(postcode: Column, pattern: str = POSTCODE_PATTERN) -> Column:
    """Normalise a postcode's case, spacing and punctuation, returning null if still invalid."""
    compact = ascii_upper(regexp_replace(postcode, SEPARATORS, ""))
    normalised = regexp_replace(compact, r"(...)\z", " $1")
    return when(postcode.rlike(pattern), postcode).when(
        normalised.rlike(pattern), normalised
    )


def postcode_area(postcode: Column | str) -> Column:
    """Extract the one or two leading capitals before a postcode's first digit, or null if absent."""
    return nullif(regexp_extract(postcode, AREA_PATTERN, 1), lit(""))


def address_key(*parts: Column | str) -> Column:
    """Build a normalised address match key that ignores case, punctuation and line splits."""
    return upper(trim(regexp_replace(concat_ws(" ", *parts), SEPARATORS, " ")))


def has_address_key(*parts: Column | str) -> Column:
    """Check whether ``address_key`` would be non-empty, at a fraction of the cost of building it."""
    return concat_ws("", *parts).rlike("[A-Za-z0-9]")


def house_numbers(key: Column | str) -> Column:
    """The digit-bearing words of an address key in order: ``2 19A`` for ``FLAT 2 19A MILL RD``."""
    return rtrim(regexp_replace(key, r"\b[A-Z]++(?: |\z)", ""))
