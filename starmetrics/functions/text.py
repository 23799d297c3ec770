"""Text cleanup for raw extracts: Unicode white space, title case, state codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (tabs, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Any inner run of Unicode white space.
_INNER_SPACE = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_empty(c) -> Column:
    """Null becomes the empty string, so null and empty text mean the same."""
    return F.coalesce(_col(c), F.lit(""))


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space; null becomes ''."""
    return F.regexp_replace(blank_to_empty(c), _EDGE_SPACE, "")


def squish(c) -> Column:
    """Strip the ends and reduce every inner white-space run to one space."""
    return F.regexp_replace(strip(c), _INNER_SPACE, " ")


def title_letter_runs(c) -> Column:
    """Title-case: in each run of letters the first is upper-case, the rest lower.

    ``'x-ray CLINIC'`` gives ``'X-Ray Clinic'``. Spark's ``initcap`` only splits
    on spaces, so the text is cut into letter and non-letter runs first.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


# The fifty US states, lower-case full name -> two-letter postal code.
US_STATE_CODES = {
    "alabama": "AL", "alaska": "AK", "arizona": "AZ", "arkansas": "AR",
    "california": "CA", "colorado": "CO", "connecticut": "CT", "delaware": "DE",
    "florida": "FL", "georgia": "GA", "hawaii": "HI", "idaho": "ID",
    "illinois": "IL", "indiana": "IN", "iowa": "IA", "kansas": "KS",
    "kentucky": "KY", "louisiana": "LA", "maine": "ME", "maryland": "MD",
    "massachusetts": "MA", "michigan": "MI", "minnesota": "MN", "mississippi": "MS",
    "missouri": "MO", "montana": "MT", "nebraska": "NE", "nevada": "NV",
    "new hampshire": "NH", "new jersey": "NJ", "new mexico": "NM", "new york": "NY",
    "north carolina": "NC", "north dakota": "ND", "ohio": "OH", "oklahoma": "OK",
    "oregon": "OR", "pennsylvania": "PA", "rhode island": "RI", "south carolina": "SC",
    "south dakota": "SD", "tennessee": "TN", "texas": "TX", "utah": "UT",
    "vermont": "VT", "virginia": "VA", "washington": "WA", "west virginia": "WV",
    "wisconsin": "WI", "wyoming": "WY",
}


def lookup(c, mapping: dict[str, str]) -> Column:
    """Look a value up in a small literal mapping; null when absent."""
    pairs = [F.lit(x) for kv in sorted(mapping.items()) for x in kv]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def standardize_code(c, names_to_codes: dict[str, str] = US_STATE_CODES, length: int = 2) -> Column:
    """Standardize a code column written as a code or a full name.

    The value is stripped first. Empty stays empty; a value of exactly
    ``length`` characters is upper-cased without validation; otherwise its
    lower-cased form is looked up among the names; failing that the input is
    upper-cased.
    """
    s = strip(c)
    return (F.when(s == "", s)
            .when(F.length(s) == length, F.upper(s))
            .otherwise(F.coalesce(lookup(F.lower(s), names_to_codes), F.upper(s))))
