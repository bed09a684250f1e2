"""String expressions for normalizing ids and parsing URLs."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    instr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    translate,
    try_url_decode,
    when,
)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip(text: Column) -> Column:
    """Remove all leading and trailing Unicode whitespace; ``trim`` would leave tabs."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def normalize_id(text: Column) -> Column:
    """Normalize an id: trim whitespace, remove one leading ``#`` and uppercase ASCII letters."""
    stripped = regexp_replace(btrim(text, lit(" \t\r\n")), r"\A#", "")
    return translate(stripped, string.ascii_lowercase, string.ascii_uppercase)


def url_host(url: Column) -> Column:
    """Extract the text between ``://`` and the next ``/``, ``?`` or ``#``; null if no ``://``."""
    host = substr(url, instr(url, "://") + 3)
    for delimiter in "/?#":
        host = substring_index(host, delimiter, 1)
    return when(url.contains("://"), host)


def url_query_value(url: Column, name: str) -> Column:
    """Extract the first non-empty raw value of a query parameter, or an empty string if none.

    Avoids ``parse_url``, which rejects the entire URL if one character is invalid, because tracked
    URLs are often truncated.
    """
    return regexp_extract(
        url, rf"\A[^?#]*+\?(?:[^#]*?&)??{re.escape(name)}=([^&#]++)", 1
    )


def url_decode(value: Column) -> Column:
    """URL-decode a value once. Return it unchanged if an escape is malformed, or null if empty."""
    is_malformed = value.contains("%") & value.rlike("%(?![0-9A-Fa-f]{2})")
    return when(is_malformed, value).when(value != "", try_url_decode(value))
