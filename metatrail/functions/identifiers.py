"""Parse, normalize and quote user-entered ids and SQL identifiers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, with optional leading and trailing spaces.
_ID_PATTERN = " *[+-]?[0-9]+ *"

# Marks the start of a variable that is only resolved at transformation runtime.
VARIABLE_PREFIX = "${"


def try_parse_id(text: Column) -> Column:
    """Parse ``text`` as a 64-bit id, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_ID_PATTERN}\z"), text.try_cast("bigint"))


def parse_id(text: str) -> int:
    """Parse a job parameter as a 64-bit id, raising ``ValueError`` if it is invalid."""
    if not re.fullmatch(_ID_PATTERN, text) or not -(2**63) <= int(text) < 2**63:
        raise ValueError(f"not a transformation id: {text!r}")
    return int(text)


def normalize_table_name(text: Column | str) -> Column:
    """Uppercase a table name and strip its schema, double quotes and surrounding spaces."""
    return F.upper(F.trim(F.replace(F.substring_index(text, ".", -1), F.lit('"'))))


def extract_schema_name(text: Column) -> Column:
    """Extract the normalized schema from a table name, or null if the name is unqualified."""
    return F.nullif(
        normalize_table_name(F.regexp_extract(text, r"(?s)\A(.*)\.", 1)), F.lit("")
    )


def extract_variable_names(text: Column) -> Column:
    """Extract the variable names in ``text`` verbatim, or null if it has no variables."""
    names = F.regexp_extract_all(text, F.lit(r"\$\{([^{}]++)\}"), 1)
    return F.when(text.contains(VARIABLE_PREFIX), names)


def quote_identifier(name: Column | str, quote: str) -> Column:
    """Wrap ``name`` in ``quote`` characters, escaping embedded quotes by doubling them."""
    quote_lit = F.lit(quote)
    return F.concat(quote_lit, F.replace(name, quote_lit, F.lit(quote * 2)), quote_lit)


def needs_quotes(name: Column) -> Column:
    """Check whether the database would reject or case-fold ``name`` if it were unquoted."""
    return ~name.rlike(r"\A[a-z_][a-z0-9_]*\z")
