"""Column expressions for parsing CSV text. Multiline quoted fields are not supported.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Each input file has
its own header and malformed lines must be detected, so the files are parsed with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_FIRST_LINE = r"\A\x{FEFF}?+((?:\r?\n)*+)([^\n]*?)(?:\r?\n|\z)"


def lines(text: Column) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def header_line(text: Column) -> Column:
    """Return the first non-empty line without its byte-order mark, or an empty string if there is none."""
    return F.regexp_extract(text, _FIRST_LINE, 2)


def header_index(text: Column) -> Column:
    """Return the zero-based index of the header in ``lines``."""
    return F.regexp_count(F.regexp_extract(text, _FIRST_LINE, 1), F.lit("\n"))


def has_sound_quoting(line: Column) -> Column:
    """Check that every quote opens a field, closes one, or is escaped by doubling inside one."""
    return ~line.contains('"') | line.rlike(_VALID_LINE)


def fields(line: Column) -> Column:
    """Split a line into unquoted fields. Sections with malformed quoting are split at every comma."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)
