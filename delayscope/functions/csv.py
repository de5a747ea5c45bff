"""CSV lines to fields, by RFC 4180 rules, as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a double-quoted run (inner quotes doubled) or any text without a
# comma, starting at the line start or right after a separator.  The quoted run
# never gives back what it matched, so a field of any length needs no stack.
_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def raw_fields(line: Column | str) -> Column:
    """The fields of a CSV line as written, quotes included."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(line, F.lit(_FIELD), 1)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).when(field == "", F.lit(None)).otherwise(field)


def csv_fields(line: Column | str) -> Column:
    """The fields of a CSV line as values: a quoted field loses its enclosing
    quotes and has doubled quotes undone; an empty unquoted field is NULL;
    all other text is kept exactly, spaces included."""
    return F.transform(raw_fields(line), _unquote)
