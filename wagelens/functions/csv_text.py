"""Expressions for parsing CSV files stored in a string column.

Spark's CSV reader requires paths and a single schema. Downloads are stored as column values, each with its own
number of fields, so they are parsed with regular expressions, which keeps the work in the JVM. The quantifiers are
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values treated as null in CSV files and workbooks.
MISSING_MARKERS = ["", "NA", "N/A", "NaN", "NULL", "null"]

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UP_TO_SEPARATOR = r"[^,\r\n]*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UP_TO_SEPARATOR}'
_FIELD_OR_OPEN_QUOTE = rf'(?:"{_QUOTED_CONTENT}"?)?+{_UP_TO_SEPARATOR}'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_RECORD = rf"{_BYTE_ORDER_MARK}({_FIELD_OR_OPEN_QUOTE}(?:,{_FIELD_OR_OPEN_QUOTE})*+)(?:\r\n?|\n|\z)"
_QUOTED_PART = rf'\A"({_QUOTED_CONTENT})"'


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~cell.isin(MISSING_MARKERS), cell)


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping a leading BOM, line terminators (LF, CRLF or CR) and empty lines."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 1), "")


def has_unclosed_quote(record: Column) -> Column:
    """Check for an unclosed quoted field. It consumes the rest of the file, so it can only be in the last record."""
    return ~record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields, replacing missing-value markers with null."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    fields = F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )
    return F.transform(fields, null_if_missing)


def column_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the first header field that exactly matches `name`, or -1 if there is none."""
    return (F.array_position(header, name) - 1).cast("int")


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, _QUOTED_PART, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(content, F.regexp_replace(field, _QUOTED_PART, "")),
    ).otherwise(field)
