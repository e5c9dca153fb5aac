"""Expressions for serializing rows as JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON allows these code points unescaped, but some readers treat them as line terminators.
_UNICODE_LINE_ENDS = (0x85, 0x2028, 0x2029)


def to_json_line(*columns: str) -> Column:
    """Serialize `columns` as a single-line JSON object, preserving their order and including null fields."""
    line = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    for code_point in _UNICODE_LINE_ENDS:
        line = F.replace(line, F.lit(chr(code_point)), F.lit(rf"\u{code_point:04x}"))
    return line
