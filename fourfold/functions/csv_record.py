"""Parse one CSV record held in a string column, with JVM-side regular
expressions only (no Python per row).

Rules: fields are separated by commas; a field that starts with a double
quote runs to its matching closing quote, and two quotes inside it stand for
one; nothing is trimmed.  One leading byte-order mark (U+FEFF) is removed
first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field with the comma before it (group: the field, with its quotes), next to the one found before.
FIELD = r'\G,("[^"]*(?:""[^"]*)*"|[^",][^,]*|)'
# Decimal price text: optional sign, digits, optional point and digits.
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def strip_bom(line: Column) -> Column:
    return F.when(line.startswith("\ufeff"), F.substring(line, 2, 2**31 - 1)).otherwise(line)


def _content(field: Column) -> Column:
    """A field without the quotes around it."""
    inside = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inside).otherwise(field)


def parse_three_fields(line: Column) -> Column:
    """Struct ``(text, is_three, f1, f2, f3)`` for one raw line, which is read once.

    Fields are found up to a misplaced quote, so a line is sound if they cover all of it."""
    text = strip_bom(line)
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1))
    return F.transform(F.array(found), lambda fields: F.struct(
        text.alias("text"),
        ((F.size(fields) == 3) & (F.length(F.array_join(fields, ",")) == F.length(text))).alias("is_three"),
        *[_content(F.get(fields, F.lit(i))).alias(f"f{i + 1}") for i in range(3)]))[0]


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL)


def csv_quote(field: Column) -> Column:
    """CSV-quote a field when it holds a comma, quote or line break."""
    needs = field.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(field, '"', '""'), F.lit('"'))) \
        .otherwise(field)
