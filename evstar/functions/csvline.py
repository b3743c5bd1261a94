"""Split one CSV line into its fields with JVM-side regular expressions.

Used where each row holds a raw line of text (files landed line by line),
so ``spark.read.csv`` cannot be pointed at them.  A field is either quoted,
and may then hold commas and doubled quotes, or any text without commas,
quotes inside it included.  A quoted field cut short by the end of the line
keeps the rest of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The quantifiers are possessive, so the length of a field costs no stack.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf',({QUOTED}(?:"(?=,|\z)|\z)|[^,]*+)'


def raw_csv_fields(line: Column) -> Column:
    """The fields of ``line`` as they appear, quotes included (array<string>)."""
    # with a comma in front, every field starts at one, the first and empty ones too
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip surrounding quotes and undouble inner quotes; unquoted text is kept as is."""
    inner = F.regexp_extract(field, rf'^({QUOTED})"?\z', 1)
    return F.when(inner != "", F.replace(F.substr(inner, F.lit(2)), F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_fields(line: Column) -> Column:
    """The unquoted fields of ``line`` (array<string>); an empty line has one empty field."""
    return F.transform(raw_csv_fields(line), unquote)
