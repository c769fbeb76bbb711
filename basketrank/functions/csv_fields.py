"""Column expressions for parsing a CSV line into fields.

Spark's CSV reader applies one column order to all files and silently repairs malformed quoting.
Each input file has its own header and malformed lines must be reported, so lines are parsed here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted or unquoted field and its trailing comma. \G stops the scan at the first
# malformed field, and the possessive quantifiers keep matching linear on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

# Up to 18 digits always fit in a long. Spreadsheets export integers with a trailing ".0".
_INTEGER_PATTERN = r"\A([0-9]{1,18})(?:\.0)?\z"


def extract_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Check that :func:`extract_raw_fields` consumed the whole line, i.e. its quoting is valid."""
    return F.array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a long, returning null unless it is a plain unsigned integer."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("long")
