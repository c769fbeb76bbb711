"""Split baskets into product codes and format codes for export."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"


def split_codes(basket: Column | str, separator: str = SEPARATOR) -> Column:
    """Split a basket into product codes, preserving whitespace and empty codes."""
    return F.split(basket, re.escape(separator))


def join_codes(codes: Column, separator: str = SEPARATOR) -> Column:
    """Join product codes into a delimited string; the inverse of :func:`split_codes`."""
    return F.array_join(codes.cast("array<string>"), separator)


def format_as_list_literal(code: Column) -> Column:
    """Format code X as ``['X']``, without trimming or escaping it."""
    return F.concat(F.lit("['"), code.cast("string"), F.lit("']"))
