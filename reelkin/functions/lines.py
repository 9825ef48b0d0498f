"""Expressions for parsing the text log, which has a user id and an item id on each line."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_extract, struct, when

# In Java regexes \s matches ASCII whitespace only. The possessive quantifiers keep matching linear
# on very long lines, and \z, unlike $, does not match before a final Unicode line separator.
TWO_TOKENS_PATTERN = r"\A\s*+\S++\s++\S++\s*+\z"
TWO_INTEGERS_PATTERN = r"\A\s*+([+-]?[0-9]++)\s++([+-]?[0-9]++)\s*+\z"


def parse_line_ids(line_col: str) -> Column:
    """Parse a line into ``(user_id, item_id)``. At least one field is null unless the line is two 64-bit integers."""
    return struct(
        regexp_extract(line_col, TWO_INTEGERS_PATTERN, 1)
        .try_cast("long")
        .alias("user_id"),
        regexp_extract(line_col, TWO_INTEGERS_PATTERN, 2)
        .try_cast("long")
        .alias("item_id"),
    )


def parse_error_reason(line_col: str) -> Column:
    """Return the reason a malformed line failed to parse: ``token_count`` or ``not_integer``."""
    return when(col(line_col).rlike(TWO_TOKENS_PATTERN), "not_integer").otherwise(
        "token_count"
    )
