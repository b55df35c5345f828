"""Column expressions for text tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is two or more consecutive Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(text: Column | str) -> Column:
    """Extract all lowercased tokens in order. Null text returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def has_token(text: Column | str) -> Column:
    return F.coalesce(text, F.lit("")).rlike(TOKEN_PATTERN)
