"""Word and hashtag extraction from free text, entirely inside Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and decimal digits.
TOKEN_REGEX = r"[\p{L}\p{Nd}]+"
# A hashtag is '#' followed by such a run; group 1 is the tag.
HASHTAG_REGEX = r"#([\p{L}\p{Nd}]+)"


def word_tokens(col: Column | str) -> Column:
    """Array of the lower-cased text's tokens; NULL or empty text gives an empty array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_REGEX), 0), F.array().cast("array<string>"))


def hashtags(col: Column | str) -> Column:
    """Array of lower-cased hashtags in the order they occur (repeats kept)."""
    c = F.col(col) if isinstance(col, str) else col
    tags = F.coalesce(F.regexp_extract_all(c, F.lit(HASHTAG_REGEX), 1), F.array().cast("array<string>"))
    return F.transform(tags, lambda t: F.lower(t))
