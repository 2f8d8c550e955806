"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
    xxhash64,
)

from rillwork.functions import ColumnOrName, as_column


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether a regular expression matches the entire string. ``.`` does not match line breaks."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or all whitespace. Non-breaking spaces don't count as whitespace."""
    text = as_column(text)
    return text.isNull() | ~text.rlike(r"\P{javaWhitespace}")


def words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, r"\s+"), "")


def tokens(text: ColumnOrName) -> Column:
    """Lowercase the text, remove ``#`` and split on each space. Empty tokens are preserved."""
    return split(replace(lower(text), lit("#")), " ")


def hashtags(text: ColumnOrName) -> Column:
    """Extract distinct lowercased hashtags with every ``#`` removed. A hashtag ends at the next space."""
    raw_tags = regexp_extract_all(lower(text), lit("(?<![^ ])#[^ ]*"), 0)
    stripped_tags = split(replace(array_join(raw_tags, " "), lit("#")), " ")
    return array_distinct(array_remove(stripped_tags, ""))


def hashed_name(name: ColumnOrName) -> Column:
    """Build a short ASCII name from a readable prefix and a hash of the full string to avoid collisions."""
    prefix = substring(regexp_replace(name, "[^A-Za-z0-9-]+", "_"), 1, 64)
    return concat(prefix, lit("_"), F.hex(xxhash64(name)))


def safe_folder_name(name: ColumnOrName) -> Column:
    """Convert a string to a directory name that is safe and unique on any file system, even a case-insensitive one.

    Short names made of lowercase letters, digits and dashes are returned unchanged.
    """
    return when(matches(name, "[a-z][a-z0-9-]{0,79}"), as_column(name)).otherwise(
        hashed_name(name)
    )
