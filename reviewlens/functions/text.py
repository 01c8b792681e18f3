"""Unicode-aware text functions. Spark's ``trim``, ``\\s`` and ``\\w`` only handle ASCII."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
WORD = r"[\p{L}\p{N}_]"
NOT_WORD = r"[^\p{L}\p{N}_]"

# Spreadsheet cell limits: disallowed control characters and maximum length.
ILLEGAL_CELL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
MAX_CELL_LENGTH = 32_767


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace. Null becomes an empty string."""
    return F.btrim(or_empty(text), F.lit(WHITE_SPACE))


def one_line(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return F.trim(F.regexp_replace(or_empty(text), f"{SPACE}+", " "))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the text if it is all ASCII; otherwise return null."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), lowercased)


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase words, in order. Null becomes an empty array."""
    normalized = F.regexp_replace(or_empty(text), f"{NOT_WORD}+", " ")
    return F.array_remove(F.split(F.lower(normalized), " "), "")


def prose_sentences(text: Column | str) -> Column:
    """Remove code and numbers from Markdown, then split on sentence and paragraph boundaries."""
    prose = F.regexp_replace(or_empty(text), r"(?s)```.*?```|`[^`]*`|\b\d+\b", " ")
    return F.split(prose, r"[.!?:;](?=\s)|\n\r?\n")


def comment_preview(
    user: Column | str, path: Column | str, body: Column | str
) -> Column:
    """Format a full comment on one line as ``[user] path: body``."""
    return F.rtrim(
        F.concat(
            F.lit("["),
            strip(user),
            F.lit("] "),
            strip(path),
            F.lit(": "),
            one_line(body),
        )
    )


def spreadsheet_text(text: Column | str, max_length: int = MAX_CELL_LENGTH) -> Column:
    """Sanitize text for a spreadsheet cell: remove illegal characters, then truncate."""
    return F.substring(F.regexp_replace(text, ILLEGAL_CELL_CHARS, ""), 1, max_length)


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
