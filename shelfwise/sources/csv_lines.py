"""Parse raw CSV export lines into typed interaction rows, quarantining bad lines.

The export files are held as one row per physical line (``file_name``,
``line_no``, ``line``), so parsing is a pure per-row column expression: it runs
inside whole-stage codegen, needs no shuffle, and a file split across tasks is
parsed exactly as a whole one.  Each line ends in exactly one of three states:

- **skipped**: blank (only whitespace) or a header line;
- **parsed**: five well-formed fields;
- **quarantined**: anything else, kept with its raw text for repair.

Field rules: drop one trailing carriage return; a header is the column list
below, after dropping one leading byte-order mark; split on commas, exactly
five fields; trim each field and remove one pair of enclosing double quotes;
ids are decimal digits with a value from 1 to 2^31 - 1; flags are exactly 0 or
1; a rating is empty (null) or a plain decimal (optional minus, digits,
optionally a dot and digits) and is kept even outside 1 to 5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header line of every export file.
HEADER = "user_id,book_id,is_read,rating,is_reviewed"
# Fields of a data line, in order.
FIELDS = ["user_id", "book_id", "is_read", "rating", "is_reviewed"]
# Largest valid id, 2^31 - 1.
MAX_ID = "2147483647"

def at_most(limit: str) -> str:
    """Regex for decimal numbers from 1 to ``limit``, leading zeros allowed.

    Built by the usual digit-prefix rule: any shorter number with a non-zero
    first digit, or a number of the same length that agrees with ``limit`` on
    a prefix and is smaller in the next digit, or ``limit`` itself.
    """
    n = len(limit)
    options = []
    if n > 1:
        options.append(f"[1-9][0-9]{{0,{n - 2}}}")
    for i, digit in enumerate(limit):
        low = 1 if i == 0 else 0
        high = int(digit) - 1
        if high >= low:
            rest = n - i - 1
            options.append(limit[:i] + f"[{low}-{high}]" + (f"[0-9]{{{rest}}}" if rest else ""))
    options.append(limit)
    return "0*(?:" + "|".join(options) + ")"


# Characters that count as whitespace around a field (those of the regex class \s).
_SPACE = " \t\n\u000b\f\r"
_WS = r"[ \t\n\x0B\f\r]*"
_ID_VALUE = at_most(MAX_ID)
_ID = _WS + f'(?:"{_ID_VALUE}"|{_ID_VALUE})' + _WS
_FLAG_FIELD = _WS + r'(?:"[01]"|[01])' + _WS
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
_RATING_FIELD = _WS + f'(?:"(?:{_NUMBER})?"|(?:{_NUMBER})?)' + _WS
# A data line with five valid fields (after dropping one trailing CR).
VALID_LINE = "^" + ",".join([_ID, _ID, _FLAG_FIELD, _RATING_FIELD, _FLAG_FIELD]) + r"\z"


def _field(parts: Column, i: int) -> Column:
    """Field ``i`` trimmed and without one pair of enclosing quotes (for valid lines)."""
    trimmed = F.trim(F.get(parts, i), F.lit(_SPACE))
    quoted = (F.length(trimmed) >= 2) & trimmed.startswith('"') & trimmed.endswith('"')
    return F.when(quoted, F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed)


def line_status(line: Column) -> Column:
    """``skipped``, ``parsed`` or ``bad`` for one raw line, from regular expressions alone.

    Validity, including the id range, is one regular expression, so a filter
    on the status stays cheap wherever Catalyst places it.
    """
    body = F.regexp_replace(line, r"\r\z", "")
    blank = body.rlike(r"^[ \t\n\x0B\f\r]*\z")
    header = F.regexp_replace(body, r"^\uFEFF", "") == HEADER
    return (
        F.when(blank | header, F.lit("skipped"))
        .when(body.rlike(VALID_LINE), F.lit("parsed"))
        .otherwise(F.lit("bad"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (skipped, parsed, bad) and the five typed fields to each line.

    Keeps ``file_name``, ``line_no`` and the raw ``line``.  Typed fields are null
    unless the line parsed; they are cut out with plain string functions once
    the line is known to be valid.
    """
    judged = lines.select("file_name", "line_no", "line", line_status(F.col("line")).alias("status"))
    parts = F.split(F.regexp_replace(F.col("line"), r"\r\z", ""), ",", -1)
    fields = judged.select("*", F.when(F.col("status") == "parsed", parts).alias("_parts")).select(
        "file_name", "line_no", "line", "status", *[_field(F.col("_parts"), i).alias(f"_{n}") for i, n in enumerate(FIELDS)]
    )
    return fields.select(
        "file_name",
        "line_no",
        "line",
        "status",
        F.col("_user_id").cast("int").alias("user_id"),
        F.col("_book_id").cast("int").alias("book_id"),
        F.col("_is_read").cast("int").alias("is_read"),
        F.when(F.col("_rating") != "", F.col("_rating").cast("float")).alias("rating"),
        F.col("_is_reviewed").cast("int").alias("is_reviewed"),
    )


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Typed interaction rows of the lines that parsed."""
    return classified.where(F.col("status") == "parsed").select(
        "file_name", "line_no", "user_id", "book_id", "is_read", "rating", "is_reviewed"
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor parsed, with their raw text."""
    return classified.where(F.col("status") == "bad").select("file_name", "line_no", "line")
