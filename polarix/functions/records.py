"""Column expressions that read one raw review line.

A review line is ``label,title,text[,product]``.  Two readings are offered:

* the quote-aware reading follows RFC 4180 (fields may be enclosed in double
  quotes, an inner quote is written twice) and flags lines that break it;
* the comma-split reading cuts the line at every comma and ignores quotes, which
  is how the original comparison job read its files.

Everything is a regular expression evaluated inside the JVM, so parsing stays in
whole-stage code generation.  The patterns use possessive quantifiers, so the
match time is linear in the line length and long reviews cannot trigger
catastrophic backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field: a quoted field whose inner quotes are doubled, or an
# unquoted run holding neither quotes nor commas.
FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
RECORD = rf"\A(?:{FIELD})(?:,(?:{FIELD}))*+\z"

OK = "ok"
MALFORMED = "malformed"
TOO_FEW_FIELDS = "too_few_fields"
BAD_LABEL = "bad_label"


def strip_line(value: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(value, r"\A\x{FEFF}", "")
    return F.regexp_replace(no_bom, r"\r\z", "")


def has_fields(value: Column, n: int) -> Column:
    """True when a well-formed line has more than ``n`` fields."""
    return value.rlike(rf"\A(?:(?:{FIELD}),){{{n}}}")


def _unquote(field: Column) -> Column:
    unwrapped = F.regexp_replace(field, r'\A"|"\z', "")
    return F.when(field.startswith('"'), F.regexp_replace(unwrapped, '""', '"')).otherwise(field)


def csv_field(value: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a well-formed line, unquoted and unescaped."""
    raw = F.regexp_extract(value, rf"\A(?:(?:{FIELD}),){{{index}}}({FIELD})", 1)
    return _unquote(raw)


def csv_status(value: Column) -> Column:
    """'malformed', 'too_few_fields' (fewer than three fields) or 'ok'."""
    return (
        F.when(~value.rlike(RECORD), F.lit(MALFORMED))
        .when(~has_fields(value, 2), F.lit(TOO_FEW_FIELDS))
        .otherwise(F.lit(OK))
    )


def csv_columns(value: Column) -> dict[str, Column]:
    """Quote-aware reading: status, label_raw, text and product (null if absent).

    ``value`` should already have passed through :func:`strip_line`.
    """
    status = csv_status(value)
    ok = status == F.lit(OK)
    return {
        "status": status,
        "label_raw": F.when(ok, csv_field(value, 0)),
        "text": F.when(ok, csv_field(value, 2)),
        "product": F.when(ok & has_fields(value, 3), csv_field(value, 3)),
    }


def split_columns(value: Column) -> dict[str, Column]:
    """Comma-split reading: cut at every comma, label without its quotes, text verbatim."""
    pieces = F.split(value, ",", -1)
    ok = F.size(pieces) >= 3
    return {
        "status": F.when(ok, F.lit(OK)).otherwise(F.lit(TOO_FEW_FIELDS)),
        "label_raw": F.when(ok, F.regexp_replace(F.get(pieces, 0), '"', "")),
        "text": F.when(ok, F.get(pieces, 2)),
    }


def label_number(label_raw: Column) -> Column:
    """The label read as a number after trimming white space; null when it is not one."""
    trimmed = F.regexp_replace(label_raw, r"\A\s+|\s+\z", "")
    return trimmed.try_cast("double")


def is_valid_label(label_raw: Column) -> Column:
    """True for labels that read as 1 (bad) or 2 (good)."""
    return F.coalesce(label_number(label_raw).isin(1.0, 2.0), F.lit(False))


def encode_label(label_raw: Column) -> Column:
    """1 (bad) becomes 0.0 and 2 (good) becomes 1.0; the positive class is good."""
    return label_number(label_raw) - F.lit(1.0)


def is_blank(label_raw: Column) -> Column:
    """True when the label is empty after trimming: an unlabelled stream message."""
    return F.regexp_replace(label_raw, r"\A\s+|\s+\z", "") == F.lit("")
