"""Decoding and parsing of individual CSV lines.

Spark's CSV reader silently repairs malformed quoting and invalid bytes. Loads that reconcile every
line need to detect these errors, so lines are validated and split with regexes instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    translate,
    try_validate_utf8,
    when,
)

from titlemart.functions.base import column_function

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Windows-1252 differs from Latin-1 only in bytes 0x80 to 0x9F, five of which are unassigned.
_LATIN1_TO_CP1252 = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}
_LATIN1_CHARS = "".join(_LATIN1_TO_CP1252)
_CP1252_CHARS = "".join(
    cp1252 or latin1 for latin1, cp1252 in _LATIN1_TO_CP1252.items()
)
_CP1252_UNASSIGNED = "".join(
    latin1 for latin1, cp1252 in _LATIN1_TO_CP1252.items() if not cp1252
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = '(?:[^"]+|"")*+'
_UNQUOTED_TEXT = '[^",]*'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_UNTERMINATED_RECORD = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_COMMA_AND_FIELD = f',"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})'


@column_function
def is_utf8(raw: Column) -> Column:
    """Return whether the bytes are valid UTF-8."""
    return is_valid_utf8(raw.cast("string"))


@column_function
def is_cp1252(raw: Column) -> Column:
    """Return whether every byte is assigned in Windows-1252."""
    return _is_ascii(raw) | ~from_latin1(raw).rlike(f"[{_CP1252_UNASSIGNED}]")


@column_function
def from_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(raw.cast("string"))


@column_function
def from_latin1(raw: Column) -> Column:
    """Decode bytes as Latin-1, which accepts any input."""
    return decode(raw, "ISO-8859-1")


@column_function
def from_cp1252(raw: Column) -> Column:
    """Decode bytes as Windows-1252. Unassigned bytes keep their code points."""
    translated = translate(from_latin1(raw), _LATIN1_CHARS, _CP1252_CHARS)
    return when(_is_ascii(raw), raw.cast("string")).otherwise(translated)


@column_function
def decoded(raw: Column, encoding: str) -> Column:
    """Decode bytes as ``utf-8``, ``cp1252`` or ``latin-1``, based on the ``encoding`` column."""
    return (
        when(col(encoding) == "utf-8", from_utf8(raw))
        .when(col(encoding) == "cp1252", from_cp1252(raw))
        .otherwise(from_latin1(raw))
    )


@column_function
def has_byte_order_mark(raw: Column) -> Column:
    """Return whether the bytes start with a UTF-8 byte order mark (BOM); never null."""
    return substring(raw, 1, len(BYTE_ORDER_MARK)).eqNullSafe(lit(BYTE_ORDER_MARK))


@column_function
def without_byte_order_mark(raw: Column) -> Column:
    """Strip the leading byte order mark, if present."""
    stripped = substr(raw, lit(len(BYTE_ORDER_MARK) + 1))
    return when(has_byte_order_mark(raw), stripped).otherwise(raw)


@column_function
def without_final_cr(raw: Column) -> Column:
    """Strip the trailing CR byte left by a CRLF line ending."""
    ends_in_cr = substring(raw, -1, 1) == lit(b"\r")
    return when(ends_in_cr, substring(raw, 1, length(raw) - 1)).otherwise(raw)


@column_function
def with_doubled_quotes(raw: Column) -> Column:
    """Convert backslash-escaped quotes in raw bytes to doubled quotes and unescape backslashes."""
    rewritten = regexp_replace(from_latin1(raw), r'\\(?:(\\)|("))', "$1$2$2")
    return when(contains(raw, lit(b"\\")), encode(rewritten, "ISO-8859-1")).otherwise(
        raw
    )


@column_function
def is_record(line: Column) -> Column:
    """Return whether the line is a complete CSV record with valid quoting."""
    return line.rlike(_RECORD)


@column_function
def ends_in_open_field(line: Column) -> Column:
    """Return whether the line is a partial record ending in an unterminated quoted field."""
    return line.rlike(_UNTERMINATED_RECORD)


@column_function
def split_record(line: Column) -> Column:
    """Split a line into unquoted fields, with empty fields as null. Return null on bad quoting."""
    escaped_fields = regexp_extract_all(
        concat(lit(","), line), lit(_COMMA_AND_FIELD), 1
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        is_record(line), escaped_fields
    )
    return transform(
        fields, lambda field: when(field != "", replace(field, lit('""'), lit('"')))
    )


def _is_ascii(raw: Column) -> Column:
    return is_utf8(raw) & (length(raw.cast("string")) == length(raw))
