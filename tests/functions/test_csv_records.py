from itertools import product

from tests.comparing import evaluate_column_function
from titlemart.functions import csv_records


def split_by_hand(line: str) -> list[str | None] | None:
    fields, pending = [], None
    for part in line.split(","):
        pending = part if pending is None else f"{pending},{part}"
        if pending.count('"') % 2:
            continue
        if '"' in pending:
            if (
                pending[0] != '"'
                or pending[-1] != '"'
                or '"' in pending[1:-1].replace('""', "")
            ):
                return None
            pending = pending[1:-1].replace('""', '"')
        fields.append(pending or None)
        pending = None
    return fields if pending is None else None


def test_split_record_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a,"\\', repeat=length)
    ]
    assert evaluate_column_function(spark, csv_records.split_record, lines) == list(
        map(split_by_hand, lines)
    )


def test_split_record_handles_very_long_quoted_field(spark):
    field = 'He said "go", twice. ' * 50_000
    line = '1,"' + field.replace('"', '""') + '", x '
    complete, truncated = evaluate_column_function(
        spark, csv_records.split_record, [line, line[:-6]]
    )
    assert (complete, truncated) == (["1", field, " x "], None)


def test_every_byte_decodes_as_cp1252_or_falls_back_to_code_point(spark):
    all_bytes = [bytes([byte]) for byte in range(256)]
    decoded_chars = [raw.decode("cp1252", "ignore") for raw in all_bytes]
    expected = [char or chr(byte) for byte, char in enumerate(decoded_chars)]
    assert (
        evaluate_column_function(spark, csv_records.from_cp1252, all_bytes, "binary")
        == expected
    )
    assert evaluate_column_function(
        spark, csv_records.is_cp1252, all_bytes, "binary"
    ) == list(map(bool, decoded_chars))


def test_invalid_utf8_decodes_to_null(spark):
    # Synthetic invalid input: a lone byte, a truncated sequence, an overlong encoding and a surrogate.
    lines = ["é😀�".encode(), b"\xe9", b"\xe2\x84", b"\xc0\xaf", b"\xed\xa0\x80"]
    assert evaluate_column_function(spark, csv_records.from_utf8, lines, "binary") == [
        "é😀�",
        *[None] * 4,
    ]


def test_strips_only_one_trailing_cr(spark):
    actual = evaluate_column_function(
        spark, csv_records.without_final_cr, [b"a\r\r", b"\r", b"", b"\ra"], "binary"
    )
    assert actual == [b"a\r", b"", b"", b"\ra"]
