import re
from itertools import product

import pytest

from tests.comparing import evaluate_column_function
from titlemart.functions import text


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.title_key,
            {
                "  Iron Harbor™: Part II ": "iron harbor part ii",
                "Foo™Bar": "foobar",
                "Néon": "n on",
                "東方": "",
                None: "",
            },
        ),
        (
            text.name_key,
            {" ÉLAN\tVital\r\n": "elan\tvital", "Øst": "øst", "\va": "\va", None: ""},
        ),
        (text.is_blank, {" \t\r\n": True, None: True, " ": False, "0": False}),
        (text.is_set, {" TRUE\n": True, "1": False, "truely": False, None: False}),
        (text.list_keys, {"Élan, elan,,B ,": ["elan", "b"], " ": [], None: []}),
        (
            text.table_cell,
            {"a|b\nc": "a\\|b c", "|" * 61: "\\|" * 57 + "...", "é" * 60: "é" * 60},
        ),
    ],
)
def test_text_functions_return_expected_values(spark, function, cases):
    assert evaluate_column_function(spark, function, list(cases)) == list(
        cases.values()
    )


def test_title_key_matches_reference_on_all_short_strings(spark):
    titles = generate_all_strings("aZ1 ™é-", 5)
    cleaned_titles = [re.sub("[™®©]", "", title.lower()) for title in titles]
    expected = [" ".join(re.findall("[a-z0-9]+", title)) for title in cleaned_titles]
    assert evaluate_column_function(spark, text.title_key, titles) == expected


def test_has_title_key_agrees_with_title_key_on_every_common_character(spark):
    characters = [None, *map(chr, range(0xD800))]
    matches = evaluate_column_function(
        spark,
        lambda title: text.has_title_key(title) == (text.title_key(title) != ""),
        characters,
    )
    assert all(matches)


@pytest.mark.parametrize("padding", [text.WHITE_SPACE, text.LANGUAGE_PADDING])
def test_split_list_matches_reference_on_all_short_strings(spark, padding):
    raw_lists = generate_all_strings("a, \n'[", 5)
    trimmed = [
        [element.strip(padding) for element in raw_list.split(",")]
        for raw_list in raw_lists
    ]
    expected = [[element for element in elements if element] for elements in trimmed]
    assert (
        evaluate_column_function(
            spark, lambda column: text.split_list(column, padding), raw_lists
        )
        == expected
    )


def test_very_long_strings_are_not_truncated(spark):
    words = "ab " * 200_000
    assert evaluate_column_function(spark, text.title_key, [words + "!"]) == [
        words.strip()
    ]
    long_element = "a" + " " * 500_000 + "b"
    assert evaluate_column_function(
        spark, text.split_list, [long_element + ",c" * 1000]
    ) == [[long_element, *"c" * 1000]]
