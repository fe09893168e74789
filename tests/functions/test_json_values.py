import json
from random import Random

from pyspark.sql.functions import map_from_entries

from tests.comparing import evaluate_column_function
from titlemart.functions import json_values


def parse_json_values(spark, function, raw_values: list[str]) -> list:
    def parse_first_value(body):
        return function(json_values.parse_object(body)[0]["value"])

    return evaluate_column_function(
        spark, parse_first_value, [f'{{"a\\"": {value}}}' for value in raw_values]
    )


def test_values_preserve_original_type_and_text(spark):
    cases = {
        "5": ("number", "5"),
        '"5"': ("string", "5"),
        "-12345678.90": ("number", "-12345678.90"),
        "1e3": ("number", "1e3"),
        "true": ("boolean", "true"),
        '"true"': ("string", "true"),
        "null": ("null", None),
        "[1]": ("array", None),
        '"[1]"': ("string", "[1]"),
        '{"b": 1}': ("object", None),
        r'"{\"b\": 1.50}\\"': ("string", '{"b": 1.50}\\'),
        '""': ("string", ""),
    }
    types = parse_json_values(spark, json_values.json_type, list(cases))
    texts = parse_json_values(spark, json_values.scalar_text, list(cases))
    assert list(zip(types, texts)) == list(cases.values())


def test_parses_tags_from_object_or_array(spark):
    cases = {
        '{"z": 1, "a": 2, "z": 3}': ["z", "a"],
        '["z", 2, null, ["x"], "z"]': ["z", "2", None, None, "z"],
        '"[\\"z\\"]"': [],
        "null": [],
    }
    assert parse_json_values(spark, json_values.names_or_elements, list(cases)) == list(
        cases.values()
    )


def test_duplicate_keys_keep_last_value(spark):
    def deduplicate_members(token):
        return map_from_entries(json_values.last_per_key(json_values.members(token)))

    large_object = (
        "{" + ",".join(f'"{number % 7}": {number}' for number in range(20_000)) + "}"
    )
    raw_values = ['{"a": 1, "b": 2, "a": null}', "{}", large_object]
    expected = [json.loads(text, parse_int=str) for text in raw_values]
    assert parse_json_values(spark, deduplicate_members, raw_values) == expected


def test_fuzzed_body_parses_iff_it_is_a_valid_json_object(spark):
    # Fuzz a synthetic JSON body with random mutations.
    valid_body = '{"1": {"a": [1.5, -2e3, "x\\"}"], "b": null}, "2": "y", "3": {"c": {"d": true}}, "4": 0}'
    rng = Random(5)
    bodies = [valid_body[:end] for end in range(len(valid_body) + 1)] + [
        "[]",
        "null",
        "{'a': 1}",
        "{} {}",
    ]
    for _ in range(20_000):
        body = valid_body
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(body))
            body = (
                body[:pos]
                + rng.choice(["", *'{}[]",:\\0.e- x'])
                + body[pos + rng.randrange(3) :]
            )
        bodies.append(body)

    def parse_keys(body: str) -> list[str] | None:
        try:
            value = json.loads(body, object_pairs_hook=tuple)
        except ValueError:
            return None
        return [key for key, _ in value] if isinstance(value, tuple) else None

    expected = {body: parse_keys(body) for body in bodies}
    actual_keys = evaluate_column_function(
        spark, lambda body: json_values.parse_object(body)["key"], bodies
    )
    is_object_flags = evaluate_column_function(spark, json_values.is_object, bodies)
    assert [
        body for body, keys in zip(bodies, actual_keys) if keys != expected[body]
    ] == []
    assert is_object_flags == [expected[body] is not None for body in bodies]


def test_accepts_very_long_number_and_rejects_trailing_text(spark):
    long_number = "9" * 1100
    assert parse_json_values(spark, json_values.scalar_text, [long_number]) == [
        long_number
    ]
    bodies = [
        f'{{"a": {long_number}}}',
        '{"1":{"name":"x"}},{}] junk',
        '{},{"seal":"0"}]',
    ]
    assert evaluate_column_function(spark, json_values.is_object, bodies) == [
        True,
        False,
        False,
    ]
