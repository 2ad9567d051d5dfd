"""The malformed JSON in these tests is synthetic."""

from lakewright.functions import json_text


def test_is_json_array_accepts_only_complete_strict_arrays(check):
    valid = ["[]", ' [1, {"a": [null]}, "x"] ', '[{"a":1,"a":2}]']
    invalid = [
        "[1",
        "[1] x",
        "[1][2]",
        "[1,]",
        "['a']",
        "[NaN]",
        '{"a":1}',
        '["a\nb"]',
        "",
        None,
    ]
    invalid += [
        '[{"Action":"Replace"}],"x":1',
        '[1],"reached":true}',
        '[1]],"reached":true}',
        "[1],[2]",
    ]
    check(
        json_text.is_json_array("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_parse_and_dump_round_trip(check):
    cases = {
        '[{"a": 1}, {}]': '[{"a":1},{"a":null}]',
        '{"a": 1}': None,
        '[{"a": 1}, {"a"': None,
    }
    check(json_text.dump_json(json_text.parse_json_array("x", "struct<a: int>")), cases)


def test_concat_json_arrays_preserves_strings_and_unknown_fields(check):
    json_arrays = (' [ {"a b": "c \\" d", "n": 1.50} ]\n', "[ ]", '[[1, 2], "\\\\" ]')
    check(
        json_text.concat_json_arrays("x"),
        {json_arrays: '[{"a b":"c \\" d","n":1.50},[1,2],"\\\\"]'},
        "array<string>",
    )


def test_json_items_are_flattened_to_text(check):
    cases = {
        (
            ' {"z": "\\u00e9", "a": {"b": [1, true]}, "n": null}',
            "-",
            None,
            "plain\t",
        ): 'z: é a: {"b":[1,true]} n: null plain',
        ('{"cut": "of', "[1]", '{"a": 1} tail'): '{"cut": "of [1] {"a": 1} tail',
        ('{"a":1},"b":2',): '{"a":1},"b":2',
        ("{}",): "",
        ("-", None): "-",
        (): "-",
        None: None,
    }
    check(json_text.json_items_to_text("x", filler="-"), cases, "array<string>")
