from pyspark.sql import functions as F

from lakewright.functions import columns, text


def test_redacts_serials_but_preserves_single_digits(check):
    # The serial numbers are synthetic.
    cases = {
        "SN QX77 in bay 4": "SN  in bay 4",
        "zk_41-B 1x 22": "-B  ",
        "é1a café9": "é café9",
        None: None,
    }
    check(text.redact_serials("x"), cases)


def test_redaction_handles_very_long_words(apply):
    word = "a" * 500_000
    assert apply(text.redact_serials("x"), [word, word + "1"]) == [word, ""]


def test_clean_notes(check):
    cases = {
        " a\t\nb&nbspc\N{NO-BREAK SPACE}d X9 e ": "a b cd e",
        "a\rb\r\nc": "a\rb c",
        "123": "",
        None: "",
    }
    check(text.clean_notes("x"), cases)


def test_tokens_split_only_on_ascii_whitespace(check):
    check(
        text.split_tokens("x"),
        {
            " a\N{NO-BREAK SPACE}b\vC, ": ["a\N{NO-BREAK SPACE}b", "C,"],
            "": [],
            None: [],
        },
    )
    check(text.ascii_words("x"), {"Café \N{KELVIN SIGN}B-12": ["caf", "b", "12"]})


def test_code_is_extracted_only_when_known_code_is_null(check):
    check(text.extract_code("x", "K-[0-9]{2}"), {"a K-12 K-34": "K-12", "k-12": None})
    check(
        text.extract_code(F.lit("K-12"), "K-[0-9]{2}", known="x"),
        {"": "", None: "K-12"},
    )


def test_keyword_and_boolean_flags(check):
    check(
        text.contains_any_flag("x", ["C++", "GPU"]),
        {"a GPU": 1, "gpu": 0, "C++": 1, "CC": 0, None: 0},
    )
    check(text.bool_text_to_int("x"), {"true": 1, "True": 0, None: 0})


def test_strip_tags_and_truncate_text(check):
    check(text.strip_tags("x"), {"<b>a</b> < 5 <i": " a  < 5 <i"})
    check(
        text.truncate_text("x", 2),
        {"\N{GRINNING FACE}éz": "\N{GRINNING FACE}é", "a": "a"},
    )


def test_array_to_text(check):
    check(
        text.array_to_text("x"),
        {(2, None, 1, 1): "2,1,1", (None,): None, (): None, None: None},
        "array<int>",
    )


def test_bucket_label_uses_first_matching_threshold(check):
    label = columns.bucket_label("x", [(0.7, "high"), (0.4, "medium")])
    check(label, {0.7: "high", 0.69: "medium", 0.1: None, None: None}, "double")


def test_log1p_label_round_trips(check):
    check(
        F.round(columns.expm1_label(columns.log1p_label("x"))),
        {1234: 1234, -5: 0, None: 0},
        "long",
    )
