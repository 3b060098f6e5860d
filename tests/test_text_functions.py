from pyspark.sql import functions as F

from tributary.functions.parsing import parse_key_value
from tributary.functions.text import explode_list, token_count, tokenize, tokenize_clean


def _tokens(spark, text):
    df = spark.createDataFrame([(text,)], "sentence string")
    return [r.word for r in tokenize(df, "sentence", "word", "token_no").orderBy("token_no").collect()]


def test_split_keeps_leading_and_inner_empty_pieces(spark):
    assert _tokens(spark, "a  b  ") == ["a", "", "b"]
    assert _tokens(spark, " a") == ["", "a"]


def test_empty_blank_and_null_sentences(spark):
    assert _tokens(spark, "") == [""]
    assert _tokens(spark, "  ") == []
    assert _tokens(spark, None) == []


def test_tokens_keep_case_punctuation_tabs_and_newlines(spark):
    assert _tokens(spark, "The\tcat,\nsat  ") == ["The\tcat,\nsat"]
    assert _tokens(spark, "Ünïcode 猫 🙂") == ["Ünïcode", "猫", "🙂"]


def test_token_count_matches_tokens(spark):
    rows = ["a  b  ", "", "  ", None, "x y z"]
    df = spark.createDataFrame([(r,) for r in rows], "sentence string")
    counts = [r[0] for r in df.select(token_count("sentence")).collect()]
    assert counts == [3, 1, 0, 0, 3]


def test_clean_tokens_are_trimmed_of_control_characters(spark):
    df = spark.createDataFrame([("\ta\n  b\x01  c",)], "sentence string")
    got = [(r.token_no, r.word) for r in tokenize_clean(df, "sentence", "word", "token_no").orderBy("token_no").collect()]
    assert got == [(1, "a"), (2, "b"), (3, " c")]


def test_comma_lists_follow_the_same_rule(spark):
    df = spark.createDataFrame([("Japan,,India,",), ("",), (",,",), (None,)], "args string")
    got = [r.c for r in explode_list(df, "args", "c", ",").collect()]
    assert got == ["Japan", "", "India", ""]


def test_amount_parsing(spark):
    # Made-up charge lines, deliberately malformed in the ways a raw feed can be.
    lines = [
        ("186\t5", ("186", 5)),
        ("186    5", None),        # four spaces instead of a tab
        ("1\t", None),
        ("1\t12.0", None),
        ("1\t 5", None),
        ("1\t+5", ("1", 5)),
        ("1\t5\r", None),
        ("1\t12345678901234567890", None),
        ("1\t-3\textra", ("1", -3)),
        ("\t7", ("", 7)),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(lines)], "i int, line string")
    got = {r.i: (r.key, r.amount) for r in parse_key_value(df, "line", keep_invalid=False).collect()}
    expected = {i: exp for i, (_, exp) in enumerate(lines) if exp is not None}
    assert got == expected
    rejected = parse_key_value(df, "line", keep_invalid=True).where(~F.col("valid")).count()
    assert rejected == len(lines) - len(expected)
