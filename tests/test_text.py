"""Tests for HTML entity decoding and the three tokenization profiles."""

from __future__ import annotations

import html
import re
from dataclasses import replace
from html.entities import html5

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql.functions import col

from termlens.functions.entities import unescape_html
from termlens.functions.text import format_fixed_decimals, strip
from termlens.operators.counters import count_documents, term_occurrences
from termlens.operators.documents import prepare_documents, select_documents, tokenize
from termlens.plans.text import whitespace_tokens
from termlens.profiles import BASIC, DELIMITERS, ML, REPORT
from termlens.sources.local import create_local_dataframe
from termlens.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    generate_random_texts,
    collect_sorted_rows,
)

ENTITY_FRAGMENTS = [
    "&",
    "&#",
    "&#x",
    ";",
    "amp",
    "not",
    "in",
    "lt",
    "0",
    "1",
    "28",
    "D8",
    "X",
    " ",
]
TEXT_FRAGMENTS = [*DELIMITERS, *"abcXYZ\n\r\xa0“<^|é٣３²😀𝐚İß", "the", "plot", "Twist"]


def texts(spark, values):
    return create_local_dataframe(spark, enumerate(values), "position int, text string")


def column(df, expression):
    return [
        value for _, value in collect_sorted_rows(df.select("position", expression))
    ]


def collect_tokens(spark, values, profile, stopwords=()):
    return column(tokenize(texts(spark, values), profile, stopwords), "tokens")


def assert_decodes_like_python(spark, values):
    decoded = column(texts(spark, values), unescape_html("text").alias("decoded"))
    assert dict(zip(values, decoded)) == {
        value: html.unescape(value) for value in values
    }


def test_decodes_all_named_entities(spark):
    assert_decodes_like_python(spark, [f"a&{name}b &{name[:-1]} c" for name in html5])


def test_numeric_entities_follow_html5_spec(spark):
    edge_cases = (
        0xD7FF,
        0xD800,
        0xDFFF,
        0xFDCF,
        0xFDD0,
        0xFDEF,
        0xFEFF,
        0xFFFD,
        0xFFFE,
        0x1FFFF,
    )
    code_points = [
        *range(300),
        *edge_cases,
        0x1F600,
        0x10FFFD,
        0x10FFFF,
        0x110000,
        2**32,
        10**30,
    ]
    templates = ("&#{:d};", "&#000000000{:d}z", "&#x{:x};", "&#X{:X}")
    assert_decodes_like_python(
        spark, [template.format(n) for n in code_points for template in templates]
    )


def test_random_entity_fragments_are_decoded_exactly_once(spark):
    random_texts = generate_random_texts(ENTITY_FRAGMENTS, 3000)
    assert_decodes_like_python(spark, ["", "&", "&amp;quot;", *random_texts])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(ENTITY_FRAGMENTS) | st.text()).map("".join),
        min_size=20,
    )
)
def test_decoding_matches_python_on_arbitrary_text(spark, values):
    assert_decodes_like_python(spark, values)


def test_report_and_ml_profiles_differ_only_where_intended(spark):
    cases = {
        "Don't re-use MP3s": (["don", "re", "use", "mp"], ["don", "re", "use", "mp"]),
        "&quot;Nice&quot;": (["nice"], ["quot", "nice", "quot"]),
        "one\ntwo": (["one\ntwo"], ["one\ntwo"]),
        "ab٣cd": (["ab", "cd"], ["ab٣cd"]),
        "😀 ok": (["ok"], ["😀", "ok"]),
        "İ ΟΔΟΣ": (["i̇", "οδος"], ["i̇", "οδος"]),
        "?! 42": ([], []),
    }
    actual = zip(collect_tokens(spark, cases, REPORT), collect_tokens(spark, cases, ML))
    assert dict(zip(cases, actual)) == cases


def test_report_tokens_match_reference_tokenizer(spark):
    def reference_tokenize(text):
        normalized = "".join(
            " " if c in DELIMITERS or c.isdecimal() else c
            for c in html.unescape(text).lower()
        )
        return [
            token
            for token in normalized.split(" ")
            if len(token) > 1 and token != "the"
        ]

    values = generate_random_texts(TEXT_FRAGMENTS, 2000)
    assert collect_tokens(spark, values, REPORT, {"the"}) == [
        reference_tokenize(value) for value in values
    ]


def test_ml_tokens_match_spark_ml(spark):
    values = generate_random_texts(TEXT_FRAGMENTS, 2000)
    pattern = f"[{re.escape(DELIMITERS)}]+"
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="raw", pattern=pattern, minTokenLength=2
    )
    remover = StopWordsRemover(inputCol="raw", outputCol="kept", stopWords=["THE"])
    expected = column(
        remover.transform(tokenizer.transform(texts(spark, values))), "kept"
    )
    assert collect_tokens(spark, values, ML, {"THE"}) == expected


def test_basic_tokens_match_spark_ml(spark):
    values = generate_random_texts([*" \t\n\v\f\r\xa0,", "The", "a", "plot"], 1000)
    tokenized = Tokenizer(inputCol="text", outputCol="raw").transform(
        texts(spark, values)
    )
    expected = column(
        StopWordsRemover(inputCol="raw", outputCol="kept").transform(tokenized), "kept"
    )
    assert collect_tokens(spark, values, BASIC, None) == expected


def test_whitespace_tokens_handles_edge_cases(spark, awkward_dir):
    assert_same_rows(
        whitespace_tokens(spark, awkward_dir),
        [
            ("Book", "plot thickens", 2),
            ("Book", "plot thickens", 2),
            ("Book", " plot, the.", 3),
            ("Tech", '"good" cable \\ plug', 4),
            ("Tech", "", 0),
            ("label", "text", 1),
            (" ", "space label", 2),
            ("7", "cable", 1),
            ("#Tech", "cable  plug", 3),
        ],
    )


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (replace(REPORT, delimiters=" \n"), ["ax", "x😀", "one", "two-x"]),
        (replace(REPORT, delimiters=" x"), ["one\ntwo-"]),
        (replace(ML, min_token_length=3), ["x😀", "one\ntwo"]),
        (replace(BASIC, min_token_length=3), ["one", "two-x"]),
    ],
)
def test_tokenize_respects_profile_overrides(spark, profile, expected):
    assert collect_tokens(spark, ["ax x😀 one\ntwo-x"], profile) == [expected]


def test_stopwords_support_special_characters(spark):
    stopwords = {"it's", "a\\b", "${x}", '"', "é😀"}
    text = " ".join([*stopwords, "kept", "kept"])
    assert collect_tokens(spark, [text], BASIC, stopwords) == [["kept", "kept"]]


def test_long_text_is_not_truncated(spark):
    text = " ".join(
        ["plot&amp;twist", "a😀" * 5000] * 3 + ["filler"] * 100_000 + ["last"]
    )
    counts = term_occurrences(tokenize(texts(spark, [text]), REPORT, ()))
    expected = {
        "plot": 3,
        "twist": 3,
        "a😀" * 5000: 3,
        "filler": 100_000,
        "last": 1,
        None: None,
    }
    assert dict(collect_sorted_rows(counts)) == expected


@pytest.mark.parametrize("count", [count_documents, term_occurrences])
def test_plan_prunes_columns_pushes_filters_and_tokenizes_once_in_jvm(
    spark, awkward_dir, count
):
    docs = prepare_documents(read_table(spark, awkward_dir, "reviews"), REPORT, {"the"})
    plan = get_physical_plan(count(docs))
    assert plan.count("lower(") == 1
    assert "Python" not in plan
    assert (
        "ReadSchema: struct<category:string,summary:string,review_text:string>" in plan
    )
    assert "PushedFilters: [IsNotNull(category)" in plan


@pytest.mark.parametrize(("profile", "ids"), [(REPORT, [1, 4, 5, 6, 7]), (ML, [1, 7])])
def test_select_documents_filters_rows_by_profile(spark, profile, ids):
    rows = [
        (1, "A", "x", None),
        (2, None, "x", "x"),
        (3, "", "x", "x"),
        (4, " ", "x", "x"),
        (5, "A", None, None),
        (6, "A", " ", ""),
        (7, "\t", None, "\n"),
    ]
    df = create_local_dataframe(
        spark, rows, "id int, category string, summary string, review_text string"
    )
    assert collect_sorted_rows(select_documents(df, profile).select("id")) == [
        (n,) for n in ids
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    values = ["\xa0 a b\t\n", "　", "x" + " " * 200_000 + "y "]
    assert column(texts(spark, values), strip(col("text"))) == [
        v.strip() for v in values
    ]


def test_format_fixed_decimals_rounds_half_to_even(spark):
    numbers = [0.0078125, 0.0234375, 0.0, 2 / 3, 123456789.5]
    df = create_local_dataframe(spark, enumerate(numbers), "position int, x double")
    assert column(df, format_fixed_decimals(col("x"), 6)) == [
        f"{x:.6f}" for x in numbers
    ]
