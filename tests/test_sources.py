"""Tests for raw file readers and report writers. All malformed input is synthetic."""

from __future__ import annotations

import gzip
import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error, substring_index

from termlens import limits
from termlens.sources import sinks
from termlens.sources.json_reviews import (
    profile_field_types,
    read_json,
    read_json_strict,
    validate_json_lines,
)
from termlens.sources.labelled_csv import HEADER, read_labelled_csv
from termlens.sources.lines import read_numbered_lines
from termlens.sources.local import create_local_dataframe
from termlens.sources.stopwords import load_stopwords, read_stopwords
from tests import awkward
from tests.support import (
    assert_same_rows,
    generate_random_texts,
    collect_sorted_rows,
    session_settings,
)

JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
ENVELOPE_INJECTION_LINES = [
    '{"category":"inj1","summary":"x y"},null],"closed":true}',
    '{"category":"first"}],"values":[{"category":"inj2","summary":"x"}',
    '{"category":"first"}],"values":[{},{"category":"inj2","summary":"x"}',
    '{"category":"inj3","summary":"x"},null],"z":[1',
    '{"category":"inj4"},{}]}',
]


def generate_corrupted_lines() -> list[str]:
    """Fuzz valid lines with random insertions, deletions and truncations."""
    rng = random.Random(1)
    seed_lines = [
        line
        for line in awkward.EXPORT_LINES
        if 2 < len(line) < 200 and "\\ud" not in line
    ]
    lines = [
        *seed_lines,
        '{"category":NaN}',
        '{"category":"a","summary":"\\x,"k":1}',
        "-1.5e3",
        "tru",
    ]
    lines += ENVELOPE_INJECTION_LINES
    insertions = [
        "",
        *'"\\,:{}[] \t7x\uffff',
        ",null]",
        '],"values":[',
        ',{"_seal":""}]}',
    ]
    for _ in range(6000):
        line = rng.choice(seed_lines)
        start = rng.randrange(len(line))
        end = rng.choice([start, start + 1, start + 5, len(line)])
        lines.append(line[:start] + rng.choice(insertions) + line[end:])
    return lines


def parse_by_hand(line: str):
    def reject_constant(constant):
        raise ValueError(constant)

    if not line.strip():
        return "blank", None
    try:
        value = json.loads(line.strip(), parse_constant=reject_constant)
    except ValueError:
        return "malformed", None
    return (None, value) if isinstance(value, dict) else ("not_object", None)


def test_json_validation_matches_standard_parser_on_corrupted_lines(spark):
    def build_expected_row(line):
        outcome, record = parse_by_hand(line)
        values = [
            (record or {}).get(name) for name in ("category", "summary", "reviewText")
        ]
        category, *text_fields = (
            value if isinstance(value, str) else None for value in values
        )
        has_text = any(text and text.strip() for text in text_fields)
        outcome = outcome or (
            "no_category" if not category else "ok" if has_text else "no_text"
        )
        return line, category, *text_fields, outcome

    lines = generate_corrupted_lines()
    validated_df = validate_json_lines(
        create_local_dataframe(spark, zip(lines), "line string")
    )
    assert_same_rows(validated_df, map(build_expected_row, lines))


def test_profile_field_types_handles_corrupted_lines(spark):
    lines = generate_corrupted_lines()
    records = [record for _, record in map(parse_by_hand, lines) if record is not None]
    expected = Counter(
        (name, JSON_TYPES.get(type(value), "number"))
        for r in records
        for name, value in r.items()
    )
    profile_df = profile_field_types(
        create_local_dataframe(spark, zip(lines), "line string")
    )
    assert_same_rows(
        profile_df.drop("is_mixed"),
        [(*key, n, n / len(records)) for key, n in expected.items()],
    )


def test_huge_numbers_and_deep_nesting_in_unused_fields_are_ignored(spark, tmp_path):
    extreme_values = ["9" * 1100, "0." + "1" * 5000, "[" * 1100 + "]" * 1100]
    extreme_values.append('{"a":' * 3000 + "1" + "}" * 3000)
    lines = [
        f'{{"other":{value},"category":"A","summary":"7"}}' for value in extreme_values
    ]
    (tmp_path / "a.jsonl").write_text("\n".join(lines))
    for reader in (read_json, read_json_strict):
        assert collect_sorted_rows(reader(spark, str(tmp_path))) == [
            ("A", "7", None)
        ] * len(lines)
    validated_df = validate_json_lines(
        create_local_dataframe(spark, zip(lines + extreme_values), "line string")
    )
    outcome_counts = dict(collect_sorted_rows(validated_df.groupBy("outcome").count()))
    assert outcome_counts == {"ok": 4, "not_object": 3, "no_category": 1}


def test_numbers_read_as_strings_preserve_formatting(spark, tmp_path):
    values = [
        "12345678.5",
        "0.1234567890123456789012",
        "1e400",
        "-1E400",
        "-0",
        "2.50",
        "7",
    ]
    values += ['[1.0e3,"1.0e3 \\" 5",-2.50]', '{"9":{"x":1.10}}']
    lines = [
        f'{{"id":-1.5,"category": {value},"summary":"1.50 \\"x\\""}}'
        for value in values
    ]
    (tmp_path / "a.jsonl").write_text("\n".join(lines))
    assert_same_rows(
        read_json(spark, str(tmp_path)), [(v, '1.50 "x"', None) for v in values]
    )
    assert set(collect_sorted_rows(read_json_strict(spark, str(tmp_path)))) == {
        (None, '1.50 "x"', None)
    }


def test_json_readers_support_compression_and_custom_field_names(spark, tmp_path):
    (tmp_path / "a.jsonl").write_bytes(
        '﻿{"tag":"é","body.text":"x"}\r\n{bad\n'.encode()
    )
    (tmp_path / "b.jsonl.gz").write_bytes(
        gzip.compress(b'{"tag":7,"body.text":[1, "a"]}')
    )
    fields = {"tag": "label", "body.text": "text"}
    assert_same_rows(
        read_json_strict(spark, tmp_path.as_uri(), fields), [("é", "x"), (None, None)]
    )
    assert_same_rows(
        read_json(spark, str(tmp_path), fields), [("é", "x"), ("7", '[1,"a"]')]
    )


def test_long_fields_with_escapes_are_not_truncated(spark, tmp_path):
    text = "1" + ' "quoted" \\' * 100_000
    (tmp_path / "a.jsonl").write_text(json.dumps({"category": "A", "reviewText": text}))
    (tmp_path / "a.csv").write_text(f"label,text\nA,{json.dumps(text)},surplus")
    assert collect_sorted_rows(read_json_strict(spark, str(tmp_path / "a.jsonl"))) == [
        ("A", None, text)
    ]
    assert collect_sorted_rows(read_labelled_csv(spark, str(tmp_path / "a.csv"))) == [
        ("A", text)
    ]


def test_csv_reader_handles_per_file_headers_and_ragged_rows(spark, tmp_path):
    long_text = "plot, " * 5000
    (tmp_path / "a.csv").write_bytes(
        b'label,text\r\nA,"x, y"\r\n\r\nB,\r\nC,"never closed\r\n'
    )
    (tmp_path / "b.csv").write_text(
        f'label,text\nD,z{",surplus" * 30_000}\nE,"{long_text}",1\n'
    )
    assert_same_rows(
        read_labelled_csv(spark, str(tmp_path)),
        [
            ("A", "x, y"),
            ("B", None),
            ("C", "never closed"),
            ("D", "z"),
            ("E", long_text),
        ],
    )


@pytest.mark.parametrize("header", [HEADER, None])
def test_csv_records_round_trip_despite_adjacent_malformed_lines(
    spark, tmp_path, header
):
    def format_csv_field(value):
        needs_quotes = "," in value or '"' in value or len(value) % 2
        return '"' + re.sub(r'(["\\])', r"\\\1", value) + '"' if needs_quotes else value

    texts = generate_random_texts(
        ["a", " ", ",", '"', "\\", "\uffff", "\x00", "#", "\t", "\u2028"], 3000
    )
    records = [(f"sound{n}", text) for n, text in enumerate(texts)] + [
        ("sound", "a\uffffb c.")
    ]
    lines = [
        line
        for label, text in records
        for line in (f"x,{text}", f"{label},{format_csv_field(text)}")
    ]
    (tmp_path / "a.csv").write_text("\n".join(["label,text", *lines]))
    parsed_df = read_labelled_csv(spark, str(tmp_path), header)
    assert parsed_df.count() == len(lines)
    assert_same_rows(parsed_df.filter("label != 'x'"), records)


def test_csv_columns_are_resolved_from_per_file_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\n"text",id,label\nplot,1,Book\n')
    (tmp_path / "b.csv").write_text("label,text\nTech,cable\n")
    assert collect_sorted_rows(read_labelled_csv(spark, str(tmp_path))) == [
        ("Book", "plot"),
        ("Tech", "cable"),
    ]
    (tmp_path / "c.csv").write_text("label,body\nToys,ball\n")
    with pytest.raises(ValueError, match="c.csv"):
        read_labelled_csv(spark, str(tmp_path))


def test_csv_columns_are_resolved_from_explicit_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,text,label\n1,plot,Book\n")
    parsed_df = read_labelled_csv(spark, str(tmp_path), ("id", "text", "label"))
    assert collect_sorted_rows(parsed_df.select("label", "text")) == [("Book", "plot")]


@pytest.mark.parametrize("split_bytes", ["500", "100000"])
def test_line_numbers_are_independent_of_input_splits(spark, tmp_path, split_bytes):
    files = {
        name: [f"{name} {n}" * (n % 3) for n in range(1, 400)]
        for name in ("a.txt", "b.txt")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert_same_rows(
        numbered_df.withColumn("file_name", substring_index("file_name", "/", -1)),
        [
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, 1)
        ],
    )


def test_stopwords_are_normalized_and_deduplicated_before_limit_check(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "stop.txt"
    path.write_bytes("The\r\n\n  the \nÜBER\ntwo words".encode())
    assert collect_sorted_rows(read_stopwords(spark, path.as_uri())) == [
        ("the",),
        ("two words",),
        ("über",),
    ]
    assert load_stopwords(spark, str(path)) == {"the", "two words", "über"}
    monkeypatch.setattr(limits, "MAX_STOPWORDS", 3)
    assert len(load_stopwords(spark, str(path))) == 3
    monkeypatch.setattr(limits, "MAX_STOPWORDS", 2)
    with pytest.raises(limits.LimitExceeded):
        load_stopwords(spark, str(path))


def test_write_text_file_overwrites_atomically(spark, tmp_path):
    path = tmp_path / "report.txt"
    sinks.write_text_file(
        create_local_dataframe(spark, [("old",)], "line string"), str(path)
    )
    lines_df = create_local_dataframe(
        spark, [("é\r\nz",), ("",), ("a",)], "line string"
    )
    sinks.write_text_file(lines_df, str(path))
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(1).select(
            raise_error("stopped").cast("string").alias("line")
        )
        sinks.write_text_file(failing_df, str(path))
    assert path.read_bytes().decode() == "\na\né\\r\\nz\n"
    assert collect_sorted_rows(sinks.read_text_file(spark, str(path))) == [
        (1, ""),
        (2, "a"),
        (3, "é\\r\\nz"),
    ]
    assert [entry.name for entry in tmp_path.iterdir() if entry.name[0] != "."] == [
        "report.txt"
    ]


def test_replace_dataset_does_not_overwrite_unrelated_files(spark, tmp_path):
    df = spark.range(3)
    sinks.replace_dataset(df, str(tmp_path))
    sinks.replace_dataset(df, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 3
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            sinks.replace_dataset(df, str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
