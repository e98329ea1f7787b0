"""Tests for raw line parsing against Python's strict JSON parser. Malformed input is synthetic."""

import json
import random
from collections import Counter

import pytest

from tests.helpers import (
    DEFAULT_LANDED_AT,
    assert_rows,
    make_input_df,
    get_physical_plan,
)
from tillbook.jobs.archive import archive_lines
from tillbook.operators.curation import curate
from tillbook.plans.raw_files import infer_field_types
from tillbook.schemas import RECORD_FIELDS
from tillbook.session import overriding
from tillbook.sources.dataset import Dataset
from tillbook.sources.raw_json import parse_lines, read_lines

VALID_LINE = '{"transaction_id":"T","amount":1.25,"date":"x","category_id":3,"extra":{"a":["}",null]}}'
EDGE_CASE_LINES = [
    VALID_LINE,
    f" \t{VALID_LINE} \r",
    VALID_LINE + "}",
    VALID_LINE + " " + VALID_LINE,
    f"[{VALID_LINE}]",
    "\r",
    " ",
    "{}",
    "}",
    "{} x",
    "null",
    '"}"',
    "{'amount':1}",
    '{"amount":NaN}',
    '{"amount":"NaN"}',
    '{"amount":1,}',
    '{"amount":01}',
    '{"amount":1e2,"category_id":1e2}',
    '{"amount":1,"amount":"x"}',
    '{"amount":"x","amount":1}',
    '{"amount":1,"amount":null}',
    '{"amount":{"a":1,"a":2},"date":"kept"}',
    '{"amount":' + "9" * 45 + "}",
    '{"Amount":1,"categoryId":2,"_unparsed":"x","":0}',
    '{"category_id":9223372036854775807}',
    '{"category_id":9223372036854775808}',
    '{"category_id":-9223372036854775808}',
    '{"category_id":1.0,"customer_id":17,"date":true}',
    '{"customer_id":{"a": [1, "b"]},"d\\u0061te":" \\"q\\"\\n\\\\"}',
    '{"note":"\\q"}',
    '{"note":"a\tb"}',
    '{"note":"' + "long \\n" * 20_000 + '","amount":2}',
]
JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def generate_mutations(count):
    rng = random.Random(3)
    for _ in range(count):
        index = rng.randrange(len(VALID_LINE))
        yield VALID_LINE[:index] + rng.choice(["", *'{}[]",:\\ x']) + VALID_LINE[
            index + rng.randrange(2) :
        ]


TEXTS = [*EDGE_CASE_LINES, *generate_mutations(2000)]


def as_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_json_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def expected_row(text):
    record = as_object(text)
    if record is None:
        return (None,) * 5 + (True, True)
    id_, amount, day, category, customer = map(record.get, RECORD_FIELDS)
    parsed_amount = float(amount) if type(amount) in (int, float) else None
    parsed_category = (
        category if type(category) is int and -(2**63) <= category < 2**63 else None
    )
    has_invalid_amount = amount is not None and parsed_amount is None
    is_malformed = has_invalid_amount or (
        category is not None and parsed_category is None
    )
    return (
        to_json_text(id_),
        parsed_amount,
        to_json_text(day),
        parsed_category,
        to_json_text(customer),
        False,
        is_malformed,
    )


@pytest.fixture(scope="module")
def lines(spark):
    texts = [*TEXTS, "", " \t "]
    return make_input_df(
        spark,
        "raw_lines",
        [("f", line_no, text, DEFAULT_LANDED_AT) for line_no, text in enumerate(texts)],
    )


def test_parse_lines_matches_strict_parser(lines):
    parsed_df = parse_lines(lines).select(
        "line_no", *RECORD_FIELDS, "broken", "malformed"
    )
    assert_rows(
        parsed_df,
        [(line_no, *expected_row(text)) for line_no, text in enumerate(TEXTS)],
    )


def test_field_type_counts_match_strict_parser(lines):
    records = filter(None, map(as_object, TEXTS))
    counts = Counter(
        (key, JSON_TYPES[type(record[key])]) for record in records for key in record
    )
    result_df = infer_field_types(lines).select("field", "json_type", "line_count")
    assert_rows(
        result_df,
        [(*field_and_type, count) for field_and_type, count in counts.items()],
    )


def test_inferred_type_covers_all_non_null_types(spark):
    texts = [
        '{"a":1,"b":1,"c":true,"d":{},"e":[],"f":1,"g":null}',
        '{"a":null,"b":1.5,"c":false,"d":null,"e":[1],"f":"1"}',
    ]
    lines_df = make_input_df(
        spark,
        "raw_lines",
        [("f", line_no, text, DEFAULT_LANDED_AT) for line_no, text in enumerate(texts)],
    )
    inferred_df = (
        infer_field_types(lines_df).select("field", "inferred_type").distinct()
    )
    expected_types = [
        "bigint",
        "double",
        "boolean",
        "struct",
        "array",
        "string",
        "string",
    ]
    assert_rows(inferred_df, zip("abcdefg", expected_types))


def test_reads_nested_directories_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "2024" / "01").mkdir(parents=True)
    (tmp_path / "top.json").write_bytes(b'{"amount":1}\r\n\r\n{"amount":\r2}')
    (tmp_path / "2024" / "01" / "deep.json").write_bytes(b'{"amount":3}\n')
    parsed_df = parse_lines(read_lines(spark, str(tmp_path)))
    assert_rows(parsed_df.select("amount"), [(1.0,), (2.0,), (3.0,)])


def test_archived_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "2024/a b+c%.json": [f"line {number}" for number in range(500)],
        "b.json": ["", "x"],
    }
    for name, texts in files.items():
        (tmp_path / "raw feed" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw feed" / name).write_text("\n".join(texts))
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        archive_lines(spark, f"{tmp_path}/raw feed", f"{tmp_path}/lines")
    expected = [
        (name, *line) for name, texts in files.items() for line in enumerate(texts, 1)
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/lines").drop("landed_at"), expected)


def test_curation_parses_schema_fields_once(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    plan = get_physical_plan(curate(parse_lines(data.lines), data.dimension))
    assert plan.count("from_json(StructField(transaction_id") == 1


def test_number_in_string_field_is_preserved_verbatim(spark):
    tokens = [
        "12345678.0",
        "12345678901234567.5",
        "1e400",
        "-0",
        "1.50",
        '[1.0E2,{"a,":-0.10}]',
    ]
    texts = [
        f'{{"date":1.0, "x":{{"date":2.0}}, "d\\u0061te" : {token} }}'
        for token in tokens
    ]
    texts += ['{"date":"1.5\\t\\u0030"}', '{"date":"\\"x"}', '{"date":1.5,"date":null}']
    lines_df = make_input_df(
        spark,
        "raw_lines",
        [("f", line_no, text, DEFAULT_LANDED_AT) for line_no, text in enumerate(texts)],
    )
    expected = [*tokens, "1.5\t0", '"x', None]
    assert_rows(parse_lines(lines_df).select("line_no", "date"), enumerate(expected))


def test_byte_order_mark_is_ignored_on_any_line(spark, tmp_path):
    (tmp_path / "joined.json").write_text(
        '\ufeff{"amount":1}\n\ufeff{"amount":2}', "utf-8"
    )
    assert_rows(
        parse_lines(read_lines(spark, str(tmp_path))).select("amount"), [(1.0,), (2.0,)]
    )


def test_skipped_hidden_paths_are_logged(spark, tmp_path, caplog):
    for name in (
        "a.json",
        "_b.json",
        "_late/c.json",
        "x/y/.d.json",
        "x/_SUCCESS",
        "x/.e.crc",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("{}")
    assert read_lines(spark, str(tmp_path)).count() == 1
    skipped = [
        f"file:{tmp_path}/{name}" for name in ("_b.json", "_late", "x/y/.d.json")
    ]
    assert "Not reading 3 paths" in caplog.text and ", ".join(skipped) in caplog.text
