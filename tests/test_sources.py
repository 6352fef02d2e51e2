"""Tests for text file I/O and JSON parsing, using Python's json module as the reference.

All malformed lines in this module are synthetic test data.
"""

import json
import random

from pyspark.sql.types import StructType

from orderloom.sources.csv_orders import accepted_records, rejected_lines
from orderloom.sources.json_fields import (
    profile_values,
    field_values,
    normalize_json_values,
    schema_from_profile,
    to_storable_schema,
    profile_lines,
    top_level_fields,
    top_level_types,
)
from orderloom.sources.json_orders import parse_json_lines
from orderloom.sources.saved_schemas import infer_and_save_schema, load_schema
from orderloom.sources.text_files import read_lines, read_numbered_lines, write_lines
from tests.made_up_tables import EDGE_CASE_JSON_LINES
from tests.support import assert_rows, make_df, collect_rows, session_settings

JSON_TYPE_NAMES = {
    int: "integer",
    float: "decimal",
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "json_null",
}
WELL_FORMED_LINES = [
    '{"order_id":10,"quantity":2,"unit_price":30.05,"note":"a \\"b\\": 1, \\u00e9\\\\"}',
    '{"k1": -0.50e+10, "order_id": 7, "tags": ["x", 0], "box": {"a": ": "}, "quantity": 100}',
    '{"order_id": 99999999999999999999, "quantity": "", "unit_price": "NaN", "gift": true}',
]


def make_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], "raw_line string")


def generate_mutated_lines(count=3000):
    """Generate lines with up to two characters inserted, replaced or deleted; many remain valid."""
    rng, lines = random.Random(3), set()
    while len(lines) < count:
        line = rng.choice(WELL_FORMED_LINES)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line) + 1)
            char = rng.choice(["", *'{}[]":,.\\01e- \t'])
            line = line[:pos] + char + line[pos + rng.randint(0, 1) :]
        lines.add(line)
    return sorted({*lines, *WELL_FORMED_LINES, *EDGE_CASE_JSON_LINES})


def parse_json_object(line):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_normalization_preserves_field_names_types_and_json_validity(spark):
    lines = [*generate_mutated_lines(), '{"a": 1, "a": "twice"}']
    normalized_df = (
        make_lines_df(spark, lines)
        .toDF("line")
        .withColumn("raw_line", normalize_json_values("line"))
    )
    assert_rows(
        top_level_fields(normalized_df).drop("raw_line"),
        [
            (line, name, JSON_TYPE_NAMES[type(value)])
            for line in lines
            for name, value in (parse_json_object(line) or {}).items()
        ],
    )


def test_only_mistyped_numbers_and_malformed_lines_fail_to_parse(spark):
    def build_expected_row(line):
        record = parse_json_object(line)
        if record is None:
            return (None, None, None, line)
        raw = [record.get(name) for name in ("order_id", "quantity", "unit_price")]
        integers = [n if type(n) is int and abs(n) < 2**63 else None for n in raw[:2]]
        typed = [*integers, float(raw[2]) if type(raw[2]) in (int, float) else None]
        return (*typed, None if typed.count(None) == raw.count(None) else line)

    lines = generate_mutated_lines()
    parsed_df = parse_json_lines(make_lines_df(spark, lines), keep=["raw_line"])
    assert_rows(
        parsed_df.select("raw_line", "order_id", "quantity", "unit_price", "bad_line"),
        [(line, *build_expected_row(line)) for line in lines if line.strip()],
    )


def test_nested_type_mismatch_does_not_affect_subsequent_fields(spark):
    schema = StructType.fromDDL(
        "order_id bigint, shipping struct<fee: double>, tags array<bigint>"
    )
    invalid = ["text", "", 7, [{"fee": [1]}, "x"], {"fee": {"order_id": 0}, "more": []}]
    lines = [
        json.dumps({name: v, "order_id": 1})
        for name in ("shipping", "tags")
        for v in invalid
    ]
    parsed_df = parse_json_lines(make_lines_df(spark, lines), schema)
    assert_rows(parsed_df.select("order_id", "bad_line"), [(1, line) for line in lines])


def test_long_values_are_not_truncated(spark):
    name = 'a "b", \\' * 50_000
    json_line = json.dumps({"product_name": name, "sizes": [*range(20_000)]})
    csv_line = '1,C1,"{}",1,1,2025-02-01 09:00:00'.format(name.replace('"', '""'))
    json_df = make_lines_df(spark, [json_line])
    csv_df = make_lines_df(spark, [csv_line])
    assert_rows(parse_json_lines(json_df).select("product_name"), [(name,)])
    assert_rows(accepted_records(csv_df).select("product_name"), [(name,)])
    inferred = schema_from_profile(profile_lines(json_df)).simpleString()
    assert inferred == "struct<product_name:string,sizes:array<bigint>>"


def test_saved_schema_covers_nested_and_mixed_type_values(spark, tmp_path):
    records = [
        {"n": 1, "mixed": 1, "never": None, "box": {"fee": 1}, "parts": [{"ids": [1]}]},
        {
            "n": 1.5,
            "mixed": "1",
            "box": {"by": "air"},
            "parts": [None, {"ids": [], "ok": True}],
        },
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.json").write_text(
        "\n".join([*map(json.dumps, records), '{"cut": '])
    )
    schema = infer_and_save_schema(spark, f"{tmp_path}/in", f"{tmp_path}/schema.json")
    assert load_schema(spark, f"{tmp_path}/schema.json") == schema
    assert schema == StructType.fromDDL(
        "box struct<by: string, fee: bigint>, mixed string, n double, never string, "
        "parts array<struct<ids: array<bigint>, ok: boolean>>"
    )


def test_schema_inference_handles_twelve_nesting_levels(spark):
    line = '{"a":' * 12 + "1.5" + "}" * 12
    inferred = schema_from_profile(profile_lines(make_lines_df(spark, [line])))
    assert inferred.simpleString() == "struct<a:" * 12 + "double" + ">" * 12


def test_high_cardinality_object_is_inferred_as_map_without_affecting_other_fields(
    spark,
):
    records = [
        {"n": n, "attrs": {f"k{n}": 1}, "box": {"fee": 1}} for n in range(20_000)
    ]
    values = field_values(make_lines_df(spark, map(json.dumps, records)))
    assert_rows(
        top_level_types(values),
        [("n", "bigint"), ("attrs", "struct"), ("box", "struct")],
    )
    inferred = schema_from_profile(profile_values(values)).simpleString()
    assert (
        inferred == "struct<attrs:map<string,string>,box:struct<fee:bigint>,n:bigint>"
    )


def test_object_exceeding_max_fields_across_batches_is_inferred_as_map(spark):
    profile = frozenset()
    for batch in range(3):
        line = json.dumps({"attrs": {f"k{batch}": 1, f"j{batch}": {"deep": 1}}})
        profile = profile_lines(make_lines_df(spark, [line]), profile, max_fields=3)
    assert profile == {(("attrs",), "object"), (("attrs",), "map")}


def test_top_level_fields_beyond_max_fields_are_rescued(spark):
    lines_df = make_lines_df(
        spark, [json.dumps({"usual": n, f"id_{n:02}": n}) for n in range(30)]
    )
    schema = to_storable_schema(
        schema_from_profile(profile_lines(lines_df, max_fields=2))
    )
    rescued = [(None, n, [(f"id_{n:02}", str(n))]) for n in range(1, 30)]
    assert_rows(
        parse_json_lines(lines_df, schema).drop("bad_line"), [(0, 0, None), *rescued]
    )


def test_storable_schema_has_no_name_collisions_or_empty_structs(spark):
    inferred = StructType.fromDDL(
        "NOTE string, box struct<>, note bigint, taken string, pair struct<a: int, A: int>"
    )
    schema = to_storable_schema(
        inferred, StructType.fromDDL("note bigint"), reserved=["Taken"]
    )
    assert schema == StructType.fromDDL(
        "note bigint, box string, pair map<string, string>, rescued_fields map<string, string>"
    )


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    values = ["1717171717.123", "12.50", "1e2", "-0", "1E+999", "9" * 30, "false"]
    values.append('{"a":[1.10,"2.0",null]}')
    leading_fields = '"product_name": "\\": 1.0", "customer_id": 0'
    lines = [f'{{{leading_fields}, "customer_id": {value}}}' for value in values]
    parsed_df = parse_json_lines(make_lines_df(spark, lines))
    assert_rows(
        parsed_df.select("customer_id", "product_name", "bad_line"),
        [(value, '": 1.0', None) for value in values],
    )


def test_csv_validation_supports_custom_schema(spark):
    schema = StructType.fromDDL("code smallint, name string")
    lines_df = make_lines_df(spark, ["code,name", '7,"a,b"', "70000,c", "8,", "9"])
    assert_rows(accepted_records(lines_df, schema), [(7, "a,b")])
    assert_rows(
        rejected_lines(lines_df, schema),
        [
            ("70000,c", "bad_value", "code"),
            ("8,", "missing_value", "name"),
            ("9", "field_count", None),
        ],
    )


def test_lines_round_trip_unchanged(spark, tmp_path):
    lines = [
        "plain",
        "",
        " ",
        "inner\rreturn",
        "last\r",
        "\u2028\u00e9\U0001f5b1",
        "plain",
    ]
    write_lines(make_lines_df(spark, lines), str(tmp_path))
    assert_rows(
        read_lines(spark, str(tmp_path)).select("raw_line"), [(line,) for line in lines]
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{name} {n}\n" for n in range(1, 501)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        rows = collect_rows(read_numbered_lines(spark, str(tmp_path)))
    assert len(rows) == 1000
    assert all(line == f"{name} {line_no}" for name, line_no, line in rows)
