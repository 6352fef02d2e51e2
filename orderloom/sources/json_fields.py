"""Type profiling and schema inference for JSON lines.

Every well-formed line is profiled, with no sampling. Lines are first normalized and deduplicated,
so only a few distinct shapes need to be parsed. Only fields included in the schema are collected
to the driver; the rest are stored in maps, so no data is lost.
"""

from collections import Counter, defaultdict
from collections.abc import Collection
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from orderloom.operators.frames import (
    literal_frame,
    materialize,
    with_columns_evaluated_once,
)
from orderloom.sources.json_orders import (
    RESCUED,
    STRICT_JSON,
    STRING_MARK,
    is_single_json_value,
    mark_strings,
)

# The field names from the root to a value, with None denoting an array element.
Path = tuple[str | None, ...]
# The observed (path, value kind) pairs.
TypeProfile = frozenset[tuple[Path, str]]

# Maximum number of named schema fields per nesting level.
MAX_NAMED_FIELDS = 1000

_NESTED = ("object", "array")
_OVERFLOW = ((), "map")
_TEXT_MAP = MapType(StringType(), StringType())

# Matches a key of word characters whose value is a string without escapes or an unsigned number.
_PLAIN_MEMBER = (
    r'("\w++": ?)(?:(")[ !#-\[\]-\uffff]*+"|(?:0|[1-9]\d{0,14}+)(?!\d)(?:(\.)\d++)?)'
)
# Matches an integer member that always fits in 64 bits but may lose precision as a double.
_LONG_MEMBER = r'("\w++": ?)(?:[1-9]\d{15,17}|[1-8]\d{18})(?!\d)'


def normalize_json_values(line: Column | str) -> Column:
    """Replace simple string and numeric member values with placeholders: `"11"`, `11` or `1.1`.

    Keys, value kinds and any syntax errors are preserved.
    """
    normalized = F.regexp_replace(line, _PLAIN_MEMBER, r"$1$2\1$3\1$2")
    return F.regexp_replace(normalized, _LONG_MEMBER, "$1\\" + "1" * 16)


def _marked_line() -> Column:
    """Prefix every string in `raw_line`, including keys, with a marker character.

    `3` and `"3"` are indistinguishable once parsed as strings. With the marker, a value's first
    character identifies its kind.
    """
    line = F.col("raw_line")
    return F.when(is_single_json_value(line), mark_strings(line))


def _value_kind(value: Column) -> Column:
    first_char = F.left(value, F.lit(1))
    return (
        F.when(value.isNull(), "json_null")
        .when(first_char == STRING_MARK, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )


def _explode_members(df: DataFrame, marked_object: Column) -> DataFrame:
    """Explode objects to one row per member, with `field_name`, `value_kind` and `marked_value`."""
    members = F.from_json(marked_object, "map<string, string>", STRICT_JSON)
    keys = F.map_keys("_members")
    later_keys = F.slice(keys, F.col("_place") + 2, F.size(keys))
    return (
        with_columns_evaluated_once(df, _members=members)
        .withColumn("_repeats", F.size(F.array_distinct(keys)) < F.size(keys))
        .select("*", F.posexplode("_members").alias("_place", "_key", "marked_value"))
        .filter(~(F.col("_repeats") & F.array_contains(later_keys, F.col("_key"))))
        .select(
            *df.columns,
            F.substr("_key", F.lit(len(STRING_MARK) + 1)).alias("field_name"),
            _value_kind(F.col("marked_value")).alias("value_kind"),
            "marked_value",
        )
    )


def top_level_fields(lines: DataFrame) -> DataFrame:
    """Return one row per field of each well-formed line, with `field_name` and `value_kind`.

    The kinds are `integer`, `decimal`, `string`, `boolean`, `object`, `array` and `json_null`.
    For duplicate keys within a line, the last value is used.
    """
    return _explode_members(lines, _marked_line()).drop("marked_value")


def _paths_to_frame(df: DataFrame, paths: Collection[Path]) -> DataFrame:
    return literal_frame(
        df.sparkSession, [(list(path),) for path in paths], "path array<string>"
    )


def _explode_children(
    values_df: DataFrame, parent_paths: Collection[Path]
) -> DataFrame:
    """Explode the object members and array elements at `parent_paths` into rows."""
    text = F.col("text")
    is_array = F.col("value_kind") == "array"
    items = F.transform(
        F.from_json(text, "array<string>"),
        lambda item: F.struct(
            F.lit(None).cast("string").alias("key"), item.alias("value")
        ),
    )
    members = F.map_entries(F.from_json(text, "map<string, string>"))
    name = F.substr("key", F.lit(len(STRING_MARK) + 1))
    return (
        values_df.filter(F.col("value_kind").isin("object", "array"))
        .join(
            F.broadcast(_paths_to_frame(values_df, parent_paths)), "path", "left_semi"
        )
        .select("path", F.inline(F.when(is_array, items).otherwise(members)))
        .select(
            F.array_append("path", name).alias("path"),
            F.col("value").alias("text"),
            _value_kind(F.col("value")).alias("value_kind"),
        )
    )


def field_values(lines: DataFrame) -> DataFrame:
    """Return `path`, `text` and `value_kind` for top-level members of distinct normalized lines."""
    normalized_df = lines.select(
        normalize_json_values("raw_line").alias("raw_line")
    ).distinct()
    return materialize(
        _explode_members(normalized_df, _marked_line()).select(
            F.array("field_name").alias("path"),
            F.col("marked_value").alias("text"),
            "value_kind",
        )
    )


def top_level_types(values_df: DataFrame) -> DataFrame:
    """Infer a general `data_type` per `field_name` from `field_values`, with no field limit."""
    kinds = F.collect_set(F.nullif("value_kind", F.lit("json_null")))
    data_type = """CASE array_join(sort_array(kinds), ' ')
        WHEN 'integer' THEN 'bigint' WHEN 'decimal' THEN 'double'
        WHEN 'decimal integer' THEN 'double' WHEN 'boolean' THEN 'boolean'
        WHEN 'object' THEN 'struct' WHEN 'array' THEN 'array' ELSE 'string' END AS data_type"""
    fields_df = values_df.groupBy(F.col("path")[0].alias("field_name")).agg(
        kinds.alias("kinds")
    )
    return fields_df.selectExpr("field_name", data_type)


def _kinds_by_path(values_df: DataFrame) -> DataFrame:
    """Aggregate `kinds` and `uses` by `path`. Integers too long for a double get separate kinds."""
    kind = """CASE WHEN value_kind != 'integer' OR length(text) < 16 THEN value_kind
        WHEN try_cast(text AS bigint) IS NULL THEN 'huge_integer' ELSE 'long_integer' END"""
    kinds = F.collect_set(F.expr(kind)).alias("kinds")
    return values_df.groupBy("path").agg(kinds, F.count("*").alias("uses"))


def _profile_entries(rows: Collection) -> set[tuple[Path, str]]:
    return {(tuple(row.path), kind) for row in rows for kind in row.kinds}


def _profile_top_level(
    values_df: DataFrame, base_profile: TypeProfile, max_fields: int
) -> set[tuple[Path, str]]:
    """Profile the known top-level fields, then the most frequent new ones, up to `max_fields`."""
    known_names = {path[0] for path, _ in base_profile}
    is_new = ~F.col("path")[0].isin(known_names)
    rows = (
        _kinds_by_path(values_df)
        .orderBy(is_new, F.desc("uses"), "path")
        .take(max_fields)
    )
    known_count = sum(row.path[0] in known_names for row in rows)
    return _profile_entries(rows[: known_count + max(max_fields - len(known_names), 0)])


def _select_map_paths(field_counts: Counter, max_fields: int) -> set[Path]:
    """Select the widest objects to store as maps so the remaining fields fit in `max_fields`."""
    sorted_paths = sorted(
        field_counts, key=lambda path: (field_counts[path], str(path))
    )
    running_totals = accumulate(map(field_counts.get, sorted_paths))
    return {
        path
        for path, total in zip(sorted_paths, running_totals, strict=True)
        if total > max_fields
    }


def profile_values(
    values_df: DataFrame,
    base_profile: TypeProfile = frozenset(),
    max_fields: int = MAX_NAMED_FIELDS,
) -> TypeProfile:
    """Profile the output of `field_values` at every depth and merge it with `base_profile`.

    Each nesting level has at most `max_fields` named fields. Objects that would exceed the limit,
    such as those keyed by IDs, get the kind `map`. Top-level overflow uses the empty path.
    """
    level_entries = _profile_top_level(
        values_df, base_profile - {_OVERFLOW}, max_fields
    )
    profile = {*base_profile, *level_entries}
    if len({path[0] for path, _ in profile if path}) >= max_fields:
        profile.add(_OVERFLOW)
    while parent_paths := {
        p for p, kind in level_entries if kind in _NESTED and (p, "map") not in profile
    }:
        depth = len(next(iter(parent_paths)))
        values_df = materialize(_explode_children(values_df, parent_paths))
        children_df = _kinds_by_path(values_df).withColumn(
            "parent", F.slice("path", 1, depth)
        )
        rows, map_paths = children_df.take(max_fields + 1), set()
        if len(rows) > max_fields:
            field_counts = children_df.groupBy("parent").count().collect()
            map_paths = _select_map_paths(
                Counter({tuple(path): count for path, count in field_counts}),
                max_fields,
            )
            rows = children_df.join(
                _paths_to_frame(values_df, map_paths).toDF("parent"), "parent", "anti"
            ).collect()
        profile |= (level_entries := _profile_entries(rows))
        named_paths = {
            path
            for path, _ in profile
            if len(path) == depth + 1 and path[:depth] not in map_paths
        }
        map_paths |= _select_map_paths(
            Counter(path[:depth] for path in named_paths), max_fields
        )
        profile = {
            (p, kind)
            for p, kind in profile
            if len(p) <= depth or p[:depth] not in map_paths
        }
        profile |= {(path, "map") for path in map_paths}
        level_entries &= profile
    return frozenset(profile)


def profile_lines(
    lines: DataFrame,
    base_profile: TypeProfile = frozenset(),
    max_fields: int = MAX_NAMED_FIELDS,
) -> TypeProfile:
    """Profile the well-formed lines with `profile_values`, scanning the input once."""
    return profile_values(field_values(lines), base_profile, max_fields)


def schema_from_profile(profile: TypeProfile) -> StructType:
    """Infer the narrowest schema that fits every profiled value, with fields sorted by name.

    Decimals mixed with integers that a double represents exactly become doubles. Any other mix of
    kinds falls back to string, as do all-null fields and fields with an integer beyond 64 bits.
    """
    kinds = defaultdict(set)
    child_names = defaultdict(set)
    for path, kind in profile - {_OVERFLOW}:
        kinds[path].add(kind)
        child_names[path[:-1]].add(path[-1])

    def infer_fields(path: Path) -> list[StructField]:
        return [
            StructField(name, infer_type((*path, name)))
            for name in sorted(child_names[path] - {None})
        ]

    def infer_type(path: Path) -> DataType:
        match sorted(kinds[path] - {"json_null"}):
            case ["integer"] | ["long_integer"] | ["integer", "long_integer"]:
                return LongType()
            case ["decimal"] | ["decimal", "integer"]:
                return DoubleType()
            case ["boolean"]:
                return BooleanType()
            case ["array"]:
                return ArrayType(infer_type((*path, None)))
            case ["object"]:
                return StructType(infer_fields(path))
            case ["map", "object"]:
                return _TEXT_MAP
        return StringType()

    return StructType(
        infer_fields(()) + [StructField(RESCUED, _TEXT_MAP)] * (_OVERFLOW in profile)
    )


def to_storable_schema(
    schema: StructType,
    existing_schema: StructType | None = None,
    reserved: Collection[str] = (),
) -> StructType:
    """Return a table-compatible schema with no reserved names or case-insensitive collisions.

    Fields in `existing_schema` come first and take precedence; excluded fields go to the `RESCUED`
    column. Nested structs with colliding or empty names become maps; empty structs become strings.
    """
    types = {field.name: field.dataType for field in schema}
    ordered_names = dict.fromkeys(
        [*(existing_schema.names if existing_schema else ()), *types]
    )
    used_names = {"", RESCUED, *(name.lower() for name in reserved)}
    fields = []
    for name in filter(types.__contains__, ordered_names):
        if name.lower() not in used_names:
            used_names.add(name.lower())
            fields.append(StructField(name, _storable_type(types[name])))
    return StructType(
        fields + [StructField(RESCUED, _TEXT_MAP)] * (len(fields) < len(types))
    )


def _storable_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_storable_type(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    if len({name.lower() for name in data_type.names} - {""}) < len(data_type):
        return _TEXT_MAP
    fields = [
        StructField(field.name, _storable_type(field.dataType)) for field in data_type
    ]
    return StructType(fields) if fields else StringType()
