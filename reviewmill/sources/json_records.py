"""Split JSON landing files into records and validate them against a feed's schema.

Values are parsed as variants, which preserve their JSON type. This distinguishes ``5`` from
``"5"`` and ``5.0``, some of which Spark's standard JSON reader silently coerces. Field expressions
are built as SQL strings, because creating thousands of Column objects takes seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    forall,
    inline,
    is_variant_null,
    lit,
    map_entries,
    map_values,
    schema_of_variant,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from reviewmill.functions.text import is_blank
from reviewmill.functions.times import (
    from_epoch_seconds,
    parse_iso_time,
    parse_utc_timestamp,
)
from reviewmill.sources.feeds import Feed, Field

FILE_COLUMNS = ["file_id", "app_name", "file_day"]

_VARIANT_MAP_TYPE = "map<string,variant>"
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MAX_RAW_NESTING_DEPTH = 8
_JSON_TYPES = {
    "STRING": "STRING",
    "INTEGER": "BIGINT",
    "FLOAT": r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)",
    "BOOLEAN": "BOOLEAN",
    "EPOCH_SECONDS": "BIGINT",
}
_TIMESTAMP_PARSERS = {
    "TIMESTAMP": lambda value: parse_iso_time(value.try_cast("string")),
    "UTC_TEXT": lambda value: parse_utc_timestamp(value.try_cast("string")),
    "EPOCH_SECONDS": lambda value: from_epoch_seconds(value.try_cast("bigint")),
}


def split_records(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record, with ``FILE_COLUMNS``, ``record`` (its text) and ``problem``.

    ``problem`` is null unless the record is already known to be malformed. Blank files and lines
    are skipped.
    """
    if feed.layout == "table":
        return _split_table_records(files_df.filter(~is_blank("file_text")))
    text = (
        explode(split("file_text", "\n"))
        if feed.layout == "lines"
        else col("file_text")
    )
    records_df = files_df.select(*FILE_COLUMNS, text.alias("record")).filter(
        ~is_blank("record")
    )
    return records_df.withColumn("problem", lit(None).cast("string"))


def parse_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``split_records`` output into typed columns, reporting errors in ``problem``.

    A record is valid if ``problem`` is null. Only rejected records keep their raw text.
    """
    input_columns = records_df.columns
    extracted_df = _with_parsed_json(records_df, "record").selectExpr(
        *input_columns,
        r"document IS NOT NULL AND record RLIKE r'\A\s*\{' AS is_object",
        *(
            f"try_variant_get(document, {_path(f)}, 'variant') AS `{f.column}`"
            for f in feed.fields
        ),
    )
    timestamp_fields = [
        field for field in feed.fields if field.type in _TIMESTAMP_PARSERS
    ]
    timestamps = {
        f"_{field.column}": _TIMESTAMP_PARSERS[field.type](col(field.column))
        for field in timestamp_fields
    }
    fields_to_check = [
        f for f in feed.fields if not (feed.any_text and f.sql_type == "string")
    ]
    type_errors_sql = "".join(
        f", if({_type_check_sql(f)}, NULL, {_quote_sql_literal(f.name)})"
        for f in fields_to_check
    )
    typed_df = extracted_df.withColumns(timestamps).selectExpr(
        *input_columns,
        "is_object",
        f"concat_ws(', '{type_errors_sql}) AS mistyped",
        *(
            f"{_field_value_sql(field, feed.any_text)} AS `{field.column}`"
            for field in feed.fields
        ),
    )
    error = coalesce(
        "problem",
        when(~col("is_object"), "not a complete JSON object"),
        when(col("mistyped") != "", concat(lit("wrong type: "), "mistyped")),
    )
    validated_df = typed_df.withColumn("problem", error)
    record_sql = "if(problem IS NULL, NULL, record) AS record"
    return validated_df.selectExpr(
        *FILE_COLUMNS, record_sql, "problem", *(f"`{c}`" for c in feed.columns)
    )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _path(field: Field) -> str:
    return _quote_sql_literal(f"$['{field.name}']")


def _with_parsed_json(df: DataFrame, json_column: str) -> DataFrame:
    """Parse ``json_column`` into a ``document`` variant, null unless it is exactly one JSON value.

    The parser stops after the first value and ignores trailing content. To detect this, the text
    is wrapped in an array whose second element must be the text's checksum.

    For duplicate keys, the last value wins. This requires a session config that the parser reads
    at execution time, so the config is left enabled.
    """
    df.sparkSession.conf.set(_DUPLICATE_KEYS_SETTING, "true")
    checksum = xxhash64(json_column).cast("string")
    wrapped = try_parse_json(
        concat(lit("["), json_column, lit(","), checksum, lit("]"))
    )
    is_single_value = try_variant_get("document", "$[1]", "string") == checksum
    return df.withColumn("document", wrapped).withColumn(
        "document",
        when(is_single_value, try_variant_get("document", "$[0]", "variant")),
    )


def _type_check_sql(field: Field) -> str:
    actual_type = f"coalesce(schema_of_variant(`{field.column}`), 'VOID')"
    if field.type not in _JSON_TYPES:
        return f"`_{field.column}` IS NOT NULL OR {actual_type} = 'VOID'"
    allowed_types = _JSON_TYPES[field.type]
    pattern = f"ARRAY<(VOID|{allowed_types})>" if field.repeated else allowed_types
    return rf"{actual_type} RLIKE r'\A(VOID|{pattern})\z'"


def _field_value_sql(field: Field, any_text: bool) -> str:
    quoted_column = f"`{field.column}`"
    value = f"try_cast({quoted_column} AS {field.sql_type})"
    if field.repeated:
        return f"coalesce({value}, array())"
    if field.type in _TIMESTAMP_PARSERS:
        return f"`_{field.column}`"
    if field.type == "STRING" and any_text:
        is_non_string = f"schema_of_variant({quoted_column}) NOT IN ('STRING', 'VOID')"
        return f"if({is_non_string}, {_raw_field_text_sql(field)}, {value})"
    return value


def _raw_field_text_sql(field: Field) -> str:
    """Build SQL that extracts a field's raw JSON text from a valid record.

    Uses a regex, because a parser would normalize 2.10 to 2.1. Falls back to the parser only for
    deeply nested values and escaped field names.
    """
    nested_pattern = "(?!)"
    for _ in range(_MAX_RAW_NESTING_DEPTH):
        nested_pattern = (
            rf'[\[{{](?:[^"\[\]{{}}]++|{_JSON_STRING_PATTERN}|{nested_pattern})*+[\]}}]'
        )
    value_pattern = rf"{_JSON_STRING_PATTERN}|{nested_pattern}|[\w.+-]++"
    member_pattern = rf'"\Q{field.name}\E"\s*:\s*({value_pattern})|{_JSON_STRING_PATTERN}\s*:\s*(?:{value_pattern})'
    pattern = _quote_sql_literal(rf"\A\s*\{{(?:\s*(?:{member_pattern})\s*,?)*+\}}")
    fallback_sql = f"get_json_object(record, {_path(field)})"
    return f"coalesce(nullif(regexp_extract(record, {pattern}), ''), {fallback_sql})"


def _serialize_member(name: Column, value: Column) -> Column:
    """Serialize a JSON ``"name":value`` pair, restoring the ``.0`` a variant drops from 5.0."""
    is_zero_scale_decimal = schema_of_variant(value).rlike(r"\ADECIMAL\(\d+,0\)")
    fraction = when(is_zero_scale_decimal, ".0").otherwise("")
    return concat(to_json(name.cast("variant")), lit(":"), to_json(value), fraction)


def _serialize_object(members: Column) -> Column:
    return concat(lit("{"), array_join(sort_array(members), ","), lit("}"))


def _split_table_records(files_df: DataFrame) -> DataFrame:
    """Split row-oriented (array) or column-oriented (object) JSON documents into records."""
    documents_df = _with_parsed_json(files_df, "file_text").select(
        *FILE_COLUMNS,
        "file_text",
        col("document").try_cast("array<variant>").alias("rows"),
        col("document").try_cast(_VARIANT_MAP_TYPE).alias("columns"),
    )
    is_column_oriented = forall(
        map_values("columns"),
        lambda cells: is_variant_null(cells)
        | cells.try_cast(_VARIANT_MAP_TYPE).isNotNull(),
    )
    fragments = (
        when(col("rows").isNotNull(), transform("rows", _list_item_to_fragment))
        .when(
            is_column_oriented,
            flatten(transform(map_entries("columns"), _column_to_fragments)),
        )
        .otherwise(
            array(
                _build_record_fragment(lit(""), col("file_text"), "unreadable document")
            )
        )
    )
    # Each group is a single record, so collect_list holds at most one fragment per field.
    records_df = (
        documents_df.select(*FILE_COLUMNS, inline(fragments))
        .groupBy(*FILE_COLUMNS, "label", "problem")
        .agg(collect_list("text").alias("texts"))
    )
    text = when(col("problem").isNull(), _serialize_object(col("texts")))
    return records_df.select(
        *FILE_COLUMNS, text.otherwise(col("texts")[0]).alias("record"), "problem"
    )


def _build_record_fragment(
    label: Column, text: Column, error: str | None = None
) -> Column:
    """Build a struct holding some JSON members of the record ``label``, or its malformed text."""
    return struct(
        label.cast("string").alias("label"),
        text.alias("text"),
        lit(error).cast("string").alias("problem"),
    )


def _list_item_to_fragment(record: Column, position: Column) -> Column:
    members = map_entries(record.try_cast(_VARIANT_MAP_TYPE))
    serialized = transform(
        members, lambda member: _serialize_member(member["key"], member["value"])
    )
    return when(
        members.isNotNull(),
        _build_record_fragment(position, array_join(sort_array(serialized), ",")),
    ).otherwise(
        _build_record_fragment(position, to_json(record), "not a complete JSON object")
    )


def _column_to_fragments(column: Column) -> Column:
    cells = coalesce(map_entries(column["value"].try_cast(_VARIANT_MAP_TYPE)), array())
    return transform(
        cells,
        lambda cell: _build_record_fragment(
            cell["key"], _serialize_member(column["key"], cell["value"])
        ),
    )
