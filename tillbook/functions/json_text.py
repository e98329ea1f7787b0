"""Strict JSON parsing on top of Spark's lenient parser, without leaving the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WHITESPACE = " \t\r\n"

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_PLAIN_STRING_PATTERN = r'(")[^"\\\x00-\x1f]*+(")(?!\s*+:)'
_DIGITS_PATTERN = r"([1-9])[0-9]*+"
_TOKEN_PATTERN = f'"{_STRING_CONTENT_PATTERN}"' + r'|[{}\[\],:]|[^\s"{}\[\],:]++'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return ~line.startswith("{") & line.rlike(r"^[ \t]*+\z")


def parse_object(text: Column, **types: str) -> Column:
    """Parse JSON into a struct with the given fields. Check it with `has_no_parse_errors`."""
    fields = [
        f"{name} {dtype}"
        for name, dtype in (types | {_CORRUPT_RECORD_COLUMN: "string"}).items()
    ]
    return F.from_json(text, ", ".join(fields), _STRICT_JSON_OPTIONS)


def has_no_parse_errors(parsed: Column) -> Column:
    """Check that a `parse_object` result has no syntax errors or type mismatches."""
    return parsed[_CORRUPT_RECORD_COLUMN].isNull()


def is_single_object(text: Column, parsed: Column | None = None) -> Column:
    """Check whether a string is exactly one well-formed JSON object.

    Spark stops parsing after the first object and ignores trailing content. If the only closing
    brace is the last character, there is no trailing content. Otherwise, the object spans the
    whole string if and only if removing the last character makes parsing fail.

    Pass the `parse_object` result as `parsed` to avoid parsing well-formed input twice.
    """
    well_formed = has_no_parse_errors(parse_object(text))
    if parsed is not None:
        well_formed = has_no_parse_errors(parsed) | well_formed
    ends_at_first_brace = F.octet_length(
        F.substring_index(text, "}", 1)
    ) + 1 == F.octet_length(text)
    trimmed = F.rtrim(text, F.lit(_WHITESPACE))
    truncated = F.left(trimmed, F.length(trimmed) - 1)
    needs_last_brace = trimmed.endswith("}") & ~has_no_parse_errors(
        parse_object(truncated)
    )
    return (
        F.when(~well_formed, False)
        .when(ends_at_first_brace, True)
        .otherwise(needs_last_brace)
    )


def as_number(value: Column) -> Column:
    """Cast a numeric variant to double. Other values, including quoted numbers, become null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint, returning null unless it is a JSON integer that fits in 64 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def is_present(value: Column) -> Column:
    """Check whether a variant field is present and is not a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def may_be_reformatted_number(text: Column) -> Column:
    """Check whether a field parsed as a string may contain a number that Spark reformatted."""
    return text.rlike(r'\A(?:[{\["]|-?[0-9]++\.|0\z)')


def as_text(value: Column) -> Column:
    """Return a raw JSON value as text, unescaping strings and mapping JSON null to SQL null."""
    unescaped = F.get(
        F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>"), 0
    )
    return F.when(value.rlike('^["n]'), unescaped).otherwise(value)


def extract_members(text: Column) -> Column:
    """Extract a JSON object's top-level members as a decoded `name`, raw `key` and raw `value`.

    Only whitespace between tokens is lost. This is slow, so apply it only to lines that need it.
    """

    def append_token(state: Column, token: Column) -> Column:
        # Tokens never contain a raw tab or newline, so these are safe top-level delimiters.
        delimiter = F.when(token == ":", "\t").when(token.isin(",", "}"), "\n")
        output_token = F.coalesce(F.when(state["depth"] == 1, delimiter), token)
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        depth = state["depth"] + depth_delta
        delimited = F.concat(state["marked"], output_token)
        return F.struct(depth.alias("depth"), delimited.alias("marked"))

    def parse_member(line: Column) -> Column:
        key, value = (F.substring_index(line, "\t", side) for side in (1, -1))
        return F.struct(
            as_text(key).alias("name"), key.alias("key"), value.alias("value")
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("marked"))
    delimited = F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
        initial_state,
        append_token,
    )["marked"]
    return F.transform(
        F.regexp_extract_all(delimited, F.lit('"[^\n]++'), 0), parse_member
    )


def get_member_value(members: Column, name: str) -> Column:
    """Return the last raw value for `name` in an `extract_members` result, or null if absent."""
    matches = F.filter(members, lambda member: member["name"] == name)
    return F.try_element_at(matches, F.lit(-1))["value"]


def shape(text: Column) -> Column:
    """Normalize JSON text to its shape by emptying plain string values and truncating digit runs.

    Field names, types and syntax errors are preserved, yet millions of lines share one shape.
    """
    return F.regexp_replace(
        text,
        f'{_PLAIN_STRING_PATTERN}|("{_STRING_CONTENT_PATTERN}")|{_DIGITS_PATTERN}',
        "$1$2$3$4",
    )


def field_types(text: Column) -> Column:
    """Return an object's top-level `(field, json_type)` pairs, keeping the last of duplicate keys.

    The string "1" and the number 1 are identical when parsed as strings, so every string literal
    is first prefixed with `s`. Field names also get the prefix, which is stripped after parsing.
    """
    prefixed = F.regexp_replace(text, f'"({_STRING_CONTENT_PATTERN})"', '"s$1"')
    entries = F.map_entries(
        F.from_json(prefixed, "map<string,string>", _STRICT_JSON_OPTIONS)
    )
    empty_fields = F.array().cast("array<struct<field:string,json_type:string>>")

    def upsert_field(fields: Column, entry: Column) -> Column:
        name = F.substr(entry["key"], F.lit(2))
        other_fields = F.filter(fields, lambda field: field["field"] != name)
        new_field = F.struct(
            name.alias("field"), _infer_json_type(entry["value"]).alias("json_type")
        )
        return F.concat(other_fields, F.array(new_field))

    return F.aggregate(entries, empty_fields, upsert_field)


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?[0-9]+\z"), "integer")
        .otherwise("decimal")
    )
