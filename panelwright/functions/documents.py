"""Strict parsing of whole JSON documents with ``from_json``.

``from_json`` is permissive: it ignores anything after the first value, returns partial results for
malformed documents and accepts an object where the schema declares an array. A payload must be accepted
or rejected as a whole, so it is parsed inside an envelope, ``{"<sentinel>": <text>, "<sentinel>.": null}``,
and the result must have exactly those two keys. The sentinel is random, so the input cannot spoof it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
_SENTINEL_TOKEN = secrets.token_hex(8)

_GENERIC_RECORD_TYPE = "map<string, string>"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches through the next string-valued field. Group 1 captures everything before the value.
_NEXT_STRING_MEMBER_PATTERN = rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}(?!\s*+:\s*+"))*+{_JSON_STRING_PATTERN}\s*+:)\s*+{_JSON_STRING_PATTERN}'

# Rebuilds the JSON from two parses: ``as_text`` (all fields as strings) and ``no_strings`` (string values nulled out).
_REWRITTEN_JSON_SQL = """concat(
    '{"count":', if(try_parse_json(no_strings.count) IS NULL, 'null', no_strings.count), ',"value":[',
    array_join(zip_with(as_text.value, no_strings.value, (members, others) -> concat('{', array_join(
        zip_with(map_entries(members), map_values(others), (member, other) -> concat(
            to_json(member.key::variant), ':', CASE
                WHEN other IS NULL THEN coalesce(to_json(member.value::variant), 'null')
                WHEN try_parse_json(member.value) IS NOT NULL THEN member.value
                WHEN startswith(member.value, '[') THEN to_json(array(member.value))
                ELSE to_json(map('text', member.value))
            END)), ','), '}')), ','), ']}')"""


def _let_sql(name: str, value_sql: str, body_sql: str) -> str:
    """Build SQL that evaluates ``value_sql`` once and binds it to ``name`` within ``body_sql``."""
    return f"transform(array({value_sql}), {name} -> {body_sql})[0]"


def _strict_parse_sql(
    text_sql: str, data_type: str, result_template: str = "{}"
) -> str:
    """Build SQL that parses JSON text and applies ``result_template`` to the parsed value.

    The result is null unless the entire text is a single JSON value of ``data_type``.
    """
    envelope = f"""concat('{{"sealed":{{"{_SENTINEL_TOKEN}":', {text_sql}, ',"{_SENTINEL_TOKEN}.":null}}}}')"""
    parse_sql = f"from_json({envelope}, 'sealed map<string, {data_type}>, corrupt string', {_STRICT_JSON_OPTIONS})"
    is_valid_sql = f"parsed.corrupt IS NULL AND map_keys(parsed.sealed) = array('{_SENTINEL_TOKEN}', '{_SENTINEL_TOKEN}.')"
    payload_sql = f"parsed.sealed['{_SENTINEL_TOKEN}']"
    return _let_sql(
        "parsed",
        parse_sql,
        f"if({is_valid_sql}, {result_template.format(payload_sql)}, NULL)",
    )


def _document(text_sql: str, record_type: str, count_type: str, wrapped: bool) -> str:
    """Build SQL that parses a document into a struct of its records (``value``) and its wrapper's ``count``, if any."""
    array_sql = _strict_parse_sql(
        text_sql,
        f"array<{record_type}>",
        f"named_struct('value', {{}}, 'count', NULL::{count_type})",
    )
    wrapper_sql = _strict_parse_sql(
        text_sql, f"struct<value array<{record_type}>, count {count_type}>"
    )
    return (
        rf"if({text_sql} RLIKE r'\A\s*\{{', {wrapper_sql}, {array_sql})"
        if wrapped
        else array_sql
    )


def _all_objects_sql(document: str) -> str:
    return f"forall({document}.value, record -> record IS NOT NULL)"


def is_valid_json(column: str) -> Column:
    """Check whether a column contains exactly one JSON value of any type. False for null and empty strings."""
    return F.expr(_strict_parse_sql(column, "string", "true")).isNotNull()


def extract_raw_member(column: str, field_name: str) -> Column:
    """Extract a field's raw text from each record of a top-level or wrapped JSON array."""
    return F.expr(
        _document(column, f"struct<{field_name} string>", "string", wrapped=True)
    )["value"][field_name]


def with_parsed_records(
    df: DataFrame, text: Column, record_type: str, *, wrapped: bool = False
) -> DataFrame:
    """Parse ``text`` and add a ``records`` column and a ``declared`` record count.

    ``records`` is null unless the text is a valid JSON array of objects. With ``wrapped``, the array may also be
    the ``value`` field of an object with an optional ``count``.

    Validity does not depend on ``record_type``. Variants do not support objects with duplicate keys, so a document
    that fails for that reason is reparsed with all fields as strings. The affected field keeps its JSON type but
    contains only its raw text. All other fields are unchanged.
    """
    no_strings_sql = (
        f"regexp_replace(_text, r'{_NEXT_STRING_MEMBER_PATTERN}', '$1null')"
    )
    rewritten_sql = _let_sql(
        "no_strings",
        _document(no_strings_sql, _GENERIC_RECORD_TYPE, "string", wrapped),
        _REWRITTEN_JSON_SQL,
    )
    reparse_sql = (
        f"from_json({rewritten_sql}, 'value array<{record_type}>, count variant')"
    )
    as_text_sql = _document("_text", _GENERIC_RECORD_TYPE, "string", wrapped)
    fallback_sql = _let_sql(
        "as_text",
        as_text_sql,
        f"if({_all_objects_sql('as_text')}, {reparse_sql}, NULL)",
    )
    primary_sql = _document("_text", record_type, "variant", wrapped)

    # Use a generator so the JSON is parsed once. Spark would inline a plain projection into every downstream filter.
    document_sql = (
        f"explode(array(coalesce({primary_sql}, {fallback_sql}))) AS _document"
    )
    records = F.expr(
        f"if({_all_objects_sql('_document')}, _document.value, NULL) AS records"
    )
    parsed = df.withColumn("_text", text).selectExpr("*", document_sql)
    return parsed.select(
        *df.columns, records, F.col("_document.count").alias("declared")
    )


def json_type(field: Column) -> Column:
    """Return the JSON type name of a variant field, or null if the field is missing."""
    spark_type = F.substring_index(
        F.substring_index(F.schema_of_variant(field), "<", 1), "(", 1
    )
    type_mapping = {
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "VOID": "json_null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    return F.map_from_arrays(
        F.lit(list(type_mapping)), F.lit(list(type_mapping.values()))
    )[spark_type]
