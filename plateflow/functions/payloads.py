"""Parse flat JSON objects into maps of field name to raw string value.

A map distinguishes a missing field from an explicit null. Spark's parser would convert long numbers
to doubles and ignore content after the first value, so the payload is preprocessed to prevent both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plateflow.functions.barriers import optimizer_barrier

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches text that the parser preserves, followed by a number that it might reformat.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_STRING_PATTERN}|{_SHORT_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'

_WRAPPER_SCHEMA = "items array<map<string, string>>, unreadable string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_json_object(payload: Column) -> Column:
    """Parse `payload` into a map of its fields; null unless it is exactly one JSON object.

    The payload is wrapped in an array, followed by its checksum. A payload that closes the array
    early or injects elements cannot supply its own checksum as the second and last element.
    """
    quoted = F.regexp_replace(payload, _NEXT_NUMBER_PATTERN, '$1"$2"')
    checksum = F.sha2(payload, 256)
    wrapped = F.concat(
        F.lit('{"items":['), quoted, F.lit(',{"seal":"'), checksum, F.lit('"}]}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        has_valid_checksum = (F.size(items) == 2) & (
            F.get(items, 1)["seal"] == checksum
        )
        return F.when(
            parsed["unreadable"].isNull() & has_valid_checksum, F.get(items, 0)
        )

    return optimizer_barrier(
        F.transform(
            F.array(F.from_json(wrapped, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS)),
            unwrap_if_valid,
        )[0]
    )


def is_field_missing(map_col: str, field_name: str) -> Column:
    return ~F.map_contains_key(map_col, field_name)


def get_json_field(map_col: str, field_name: str) -> Column:
    """Get a field as a string; null if missing or JSON null. Duplicate keys use the first value."""
    return F.col(map_col)[field_name]
