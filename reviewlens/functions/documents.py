"""Parse a refactoring detector's JSON output and count its entries."""

import json
import uuid
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_LOCATIONS_SCHEMA = "array<struct<filePath: string>>"
_REFACTORING_SCHEMA = (
    "struct<type: string, description: string, "
    f"leftSideLocations: {_LOCATIONS_SCHEMA}, rightSideLocations: {_LOCATIONS_SCHEMA}>"
)
DOCUMENT_SCHEMA = f"struct<commits: array<struct<sha1: string, refactorings: array<{_REFACTORING_SCHEMA}>>>>"
CHECKPOINT_SCHEMA = f"map<string, {DOCUMENT_SCHEMA}>"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'rejected')"
)

# The sentinel is random so that input cannot spoof the JSON envelope it is parsed in.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
# Per schema: a sentinel value, and the SQL predicate that checks for it in the envelope's array.
_SENTINEL_CHECKS = {
    DOCUMENT_SCHEMA: (
        {"commits": [{"sha1": _SENTINEL}]},
        f"get(get(e.{_SENTINEL}, 1).commits, 0).sha1 = '{_SENTINEL}'",
    ),
    CHECKPOINT_SCHEMA: (
        {_SENTINEL: None},
        f"map_contains_key(get(e.{_SENTINEL}, 1), '{_SENTINEL}')",
    ),
}
# Matches a leaf field whose value is neither a string nor null, or a Unicode-escaped letter.
_SUSPECT_LEAF_PATTERN = r'"(?:sha1|type|description|filePath)"\s*+:\s*+[^"n]|\\u00[3-7]'


def parse_json_strict(json_col: str, schema: str) -> Column:
    """Parse a JSON column, returning null unless it holds exactly one value matching ``schema``.

    ``schema`` must be ``DOCUMENT_SCHEMA`` or ``CHECKPOINT_SCHEMA``.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    Wrapping the input in an envelope that ends with a sentinel detects both in a single pass.
    ``from_json`` also coerces any value to a string, so the rare rows that may have a non-string
    leaf are parsed again to validate types.
    """
    sentinel_value, sentinel_check = _SENTINEL_CHECKS[schema]
    wrapped_json = (
        f"""'{{"{_SENTINEL}": [' || {json_col} || ', {json.dumps(sentinel_value)}]}}'"""
    )
    envelope = f"from_json({wrapped_json}, '{_SENTINEL} array<{schema}>, rejected string', {_STRICT_JSON_OPTIONS})"
    parsed_variants = (
        f"from_json({json_col}, '{schema.replace(': string', ': variant')}')"
    )
    all_strings = _all_strings_sql(
        f"array({parsed_variants})", ArrayType(_parse_ddl(schema))
    )
    is_valid = (
        f"e.rejected IS NULL AND size(e.{_SENTINEL}) = 2 AND {sentinel_check}"
        f" AND ({json_col} NOT RLIKE r'{_SUSPECT_LEAF_PATTERN}' OR {all_strings})"
    )
    return F.expr(
        f"transform(array({envelope}), e -> if({is_valid}, e.{_SENTINEL}[0], NULL))[0]"
    )


def size_or_zero(entries: Column) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(entries), F.lit(0))


def commit_count(document: Column) -> Column:
    """Return the number of commit entries, or null if the document is null."""
    return F.when(document.isNotNull(), size_or_zero(document["commits"]).cast("long"))


def refactoring_count(document: Column) -> Column:
    """Return the number of refactorings across all commits, or null if the document is null."""
    total = F.aggregate(
        document["commits"],
        F.lit(0).cast("long"),
        lambda acc, commit: acc + size_or_zero(commit["refactorings"]),
    )
    return F.when(document.isNotNull(), F.coalesce(total, F.lit(0)))


@cache
def _parse_ddl(schema: str) -> DataType:
    return DataType.fromDDL(schema)


def _all_strings_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL predicate that checks every variant leaf of ``expr`` is a string or null."""
    if isinstance(data_type, MapType):
        return _all_strings_sql(f"map_values({expr})", ArrayType(data_type.valueType))
    if isinstance(data_type, ArrayType):
        return f"forall({expr}, item -> {_all_strings_sql('item', data_type.elementType)}) IS NOT FALSE"
    if isinstance(data_type, StructType):
        return " AND ".join(
            _all_strings_sql(f"{expr}.{f.name}", f.dataType) for f in data_type
        )
    return f"ifnull(schema_of_variant({expr}), 'VOID') IN ('STRING', 'VOID')"
