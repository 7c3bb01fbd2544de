"""Strict reading of JSON objects held in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType

# A string where a number is expected is not a number; NaN, Infinity and
# single quotes make a value malformed.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_MARK = "_end_of_text"


def json_objects(text: Column, schema: StructType) -> Column:
    """An array with the text's one JSON object as a struct, or NULL unless it is exactly one object, blanks aside.

    The struct has the fields of ``schema``.  Unknown fields are ignored.  Absent
    fields, JSON null and values of another type are NULL, but a text field takes
    any other value's JSON text.  Generators such as ``inline_outer`` read an array's object
    once for all columns and filters that follow.

    JSON functions stop after the first value and pass over what follows.  So the
    text is parsed as the first of two array elements, and the second, which holds a hash of the
    text, must be found where the text ends.
    """
    mark = F.xxhash64(text)
    pair = F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":'), mark.cast("string"), F.lit("}]"))
    parsed = F.from_json(pair, ArrayType(StructType([*schema.fields, StructField(_MARK, LongType())])), JSON_OPTIONS)
    # Held in an array, so that the text is parsed once for the check and the result.
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))[_MARK] == mark) & F.get(p, F.lit(0)).isNotNull())
    return F.slice(F.get(whole, F.lit(0)), 1, 1)


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object, blanks aside."""
    return json_objects(text, StructType([])).isNotNull()


# A whole string literal; possessive, so that long ones need no deep recursion.
_STRING_LITERAL = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_IS_STRING = "s"


def json_fields(text: Column) -> Column:
    """The distinct (field, json_type) pairs of the text's one JSON object; NULL unless it is exactly one.

    ``json_type`` is string, number, boolean, object, array or null.  A name that
    the object repeats has one pair per type.  Every string is marked by a letter before
    parsing, because Spark gives the number 5 and the string "5" as the same text.
    """
    marked = F.regexp_replace(text, _STRING_LITERAL, f'"{_IS_STRING}$1"')
    mark = F.xxhash64(text).cast("string")
    pair = F.concat(F.lit("["), marked, F.lit(f',{{"{_MARK}":'), mark, F.lit("}]"))
    parsed = F.from_json(pair, ArrayType(MapType(StringType(), StringType())), JSON_OPTIONS)
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))[_MARK] == mark) & F.get(p, F.lit(0)).isNotNull())

    def field(entry: Column) -> Column:
        first = F.left(entry["value"], F.lit(1))
        json_type = (
            F.when(first.isNull(), "null").when(first == _IS_STRING, "string").when(first.isin("t", "f"), "boolean")
            .when(first == "{", "object").when(first == "[", "array").otherwise("number")
        )
        return F.struct(F.substring(entry["key"], 2, 2**31 - 1).alias("field"), json_type.alias("json_type"))

    return F.array_distinct(F.transform(F.map_entries(F.get(F.get(whole, F.lit(0)), F.lit(0))), field))
