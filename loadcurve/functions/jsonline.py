"""Decoding one landed JSON line into bronze fields.

Nearly every line is a flat record: the known keys, each at most once and in
file order, with strings, numbers or nulls.  Regular expressions check that
and cut the values out, so those lines stay inside Spark's own code and keep
their numbers exactly as written.  Spark's JSON functions alone could not do
it: they rewrite numbers (``1.50`` comes back as ``1.5``) and accept text
after the first value (``{"a": 1}{"b": 2}`` parses).

Any other line, with an unknown key, a nested value or broken syntax, is
decoded with Python's ``json`` module inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The seven keys of a region file record, in file order, and the bronze
# column each one fills ('-' becomes '_').
RECORD_KEYS = ("period", "respondent", "respondent-name", "type", "type-name",
               "value", "value-units")
RECORD_COLUMNS = tuple(k.replace("-", "_") for k in RECORD_KEYS)

# Kinds of line: one JSON object, a JSON array, another JSON value, or text
# that is not JSON at all.
KIND_OBJECT = "object"
KIND_ARRAY = "array"
KIND_OTHER = "not_object"
KIND_INVALID = "invalid_json"

DECODED_TYPE = T.StructType(
    [T.StructField("kind", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in RECORD_COLUMNS]
    + [T.StructField("rescued", T.StringType()),
       T.StructField("fields", T.ArrayType(T.StructType([
           T.StructField("field", T.StringType()),
           T.StructField("json_type", T.StringType()),
       ])))]
)


class _Number:
    """A JSON number kept as the text it was written with."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def make_decoder() -> json.JSONDecoder:
    """A strict decoder that keeps numbers as written and rejects NaN and
    Infinity, which are not JSON."""
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number,
                            parse_constant=_reject_constant)


def _json_type(value) -> str:
    if isinstance(value, str):
        return "string"
    if isinstance(value, _Number):
        return "number"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    if isinstance(value, dict):
        return "object"
    return "array"


def _encode(value) -> str:
    """JSON text of a decoded value, numbers as written."""
    if isinstance(value, _Number):
        return value.text
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, bool):
        return "true" if value else "false"
    if value is None:
        return "null"
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(k, ensure_ascii=False)}: {_encode(v)}"
                               for k, v in value.items()) + "}"
    return "[" + ", ".join(_encode(v) for v in value) + "]"


def _storable(text: str) -> str:
    """``text`` with half surrogate pairs written as escapes."""
    return text.encode(errors="backslashreplace").decode()


def decode_line(line: str | None, decoder: json.JSONDecoder | None = None) -> dict:
    """Decode one line into its kind, the seven fields and the rescue text."""
    decoder = decoder or make_decoder()
    empty = dict.fromkeys(RECORD_COLUMNS)
    if line is None:
        return {"kind": KIND_INVALID, **empty, "rescued": None, "fields": None}
    try:
        value = decoder.decode(line)
    except (ValueError, RecursionError):
        return {"kind": KIND_INVALID, **empty, "rescued": line, "fields": None}
    if not isinstance(value, dict):
        kind = KIND_ARRAY if isinstance(value, list) else KIND_OTHER
        return {"kind": kind, **empty, "rescued": line, "fields": None}
    record = dict(empty)
    misfits = {}
    for key, item in value.items():
        column = key.replace("-", "_") if key in RECORD_KEYS else None
        if column is not None and isinstance(item, (str, _Number, type(None))) \
                and not isinstance(item, bool):
            record[column] = item.text if isinstance(item, _Number) else item
        else:
            misfits[key] = item
    fields = [{"field": _storable(k), "json_type": _json_type(v)} for k, v in value.items()]
    try:
        rescued = _encode(misfits) if misfits else None
        for text in (rescued, *record.values()):
            (text or "").encode()
    except (RecursionError, UnicodeEncodeError):
        # Nested too deeply to write out again, or half a surrogate pair,
        # which no text column can hold: the line is kept as it came.
        record, rescued = empty, line
    return {"kind": KIND_OBJECT, **record, "rescued": rescued, "fields": fields}


# What Java's regular expressions take as white space, a string, a number and a value of JSON.  Strings with half
# a surrogate pair are left to the other decoder.
_SPACE = r"[ \t\n\r]*+"
_PLAIN = r'[^"\\\x00-\x1f]*+'
_STRING = rf'"{_PLAIN}(?:\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{{4}}){_PLAIN})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_VALUE = rf"(?:{_STRING}|{_NUMBER}|null)"
_PAIRS = "".join(rf'(?:"{key}"{_SPACE}:{_SPACE}{_VALUE}{_SPACE}(?:,{_SPACE}(?!\}})|(?=\}})))?+' for key in RECORD_KEYS)
FLAT_RECORD = rf"\A{_SPACE}\{{{_SPACE}{_PAIRS}\}}{_SPACE}\z"


def is_flat_record(line: Column) -> Column:
    """Whether a line needs no Python to be decoded; never NULL."""
    return F.coalesce(F.regexp_like(line, F.lit(FLAT_RECORD)), F.lit(False))


def _written_value(line: Column, key: str) -> Column:
    """The value of ``key`` in a flat record, as written; empty without the key."""
    return F.regexp_extract(line, rf'"{key}"{_SPACE}:{_SPACE}({_VALUE})', 1)


def _text_of(written: Column) -> Column:
    """A value as text: strings without quotes and escapes, numbers as written."""
    unescaped = F.from_json(F.concat(F.lit("["), written, F.lit("]")), "array<string>")[0]
    return (F.when(written.isin("", "null"), None)
            .when(F.contains(written, F.lit("\\")), unescaped)
            .otherwise(F.btrim(written, F.lit('"'))))


def _type_of(written: Column) -> Column:
    return (F.when(written == "", None).when(written == "null", "null")
            .when(F.startswith(written, F.lit('"')), "string").otherwise("number"))


@F.pandas_udf(DECODED_TYPE)
def _decode_lines(lines: pd.Series) -> pd.DataFrame:
    decoder, skipped = make_decoder(), dict.fromkeys(DECODED_TYPE.fieldNames())
    return pd.DataFrame([skipped if x is None else decode_line(x, decoder) for x in lines],
                        columns=DECODED_TYPE.fieldNames())


def decode_json_line(line: Column | str) -> Column:
    """Struct column: kind, the seven record columns, rescued, fields.

    ``kind`` is object, array, not_object or invalid_json.  For an object,
    each of the seven keys with a string, number or null value fills its
    column (a number as its text as written); any other key, or one of the
    seven with another type of value, goes into ``rescued`` as a JSON object.
    A line that is not an object, or whose values can't be stored as text,
    gives NULL columns and the line text as ``rescued``.  ``fields`` lists
    each top-level key with its JSON type.
    """
    line = F.col(line) if isinstance(line, str) else line
    flat = is_flat_record(line)
    # Flat records reach the Python decoder as nulls, which it skips.
    record, other = F.when(flat, line), _decode_lines(F.when(~flat, line))
    written = {key: _written_value(record, key) for key in RECORD_KEYS}
    fields = F.filter(F.array(*(F.struct(F.lit(key).alias("field"), _type_of(value).alias("json_type"))
                                for key, value in written.items())), lambda f: f["json_type"].isNotNull())
    kind = F.when(flat, KIND_OBJECT).when(line.isNull(), KIND_INVALID).otherwise(other["kind"])
    return F.struct(
        kind.alias("kind"),
        *(F.coalesce(_text_of(value), other[column]).alias(column)
          for column, value in zip(RECORD_COLUMNS, written.values())),
        other["rescued"].alias("rescued"), F.when(flat, fields).otherwise(other["fields"]).alias("fields"))
