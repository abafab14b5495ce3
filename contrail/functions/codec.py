"""JSON message frames: encode state rows as keyed frames and decode them back.

A frame's key is the aircraft address as UTF-8 bytes and its value one JSON
object with all 18 state fields, nulls written out. Decoding uses the declared
state schema; a payload that is null or not a JSON object is marked corrupt and
decodes to all-null fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import nan_to_null
from contrail.schema import DOUBLE_FIELDS, STATE_FIELDS, STATE_SCHEMA


def state_json(nan_as_null: bool = True) -> Column:
    """The 18 state fields as one JSON object text, nulls written out."""
    cols = [nan_to_null(f).alias(f) if (nan_as_null and f in DOUBLE_FIELDS) else F.col(f)
            for f in STATE_FIELDS]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def encode_messages(states: DataFrame) -> DataFrame:
    """State rows to ``key BINARY, value BINARY`` frames (NaN written as null)."""
    return states.select(
        F.encode(F.col("icao24"), "UTF-8").alias("key"),
        F.encode(state_json(), "UTF-8").alias("value"),
    )


JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

# Values of these types are parsed as they are written and converted only if the JSON type fits.
_TYPED = {"string", "double", "bigint", "int"}
_PARSED_SCHEMA = T.ArrayType(T.StructType([
    *(T.StructField(f.name, T.VariantType() if f.dataType.simpleString() in _TYPED else f.dataType) for f in STATE_SCHEMA),
    T.StructField("__end", T.LongType())]))


def _typed(value: Column, kind: str) -> Column:
    """A parsed JSON value as ``kind``; null when it is of another JSON type or a number does not fit exactly."""
    written = F.schema_of_variant(value)
    if kind == "string":
        return F.when(written == "STRING", F.try_variant_get(value, "$", "string"))
    number = F.when(written.isin("BIGINT", "DOUBLE") | written.startswith("DECIMAL"), F.try_variant_get(value, "$", "double"))
    if kind == "double":
        return number
    whole = F.when(written == "BIGINT", F.try_variant_get(value, "$", "bigint")).when(
        (number == F.floor(number)) & (F.abs(number) < 2.0 ** 53), number.cast("bigint"))
    return whole if kind == "bigint" else F.when(whole.between(-(1 << 31), (1 << 31) - 1), whole.cast("int"))


def decode_columns(frames: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` columns + ``corrupt`` + the 18 typed state fields of each frame.

    Unknown keys are ignored and a field of the wrong JSON type is null on its own;
    a corrupt payload gives all-null fields. The payload is parsed exactly once
    per frame: the parse is produced by a one-row generator, whose outputs the
    optimizer neither inlines into later projections (Spark shares no expression
    across the branches of the 18 per-field conditions) nor into filters pushed
    down from callers (such as "accepted frames only").
    """
    # In brackets and followed by a mark of its own, a payload is valid only as a whole: text after the
    # object makes the array invalid, or closes it before the mark.
    mark = F.crc32(value)
    text = F.concat(F.lit("["), F.col(value).cast("string"), F.lit(',{"__end":'), mark.cast("string"), F.lit("}]"))
    parsed = frames.select(*keep, F.inline(F.array(F.struct(
        F.from_json(text, _PARSED_SCHEMA, JSON_OPTIONS).alias("__all"), mark.alias("__mark")))))
    state = F.when((F.size("__all") == 2) & (F.get("__all", 1)["__end"] == F.col("__mark")), F.get("__all", 0))
    return parsed.select(*keep, state.isNull().alias("corrupt"), state.alias("__s")).select(
        *keep, "corrupt",
        *[(_typed(F.col("__s")[f.name], f.dataType.simpleString()) if f.dataType.simpleString() in _TYPED
           else F.col("__s")[f.name]).alias(f.name) for f in STATE_SCHEMA])


def decode_messages(frames: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Frames to ``keep`` columns + ``corrupt`` + the 18 typed state fields."""
    return decode_columns(frames, ["topic", "partition", "offset"] if keep is None else keep)
