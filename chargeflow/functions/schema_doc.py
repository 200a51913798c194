"""Decode JSON objects by a declared layout: a ``StructType`` or a JSON Schema document.

A JSON Schema document maps to a ``StructType`` once, on the driver (the
document is metadata, one small row per topic); decoding is then a projection
of native VARIANT expressions, one per declared field.

Type mapping: ``integer`` -> BIGINT, ``number`` -> DOUBLE, ``string`` -> STRING,
``string`` with ``contentEncoding: base64`` -> BINARY, ``array`` -> ARRAY of the
mapped items, ``object`` -> STRUCT of the mapped properties.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.functions import json as J
from chargeflow.functions.time import rfc3339_utc_to_timestamp

BASE64_META = "contentEncoding"


def _map_type(node: dict) -> tuple[T.DataType, dict]:
    kind = node.get("type")
    meta: dict = {}
    if kind == "integer":
        return T.LongType(), meta
    if kind == "number":
        return T.DoubleType(), meta
    if kind == "boolean":
        return T.BooleanType(), meta
    if kind == "string":
        if node.get("contentEncoding") == "base64":
            return T.BinaryType(), {BASE64_META: "base64"}
        return T.StringType(), meta
    if kind == "array":
        item_type, _ = _map_type(node.get("items", {}))
        return T.ArrayType(item_type, True), meta
    if kind == "object":
        return struct_from_properties(node), meta
    raise ValueError(f"unsupported JSON Schema type: {kind!r}")


def struct_from_properties(node: dict) -> T.StructType:
    fields = []
    for name, prop in node.get("properties", {}).items():
        dtype, meta = _map_type(prop)
        fields.append(T.StructField(name, dtype, True, metadata=meta))
    return T.StructType(fields)


def schema_from_document(doc: str) -> tuple[T.StructType, list[str]]:
    """``StructType`` of a JSON Schema object document, in document order, and its
    required property names."""
    node = json.loads(doc)
    return struct_from_properties(node), list(node.get("required", []))


# decoders ---------------------------------------------------------------

Reader = Callable[[Column], Column]

STRICT_SCALARS: dict[type, Reader] = {
    T.LongType: J.read_long,
    T.IntegerType: J.read_int,
    T.DoubleType: J.read_double,
    T.StringType: J.read_string,
    T.BooleanType: lambda v: F.when(J.kind(v) == "BOOLEAN",
                                    F.try_variant_get(v, "$", "boolean")),
    T.TimestampType: lambda v: rfc3339_utc_to_timestamp(J.read_string(v)),
}

LOOSE_SCALARS: dict[type, Reader] = {
    T.LongType: J.coerce_long,
    T.IntegerType: J.coerce_int,
    T.DoubleType: J.coerce_double,
    T.StringType: J.read_string,
    T.BooleanType: STRICT_SCALARS[T.BooleanType],
    T.TimestampType: STRICT_SCALARS[T.TimestampType],
}


def decode_value(v: Column, dtype: T.DataType, meta: dict | None = None,
                 scalars: dict[type, Reader] = STRICT_SCALARS) -> Column:
    """Decode one VARIANT to ``dtype``; a value of another JSON type gives NULL."""
    if isinstance(dtype, T.BinaryType):
        return J.read_base64(v)
    if isinstance(dtype, T.ArrayType):
        items = F.try_variant_get(v, "$", "array<variant>")
        decoded = F.transform(items, lambda e: decode_value(e, dtype.elementType, None, scalars))
        return F.when(J.is_array(J.kind(v)), decoded)
    if isinstance(dtype, T.StructType):
        inner = F.struct(*[decode_value(J.field(v, f.name), f.dataType, f.metadata, scalars)
                           .alias(f.name) for f in dtype.fields])
        return F.when(J.is_object(J.kind(v)), inner)
    reader = scalars.get(type(dtype))
    if reader is None:
        raise ValueError(f"no JSON reader for {dtype.simpleString()}")
    return reader(v).cast(dtype)


def decode_fields(obj: Column, schema: T.StructType,
                  scalars: dict[type, Reader] = STRICT_SCALARS) -> list[Column]:
    """One decoded column per field of ``schema``, named as the field."""
    return [decode_value(J.field(obj, f.name), f.dataType, f.metadata, scalars).alias(f.name)
            for f in schema.fields]


def has_required(obj: Column, required: list[str]) -> Column:
    """True when every required property is present and not JSON null."""
    cond = F.lit(True)
    for name in required:
        v = J.field(obj, name)
        cond = cond & v.isNotNull() & ~J.is_null(J.kind(v))
    return cond
