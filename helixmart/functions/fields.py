"""Typed field access over schema-on-read rows.

Release files drift: a field may be missing from some files, a list may be
delivered as a scalar, and names may change case.  These helpers resolve a
field against the DataFrame's schema in Python, so that a missing field
becomes a typed NULL instead of an analysis error, and they stay plain column
expressions that Catalyst can prune and push down.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_type(dtype: T.DataType | str | None) -> T.DataType | None:
    if dtype is None or isinstance(dtype, T.DataType):
        return dtype
    return _parse_ddl_type(dtype)


@lru_cache(maxsize=256)
def _parse_ddl_type(ddl: str) -> T.DataType:
    return T._parse_datatype_string(ddl)


def field_type(schema: T.StructType, path: str, ignore_case: bool = False) -> T.DataType | None:
    """Type of a dotted field path in ``schema``, or None if any step is absent."""
    current: T.DataType = schema
    for step in path.split("."):
        if not isinstance(current, T.StructType):
            return None
        match = None
        for f in current.fields:
            if f.name == step or (ignore_case and f.name.lower() == step.lower()):
                match = f
                break
        if match is None:
            return None
        current = match.dataType
    return current


def _resolved_path(schema: T.StructType, path: str, ignore_case: bool) -> list[str]:
    names, current = [], schema
    for step in path.split("."):
        for f in current.fields:
            if f.name == step or (ignore_case and f.name.lower() == step.lower()):
                names.append(f.name)
                current = f.dataType
                break
    return names


def typed_null(dtype: T.DataType | str) -> Column:
    return F.lit(None).cast(_as_type(dtype))


def extract_field(df: DataFrame, path: str, dtype: T.DataType | str | None = None,
                  ignore_case: bool = False, schema: T.StructType | None = None) -> Column:
    """The field at ``path`` (``a`` or ``a.b``), cast to ``dtype``.

    Exact-case by default, as in the staging models.  A missing step anywhere on
    the path gives a NULL of ``dtype``; a NULL parent gives NULL as usual.
    Pass ``schema`` (``df.schema``) when extracting many fields, to resolve it once.
    """
    target = _as_type(dtype)
    schema = schema or df.schema
    found = field_type(schema, path, ignore_case)
    if found is None:
        if target is None:
            raise ValueError(f"field {path!r} is absent and no type was given")
        return typed_null(target)
    names = _resolved_path(schema, path, ignore_case)
    c = F.col(f"`{names[0]}`")
    for name in names[1:]:
        c = c.getField(name)
    if target is None or found == target:
        return c
    return as_type(c, found, target)


def as_type(c: Column, found: T.DataType, target: T.DataType) -> Column:
    """Cast a column of type ``found`` to ``target`` with the staging rules.

    Containers become JSON text when text is wanted; a non-list becomes a
    one-element list when a list is wanted; everything else is an ANSI cast,
    which fails on malformed values.
    """
    if isinstance(target, T.StringType) and isinstance(found, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    if isinstance(target, T.ArrayType) and not isinstance(found, T.ArrayType):
        element = target.elementType
        if isinstance(element, T.StringType) and isinstance(found, (T.StructType, T.MapType)):
            inner = F.to_json(c)
        else:
            inner = c.cast(element)
        return F.when(c.isNotNull(), F.array(inner))
    return c.cast(target)


def keep_raw_row(df: DataFrame, exclude: Iterable[str] = (), schema: T.StructType | None = None) -> Column:
    """The whole row (minus ``exclude``) as one semi-structured variant value."""
    skip = set(exclude)
    fields = [f for f in (schema or df.schema).fields if f.name not in skip]
    parts = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.MapType) and not isinstance(f.dataType.keyType, T.StringType):
            c = F.transform_keys(c, lambda k, _v: k.cast("string"))
        parts.append(c.alias(f.name))
    return F.to_variant_object(F.struct(*parts))


def run_time(at=None) -> Column:
    """The audit time column: the statement's time, or an injected literal."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


# Named conversions of the staging models; each is a plain column expression.

def as_string(c: Column, found: T.DataType) -> Column:
    """Text of a value: scalars as bare text, containers as JSON text."""
    return as_type(c, found, T.StringType())


def as_double(c: Column, found: T.DataType) -> Column:
    """64-bit double; numeric text converts, other text fails (ANSI cast)."""
    return as_type(c, found, T.DoubleType())


def as_date(c: Column, found: T.DataType) -> Column:
    """Date; ISO text converts, malformed text fails (ANSI cast)."""
    return as_type(c, found, T.DateType())


def as_array(c: Column, found: T.DataType, element: T.DataType = T.StringType()) -> Column:
    """Lists and NULL pass through; any other value becomes a one-element list."""
    return as_type(c, found, T.ArrayType(element))


def as_variant(c: Column, found: T.DataType) -> Column:
    """Any nested or scalar value as a variant, carried unchanged."""
    if isinstance(found, (T.StructType, T.MapType, T.ArrayType)):
        return F.to_variant_object(c)
    return c.cast("variant")


def build_object(**fields: Column) -> Column:
    """An object of named values rendered as JSON text; keys with NULL values are omitted."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()]))


def default_zero(c: Column) -> Column:
    """``c``, or 0 where it is NULL."""
    return F.coalesce(c, F.lit(0))


def audit_timestamp(df: DataFrame, name: str = "loaded_at", at=None) -> DataFrame:
    """``df`` with the statement time (or an injected time) as column ``name``."""
    return df.withColumn(name, run_time(at))
