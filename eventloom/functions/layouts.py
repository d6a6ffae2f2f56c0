"""Event bodies of fixed layout, read by Spark's own expressions.

If no field varies in length, every value stands at a known place and any body of the right length
decodes. Such bodies are checked and read inside the JVM, without the Python decoder.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from .borsh import INTEGERS, PUBKEY_NAMES

# Spark types of the integers that fit one; wider ones have no column form here.
INTEGER_COLUMNS = {"u8": "smallint", "u16": "int", "u32": "bigint", "u64": "decimal(20,0)",
                   "i8": "tinyint", "i16": "smallint", "i32": "int", "i64": "bigint"}


def _array(spec: Any) -> tuple[Any, int] | None:
    if isinstance(spec, dict) and isinstance(spec.get("array"), list) and len(spec["array"]) == 2:
        inner, length = spec["array"]
        return (inner, length) if isinstance(length, int) and length >= 0 else None
    if isinstance(spec, str) and spec.startswith("[") and spec.endswith("]") and spec.count(";") == 1:
        inner, length = (part.strip() for part in spec[1:-1].split(";"))
        return (inner, int(length)) if length.isdigit() else None
    return None


def fixed_size(spec: Any, types: list | None, inside: frozenset = frozenset()) -> int | None:
    """Bytes of a type whose every value takes as many and has no invalid form; None for all others."""
    if isinstance(spec, str) and spec in INTEGERS:
        return INTEGERS[spec][0]
    if spec == "bool":
        return 1
    if isinstance(spec, str) and spec in PUBKEY_NAMES:
        return 32
    if array := _array(spec):
        size = fixed_size(array[0], types, inside)
        return None if size is None else size * array[1]
    if isinstance(spec, dict) and set(spec) == {"defined"}:
        named = spec["defined"]
        name = named.get("name") if isinstance(named, dict) else named
        declared = next((t for t in types or [] if isinstance(t, dict) and t.get("name") == name), {}).get("type")
        if name not in inside and isinstance(declared, dict) and declared.get("kind") == "struct":
            return fixed_length(declared.get("fields"), types, inside | {name})
    return None


def fixed_length(fields: Any, types: list | None, inside: frozenset = frozenset()) -> int | None:
    """Bytes of a list of fields, None if any of them varies."""
    if not isinstance(fields, list) or not all(isinstance(f, dict) and "type" in f for f in fields):
        return None
    sizes = [fixed_size(f["type"], types, inside) for f in fields]
    return None if None in sizes else sum(sizes)


def _integer(body: Column, offset: int, name: str) -> Column:
    size, signed = INTEGERS[name]
    digits = F.hex(F.substr(body, F.lit(offset + 1), F.lit(size)))
    # Little-endian: the last byte's two digits come first.
    turned = F.concat(*[F.substr(digits, F.lit(2 * i + 1), F.lit(2)) for i in reversed(range(size))])
    value = F.conv(turned, 16, 10).cast("decimal(20,0)")
    if signed:
        value = F.when(turned >= "8", value - F.lit(str(1 << 8 * size)).cast("decimal(20,0)")).otherwise(value)
    return value.cast(INTEGER_COLUMNS[name])


def fixed_fields(body: Column, fields: list, types: list | None) -> dict[str, Column]:
    """Columns of the integers up to 64 bits, booleans and account keys (as 32 bytes) among an event's
    fields, for bodies of its ``fixed_length``. Other fields are passed over."""
    columns, offset = {}, 0
    for f in fields:
        spec = f["type"]
        columns.pop(f.get("name"), None)  # of fields with one name the last counts
        if isinstance(spec, str) and spec in INTEGER_COLUMNS:
            columns[f.get("name")] = _integer(body, offset, spec)
        elif spec == "bool":
            columns[f.get("name")] = F.hex(F.substr(body, F.lit(offset + 1), F.lit(1))) != "00"
        elif isinstance(spec, str) and spec in PUBKEY_NAMES:
            columns[f.get("name")] = F.substr(body, F.lit(offset + 1), F.lit(32))
        offset += fixed_size(spec, types)
    return columns
