"""Finding account keys inside decoded events, by their schema."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from .borsh import PUBKEY_NAMES

KEY, LIST, OPTION, STRUCT, ENUM = "key", "list", "option", "struct", "enum"


def shape(spec: Any, types: list | None) -> tuple[str, Any] | None:
    """What a schema type is to someone who looks for keys; None if it can't hold any."""
    if isinstance(spec, str):
        if spec in PUBKEY_NAMES:
            return KEY, None
        for opening, kind in (("option<", OPTION), ("vec<", LIST)):
            if spec.startswith(opening) and spec.endswith(">"):
                return kind, spec[len(opening):-1]
        if spec.startswith("[") and ";" in spec:
            return LIST, spec[1:].rpartition(";")[0].strip()
    elif isinstance(spec, dict):
        if isinstance(spec.get("array"), list):
            return LIST, spec["array"][0]
        if "option" in spec:
            return OPTION, spec["option"]
        if "vec" in spec:
            return LIST, spec["vec"]
        named = spec.get("defined")
        name = named.get("name") if isinstance(named, dict) else named
        for declared in types if isinstance(types, list) else []:
            if isinstance(declared, dict) and declared.get("name") == name and isinstance(declared.get("type"), dict):
                body = declared["type"]
                return (ENUM, body.get("variants")) if body.get("kind") == ENUM else (STRUCT, body.get("fields"))
    return None


def holds_keys(fields: list, types: list | None) -> bool:
    """Whether an event with these fields can name an account."""
    waiting, seen = [f.get("type") for f in fields if isinstance(f, dict)], []
    while waiting:
        spec = waiting.pop()
        if spec in seen:
            continue
        seen.append(spec)
        kind, inner = shape(spec, types) or (None, None)
        if kind == KEY:
            return True
        if kind in (LIST, OPTION):
            waiting.append(inner)
        for owner in inner or [] if kind == ENUM else [{"fields": inner}] if kind == STRUCT else []:
            waiting += [f.get("type") for f in (owner.get("fields") or []) if isinstance(f, dict)]
    return False


def key_finder(fields: list, types: list | None) -> Callable[[dict], set[tuple[str, str]]]:
    """A function from an event's decoded ``data`` to its distinct ``(account, path)``.

    A path joins the names of the fields that lead to the key by dots, without positions in lists.
    """
    def find(data: dict) -> set[tuple[str, str]]:
        found, waiting = set(), [((STRUCT, fields), data, "")]
        while waiting:  # no recursion, as events may be nested deep
            (kind, inner), value, path = waiting.pop()
            if value is None:
                continue
            if kind == KEY:
                found.add((value, path))
            elif kind == LIST:
                below = shape(inner, types)
                waiting += [(below, v, path) for v in value] if below else []
            elif kind == OPTION:
                waiting += [(below, value, path)] if (below := shape(inner, types)) else []
            else:
                if kind == ENUM:  # its fields stand beside the variant's name
                    inner = next((v.get("fields") for v in inner if v.get("name") == value["variant"]), None)
                for name, spec in {f["name"]: f["type"] for f in inner or []}.items():
                    if below := shape(spec, types):
                        waiting.append((below, value.get(name), f"{path}.{name}" if path else name))
        return found
    return find
