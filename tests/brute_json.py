"""Plain-Python version of landed-document classification, to test the Spark one against."""

from __future__ import annotations

import json
import re

from netgauge.schema import RAW_COLUMNS, RAW_LEAVES, RAW_STRUCTS

_BLANK = re.compile(r"^[ \t\r\n]*$")
_LINES = re.compile(r"\r\n|\n|\r")


def _one_value(text: str):
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def classify(body: str):
    """(status, records) of a landed document."""
    if _BLANK.match(body):
        return "empty", []
    ok, value = _one_value(body)
    if ok and isinstance(value, dict):
        return "object", [value]
    if ok and isinstance(value, list):
        return "array", value
    if not ok:
        lines = [line for line in _LINES.split(body) if not _BLANK.match(line)]
        parsed = [_one_value(line) for line in lines]
        if parsed and all(p[0] and isinstance(p[1], dict) for p in parsed):
            return "lines", [p[1] for p in parsed]
    return "malformed", []


def _accepts(kind: str, value) -> bool:
    if kind == "LongType":
        return isinstance(value, int) and not isinstance(value, bool)
    if kind == "DoubleType":
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if kind == "StringType":
        return isinstance(value, str)
    return isinstance(value, bool)


def mistyped(records) -> int:
    n = 0
    for rec in records:
        if not isinstance(rec, dict):
            continue
        for path, dtype in RAW_LEAVES:
            node = rec
            for part in path.split("."):
                node = node.get(part) if isinstance(node, dict) else None
                if node is None:
                    break
            if node is not None and not _accepts(type(dtype).__name__, node):
                n += 1
    return n


def undeclared_paths(records) -> set[str]:
    found = set()
    leaves = {p for p, _ in RAW_LEAVES}
    for rec in records:
        if not isinstance(rec, dict):
            continue
        for key, value in rec.items():
            if key not in RAW_COLUMNS:
                found.add(key)
            elif key in RAW_STRUCTS and isinstance(value, dict):
                for inner in value:
                    if f"{key}.{inner}" not in leaves:
                        found.add(f"{key}.{inner}")
    return found
