"""Plain-Python statements of what the jobs compute, used as brute-force checks."""

from __future__ import annotations

import json
import math
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq


def load_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def strict_json(value: bytes | None):
    """(ok, parsed): Python's json with NaN and Infinity refused."""
    if value is None:
        return False, None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def route(value: bytes | None) -> str:
    if value is None:
        return "tombstone"
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    ok, doc = strict_json(value)
    if not ok:
        return "invalid_json"
    if not isinstance(doc, dict):
        return "non_object"
    if not doc.get("order_id") or doc.get("healthcheck"):
        return "not_order"
    return "order"


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def preview(value: bytes | None, n: int = 100) -> str:
    return "<valor nulo>" if value is None else value.decode("utf-8", "replace")[:n]


_ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")


def event_instant(text: str | None) -> datetime | None:
    if text is None or not _ISO.fullmatch(text):
        return None
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)
    except ValueError:
        return None


def iso_utc(ts: datetime) -> str:
    return ts.astimezone(timezone.utc).isoformat()


def same_json(a, b) -> bool:
    """JSON values equal as values: key order free, numbers by value."""
    if isinstance(a, bool) or isinstance(b, bool):
        return type(a) is type(b) and a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return a == b or math.isclose(a, b, rel_tol=1e-15)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_json(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_json(x, y) for x, y in zip(a, b))
    return a == b


def utc(ts: datetime | None) -> datetime | None:
    if ts is None:
        return None
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def data_dirs() -> list[str]:
    """The scales the brute-force tests run on: sf0.01, and the odd copy when present."""
    root = os.environ["TEST_DATA_DIR"]
    dirs = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs
