"""Plain-Python versions of the jobs, used as the expected results that the Spark jobs are compared with."""

from __future__ import annotations

import json
import math
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

REQUIRED = ["drone_id", "stat_message", "drone_latitude", "drone_longitude", "time", "battery", "temperature"]
OPTIONAL = ["violation_code", "image"]
FIELDS = REQUIRED + OPTIONAL


def table(folder: str, name: str):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _reject_constant(name):
    raise ValueError(name)


def decode(value):
    """(reason, fields) of a payload; fields is a dict of the nine numbers for a valid one."""
    if value is None or value.strip(" \t\r\n") == "":
        return "malformed_json", None
    decoder = json.JSONDecoder(parse_constant=_reject_constant, object_pairs_hook=lambda p: ("OBJ", p))
    try:
        obj, _ = decoder.raw_decode(value.lstrip(" \t\r\n"))
    except ValueError:
        return "malformed_json", None
    if not (isinstance(obj, tuple) and obj[0] == "OBJ"):
        return "wrong_type", None
    last = {}
    for k, v in obj[1]:
        last[k] = v
    for f in FIELDS:
        v = last.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "wrong_type", None
    if any(last.get(f) is None for f in REQUIRED):
        return "missing_field", None
    return None, {f: (None if last.get(f) is None else float(last[f])) for f in FIELDS}


def records(folder: str) -> dict:
    """offset -> (reason, fields) over distinct offsets of drone_messages."""
    out = {}
    for row in table(folder, "drone_messages"):
        out.setdefault(row["offset"], (row, decode(row["value"])))
    return out


def valid(folder: str) -> dict:
    return {o: f for o, (_, (r, f)) in records(folder).items() if r is None}


def fixed(x: float, digits: int) -> str:
    """Exact binary value rounded half away from zero, sign kept for negatives and -0."""
    q = Decimal(x).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    text = f"{abs(q):.{digits}f}"
    return ("-" if math.copysign(1.0, x) < 0 else "") + text


def plain_number(text):
    if text is None:
        return None
    t = text.strip(" \t\r")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def strict_int(text):
    if text is None:
        return None
    t = text.strip(" \t\r")
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        if -2**31 <= v < 2**31:
            return v
    return None


def parse_history_line(line: str):
    parts = line.split(";")
    get = (lambda i: parts[i] if i < len(parts) else None)
    address = get(2)
    address = address.strip(" \t\r") if address is not None else None
    return (strict_int(get(0)), strict_int(get(1)), address or None, strict_int(get(3)))


def address_key(address: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", address))
