"""A plain-Python decoder of activity payloads, written straight from the binding
rules, used to check the Spark decode record by record."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

NAMES = {"userId": "user_id", "eventId": "event_id", "eventType": "event_type", "pageId": "page_id"}
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


class _Reject(Exception):
    pass


def _reject_constant(name):
    raise _Reject(name)


class _Num(str):
    """A JSON number kept as written."""


class _Object(dict):
    """An object whose repeated names have their last value; ``pairs`` holds all."""


def _pairs(pairs):
    out = _Object(pairs)
    out.pairs = pairs
    return out


_DECODER = json.JSONDecoder(parse_float=_Num, parse_int=_Num, parse_constant=_reject_constant,
                            object_pairs_hook=_pairs)


def decode(value: bytes | str | None):
    """Return the event dict, or None when the payload is rejected."""
    if value is None:
        return None
    if isinstance(value, bytes):
        try:
            text = value.decode("utf-8")
        except UnicodeDecodeError:
            return None
    else:
        text = value
    start = len(text) - len(text.lstrip(" \t\r\n"))
    try:
        obj, _ = _DECODER.raw_decode(text, start)
    except (ValueError, _Reject):
        return None
    if not isinstance(obj, dict):
        return None
    if any(k not in NAMES and k != "timestamp" for k in obj):
        return None
    if any(isinstance(v, (dict, list)) for _, v in obj.pairs):
        return None
    out = {}
    for wire, col in NAMES.items():
        v = obj.get(wire)
        if v is None:
            out[col] = None
        elif isinstance(v, bool):
            out[col] = str(v).lower()
        else:
            out[col] = str(v)
    if out["user_id"] is None:
        return None
    times = [_time(v) for k, v in obj.pairs if k == "timestamp"]
    if None in times:
        return None
    out["ts_ms"] = times[-1] if times else 0
    return out


def _time(ts) -> int | None:
    if ts is None:
        return 0
    if isinstance(ts, _Num):
        try:
            ms = int(Decimal(ts))
        except InvalidOperation:
            return None
    elif isinstance(ts, str) and re.fullmatch(r"-?[0-9]+", ts):
        ms = int(ts)
    else:
        return None
    return ms if LONG_MIN <= ms <= LONG_MAX else None
