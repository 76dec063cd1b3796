"""Plain-Python versions of the validation rules, used as brute-force oracles."""

from __future__ import annotations

import json

INT64_MIN, INT64_MAX = -(1 << 63), (1 << 63) - 1

# (name, json type, required, nullable)
EVENTS_V1 = [("id", "integer", True, False), ("event_type", "string", True, False),
             ("event_ts", "string", True, False), ("message", "string", True, False)]
EVENTS_V2 = EVENTS_V1[:3] + [("message", "string", True, True), ("user_id", "integer", False, True)]


class _Reject(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise _Reject("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise _Reject(name)


def strict_loads(text: str):
    return json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)


def parse(text: str):
    """(parse_ok, is_object, value)."""
    try:
        value = strict_loads(text)
    except (ValueError, RecursionError):
        return False, None, None
    return True, isinstance(value, dict), value


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and INT64_MIN <= v <= INT64_MAX


def validate(text: str, contract=EVENTS_V1):
    """(ok, [(type, loc)], extra_keys)."""
    parsed, is_obj, value = parse(text)
    if not parsed:
        return False, [("json_parse_error", "")], []
    if not is_obj:
        return False, [("model_type", "")], []
    errors = []
    for name, kind, required, nullable in contract:
        if name not in value:
            if required:
                errors.append(("missing", name))
            continue
        v = value[name]
        if v is None and nullable:
            continue
        good = _is_int(v) if kind == "integer" else isinstance(v, str)
        if not good:
            errors.append(("int_type" if kind == "integer" else "string_type", name))
    names = {c[0] for c in contract}
    extra = sorted(k for k in value if k not in names) if not errors else []
    return not errors, errors, extra


def dumps(value) -> str:
    """The loader's serialization: json.dumps defaults."""
    return json.dumps(value)
