"""JSON text: strict parsing and byte-exact serialization, as column expressions.

Parsing.  ``try_parse_json`` rejects single quotes, trailing commas, NaN,
Infinity, leading zeros, bad escapes, raw control characters and duplicate
member names at any depth, but it stops after the first complete value, so
``{"a": 1} junk`` would pass.  Two guards close that gap without another
parser: the text wrapped as ``[<text>]`` must be an array of exactly one
element, and wrapped as ``{"k": <text>}`` an object with exactly one member.
After a complete value the next token would have to be ``,`` (two elements),
``]`` (breaks the object wrapper) or ``}`` (breaks the array wrapper), so any
trailing text fails one of them.

Serialization.  Records are written the way the loader writes them: members
separated by ``", "``, each key followed by ``": "``, integers in plain
decimal, strings double-quoted with ``\\" \\\\ \\n \\r \\t \\b \\f`` escaped and
every other character outside U+0020..U+007E written as ``\\uXXXX`` in lower-case
hex (UTF-16 code units, so characters above U+FFFF become surrogate pairs).
An absent member is left out; a null one is written ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- parsing

def parse_variant(data: Column | str) -> Column:
    """The payload as a VARIANT, or null when the text is not valid JSON."""
    return F.try_parse_json(_col(data))


def single_value_guard(data: Column | str) -> Column:
    """True when no text follows the first JSON value (see module notes)."""
    d = _col(data)
    as_array = F.json_array_length(F.concat(F.lit("["), d, F.lit("]")))
    as_member = F.json_object_keys(F.concat(F.lit('{"k":'), d, F.lit("}")))
    return F.coalesce((as_array == 1) & (F.size(as_member) == 1), F.lit(False))


def strict_parse_ok(data: Column | str, variant: Column | None = None) -> Column:
    """True only when the text is exactly one JSON value (RFC 8259)."""
    v = parse_variant(data) if variant is None else variant
    return v.isNotNull() & single_value_guard(data)


def top_level_keys(data: Column | str) -> Column:
    """Member names of a JSON object in text order; null for anything else."""
    return F.json_object_keys(_col(data))


def member_path(name: str) -> str:
    """A variant path that names one top-level member exactly."""
    if name.isidentifier():
        return f"$.{name}"
    quote = '"' if "'" in name else "'"
    return f"$[{quote}{name}{quote}]"


def member_variant(variant: Column, name: str) -> Column:
    """Member ``name`` as a VARIANT: SQL null when absent, a VARIANT null when JSON null."""
    return F.try_variant_get(variant, member_path(name), "variant")


def json_kind(member: Column) -> Column:
    """Type name of a VARIANT value: BIGINT, STRING, VOID (JSON null), DOUBLE, ..."""
    return F.schema_of_variant(member)


# ---------------------------------------------------------- serialization

# Characters that get a short escape, as (code unit in hex, escape text).
SHORT_ESCAPES = [
    ("0022", '\\"'),
    ("005C", "\\\\"),
    ("0008", "\\b"),
    ("000C", "\\f"),
    ("000A", "\\n"),
    ("000D", "\\r"),
    ("0009", "\\t"),
]


def _escape_code_unit(unit: Column) -> Column:
    """Escape one UTF-16 code unit given as four upper-case hex digits."""
    out = None
    for code, text in SHORT_ESCAPES:
        out = (F.when(unit == code, F.lit(text)) if out is None
               else out.when(unit == code, F.lit(text)))
    printable = (unit >= F.lit("0020")) & (unit <= F.lit("007E"))
    return (out.when(printable, F.decode(F.unhex(unit), "UTF-16BE"))
            .otherwise(F.concat(F.lit("\\u"), F.lower(unit))))


def json_string(value: Column | str) -> Column:
    """``value`` as a JSON string literal in the loader's ASCII-only style.

    Null stays null (the caller decides between ``null`` and an absent
    member).  Printable ASCII text takes a cheap replace; only text with
    control or non-ASCII characters walks its UTF-16 code units.
    """
    v = _col(value)
    cheap = F.regexp_replace(F.regexp_replace(v, r"\\", r"\\\\"), '"', r'\\"')
    units = F.regexp_extract_all(F.hex(F.encode(v, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    walked = F.array_join(F.transform(units, _escape_code_unit), "")
    body = F.when(v.rlike("[^\\x20-\\x7E]"), walked).otherwise(cheap)
    return F.concat(F.lit('"'), body, F.lit('"'))


def json_string_or_null(value: Column | str) -> Column:
    return F.coalesce(json_string(value), F.lit("null"))


def json_integer_or_null(value: Column | str) -> Column:
    return F.coalesce(_col(value).cast("bigint").cast("string"), F.lit("null"))


def member(name: str, value_text: Column) -> Column:
    """``"name": <value_text>``; null (so left out) when ``value_text`` is null."""
    return F.concat(F.lit(f'"{name}": '), value_text)


def json_object(*members: Column) -> Column:
    """An object from already-rendered members; null members are skipped."""
    return F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}"))


def content_hash(data: Column | str) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as 64 lower-case hex digits."""
    return F.sha2(_col(data), 256)
