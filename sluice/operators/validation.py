"""Strict validation of JSON payloads against a record contract.

A contract lists fields in order, each with a JSON type (``integer`` or
``string``), whether it is required and whether JSON null is allowed.  The
check is structural only: required members present, exact JSON types, no
coercion (``"5"`` is not an integer, ``5.0`` and ``1e2`` are not integers), no
trimming, case folding, enum or format checks.  Extra members never fail a
row; they are reported as ``extra_keys``.

Everything runs as native column expressions over a VARIANT parse of the
payload, so validation stays inside the JVM and scales with the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import jsontext

INTEGER, STRING = "integer", "string"

# Error labels and messages, in the style of the pydantic errors the staging
# job stored: (type, msg).
ERROR_MESSAGES = {
    "json_parse_error": "Invalid JSON",
    "model_type": "Input should be a valid dictionary or instance of the record model",
    "missing": "Field required",
    "int_type": "Input should be a valid integer",
    "string_type": "Input should be a valid string",
}
TYPE_ERRORS = {INTEGER: "int_type", STRING: "string_type"}
# schema_of_variant names of the JSON values each contract type accepts.
# VARIANT keeps integers within 64 bits as BIGINT; larger ones become DECIMAL.
VARIANT_KINDS = {INTEGER: "BIGINT", STRING: "STRING"}

ERROR_STRUCT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("loc", T.StringType()),
    T.StructField("msg", T.StringType()),
])
ERRORS_TYPE = T.ArrayType(ERROR_STRUCT, False)


@dataclass(frozen=True)
class Field:
    name: str
    json_type: str
    required: bool = True
    nullable: bool = False

    def __post_init__(self) -> None:
        if self.json_type not in VARIANT_KINDS:
            raise ValueError(f"unsupported json_type {self.json_type!r} for field {self.name!r}")


@dataclass(frozen=True)
class Contract:
    contract_id: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


# The strict four-field event contract.
EVENTS_V1 = Contract("events_v1", (
    Field("id", INTEGER),
    Field("event_type", STRING),
    Field("event_ts", STRING),
    Field("message", STRING),
))


def contract_from_table(contracts: DataFrame, contract_id: str) -> Contract:
    """Read contract ``contract_id`` from an ``event_contracts`` table.

    Rows equal in (contract_id, ordinal) are copies, so each ordinal counts
    once.  One contract is read to the driver: a row for each of its fields.
    """
    rows_df = (contracts.where(F.col("contract_id") == contract_id)
               .dropDuplicates(["contract_id", "ordinal"])
               .select("ordinal", "field", "json_type", "required", "nullable"))
    rows = rows_df.orderBy("ordinal").collect()
    if not rows:
        raise ValueError(f"contract {contract_id!r} not found")
    return Contract(contract_id, tuple(
        Field(r["field"], r["json_type"], bool(r["required"]), bool(r["nullable"])) for r in rows
    ))


def _error(kind: str, loc: str | Column) -> Column:
    loc_col = F.lit(loc) if isinstance(loc, str) else loc
    return F.struct(F.lit(kind).alias("type"), loc_col.alias("loc"), F.lit(ERROR_MESSAGES[kind]).alias("msg"))


def _field_error(value: Column, kind: Column, field: Field) -> Column:
    accepted = kind == VARIANT_KINDS[field.json_type]
    if field.nullable:
        accepted = accepted | (kind == "VOID")
    missing = _error("missing", field.name) if field.required else F.lit(None).cast(ERROR_STRUCT)
    return (F.when(value.isNull(), missing)
            .when(~accepted, _error(TYPE_ERRORS[field.json_type], field.name)))


def validate(df: DataFrame, contract: Contract = EVENTS_V1, data_col: str = "data") -> DataFrame:
    """Add the validation result of each row's payload.

    Added columns: ``payload`` (VARIANT, null when unparseable), ``parse_ok``,
    ``is_object`` (null when not parsed), ``errors`` (array of
    ``{type, loc, msg}`` in contract order; ``json_parse_error`` or
    ``model_type`` alone for whole-record failures), ``error_count``, ``ok``
    and ``extra_keys`` (sorted member names outside the contract; empty
    unless ``ok``).  ``ok`` is never null, so every row lands on exactly one
    side.

    The payload is parsed once into a column of its own, each contract
    member is looked up once, and only codegen-friendly array functions are
    used, so the projection stays in generated code.
    """
    data = F.col(data_col)
    n = len(contract.fields)
    members = {f"_m{i}": jsontext.member_variant(F.col("_v"), f.name) for i, f in enumerate(contract.fields)}
    kinds = {f"_k{i}": jsontext.json_kind(F.col(f"_m{i}")) for i in range(n)}
    out = (df.withColumns({"_v": jsontext.parse_variant(data), "_keys": jsontext.top_level_keys(data),
                           "_guard": jsontext.single_value_guard(data)})
           .withColumns(members).withColumns(kinds))
    parse_ok = F.col("_v").isNotNull() & F.col("_guard")
    is_object = F.when(parse_ok, F.col("_keys").isNotNull())
    field_errors = F.array_except(
        F.array(*[_field_error(F.col(f"_m{i}"), F.col(f"_k{i}"), f) for i, f in enumerate(contract.fields)]),
        F.array(F.lit(None).cast(ERROR_STRUCT)))
    errors = (F.when(~parse_ok, F.array(_error("json_parse_error", "")))
              .when(~is_object, F.array(_error("model_type", "")))
              .otherwise(field_errors))
    out = out.withColumns({"_errors": errors})
    ok = F.size("_errors") == 0
    empty = F.array().cast(T.ArrayType(T.StringType()))
    extra = F.sort_array(F.array_except(F.col("_keys"), F.array(*[F.lit(n) for n in contract.names])))
    result = F.struct(
        F.when(parse_ok, F.col("_v")).alias("payload"),
        parse_ok.alias("parse_ok"),
        is_object.alias("is_object"),
        F.col("_errors").alias("errors"),
        F.size("_errors").cast("int").alias("error_count"),
        ok.alias("ok"),
        F.when(ok, F.coalesce(extra, empty)).otherwise(empty).alias("extra_keys"),
    )
    # The result comes out of a one-row generator.  A later filter on ``ok``
    # then stays above it instead of being pushed down with the whole
    # validation inlined into the scan, so each payload is validated once.
    return out.select(*df.columns, F.inline(F.array(result)))


def errors_json(errors: Column | str = "errors") -> Column:
    """The error list as JSON text: ``[{"type": ..., "loc": ..., "msg": ...}, ...]``."""
    return F.to_json(F.col(errors) if isinstance(errors, str) else errors)


def error_types(errors: Column | str = "errors") -> Column:
    """Error types in order, joined by ``,``; empty text when there are none."""
    e = F.col(errors) if isinstance(errors, str) else errors
    return F.array_join(F.transform(e, lambda x: x["type"]), ",")
