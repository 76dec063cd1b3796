"""Routing validated envelopes to staging or quarantine, and per-window stats.

All operators take the output of :func:`sluice.operators.validation.validate`
over envelope rows (``batch_id, data, hashed_json, loaded_at``) and treat
``job_run_id`` as a column, so one plan handles one window or thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import jsontext, windows
from sluice.operators import validation as V
from sluice.sources.schemas import ENVELOPE_COLUMNS, QUARANTINED_COLUMNS, STAGED, STAGED_COLUMNS


def _empty_keys():
    return F.array().cast(T.ArrayType(T.StringType()))


def with_window(df: DataFrame, ts_col: str = "loaded_at") -> DataFrame:
    """Tag each row with the start and run id of the window holding ``ts_col``."""
    start = windows.window_start(ts_col)
    return df.withColumns({"window_start": start}).withColumns(
        {"job_run_id": windows.run_id("window_start")})


def validated_envelopes(envelopes: DataFrame, contract: V.Contract = V.EVENTS_V1) -> DataFrame:
    """Envelopes tagged with their window and validated against ``contract``."""
    return V.validate(with_window(envelopes.select(*ENVELOPE_COLUMNS)), contract)


def kept_payloads(validated: DataFrame) -> DataFrame:
    """``validated`` with the one form of each payload that is stored later: parsed if accepted, else as landed."""
    return validated.withColumns({"payload": F.when(F.col("ok"), F.col("payload")), "data": F.when(~F.col("ok"), F.col("data"))})


def route_rows(validated: DataFrame) -> DataFrame:
    """Each stored row with its window and side, 'staging' or 'quarantine'."""
    side = F.when(F.col("ok"), F.lit("staging")).otherwise(F.lit("quarantine"))
    return validated.select(*ENVELOPE_COLUMNS, "job_run_id", side.alias("side"))


def flatten_staging(validated: DataFrame, contract: V.Contract = V.EVENTS_V1) -> DataFrame:
    """Accepted rows as typed staging rows; extra members are dropped.

    The four event fields are the decoded JSON values.  Repeats are kept: a
    retried chunk or a repeated id is staged as often as it was landed.
    """
    typed = {f.name: ("bigint" if f.json_type == V.INTEGER else "string") for f in contract.fields}
    values = [F.try_variant_get("payload", jsontext.member_path(name), dtype).alias(name)
              for name, dtype in typed.items()]
    lineage = [F.col("hashed_json"), F.col("batch_id"), F.col("loaded_at").alias("source_loaded_at"),
               F.col("job_run_id")]
    out = validated.where(F.col("ok")).select(*values, *lineage)
    if contract.names == ["id", "event_type", "event_ts", "message"]:
        return out.select(*[F.col(f.name).cast(f.dataType) for f in STAGED.fields])
    return out


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Rejected envelopes verbatim, with window, error JSON and error count."""
    return validated.where(~F.col("ok")).select(
        *ENVELOPE_COLUMNS, "job_run_id",
        V.errors_json("errors").alias("validation_errors"),
        F.col("error_count").cast("int").alias("error_count"))


def quarantine_dedup(quarantined: DataFrame) -> DataFrame:
    """One rejected row per (job_run_id, hashed_json as stored).

    The survivor is the row with the smallest (loaded_at, batch_id, data).
    ``min`` over a struct aggregates partially on each map task, so a payload
    repeated millions of times never gathers in one task.
    """
    rest = [c for c in QUARANTINED_COLUMNS if c not in ("job_run_id", "hashed_json")]
    order_first = ["loaded_at", "batch_id", "data"] + [c for c in rest if c not in ("loaded_at", "batch_id", "data")]
    best = F.min(F.struct(*order_first)).alias("_best")
    return (quarantined.groupBy("job_run_id", "hashed_json").agg(best)
            .select(*[F.col(f"_best.{c}").alias(c) if c in rest else F.col(c) for c in QUARANTINED_COLUMNS]))


def unexpected_columns(validated: DataFrame) -> DataFrame:
    """Per window with stored rows: sorted distinct extra keys of its accepted rows."""
    return run_stats(validated).select("job_run_id", "unexpected_columns")




def run_stats(validated: DataFrame) -> DataFrame:
    """Per-window statistics over every window that holds stored rows.

    ``rows_quarantined`` counts distinct stored hashes among rejected rows,
    which is exactly the number of rows :func:`quarantine_dedup` keeps, so
    the counts need not add up to ``rows_read``.

    Raw rows are only counted, by their rejected hash or their extra keys; the
    per-window totals and key lists are built from these counts.
    """
    kinds = validated.select(
        "job_run_id", "window_start", F.when(~F.col("ok"), F.col("hashed_json")).alias("rejected"), "ok",
        F.when(F.col("ok") & (F.size("extra_keys") > 0), F.col("extra_keys")).alias("extra")).groupBy(
        "job_run_id", "window_start", "ok", "rejected", "extra").agg(F.count(F.lit(1)).alias("n"))
    agg = kinds.groupBy("job_run_id", "window_start").agg(
        F.sum("n").alias("rows_read"),
        F.sum(F.when(F.col("ok"), F.col("n")).otherwise(0)).alias("rows_written_staging"),
        F.count("rejected").alias("rows_quarantined"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.collect_set("extra")))), _empty_keys()).alias("unexpected_columns"),
    )
    return agg.select(
        "job_run_id", "window_start", windows.window_end("window_start").alias("window_end"),
        F.col("rows_read").cast("bigint"), F.col("rows_written_staging").cast("bigint"),
        F.col("rows_quarantined").cast("bigint"), "unexpected_columns",
        F.lit("success").alias("status"),
    )


__all__ = [
    "with_window", "validated_envelopes", "route_rows", "flatten_staging", "quarantine_rows",
    "quarantine_dedup", "unexpected_columns", "run_stats", "STAGED_COLUMNS",
]
