"""Fixed schemas of every table the pipeline reads or writes.

Schemas are never inferred: an explicit schema lets empty tables load, keeps
partition values such as ``batch_id`` as text and pins timestamp types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, TS_NTZ = T.TimestampType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The landed envelope: the raw table and every staging run's input.
ENVELOPE = _schema(("batch_id", S), ("data", S), ("hashed_json", S), ("loaded_at", TS))
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Accepted rows, flattened to the event contract plus lineage.
STAGED = _schema(
    ("id", L), ("event_type", S), ("event_ts", S), ("message", S), ("hashed_json", S),
    ("batch_id", S), ("source_loaded_at", TS), ("job_run_id", S),
)
STAGED_COLUMNS = [f.name for f in STAGED.fields]
STAGING_TABLE = _schema(*[(f.name, f.dataType) for f in STAGED.fields], ("processed_at", TS))

# Rejected envelopes, verbatim, with their reasons.
QUARANTINED = _schema(
    ("batch_id", S), ("data", S), ("hashed_json", S), ("loaded_at", TS), ("job_run_id", S),
    ("validation_errors", S), ("error_count", I),
)
QUARANTINED_COLUMNS = [f.name for f in QUARANTINED.fields]
QUARANTINE_TABLE = _schema(*[(f.name, f.dataType) for f in QUARANTINED.fields], ("quarantined_at", TS))

# One row per staging attempt.
RUN_STATS = _schema(
    ("job_run_id", S), ("source_table", S), ("window_start", TS), ("window_end", TS),
    ("run_started_at", TS), ("run_completed_at", TS), ("latency_seconds", D),
    ("rows_read", L), ("rows_written_staging", L), ("rows_quarantined", L),
    ("unexpected_columns", T.ArrayType(S, True)), ("status", S), ("error_message", S),
    ("created_at", TS),
)
RUN_STATS_COLUMNS = [f.name for f in RUN_STATS.fields]
CLOCK_COLUMNS = ("source_table", "run_started_at", "run_completed_at", "latency_seconds", "created_at")
# The statistics columns a staging run returns: everything but the clocks.
RUN_RESULT_COLUMNS = [c for c in RUN_STATS_COLUMNS if c not in CLOCK_COLUMNS]

LOAD_LEDGER = _schema(
    ("load_id", L), ("batch_id", S), ("first_id", L), ("last_id", L), ("rows_requested", L),
    ("chunk_size", I), ("loaded_at", TS), ("committed_at", TS), ("attempts", I), ("status", S),
    ("loader_host", S),
)

RUN_REQUESTS = _schema(
    ("request_id", L), ("window_start", TS), ("window_end", TS), ("requested_at", TS), ("trigger", S),
)

OUTBOX = _schema(
    ("outbox_id", L), ("event_type", S), ("message", S), ("created_at", TS), ("user_id", L),
)

EVENT_CONTRACTS = _schema(
    ("contract_id", S), ("ordinal", I), ("field", S), ("json_type", S), ("required", B), ("nullable", B),
)

# The shared events table that ``events_as_envelopes`` wraps.
EVENTS = _schema(
    ("event_id", L), ("ts", TS_NTZ), ("user_id", L), ("event_type", S), ("value", D), ("props", S),
)

TABLES: dict[str, T.StructType] = {
    "raw_events": ENVELOPE,
    "load_ledger": LOAD_LEDGER,
    "run_requests": RUN_REQUESTS,
    "run_log": RUN_STATS,
    "quarantine_events": QUARANTINE_TABLE,
    "outbox": OUTBOX,
    "event_contracts": EVENT_CONTRACTS,
    "events": EVENTS,
}

# What audits of ranges of windows need of each window.
WINDOW_SUMMARIES = T.StructType([
    T.StructField("job_run_id", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("id_sketch", T.BinaryType()),
])
