"""sluice: write-audit-publish for landed JSON events, on Spark.

Events land as JSON text inside a four-column envelope (batch_id, data,
hashed_json, loaded_at).  A staging job takes one 10-minute window of load
time, validates each payload against a strict contract, stages the good rows,
quarantines the bad ones with their reasons and appends one statistics row.
Every window owns one partition of each target table, so a rerun replaces that
window's output and nothing else.  Downstream jobs audit staged windows and
publish the ones that pass.

Layout:

* ``sluice.functions`` - column expressions (strict JSON, serialization,
  window ids, timestamp parsing).
* ``sluice.sources`` - fixed table schemas, readers and the partitioned
  Parquet warehouse the jobs write to.
* ``sluice.operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``sluice.plans`` - jobs with side effects: landing, staging, backfills,
  promotion, expiry.
* ``sluice.streaming`` - the same staging logic over a stream of appended
  envelopes.
* ``sluice.queries`` - ready-made reports that read a folder of tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
