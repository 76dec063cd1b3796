"""Reports over landed envelopes, staged rows and the load ledger.

Every report is one declarative plan: filters run before shuffles, groupings
aggregate partially on the map side, and distinct counts are planned by
Spark as a two-level aggregation, so a hot batch, window or payload never
gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import jsontext, windows
from sluice.functions.timestamps import parse_iso_instant
from sluice.operators import validation as V
from sluice.sources.schemas import ENVELOPE_COLUMNS


def batch_summary(raw: DataFrame) -> DataFrame:
    """One row per batch: stored rows and earliest load time, in load order."""
    return (raw.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("loaded_at").alias("loaded_at"))
            .orderBy("loaded_at", "batch_id"))


def raw_preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in (loaded_at, batch_id, hashed_json, data) order."""
    return raw.select(*ENVELOPE_COLUMNS).orderBy("loaded_at", "batch_id", "hashed_json", "data").limit(n)


def window_scan(raw: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= loaded_at < end``; the range reaches the Parquet scan."""
    return raw.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))).select(
        *ENVELOPE_COLUMNS)


def content_hashes(raw: DataFrame) -> DataFrame:
    """One row per distinct payload with its SHA-256."""
    return raw.select("data").distinct().select("data", jsontext.content_hash("data").alias("content_hash"))


def verify_content_hash(raw: DataFrame) -> DataFrame:
    """Distinct stored rows whose hash differs (case-sensitively) from their payload's."""
    checked = raw.withColumn("computed_hash", jsontext.content_hash("data"))
    bad = checked.where(~F.col("computed_hash").eqNullSafe(F.col("hashed_json")))
    return (bad.groupBy("batch_id", "data", "hashed_json", "computed_hash")
            .agg(F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies"))
            .select("batch_id", "hashed_json", "computed_hash", "loaded_at", "copies"))


def retry_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Stored rows that occur more than once, with their number of copies."""
    return (raw.groupBy(*ENVELOPE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def cross_batch_payload_repeats(raw: DataFrame) -> DataFrame:
    """Stored hashes that occur under two or more batches."""
    return (raw.groupBy("hashed_json").agg(
        F.count_distinct("batch_id").alias("batch_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
        .where(F.col("batch_count") >= 2))


def ledger_reconciliation(ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Ledger runs against landed rows, per batch found in either table."""
    runs = ledger.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("ledger_runs"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.sum("rows_requested").alias("rows_requested"))
    # Distinct payloads are counted by their SHA-256 digest, so the shuffle
    # carries 32-byte digests instead of the payload text.
    landed = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_distinct(F.unhex(jsontext.content_hash("data")), "hashed_json").alias("distinct_landed"))
    joined = runs.join(landed, "batch_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "batch_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in
          ("ledger_runs", "failed_runs", "rows_requested", "rows_landed", "distinct_landed")])


def heaviest_windows(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` windows with the most stored rows, with their share of all rows.

    The total row count is one number computed first (a metadata-light
    count); the ranking is a top-k over one row per window, merged from
    per-partition top-k lists, so no task sees all windows.
    """
    total = raw.count()
    per_window = raw.groupBy(windows.window_run_id("loaded_at").alias("job_run_id")).agg(
        F.count(F.lit(1)).alias("rows_read"))
    top = per_window.orderBy(F.desc("rows_read"), F.asc("job_run_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows_read"), F.asc("job_run_id"))))
    return ranked.select("job_run_id", F.col("rows_read").cast("bigint"),
                         (F.col("rows_read") / F.lit(float(total) if total else None)).alias("share"),
                         F.col("rank").cast("int"))


def late_loads(ledger: DataFrame) -> DataFrame:
    """Committed loads whose commit came at or after their window closed."""
    start = windows.window_start("loaded_at")
    end = windows.window_end(start)
    lateness = (F.unix_micros("committed_at") - F.unix_micros(end)) / F.lit(1_000_000.0)
    return (ledger.where((F.col("status") == "committed") & (F.col("committed_at") >= end))
            .select("load_id", "batch_id", windows.run_id(start).alias("job_run_id"), "loaded_at",
                    "committed_at", lateness.alias("lateness_seconds")))


def id_reuse_report(ledger: DataFrame) -> DataFrame:
    """Pairs of load runs whose reserved id ranges overlap.

    A range join: each range has a level, the power of two that is at least
    its length, and lies in one or two buckets of that size.  Of two ranges, the
    shorter looks the longer up at the longer one's level, where it lies in one
    or two buckets as well, so a huge range costs no more than a small one.  A
    pair is kept only in the bucket that holds the start of its overlap.
    """
    runs = ledger.select("load_id", "status", "first_id", "last_id").where(F.col("first_id") <= F.col("last_id")).withColumn(
        "level", F.length(F.bin(F.col("last_id") - F.col("first_id"))))
    levels = sorted(r["level"] for r in runs.select("level").distinct().collect())  # at most 64

    longer = runs.select(*[F.col(c).alias(f"{c}_b") for c in runs.columns], F.col("level").alias("at")).withColumn(
        "bucket", F.explode(F.array_distinct(F.array(F.expr("shiftright(first_id_b, at)"), F.expr("shiftright(last_id_b, at)")))))
    shorter = runs.select(*[F.col(c).alias(f"{c}_a") for c in runs.columns],
                          F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("at")).where("at >= level_a").withColumn(
        "bucket", F.explode(F.array_distinct(F.array(F.expr("shiftright(first_id_a, at)"), F.expr("shiftright(last_id_a, at)")))))
    pairs = shorter.join(longer, ["at", "bucket"]).where(
        "(level_a < level_b or load_id_a < load_id_b) and first_id_a <= last_id_b and first_id_b <= last_id_a"
        " and shiftright(greatest(first_id_a, first_id_b), at) = bucket")
    turned = F.col("load_id_a") > F.col("load_id_b")
    ends = [F.when(turned, F.col(f"{c}_{y}")).otherwise(F.col(f"{c}_{x}")).alias(f"{c}_{x}")
            for c in ("load_id", "status") for x, y in ("ab", "ba")]
    return pairs.select(*ends, F.greatest("first_id_a", "first_id_b").alias("overlap_first"),
                        F.least("last_id_a", "last_id_b").alias("overlap_last"))


# ------------------------------------------------------------ validation based

def error_type_summary(quarantined_with_errors: DataFrame) -> DataFrame:
    """Errors of rejected stored rows by window, type and field."""
    errs = quarantined_with_errors.select("job_run_id", F.explode("errors").alias("e"))
    return (errs.groupBy("job_run_id", F.col("e.type").alias("error_type"), F.col("e.loc").alias("field"))
            .agg(F.count(F.lit(1)).alias("rows")))


def unexpected_key_frequency(validated: DataFrame) -> DataFrame:
    """Per extra key of accepted rows: rows, distinct windows and first load time."""
    keys = validated.where(F.col("ok")).select("job_run_id", "loaded_at", F.explode("extra_keys").alias("key_name"))
    return keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("job_run_id").alias("windows"),
        F.min("loaded_at").alias("first_seen"))


def payload_type_profile(validated: DataFrame) -> DataFrame:
    """Per top-level member and JSON type: rows, their share of all objects, batches, first and last load time.

    Rows are counted by batch first, so the distinct count meets only these counts.
    """
    objects = validated.where("is_object").select("batch_id", "loaded_at", "payload")
    members = objects.select(
        "batch_id", "loaded_at", F.explode(F.col("payload").cast("map<string,variant>")).alias("member", "value"))
    kind = jsontext.json_kind(F.col("value"))
    json_type = (F.when(kind == "BIGINT", "integer").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                 .when(kind == "VOID", "null").when(kind.startswith("ARRAY"), "array")
                 .when(kind.startswith("OBJECT"), "object").otherwise("number"))
    by_batch = members.groupBy("member", json_type.alias("json_type"), "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    all_rows = objects.agg(F.count(F.lit(1))).scalar()
    return by_batch.groupBy("member", "json_type").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("batches"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen")).select(
        "member", "json_type", "rows", (F.col("rows") / all_rows).alias("row_share"), "batches", "first_seen", "last_seen")


def missing_event_ids(validated: DataFrame, ledger: DataFrame) -> DataFrame:
    """Unbroken stretches of ids that a committed load reserved and none of its payloads carries.

    A stretch lies between two neighbouring landed ids of a load, where the
    ids just outside the reserved range count as landed.  Neighbours are found
    within blocks of 65,536 ids and then between the ends of blocks, so that a
    load of any size is spread over many tasks.
    """
    loads = ledger.where("status = 'committed' and first_id <= last_id").select("load_id", "batch_id", "first_id", "last_id")
    number = jsontext.member_variant(F.col("payload"), "id")
    landed = validated.where(F.col("is_object") & (jsontext.json_kind(number) == "BIGINT")).select(
        "batch_id", F.try_variant_get("payload", "$.id", "bigint").alias("id")).distinct()
    inside = loads.join(landed, "batch_id").where(F.col("id").between(F.col("first_id"), F.col("last_id")))
    outside = loads.withColumn("id", F.explode(F.array(F.col("first_id") - 1, F.col("last_id") + 1)))
    ids = inside.select("load_id", "batch_id", "id").unionByName(outside.select("load_id", "batch_id", "id")).withColumn(
        "block", F.shiftright("id", 16))
    within = ids.withColumn("before", F.lag("id").over(Window.partitionBy("load_id", "block").orderBy("id")))
    blocks = ids.groupBy("load_id", "batch_id", "block").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    between = blocks.withColumn("before", F.lag("last").over(Window.partitionBy("load_id").orderBy("block")))
    columns = ["load_id", "batch_id", "before", "id"]
    return within.select(columns).unionByName(between.select(columns)).where("id - before > 1").select(
        "load_id", "batch_id", (F.col("before") + 1).alias("first_missing_id"), (F.col("id") - 1).alias("last_missing_id"),
        (F.col("id") - F.col("before") - 1).alias("missing"))


def contract_drift_by_day(validated: DataFrame) -> DataFrame:
    """Per UTC day of load and extra key: accepted rows carrying the key and their share of the day's accepted rows.

    Rows are first counted by day and list of extra keys, so only these counts
    are exploded and joined.
    """
    kinds = (validated.where(F.col("ok")).groupBy(F.to_date("loaded_at").alias("day"), "extra_keys")
             .agg(F.count(F.lit(1)).alias("n")))
    days = kinds.groupBy("day").agg(F.sum("n").alias("accepted_rows"))
    keys = kinds.select("day", "n", F.explode("extra_keys").alias("key_name")).groupBy("day", "key_name").agg(
        F.sum("n").alias("rows"))
    return keys.join(days, "day").select(
        "day", "key_name", "rows", "accepted_rows", (F.col("rows") / F.col("accepted_rows")).alias("share"))


def defect_profile_by_batch(validated: DataFrame) -> DataFrame:
    """Known defect kinds per batch, repeats counted.

    One pass: rows collapse to distinct payloads per batch (keeping their
    count), then to ids per batch (an id carried by two or more distinct
    payloads is repeated), then to batches.  Every step aggregates partially
    on the map side.
    """
    v = F.col("payload")
    obj = F.coalesce(F.col("is_object"), F.lit(False))

    def has(name: str) -> Column:
        return jsontext.member_variant(v, name).isNotNull()

    kind = {name: jsontext.json_kind(jsontext.member_variant(v, name)) for name in ("id", "message")}
    flags = {
        "parse_errors": ~F.col("parse_ok"),
        "not_objects": F.col("parse_ok") & ~obj,
        "null_message": obj & F.coalesce(kind["message"] == "VOID", F.lit(False)),
        "missing_event_ts": obj & ~has("event_ts"),
        "renamed_event_type": obj & has("type") & ~has("event_type"),
        "extra_user_id": obj & has("user_id"),
    }
    # Payloads are told apart by their SHA-256 digest, so the shuffles carry
    # 32-byte digests instead of the payload text.
    rows = validated.select(
        "batch_id", F.unhex(jsontext.content_hash("data")).alias("digest"),
        *[c.cast("int").alias(k) for k, c in flags.items()],
        F.when(obj & (kind["id"] == "BIGINT"), F.try_variant_get(v, "$.id", "bigint")).alias("int_id"))
    payloads = rows.groupBy("batch_id", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.first("int_id").alias("int_id"),
        *[F.first(k).alias(k) for k in flags])
    ids = payloads.groupBy("batch_id", "int_id").agg(
        F.count(F.lit(1)).alias("payloads"), F.sum("n").alias("n"),
        *[F.sum(F.col(k) * F.col("n")).alias(k) for k in flags])
    repeated = F.when(F.col("int_id").isNotNull() & (F.col("payloads") >= 2), F.col("n")).otherwise(0)
    batches = ids.groupBy("batch_id").agg(
        F.sum("n").alias("rows"), *[F.sum(k).alias(k) for k in flags], F.sum(repeated).alias("repeated_ids"))
    return batches.select("batch_id", *[F.col(c).cast("bigint") for c in ["rows", *flags, "repeated_ids"]])


# ------------------------------------------------------------ staged rows

def duplicate_id_report(staged: DataFrame) -> DataFrame:
    """Ids staged more than once in a window, with their distinct payload hashes."""
    return (staged.groupBy("job_run_id", "id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("hashed_json").alias("distinct_payloads"))
        .where(F.col("occurrences") > 1))


def event_ts_parsed(staged: DataFrame) -> DataFrame:
    """One row per distinct staged ``event_ts`` with the UTC instant it names."""
    return staged.select("event_ts").distinct().select(
        "event_ts", parse_iso_instant("event_ts").alias("event_ts_utc"))


def event_lag_profile(staged: DataFrame) -> DataFrame:
    """Per UTC day of load: how far event time trails load time."""
    lag = (F.unix_micros("source_loaded_at") - F.unix_micros("event_ts_utc")) / F.lit(1_000_000.0)
    rows = staged.select(F.to_date("source_loaded_at").alias("day"),
                         parse_iso_instant("event_ts").alias("event_ts_utc"), "source_loaded_at")
    rows = rows.withColumn("lag", lag)
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_ts_utc").isNull()).alias("unparsed"),
        F.count_if(F.col("lag") > 600).alias("lagging"),
        F.count_if(F.col("event_ts_utc") > F.col("source_loaded_at")).alias("ahead"),
        F.max("lag").alias("max_lag_seconds"))


def dedup_downstream(staged: DataFrame) -> DataFrame:
    """Staged rows without retry copies, one per id.

    Identical rows count once; then each id keeps the row with the greatest
    (source_loaded_at, batch_id, hashed_json), so a later load that reused a
    failed load's ids wins.  ``max`` over a struct aggregates partially, so a
    hot id never gathers in one task.
    """
    cols = staged.columns
    order = ["source_loaded_at", "batch_id", "hashed_json"]
    rest = [c for c in cols if c not in order and c != "id"]
    best = staged.groupBy("id").agg(F.max(F.struct(*order, *rest)).alias("_b"))
    return best.select(*[F.col("id") if c == "id" else F.col(f"_b.{c}").alias(c) for c in cols])


def audit_window(validated: DataFrame, min_rows: int = 1, min_distinct_id_ratio: float = 0.9,
                 max_message_null_ratio: float = 0.0) -> DataFrame:
    """Dataset-level audit of each window's staged rows; ``passed`` gates publication.

    One row per window holding raw rows: staged row count, distinct ids and
    their ratio, and the share of staged rows whose message is null.
    """
    ok = F.col("ok")
    msg = jsontext.member_variant(F.col("payload"), "message")
    agg = validated.groupBy("job_run_id").agg(
        F.count_if(ok).alias("row_count"),
        F.count_distinct(F.when(ok, F.try_variant_get("payload", "$.id", "bigint"))).alias("distinct_ids"),
        F.count_if(ok & (jsontext.json_kind(msg) == "VOID")).alias("null_messages"))
    rc = F.col("row_count")
    ratio = F.when(rc > 0, F.col("distinct_ids") / rc)
    null_ratio = F.when(rc > 0, F.col("null_messages") / rc)
    passed = F.coalesce((rc >= min_rows) & (ratio >= min_distinct_id_ratio) & (null_ratio <= max_message_null_ratio),
                        F.lit(False))
    return agg.select("job_run_id", rc.cast("bigint").alias("row_count"),
                      F.col("distinct_ids").cast("bigint"), ratio.alias("distinct_id_ratio"),
                      null_ratio.alias("message_null_ratio"), passed.alias("passed"))


def approx_distinct_ids_per_window(staged: DataFrame, buckets_log2: int = 12) -> DataFrame:
    """Staged rows and an estimate of distinct ids per window, from a HyperLogLog sketch of ``2 ** buckets_log2`` buckets."""
    agg = staged.groupBy("job_run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(F.hll_sketch_agg("id", buckets_log2)).alias("est"))
    bounded = F.least(F.col("rows"), F.greatest(F.col("est"), F.lit(1)))
    return agg.select("job_run_id", F.col("rows").cast("bigint"), bounded.cast("bigint").alias("approx_distinct_ids"))


def approx_message_length_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 99th percentile of message length (code points) per event type."""
    q = F.percentile_approx(F.length("message"), [0.5, 0.99], accuracy)
    agg = staged.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("event_type", F.col("rows").cast("bigint"),
                      F.col("q")[0].cast("bigint").alias("median_length"),
                      F.col("q")[1].cast("bigint").alias("p99_length"))


def payload_size_profile(raw: DataFrame, large_bytes: int = 32_768) -> DataFrame:
    """Per UTC day of load: stored rows, payload bytes (UTF-8), the largest payload and oversized rows.

    Sizes partitions and spots payloads that approach storage or message limits.
    """
    size = F.octet_length("data")
    return raw.groupBy(F.to_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(size).cast("bigint").alias("total_bytes"),
        F.max(size).cast("bigint").alias("max_bytes"),
        F.count_if(size > large_bytes).alias("large_rows"))


def late_rows_by_window(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per window: stored rows that came from loads committed after the window closed.

    Such rows may have been missed by the window's staging run.  Rows are
    first reduced to counts per (window, batch); only those small counts meet
    the late loads of the ledger.
    """
    per_batch = raw.groupBy(windows.window_run_id("loaded_at").alias("job_run_id"), "batch_id").agg(
        F.count(F.lit(1)).alias("rows"))
    late = late_loads(ledger).groupBy("batch_id", "job_run_id").agg(
        F.count(F.lit(1)).alias("loads"), F.max("lateness_seconds").alias("lateness"))
    joined = per_batch.join(late, ["batch_id", "job_run_id"])
    return joined.groupBy("job_run_id").agg(
        F.sum("rows").cast("bigint").alias("late_rows"),
        F.sum("loads").cast("bigint").alias("late_loads"),
        F.max("lateness").alias("max_lateness_seconds"))


def batch_window_spread(raw: DataFrame) -> DataFrame:
    """Batches whose stored rows fall into more than one window.

    A rerun of one window replays only part of such a batch.  One row per
    batch: stored rows, distinct windows, and the first and last window.
    """
    tagged = raw.select("batch_id", windows.window_run_id("loaded_at").alias("job_run_id"))
    return (tagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("job_run_id").alias("windows"),
        F.min("job_run_id").alias("first_window"),
        F.max("job_run_id").alias("last_window"))
        .where(F.col("windows") > 1))


def error_type_trend(validated: DataFrame) -> DataFrame:
    """Per UTC day of load and error type: rejected rows carrying it and their share of the day's rows.

    Shows whether a defect is growing before it fills quarantine.  A row with
    two errors of different types counts once for each type.
    """
    day = F.to_date("loaded_at").alias("day")
    totals = validated.groupBy(day).agg(F.count(F.lit(1)).alias("day_rows"))
    types = (validated.where(~F.col("ok"))
             .select(day, F.explode(F.array_distinct(F.transform("errors", lambda e: e["type"])))
                     .alias("error_type"))
             .groupBy("day", "error_type").agg(F.count(F.lit(1)).alias("rows")))
    return types.join(totals, "day").select(
        "day", "error_type", F.col("rows").cast("bigint"), (F.col("rows") / F.col("day_rows")).alias("share"))
