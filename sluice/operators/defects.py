"""Exact-count sampling and defect injection, for testing pipelines on real rows.

Counts are exact and do not depend on how the input is split.

* :func:`exact_count_sample` ranks rows by a salted hash (ties broken by the
  row itself) with :func:`sluice.operators.landing.global_rank` and keeps
  the first ``k``.
* Defects pick records among gapless ids ``S+1..S+n`` without any shuffle:
  a salted affine permutation ``p -> (a*p + b) mod m`` (``a`` coprime with
  ``m``) is a bijection of the ``m`` candidate positions, so exactly the
  positions with ``perm < k`` are picked.  Each defect has its own salt, so
  picks are independent and one record can carry several defects.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.landing import global_rank, record_json

ALL = "ALL"
DEFECTS = ("null_message", "duplicate_id", "extra_user_id", "missing_event_ts", "rename_event_type")
USER_ID_RANGE = 10_000_000


def resolve_count(k: int | str, n: int) -> int:
    """``ALL`` means every candidate; ``k <= 0`` none; larger counts are clamped."""
    if isinstance(k, str):
        if k.upper() != ALL:
            raise ValueError(f"count must be an integer or {ALL!r}, not {k!r}")
        return n
    return max(0, min(int(k), n))


def _salt_int(salt: str, purpose: str) -> int:
    return int.from_bytes(hashlib.sha256(f"{purpose}:{salt}".encode()).digest()[:8], "big")


def affine_permutation(m: int, salt: str) -> tuple[int, int]:
    """(a, b) with gcd(a, m) = 1, derived from ``salt``."""
    if m <= 1:
        return 1, 0
    a = _salt_int(salt, "a") % m or 1
    while math.gcd(a, m) != 1:
        a = a % m + 1
    return a, _salt_int(salt, "b") % m


def picked(position: Column, m: int, k: int, salt: str) -> Column:
    """True for exactly ``k`` of the positions ``0..m-1``."""
    if k <= 0 or m <= 0:
        return F.lit(False)
    if k >= m:
        return position.between(0, m - 1)
    a, b = affine_permutation(m, salt)
    dec = "decimal(38,0)"
    perm = F.pmod(F.lit(a).cast(dec) * position.cast(dec) + F.lit(b).cast(dec), F.lit(m).cast(dec))
    return position.between(0, m - 1) & (perm < k)


def exact_count_sample(df: DataFrame, k: int | str, salt: str = "seed-1") -> DataFrame:
    """Exactly ``min(k, n)`` rows without replacement, the same for a salt however split."""
    if isinstance(k, str):
        resolve_count(k, 0)
        return df
    if k <= 0:
        return df.limit(0)
    cols = df.columns
    key = F.xxhash64(F.lit(salt), *[F.col(c) for c in cols]).alias("_h")
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in cols]
    keyed = df.withColumn("_h", key)
    return global_rank(keyed, order, "_r").where(F.col("_r") <= k).select(*cols)


def inject_defects(records: DataFrame, counts: dict[str, int | str], salt: str = "defects",
                   start_id: int = 0, n: int | None = None) -> DataFrame:
    """Serialize records with exact defect counts.

    ``records`` carry gapless ids ``start_id+1 .. start_id+n`` (as
    :func:`sluice.operators.landing.event_records` gives them), plus
    ``event_type``, ``event_ts`` and ``message``.  ``counts`` maps defect
    names to counts.  Returns ``id`` (the record's own id), ``data`` and one
    boolean column per defect.  ``duplicate_id`` never picks the record with
    the lowest id, whose id it copies.  ``extra_user_id`` values lie in
    1..10,000,000.
    """
    unknown = set(counts) - set(DEFECTS)
    if unknown:
        raise ValueError(f"unknown defects {sorted(unknown)}")
    if n is None:
        n = records.count()
    pos = F.col("id") - F.lit(start_id) - 1
    k = {d: resolve_count(counts.get(d, 0), n - 1 if d == "duplicate_id" else n) for d in DEFECTS}
    flags = {
        "null_message": picked(pos, n, k["null_message"], f"{salt}/null_message"),
        "duplicate_id": picked(pos - 1, n - 1, k["duplicate_id"], f"{salt}/duplicate_id"),
        "extra_user_id": picked(pos, n, k["extra_user_id"], f"{salt}/extra_user_id"),
        "missing_event_ts": picked(pos, n, k["missing_event_ts"], f"{salt}/missing_event_ts"),
        "rename_event_type": picked(pos, n, k["rename_event_type"], f"{salt}/rename_event_type"),
    }
    flagged = records.withColumns(flags)
    first_id = F.lit(start_id + 1).cast("bigint")
    user_id = F.pmod(F.xxhash64(F.lit(salt), F.col("id")), F.lit(USER_ID_RANGE)) + 1
    data = record_json(
        F.when(F.col("duplicate_id"), first_id).otherwise(F.col("id")),
        F.col("event_type"), F.col("event_ts"), F.col("message"),
        null_message=F.col("null_message"), missing_event_ts=F.col("missing_event_ts"),
        renamed=F.col("rename_event_type"),
        user_id=F.when(F.col("extra_user_id"), user_id))
    return flagged.select("id", data.alias("data"), *DEFECTS)
