"""Strict parsing and contract validation against a plain-Python oracle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators import validation as V
from sluice.queries import reports
from sluice.sources import tables

import python_oracle as ref

# Payloads made up for the test, covering the parser's and the contract's edges.
EDGE_PAYLOADS = [
    '{"id": 1, "event_type": "event_one", "event_ts": "2026-06-05T11:50:00+00:00", "message": "hello world"}',
    '{"id": 1, "event_type": "e", "event_ts": "t", "message": "m", "user_id": 7}',
    '{"id": 1, "event_type": "e", "event_ts": "t", "message": null}',
    '{"id": 1, "event_type": "e", "message": "m"}',
    '{"id": 1, "event_ts": "t", "message": "m", "type": "e"}',
    '{"id": "5", "event_type": "e", "event_ts": "t", "message": "m"}',
    '{"id": 5.0, "event_type": "e", "event_ts": "t", "message": "m"}',
    '{"id": 1e2, "event_type": "e", "event_ts": "t", "message": "m"}',
    '{"id": true, "event_type": "e", "event_ts": "t", "message": "m"}',
    '{"id": null, "event_type": "e", "event_ts": "t", "message": "m"}',
    '{"ID": 1, "event_type": "e", "event_ts": "t", "message": "m"}',
    '{"id": 9223372036854775807, "event_type": "e", "event_ts": "t", "message": "m"}',
    '{"id": 9223372036854775808, "event_type": "e", "event_ts": "t", "message": "m"}',
    '{"id": -9223372036854775808, "event_type": "e", "event_ts": "t", "message": "m"}',
    '{"id": -0, "event_type": "e", "event_ts": "t", "message": "m"}',
    '{"id": 1, "event_type": 7, "event_ts": "t", "message": "m"}',
    '{"id": 1, "event_type": "e", "event_ts": "t", "message": ["m"]}',
    '{}', '[{"id": 1}]', 'null', '7', '"text"', '', '   ', "{'id': 1}",
    '{"id": 1,}', '{"id": 1} junk', '{"id": 1}{"id": 2}', '{"id": 1}]', '{"id": 1}}', '{"id": 1}, 2',
    '1] [2', '{"id": 1, "id": 2}', '{"a": {"b": 1, "b": 2}}', '{"score": NaN}', '{"score": Infinity}',
    '{"id": 01}', '{"a": "\\x"}', '{"a": "tab\there"}', '﻿{"a": 1}', '{"a": 1}\x0b', ' {"a": 1} \n',
    '{"id": 1, "event_type": "é", "event_ts": "t", "message": "\\u00e9\\ud83d\\ude00"}',
    '{"id": 1, "event_type": "e", "event_ts": "t", "message": "m", "zeta": 1, "Alpha": 2, "beta": null}',
    '{"id": 1.5e400, "event_type": "e", "event_ts": "t", "message": "m"}',
    '{"id"  :  1 , "event_type":"e","event_ts":"t","message":"m"}',
]


def _spark_results(spark, payloads, contract=V.EVENTS_V1):
    df = spark.createDataFrame([(p,) for p in payloads], "data string")
    rows = V.validate(df, contract).select(
        "data", "parse_ok", "is_object", "ok", "errors", "error_count", "extra_keys").collect()
    return {r["data"]: r for r in rows}


def _check(spark, payloads, contract_rows=ref.EVENTS_V1, contract=V.EVENTS_V1):
    got = _spark_results(spark, payloads, contract)
    for text in payloads:
        ok, errors, extra = ref.validate(text, contract_rows)
        parsed, is_obj, _ = ref.parse(text)
        row = got[text]
        assert row["parse_ok"] == parsed, text
        assert row["is_object"] == (is_obj if parsed else None), text
        assert row["ok"] == ok, text
        assert [(e["type"], e["loc"]) for e in row["errors"]] == errors, text
        assert row["error_count"] == len(errors), text
        assert list(row["extra_keys"]) == extra, text


def test_edge_payloads_match_python(spark):
    _check(spark, EDGE_PAYLOADS)


def test_edge_payloads_under_relaxed_contract(spark):
    contract = V.Contract("events_v2", (
        V.Field("id", "integer"), V.Field("event_type", "string"), V.Field("event_ts", "string"),
        V.Field("message", "string", nullable=True), V.Field("user_id", "integer", required=False, nullable=True)))
    _check(spark, EDGE_PAYLOADS, ref.EVENTS_V2, contract)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_payloads_match_python(spark, data_root, folder):
    raw = tables.raw_events(spark, f"{data_root}/{folder}")
    payloads = [r["data"] for r in raw.select("data").distinct().collect()]
    _check(spark, payloads)


def test_contract_from_table_equals_builtin(spark, sf001):
    contract = V.contract_from_table(tables.event_contracts(spark, sf001), "events_v1")
    assert contract.fields == V.EVENTS_V1.fields
    v2 = V.contract_from_table(tables.event_contracts(spark, sf001), "events_v2")
    assert [f.name for f in v2.fields] == ["id", "event_type", "event_ts", "message", "user_id"]
    assert v2.fields[3].nullable and not v2.fields[4].required


def test_validation_errors_json_names_fields(spark, sf001):
    out = reports.validation_errors(spark, sf001)
    bad = out.where(F.col("validation_errors").contains('"loc":"event_ts"')).limit(1).collect()
    assert bad and bad[0]["error_count"] >= 1
    assert out.where(F.col("error_count") < 1).count() == 0


def test_every_row_gets_one_side(spark, odd):
    routed = reports.route_rows(spark, odd)
    raw = tables.raw_events(spark, odd)
    assert routed.count() == raw.count()
    assert routed.where(F.col("side").isNull()).count() == 0


def test_spread_leaves_many_split_scans_alone(spark):
    parallelism = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=parallelism * 2)
    assert tables.spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    spread = tables.spread(narrow)
    assert spread.rdd.getNumPartitions() == parallelism
    assert sorted(r[0] for r in spread.collect()) == list(range(1000))


def test_contract_errors_are_clear(spark, sf001):
    with pytest.raises(ValueError, match="not found"):
        V.contract_from_table(tables.event_contracts(spark, sf001), "no_such_contract")
    with pytest.raises(ValueError, match="unsupported json_type"):
        V.Field("x", "number")
