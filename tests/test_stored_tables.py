"""Jobs that replace a stored table, and loads of payloads that landed twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerline.sources import envelopes, versions


def test_a_new_version_takes_the_place_of_the_old_one(spark, tmp_path):
    root = str(tmp_path / "table")
    versions.store_version(spark.range(5), root)
    versions.store_version(versions.read_current(spark, root).selectExpr("id + 10 as id"), root)
    assert sorted(r["id"] for r in versions.read_current(spark, root).collect()) == [10, 11, 12, 13, 14]


def test_a_failed_run_leaves_the_table(spark, tmp_path):
    root = str(tmp_path / "table")
    versions.store_version(spark.range(5), root)
    with pytest.raises(Exception, match="made to fail"):
        versions.store_version(versions.read_current(spark, root).select(
            F.raise_error(F.lit("made to fail")).cast("long").alias("id")), root)
    assert versions.read_current(spark, root).count() == 5


@pytest.mark.parametrize("rest", ["", " \n", "]", "] and more", "} x", ', {"data": {}}', "] , {"])
def test_nothing_may_follow_a_body(spark, rest):
    body = '{"data": {"transactions": [{"id": "a", "date": "2025-05-01"}]}}'
    landed = spark.createDataFrame([(1, "b", body + rest)], "payload_id long, budget_id string, body string").withColumn(
        "fetched_at", F.lit("2025-05-02").cast("timestamp"))
    reasons = [r["reason"] for r in envelopes.quarantine(landed).collect()]
    assert reasons == ([] if not rest.strip() else ["invalid_body"])


def test_bodies_are_parsed_before_any_shuffle(spark):
    body = '{"data": {"transactions": [{"id": "a", "date": "2025-05-01"}, {"id": null}]}}'
    landed = spark.createDataFrame([(1, "b", body), (1, "b", body), (2, "b", "cut {"), (2, "b", "cut {")],
                                   "payload_id long, budget_id string, body string").withColumn(
        "fetched_at", F.lit("2025-05-02").cast("timestamp"))
    assert envelopes.read_envelopes(landed).count() == 2
    assert sorted((r["payload_id"], r["reason"]) for r in envelopes.quarantine(landed).collect()) == [
        (1, "null_id"), (2, "invalid_body")]
    plan = envelopes.parse_items(landed)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
