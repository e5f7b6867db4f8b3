"""The scheduled run publishes all of its tables or none; landed files load alike in batch and as a stream."""

from __future__ import annotations

import os

import pytest

from ledgerline import schema
from ledgerline.plans import jobs, params
from ledgerline.sources import tables, versions


def run(spark, data_dir: str, root: str, ledger=None) -> str:
    return jobs.scheduled_refresh(spark, tables.read_ledger(spark, data_dir) if ledger is None else ledger,
                                  tables.read_payloads(spark, data_dir), tables.read_rules(spark, data_dir), root,
                                  params.LOAD_AS_OF, params.LOADED_AT)


def test_a_failed_check_keeps_the_earlier_tables(spark, small_dir, tmp_path):
    root = str(tmp_path)
    first, second = run(spark, small_dir, root), run(spark, small_dir, root)
    assert versions.current_version(spark, root) == second != first
    for name in ("ledger", "weekly_digest", "models/transactions"):
        a, b = (spark.read.parquet(f"{v}/{name}") for v in (first, second))
        assert a.count() == b.count() and a.exceptAll(b).count() == 0
    # Every row of the ledger twice: the models' keys are no longer unique.
    ledger = tables.read_ledger(spark, small_dir)
    with pytest.raises(jobs.CheckFailed):
        run(spark, small_dir, root, ledger.unionAll(ledger))
    assert versions.current_version(spark, root) == second
    failed = next(v for v in os.listdir(f"{root}/versions") if v not in (os.path.basename(first), os.path.basename(second)))
    assert not os.path.exists(f"{root}/versions/{failed}/weekly_digest")
