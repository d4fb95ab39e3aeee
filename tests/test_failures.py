"""What remains after something goes wrong: failed commits, repeated keys, half-written snapshots, empty loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.operators.changes import update_from
from tableworks.plans import batches, loads, workflows
from tableworks.plans.batches import TableStore
from tableworks.sources.text import labelled_lines
from tableworks.spec import INVOICE
from tableworks.streaming import order_counts


def write_invoices(spark, folder, gross):
    rows = [(i, None, "a", 1, g, None) for i, g in enumerate(gross, 1)]
    spark.createDataFrame(rows, INVOICE.schema).write.parquet(f"{folder}/invoice.parquet")


def test_a_commit_that_cannot_be_recorded_changes_nothing(spark, tmp_path, monkeypatch):
    write_invoices(spark, tmp_path, [1, 2])
    store = workflows.open_store(spark, str(tmp_path), ["invoice"], "t_commit")

    def broken(*_):
        raise OSError("the disk is full")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_write_record", broken)
        outcome = store.run("delete", lambda b: b.delete("invoice", F.col("invoice_key") == 1))
    assert not outcome.committed and "the disk is full" in outcome.error
    assert store.table("invoice").count() == 2
    assert store.run("delete", lambda b: b.delete("invoice", F.col("invoice_key") == 2)).committed
    assert [r["invoice_key"] for r in TableStore.open(spark, store.root).table("invoice").collect()] == [1]


def test_a_commit_whose_record_is_stored_counts_although_the_write_reports_an_error(spark, tmp_path, monkeypatch):
    write_invoices(spark, tmp_path, [1, 2, 3])
    store = workflows.open_store(spark, str(tmp_path), ["invoice"], "t_commit_stored")
    write = TableStore._write_record

    def stored_then_error(self, path):
        write(self, path)
        raise OSError("the connection was reset")

    def keys(of):
        return sorted(r["invoice_key"] for r in of.table("invoice").collect())

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_write_record", stored_then_error)
        assert store.run("delete", lambda b: b.delete("invoice", F.col("invoice_key") == 1)).committed
    assert keys(store) == keys(TableStore.open(spark, store.root)) == [2, 3]
    assert store.run("delete", lambda b: b.delete("invoice", F.col("invoice_key") == 2)).committed
    assert keys(store) == keys(TableStore.open(spark, store.root)) == [3]


def test_a_record_taken_for_lost_never_counts_after_a_later_commit(spark, tmp_path, monkeypatch):
    write_invoices(spark, tmp_path, [1, 2, 3])
    store = workflows.open_store(spark, str(tmp_path), ["invoice"], "t_commit_late")
    write, late = TableStore._write_record, []

    def held_back(self, path):
        versions, serial = self.versions, self.serial
        late.append(lambda: write(TableStore(spark, self.root, versions, serial), path))
        raise OSError("no answer")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_write_record", held_back)
        assert not store.run("delete", lambda b: b.delete("invoice", F.col("invoice_key") == 1)).committed
    assert store.run("delete", lambda b: b.delete("invoice", F.col("invoice_key") == 2)).committed
    late[0]()  # the first record turns up only now
    assert sorted(r["invoice_key"] for r in TableStore.open(spark, store.root).table("invoice").collect()) == [1, 3]


def test_a_failed_export_is_reported_and_the_next_batch_runs(spark, tmp_path, monkeypatch):
    write_invoices(spark, tmp_path, [5, 7])
    reports = []
    monkeypatch.setattr(workflows, "write_report", lambda store: reports.append(batches.write_report(store)))
    calls = []

    def broken_once(df):
        calls.append(df)
        if len(calls) == 1:
            raise OSError("the export folder is full")
        return labelled_lines(df)

    monkeypatch.setattr(batches, "labelled_lines", broken_once)
    with pytest.warns(UserWarning, match="delete_top_gross was committed: export failed"):
        final = workflows.run_invoice_maintenance(spark, str(tmp_path), dt.date(1998, 1, 1))
    assert final.count() == 5
    outcomes = reports[0].orderBy("position").collect()
    assert [o["committed"] for o in outcomes] == [True, True, True]
    assert "the export folder is full" in outcomes[0]["error"] and outcomes[1]["error"] is None


def test_invoice_maintenance_reports_the_batch_that_overflows(spark, tmp_path, monkeypatch):
    write_invoices(spark, tmp_path, [1_500_000_000, 1_400_000_000, 10])
    reports = []
    monkeypatch.setattr(workflows, "write_report", lambda store: reports.append(batches.write_report(store)))
    with pytest.warns(UserWarning, match="double_then_promo was rolled back"):
        final = workflows.run_invoice_maintenance(spark, str(tmp_path), dt.date(1998, 1, 1))
    assert final.count() == 5
    outcomes = {r["batch_name"]: r for r in reports[0].collect()}
    assert [o["committed"] for o in outcomes.values()] == [True, True, False]
    assert "value does not fit column gross_amt" in outcomes["double_then_promo"]["error"]


def test_an_update_from_a_source_that_repeats_a_key_fails(spark, tmp_path):
    target = spark.createDataFrame([(1, 5), (2, 6)], "k long, n long")
    source = spark.createDataFrame([(1, 7), (1, 8), (None, 9), (None, 9)], "k long, v long")
    with pytest.raises(Exception, match="the source repeats the key 1"):
        update_from(target, source, ["k"], {"n": "v"}).collect()
    write_invoices(spark, tmp_path, [1, 2])
    store = workflows.open_store(spark, str(tmp_path), ["invoice"], "t_repeats")
    keyed = source.select(F.col("k").alias("invoice_key"), F.col("v").cast("int").alias("v"))
    outcome = store.run("update", lambda b: b.update_from("invoice", keyed, ["invoice_key"], {"gross_amt": "v"}))
    assert not outcome.committed and "the source repeats the key 1" in outcome.error
    assert sorted(r["gross_amt"] for r in store.table("invoice").collect()) == [1, 2]


def test_a_half_written_snapshot_is_ignored_and_written_again(spark, tmp_path):
    state = str(tmp_path)
    log = spark.createDataFrame([("A", 1, 0), ("B", 2, 1)], "customer_id string, order_count long, batch_id int")
    log.write.partitionBy("batch_id").parquet(f"{state}/counts_log")
    spark.createDataFrame([("A", 1)], "customer_id string, order_count long").write.parquet(f"{state}/snapshots/1-stopped")
    want = {("A", 1), ("B", 2)}
    assert set(map(tuple, order_counts.current_counts(spark, state).collect())) == want
    assert order_counts.compact_counts(spark, state, every=2) == 1
    assert order_counts.compact_counts(spark, state, every=2) is None
    assert set(map(tuple, order_counts.current_counts(spark, state).collect())) == want


def test_an_empty_raw_table_loads_as_an_empty_table(spark, tmp_path):
    write_invoices(spark, tmp_path, [])
    assert loads.run_load_invoices_validated(spark, str(tmp_path)).collect() == []


def test_quarantined_rows_keep_their_values_and_reasons(spark):
    raw = spark.createDataFrame([(1, None, "x" * 300, 1, 1, None), (2, None, "fine", 1, 1, None)], INVOICE.schema)
    accepted, quarantined = loads.load_validated(spark, raw, INVOICE, "t_quarantine")
    assert [r["invoice_key"] for r in accepted.collect()] == [2]
    (row,) = quarantined.collect()
    assert row["description_txt"] == "x" * 300 and row["reasons"]


def test_a_changed_column_type_is_read_back_with_its_values_and_declared(spark, tmp_path):
    write_invoices(spark, tmp_path, [1, 2_000_000_000, None])
    store = workflows.open_store(spark, str(tmp_path), ["invoice"], "t_type")
    assert store.change_type("invoice", "gross_amt", T.LongType()) == 0
    assert store.change_type("invoice", "gross_amt", T.ShortType()) == 1  # refused: nothing changes
    for of in (store, TableStore.open(spark, store.root)):
        assert of.versions["invoice"].spec.column("gross_amt").dtype == T.LongType()
        assert dict(of.table("invoice").dtypes)["gross_amt"] == "bigint"
        assert {r["gross_amt"] for r in of.table("invoice").collect()} == {1, 2_000_000_000, None}
    doubled = store.run("double", lambda b: b.update("invoice", {"gross_amt": F.col("gross_amt") * 2}))
    assert doubled.committed  # the doubled amount fits the new type only
    assert max(r["gross_amt"] or 0 for r in store.table("invoice").collect()) == 4_000_000_000
