"""Workbooks, memory files, sketches, the classifier and the forecast."""

from __future__ import annotations

import datetime as dt
import io
import json
import math
import os
import zipfile
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from kakeibo.operators import analytics as A
from kakeibo.operators import classifier as CL
from kakeibo.operators import sketches as SK
from kakeibo.plans import analytics as PA
from kakeibo.plans import memory as PM
from kakeibo.sources import memory_files as MF
from kakeibo.sources import workbooks as WB
from kakeibo.sources.memory_files import decode_memory_body
from kakeibo.sources.tables import read_table


def test_workbook_roundtrip(spark, sf001, scratch_dir):
    ledger = PA.ledger(spark, sf001)
    manifest = WB.export_statement_workbooks(ledger, os.path.join(scratch_dir, "out")).collect()
    totals = {(r.account_id, r.month_code): (r.n_rows, r.total) for r in PA.statement_totals(spark, sf001).collect()}
    assert {(m.account_id, m.month_code): (m.n_rows, m.total) for m in manifest} == totals
    back = WB.read_workbooks(spark, os.path.join(scratch_dir, "out")).filter(F.col("error").isNull()).collect()
    by_key = {}
    for r in back:
        code = r.file_name[: -len(".xlsx")]
        by_key[(r.account_id, code, r.row_num)] = r
    rows = ledger.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("account_id", "month_code").orderBy("row_seq"))
    ).collect()
    assert len(rows) == len(by_key)
    for row in rows:
        got = by_key[(row.account_id, row.month_code, row._pos)]
        assert got.width == 5
        cells = got.cells
        assert cells[1] == row.item
        assert (None if cells[2] is None else Decimal(cells[2])) == row.amount
        assert cells[3] == row.note
        assert cells[4] == row.category
        if row.txn_ts is None:
            assert got.date_cell is None
        else:
            assert got.date_cell == row.txn_ts


def _hand_workbook(date1904: bool) -> bytes:
    """A workbook written by hand: shared strings with a phonetic run, an inline string, a sparse row,
    a date-styled serial and a second sheet that must be ignored."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    wb = (
        f'<workbook {ns} {rel}><workbookPr date1904="{1 if date1904 else 0}"/>'
        '<sheets><sheet name="B" sheetId="2" r:id="rId9"/><sheet name="A" sheetId="1" r:id="rId8"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId9" Type="worksheet" Target="worksheets/first.xml"/>'
        '<Relationship Id="rId8" Type="worksheet" Target="/xl/worksheets/second.xml"/></Relationships>'
    )
    shared = (
        f'<sst {ns}><si><r><t>青空</t></r><r><t>ガス</t></r><rPh sb="0" eb="2"><t>アオゾラ</t></rPh></si>'
        "<si><t>Utilities</t></si></sst>"
    )
    styles = (
        f'<styleSheet {ns}><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy/mm/dd"/></numFmts>'
        '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>'
    )
    serial = 45791 - (1462 if date1904 else 0)
    first = (
        f'<worksheet {ns}><sheetData>'
        f'<row r="1"><c r="A1" s="1"><v>{serial}</v></c><c r="B1" t="s"><v>0</v></c><c r="C1"><v>9000</v></c>'
        '<c r="E1" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t>2025/05/16</t></is></c><c r="B3" t="inlineStr"><is><t>KIOSK</t></is></c>'
        '<c r="C3"><v>300.5</v></c></row>'
        "</sheetData></worksheet>"
    )
    second = f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/worksheets/first.xml", first)
        z.writestr("xl/worksheets/second.xml", second)
    return buf.getvalue()


def test_hand_written_workbooks():
    for date1904 in (False, True):
        width, rows = WB.read_workbook(_hand_workbook(date1904))
        assert width == 5
        assert rows[1] == [dt.datetime(2025, 5, 14), "青空ガス", 9000.0, None, "Utilities"]
        assert rows[3] == ["2025/05/16", "KIOSK", 300.5, None, None]
        assert set(rows) == {1, 3}


def test_corrupt_workbook_is_reported(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "account_id=7")
    os.makedirs(folder)
    with open(os.path.join(folder, "202501.xlsx"), "wb") as fh:
        fh.write(b"not a zip archive")  # deliberately broken file for the test
    with open(os.path.join(folder, "202502.xlsx"), "wb") as fh:
        fh.write(_hand_workbook(False))
    got = {r.file_name: r for r in WB.read_workbooks(spark, scratch_dir).filter(F.col("row_num").isNull() | (F.col("row_num") == 1)).collect()}
    assert got["202501.xlsx"].error == "BadZipFile"
    assert got["202502.xlsx"].account_id == 7 and got["202502.xlsx"].cells[1] == "青空ガス"


def test_read_memory_matches_python(spark, sf01):
    files = read_table(spark, sf01, "memory_files").collect()
    latest = {}
    for f in files:
        if f.account_id not in latest or f.version > latest[f.account_id].version:
            latest[f.account_id] = f
    want = set()
    for acc, f in latest.items():
        ok, keys, vals, pos = decode_memory_body(f.body)
        if ok:
            want |= {(acc, k, v, p) for k, v, p in zip(keys, vals, pos)}
    got = {(r.account_id, r.item, r.category, r.first_pos) for r in PM.read_memory(spark, sf01).collect()}
    assert got == want and len(want) > 0


def test_sketch_bounds(spark, sf01):
    ledger = PA.ledger(spark, sf01).cache()
    exact = {r.month_code: r.n for r in ledger.groupBy("month_code").agg(F.count_distinct("item").alias("n")).collect()}
    for r in SK.approx_distinct_merchants(ledger).collect():
        assert abs(r.n_items - exact[r.month_code]) <= 0.02 * exact[r.month_code]
    amounts = {}
    for r in ledger.filter("amount IS NOT NULL AND category IS NOT NULL").select("category", "amount").collect():
        amounts.setdefault(r.category, []).append(r.amount)
    for r in SK.approx_amount_quantiles(ledger).collect():
        vals = sorted(amounts[r.category])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    counts = {}
    for r in ledger.filter("item IS NOT NULL").select("item").collect():
        counts[r.item] = counts.get(r.item, 0) + 1
    total = sum(counts.values())
    got = {r.item: r.est_rows for r in SK.heavy_hitters(ledger).collect()}
    assert got == {i: c for i, c in counts.items() if c >= 0.01 * total}


def test_classifier_holdout_and_determinism(spark, sf01):
    ledger = PA.ledger(spark, sf01)
    labels = read_table(spark, sf01, "category_labels").filter("list_name = 'full'").select("label")
    report = CL.holdout_report(ledger, labels).collect()[0]
    assert report.accuracy >= 0.75 and report.accuracy >= report.baseline_accuracy + 0.3
    rows = CL.labelled_rows(ledger, labels)
    a = CL.predict(CL.train(rows), rows.limit(200)).select("predicted", "confidence").collect()
    b = CL.predict(CL.train(rows), rows.limit(200)).select("predicted", "confidence").collect()
    assert a == b


def test_workbook_keeps_odd_texts_and_long_amounts():
    """Control characters, line ends and look-alike escapes, made up for this test."""
    texts = ["a\r\nb", "bell\x07", "_x0041_", "<&>", " x "]
    amount = Decimal("1234567890123456.78")
    width, rows = WB.read_workbook(WB.workbook_bytes({i: (t, amount, None) for i, t in enumerate(texts, 1)}))
    assert width == 3 and [r[0] for r in rows.values()] == texts and {r[1] for r in rows.values()} == {amount}


def test_saved_memories_are_decoded_in_small_portions(monkeypatch):
    import pandas as pd

    from kakeibo.sources import memory_files as MF

    monkeypatch.setattr(MF, "_CHUNK", 50)
    bodies = [json.dumps({f"shop {k}": "Food" for k in range(20)}), "no json", "{}"] * 40
    frame = pd.DataFrame({"account_id": range(120), "version": 1, "body": bodies})
    portions = list(MF._decoded(iter([frame])))
    assert sum(map(len, portions)) == 800 and max(map(len, portions)) < 50 + 20
    first = portions[0].iloc[19]
    assert (first["account_id"], first["item"], first["category"], first["first_pos"]) == (0, "shop 19", "Food", 20)


def test_repeated_training_rows_are_counted_not_repeated(spark):
    rows = [("tea shop", "Food")] * 3 + [("tea bus", "Transit")] * 2 + [("bus", "Transit"), ("tea shop", "Transit")]
    model = CL.train(spark.createDataFrame(rows, "item string, category string"))
    bayes = model.stages[2]
    assert bayes.getWeightCol() == "n_rows"
    assert [round(x, 9) for x in bayes.pi] == [round(math.log((n + 0.1) / 7.2), 9) for n in (3, 4)]


def test_workbooks_in_many_folders_are_listed_in_few_tasks(spark, scratch_dir):
    for account in range(60):
        os.makedirs(os.path.join(scratch_dir, f"account_id={account}"))
        with open(os.path.join(scratch_dir, f"account_id={account}", "202501.xlsx"), "wb") as out:
            out.write(WB.workbook_bytes({1: ("2025/05/14", "shop", account, None)}))
    sc, group = spark.sparkContext, f"listing {scratch_dir}"
    sc.setJobGroup(group, "listing")
    try:
        cells = WB.read_workbooks(spark, scratch_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 2 * sc.defaultParallelism
    assert {(r.account_id, r.file_name, r.cells[2]) for r in cells.collect()} == {(a, "202501.xlsx", str(a)) for a in range(60)}


def test_paths_are_taken_apart_once_per_file(spark, scratch_dir):
    plan = WB.read_workbooks(spark, scratch_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("MapInArrow")


def test_statements_are_exported_without_pandas(spark, scratch_dir):
    rows = spark.sql("select 1L account_id, '202501' month_code, 2L row_seq, timestamp_ntz'2025-05-14 09:30:00' txn_ts, 'shop' item, 1.50BD amount, null note, '' category")
    made = WB.export_statement_workbooks(rows.withColumn("note", F.col("note").cast("string")), scratch_dir)
    assert "FlatMapGroupsInArrow" in made._jdf.queryExecution().optimizedPlan().toString()
    (row,) = made.collect()
    assert (row.n_rows, row.total) == (1, Decimal("1.50"))
    with open(row.path, "rb") as fh:
        assert WB.read_workbook(fh.read()) == (5, {1: [dt.datetime(2025, 5, 14, 9, 30), "shop", 1.5, None, ""]})
