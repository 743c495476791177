"""A categorizing run with a made-up model and search service, and workbooks that land one by one."""

from __future__ import annotations

import json
import os
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F
from kakeibo.sources import workbooks as WB
from kakeibo.streaming import jobs as J

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Service:
    """Notes each request in a file of its own, and fails for some."""

    def __init__(self, folder, reply):
        self.folder, self.reply = folder, reply
        os.makedirs(folder)

    def __call__(self, request):
        with open(os.path.join(self.folder, os.urandom(8).hex()), "w", encoding="utf-8") as out:
            out.write(request)
        return self.reply(request)

    def requests(self):
        return [open(os.path.join(self.folder, x), encoding="utf-8").read() for x in os.listdir(self.folder)]


def made_up_label(request):
    prompt = json.loads(request)["messages"][0]["content"]
    return (500, "{}") if "NO.1" in prompt.split("\n")[1] else (200, json.dumps({"choices": [{"message": {"content": "Made up"}}]}))


def made_up_result(request):
    return 200, json.dumps({"results": [{"content": "a shop"}]})


def workbook(folder, account, received, name, rows, part=1.0, **how):
    path = os.path.join(folder, f"account_id={account}", f"received_at=2025-0{received}-01T09.30.00")
    os.makedirs(path)
    data = WB.workbook_bytes(dict(enumerate(rows, 1)), **how)
    with open(os.path.join(path, name), "wb") as out:
        out.write(data[: int(len(data) * part)])


def test_damaged_workbooks_replace_nothing(spark, scratch_dir):
    folder, state = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "state")
    row = lambda item, amount: ("2025/05/14", item, amount, None)
    workbook(folder, 1, 1, "202501.xlsx", [row("old", 1)])
    workbook(folder, 1, 2, "202501.xlsx", [row("new", 2), row("more", 3)], shared_texts=True, from_1904=True)
    workbook(folder, 2, 1, "202501.xlsx", [row("b", 4)[:3]])
    items = lambda inbox: {(r.account_id, r.row_seq, r["item"], int(r.amount)) for r in inbox.ledger().collect()}
    assert items(J.workbook_stream(spark, folder, state, max_files=1)) == {(1, 1, "new", 2), (1, 2, "more", 3)}
    workbook(folder, 1, 3, "202501.xlsx", [row("lost", 5)], part=0.5)
    workbook(folder, 3, 1, "202502.xlsx", [row("c", 6)])
    inbox = J.workbook_stream(spark, folder, state, max_files=1)
    assert items(inbox) == {(1, 1, "new", 2), (1, 2, "more", 3), (3, 1, "c", 6)}
    assert [(r.account_id, r.file_name, str(r.received_at)) for r in inbox.unreadable.read().collect()] == [(1, "202501.xlsx", "2025-03-01 09:30:00")]
    assert [(r.account_id, r.reason) for r in inbox.quarantine().collect()] == [(2, "width")]
    assert items(J.load_workbooks(spark, folder, os.path.join(scratch_dir, "at-once"))) == items(inbox)


def test_any_damaged_byte_is_reported(spark, scratch_dir):
    good = WB.workbook_bytes({1: ("2025/05/14", "shop", 1, None)})
    files = [(f"/account_id=1/{k}.xlsx", bytes(good[:k]) + bytes([good[k] ^ 0xFF]) + bytes(good[k + 1 :])) for k in range(0, len(good), 7)]
    table = spark.createDataFrame([(p, bytearray(d)) for p, d in files], "path string, content binary").withColumn("modificationTime", F.current_timestamp())
    found = WB.decoded_workbooks(table).groupBy("file_name").agg(F.max("error").alias("error")).collect()
    assert len(found) == len(files) and len({r.error for r in found}) > 2
