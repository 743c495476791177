"""Statement workbooks (.xlsx): export per statement and read back.

A workbook is a zip of XML parts. Export writes one header-less sheet with
the five ledger columns (date, item, amount, note, category) in sheet order.
Reading takes the first sheet and returns positional cells, handling shared
and inline strings, phonetic runs, sparse cells, and both date systems.

Export runs per statement inside ``applyInArrow`` (a statement is one
workbook, so a group is bounded by a sheet), writing straight to the
target folder, which must be a folder every executor can write to.
Reading runs per file over ``binaryFile``.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import sys
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal
from urllib.parse import urlparse
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kakeibo.functions.text import statement_code

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_C, _V, _IS, _T, _R = ("{%s}%s" % (_NS["m"], tag) for tag in ("c", "v", "is", "t", "r"))
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)
_MICROSECOND = dt.timedelta(microseconds=1)
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))

_CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>
</Types>"""
_ROOT_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>
</Relationships>"""
_WORKBOOK = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets>
</workbook>"""
_WORKBOOK_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>
</Relationships>"""
# Style 1 is a date-time format (built-in 22), used for the date column.
_STYLES = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
<fills count="1"><fill><patternFill patternType="none"/></fill></fills>
<borders count="1"><border/></borders>
<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>
<cellXfs count="2"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/><xf numFmtId="22" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs>
</styleSheet>"""

_COLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _col_name(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = _COLS[r] + name
    return name


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# Characters that XML 1.0 cannot carry or changes are written as _xHHHH_, the format's own escape.
_UNSAFE = re.compile("[%s]" % "".join(map(chr, [*range(9), 11, 12, *range(13, 32), 0xFFFE, 0xFFFF])))
# Most texts hold none of these and stand in the file as they are.
_CHANGED = re.compile(_UNSAFE.pattern[:-1] + "_&<>]")


def _xml_text(s: str) -> str:
    if not _CHANGED.search(s):
        return s
    s = re.sub(r"_(?=x[0-9A-Fa-f]{4}_)", "_x005F_", s)
    return escape(_UNSAFE.sub(lambda m: f"_x{ord(m[0]):04X}_", s))


def _plain_text(s: str) -> str:
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), s) if "_x" in s else s


def _serial(ts: dt.datetime, epoch: dt.datetime) -> str:
    return repr((ts - epoch) // _MICROSECOND / 86_400_000_000)


def _moment(serial: str, epoch: dt.datetime) -> dt.datetime:
    """The time a date cell shows: to the microsecond, or to the millisecond where its text has too few digits for that."""
    step = 1 if sum(map(str.isdigit, serial)) > 15 else 1000
    return epoch + round(float(serial) * 86_400_000_000 / step) * step * _MICROSECOND


def _cell(ref: str, value, epoch: dt.datetime, shared: dict[str, int] | None) -> str:
    if value is None or value is pd.NaT or (isinstance(value, float) and pd.isna(value)):
        return f'<c r="{ref}"/>'
    if isinstance(value, dt.datetime):
        return f'<c r="{ref}" s="1"><v>{_serial(value.to_pydatetime() if isinstance(value, pd.Timestamp) else value, epoch)}</v></c>'
    if isinstance(value, (int, float, Decimal)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if shared is not None:
        return f'<c r="{ref}" t="s"><v>{shared.setdefault(str(value), len(shared))}</v></c>'
    text = _xml_text(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def workbook_bytes(rows: dict[int, tuple], shared_texts: bool = False, from_1904: bool = False) -> bytes:
    """An .xlsx with one sheet holding the rows by row number, no header. Nulls become empty cells, so a sheet keeps its width.

    Spreadsheet programs differ in two ways that can be chosen: texts stand in
    the cells or in a shared table, and dates count from 1900 or 1904.
    """
    lines = []
    shared: dict[str, int] | None = {} if shared_texts else None
    epoch = _EPOCH_1904 if from_1904 else _EPOCH_1900
    columns = [_col_name(c) for c in range(max(map(len, rows.values()), default=0))]
    for r_idx, row in sorted(rows.items()):
        cells = "".join([_cell(f"{c}{r_idx}", v, epoch, shared) for c, v in zip(columns, row)])
        lines.append(f'<row r="{r_idx}">{cells}</row>')
    sheet = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        + "".join(lines)
        + "</sheetData></worksheet>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK.replace("<sheets>", '<workbookPr date1904="1"/><sheets>') if from_1904 else _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/styles.xml", _STYLES)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if shared is not None:
            texts = "".join(f'<si><t xml:space="preserve">{_xml_text(x)}</t></si>' for x in shared)
            z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<sst xmlns="{_NS["m"]}">{texts}</sst>')
    return buf.getvalue()


def _text_of(node) -> str:
    """Text of a string item, skipping phonetic (rPh) runs."""
    parts = []
    for child in node:
        if child.tag == _T:
            parts.append(child.text or "")
        elif child.tag == _R:
            t = child.find("m:t", _NS)
            parts.append((t.text or "") if t is not None else "")
    return _plain_text("".join(parts))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in st.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[ymdhs]", code))
    out = set()
    xfs = st.find("m:cellXfs", _NS)
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


_FEW_DIGITS = re.compile(r"[-0-9.]{1,15}")


def read_workbook(data: bytes) -> tuple[int, dict[int, list]]:
    """(column count, cell values by row number) of the first sheet; rows the sheet does not hold are left out.

    Values are str, float (Decimal where a float is not exact), bool, datetime
    (date-styled numbers) or None.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append(_text_of(si))
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        pr = wb.find("m:workbookPr", _NS)
        epoch = _EPOCH_1904 if pr is not None and pr.get("date1904") in ("1", "true") else _EPOCH_1900
        date_styles = _date_styles(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: dict[int, dict[int, object]] = {}
    width = 0
    next_row = 1
    columns: dict[str, int] = {}
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        r_idx = int(row.get("r", next_row))
        next_row = r_idx + 1
        cells = rows[r_idx] = {}
        next_col = 0
        for c in row:
            if c.tag != _C:
                continue
            letters = c.get("r", "").rstrip("0123456789")
            if letters and letters not in columns:
                columns[letters] = _col_index(letters)
            col = columns[letters] if letters else next_col
            next_col = col + 1
            cells[col] = _value(c, shared, date_styles, epoch)
            width = max(width, next_col)
    return width, {i: [cells.get(c) for c in range(width)] for i, cells in rows.items()}


def _value(c: ET.Element, shared: list[str], date_styles: set[int], epoch: dt.datetime):
    """What a cell element holds; see ``read_workbook``."""
    kind = c.get("t", "n")
    wanted = _IS if kind == "inlineStr" else _V
    node = next((child for child in c if child.tag == wanted), None)
    if kind == "inlineStr":
        return _text_of(node) if node is not None else ""
    if node is None or node.text is None:
        return None
    text = node.text
    if kind == "s":
        return shared[int(text)]
    if kind in ("str", "e"):
        return text
    if kind == "b":
        return text == "1"
    num = float(text)
    if int(c.get("s", "0")) in date_styles:
        return _moment(text, epoch)
    # A float holds any 15 digits; beyond them, a decimal where it would lose some.
    return num if _FEW_DIGITS.fullmatch(text) or Decimal(repr(num)) == Decimal(text) else Decimal(text)


SHEET_CELLS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("date_cell", T.TimestampNTZType()),
        T.StructField("error", T.StringType()),
    ]
)


WORKBOOK_FILES = {"pathGlobFilter": "*.xlsx", "recursiveFileLookup": "true"}


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listed_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark lists files with two tasks per core. By default each path is a task, which takes longer than the listing."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Every .xlsx below ``path``, with its content."""
    with listed_in_few_tasks(spark):
        return spark.read.format("binaryFile").options(**WORKBOOK_FILES).load(path)


def _cell_text(value) -> str | None:
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return None if value is None else str(value)


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for account_id, file_name, received_at, content in zip(*batch.columns):
            error = None
            try:
                width, rows = read_workbook(content.as_py())
            except Exception as exc:  # damage can surface anywhere, and the other files have to load
                width, rows, error = None, {None: None}, type(exc).__name__
            n = len(rows)
            columns = [
                pa.array([account_id.as_py()] * n, pa.int64()),
                pa.array([file_name.as_py()] * n, pa.string()),
                pa.array([received_at.as_py()] * n, pa.timestamp("us")),
                pa.array(list(rows), pa.int64()),
                pa.array([width] * n, pa.int32()),
                pa.array([row and [_cell_text(v) for v in row] for row in rows.values()], pa.list_(pa.string())),
                pa.array([row[0] if row and isinstance(row[0], dt.datetime) else None for row in rows.values()], pa.timestamp("us")),
                pa.array([error] * n, pa.string()),
            ]
            yield pa.record_batch(columns, SHEET_CELLS.names)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """First-sheet cells of every .xlsx below ``path``; see ``decoded_workbooks``."""
    return decoded_workbooks(workbook_files(spark, path))


def decoded_workbooks(files: DataFrame) -> DataFrame:
    """First-sheet cells of the given files, one row per sheet row.

    ``account_id`` comes from an ``account_id=N`` folder and ``file_name``
    from the file name. ``received_at`` is the file's modification time, or the
    time in a folder ``received_at=2025-05-14T09.30.00``, which survives copying.
    Unreadable files yield one row with ``error`` set.
    """
    stated = F.regexp_replace(F.regexp_extract("path", r"received_at=([\dT.-]+)/", 1), r"T(\d+)\.(\d+)\.", "T$1:$2:")
    received = F.coalesce(stated.try_cast("timestamp_ntz"), F.col("modificationTime").cast("timestamp_ntz")).alias("received_at")
    # Taken from the path once per file, as a file has many rows.
    account_id = F.regexp_extract("path", r"account_id=(-?\d+)", 1).cast("long")
    file_name = F.substring_index("path", "/", -1)
    return files.select(account_id, file_name, received, "content").mapInArrow(_decode_files, SHEET_CELLS)


def sheet_rows(cells: DataFrame) -> DataFrame:
    """Workbook cells as delivered sheet rows, which :mod:`kakeibo.sources.statements` turns into the ledger.

    Columns are date, item, amount, note and category, in this order. An
    amount that is no number becomes null. Unreadable files have no rows; find
    them by the ``error`` of ``read_workbooks``.
    """
    cell = lambda i: F.get("cells", F.lit(i))
    return cells.filter(F.col("error").isNull()).select(
        "account_id",
        "file_name",
        "row_num",
        "date_cell",
        F.when(F.col("date_cell").isNull(), cell(0)).alias("date_text"),
        cell(1).alias("item"),
        cell(2).try_cast("decimal(18,2)").alias("amount"),
        cell(3).alias("note"),
        cell(4).alias("category"),
        "width",
        "received_at",
    )


def compare_with_ledger(cells: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sheet rows of exported workbooks beside the ledger rows they should hold, paired by position.

    One row per position: ``account_id, month_code, position``, both sides'
    values as ``workbook`` and ``ledger`` (null where a side has no row) and
    ``differs``.
    """
    key = ["account_id", "month_code"]
    place = lambda order: F.row_number().over(Window.partitionBy(*key).orderBy(order)).alias("position")
    cell = lambda i: F.get("cells", F.lit(i))
    date = F.coalesce(F.col("date_cell").cast("string"), cell(0)).alias("date")
    found = cells.filter(F.col("error").isNull()).withColumn("month_code", statement_code("file_name"))
    amount = F.coalesce(cell(2).try_cast("decimal(38,10)").cast("string"), cell(2))  # text that is no number stays as it is
    found = found.select(
        *key, place("row_num"), F.struct(date, cell(1).alias("item"), amount.alias("amount"), cell(3).alias("note"), cell(4).alias("category")).alias("workbook")
    )
    amount = F.col("amount").cast("decimal(38,10)").cast("string").alias("amount")
    want = ledger.select(*key, place("row_seq"), F.struct(F.col("txn_ts").cast("string").alias("date"), "item", amount, "note", "category").alias("ledger"))
    return found.join(want, [*key, "position"], "full").withColumn("differs", ~F.col("workbook").eqNullSafe(F.col("ledger")))


EXPORT_MANIFEST = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("month_code", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("total", T.DecimalType(28, 2)),
        T.StructField("path", T.StringType()),
    ]
)


def _publish(target: str, data: bytes) -> None:
    """Create ``target`` with ``data`` without ever replacing another file.

    The bytes go to a staging file of this attempt first and are then linked
    into place, so readers never see half a workbook. A retried task finds
    its own earlier file and accepts it when the bytes agree.
    """
    if os.path.exists(target):
        with open(target, "rb") as fh:
            if fh.read() == data:
                return
        raise FileExistsError(f"{target} exists with other content")
    staging = f"{target}.{uuid.uuid4().hex}.partial"
    with open(staging, "xb") as fh:
        fh.write(data)
    try:
        os.link(staging, target)
    except FileExistsError:
        with open(target, "rb") as fh:
            if fh.read() != data:
                raise
    finally:
        os.remove(staging)


def _exporter(root: str):
    def export(statement: pa.Table) -> pa.Table:
        statement = statement.sort_by("row_seq")
        account, code = statement["account_id"][0].as_py(), statement["month_code"][0].as_py()
        folder = os.path.join(root, f"account_id={account}")
        os.makedirs(folder, exist_ok=True)
        target = os.path.join(folder, f"{code}.xlsx")
        columns = [statement[name].to_pylist() for name in ("txn_ts", "item", "amount", "note", "category")]
        _publish(target, workbook_bytes(dict(enumerate(zip(*columns), start=1))))
        total = sum((a for a in columns[2] if a is not None), Decimal("0.00"))
        values = (account, code, len(statement), total, target)
        types = (pa.int64(), pa.string(), pa.int64(), pa.decimal128(28, 2), pa.string())
        return pa.table([pa.array([v], t) for v, t in zip(values, types)], EXPORT_MANIFEST.names)

    return export


def local_folder(root: str) -> str:
    """A folder path for plain file I/O: ``file:`` URIs become paths; other schemes are refused."""
    parsed = urlparse(root)
    if parsed.scheme in ("", "file"):
        return parsed.path if parsed.scheme else root
    raise ValueError(f"workbooks are written with file I/O; {root!r} is not a mounted folder")


def export_statement_workbooks(ledger: DataFrame, root: str) -> DataFrame:
    """Write one workbook per statement under ``root/account_id=N/<month_code>.xlsx``; return the manifest."""
    return ledger.groupBy("account_id", "month_code").applyInArrow(_exporter(local_folder(root)), EXPORT_MANIFEST)
