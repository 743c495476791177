"""Structured Streaming jobs: ingest, category totals, review answers, memory, categorization.

Each job reads a file stream, hands every micro-batch to ``foreachBatch``
and keeps its state in append-only :class:`BatchLog` tables under a state
folder. A batch recomputes only the statements, rows or accounts it
touched, from all their deliveries so far, and reads little else. So the order
of arrival inside a batch does not matter, a redelivered workbook replaces the
earlier one, and a replayed batch is skipped. Progress is checkpointed by Spark under the
same state folder; ``trigger(availableNow=True)`` processes what has landed
and stops, so a job can run on a schedule or continuously.

The views at the end read the newest batch per key, so the state always
reads as the batch result over everything processed.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kakeibo.operators import analytics as A
from kakeibo.operators import cascade as C
from kakeibo.operators import enrich as E
from kakeibo.operators import memory as M
from kakeibo.operators.learning import learn_categories
from kakeibo.sources import statements as S
from kakeibo.sources import workbooks as WB
from kakeibo.sources.tables import SCHEMAS, checkpoint_dir, kept, state_path, table_path
from kakeibo.streaming.batchlog import BatchLog, latest_by_key, shares_of, snapshot_latest

DELIVERIES = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("width", T.IntegerType()),
    ]
)
LEDGER_ROWS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("month_code", T.StringType()),
        T.StructField("row_seq", T.LongType()),
        T.StructField("txn_ts", T.TimestampNTZType()),
        T.StructField("item", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("note", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
REJECTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
UNREADABLE = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("error", T.StringType()),
    ]
)
FILES = "path string, modificationTime timestamp, length bigint, content binary"
STATEMENT_KEYS = T.StructType([T.StructField("account_id", T.LongType()), T.StructField("month_code", T.StringType())])
ACCOUNT_KEYS = T.StructType([T.StructField("account_id", T.LongType())])
SUMMARY = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("month_code", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total", T.DecimalType(28, 2)),
        T.StructField("n", T.LongType()),
        T.StructField("average", T.DoubleType()),
    ]
)
ROW_KEYS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("month_code", T.StringType()),
        T.StructField("row_seq", T.LongType()),
    ]
)
FINALS = T.StructType(
    list(ROW_KEYS.fields)
    + [
        T.StructField("final_category", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("reviewed", T.BooleanType()),
    ]
)
MEMORY = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("item", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("pos", T.LongType()),
    ]
)
CATEGORIZED = T.StructType(
    list(ROW_KEYS.fields)
    + [
        T.StructField("item", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("suggestion", T.StringType()),
        T.StructField("matched_item", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("final_category", T.StringType()),
        T.StructField("reviewed", T.BooleanType()),
    ]
)


def table_stream_path(tables_dir: str, name: str) -> str:
    """A file-stream path for one table of a tables folder.

    A table stored as a folder of files streams file by file; a single file
    is matched by a glob that names only it.
    """
    path = table_path(tables_dir, name)
    if os.path.isdir(path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def state_root_for(spark: SparkSession, job: str, source: str) -> str:
    """The default state folder of a job reading ``source``, below the checkpoint folder."""
    key = hashlib.sha256(source.encode("utf-8")).hexdigest()[:16]
    return state_path(spark, "streams", job, key)


def _run(stream: DataFrame, handler, state_root: str) -> None:
    checkpoint_dir(stream.sparkSession)
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _read_stream(spark: SparkSession, source: str, table: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


# -- ingest -----------------------------------------------------------------------------------


class IngestState:
    """Delivery markers, current ledger rows and quarantined rows, per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.deliveries = BatchLog(spark, root, "deliveries", DELIVERIES)
        self.rows = BatchLog(spark, root, "ledger_rows", LEDGER_ROWS)
        self.rejects = BatchLog(spark, root, "quarantine", REJECTS)

    def ingest(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch; returns its deliveries."""
        deliveries = batch.select("account_id", "file_name", "received_at", "width").distinct()
        current = S.current_rows(batch)
        self.rows.append(S.ledger_rows(current), batch_id)
        rejects = current.withColumn("reason", S.reject_reason()).filter(F.col("reason").isNotNull())
        self.rejects.append(rejects, batch_id)
        self.deliveries.append(deliveries, batch_id)
        if self.rows.snapshot_due():
            self.rows.snapshot(self._current(self.rows, "row_seq"))
        if self.rejects.snapshot_due():
            self.rejects.snapshot(self._current(self.rejects, "row_num"))
        if self.deliveries.snapshot_due():
            self.deliveries.snapshot(self.deliveries.read())
        return deliveries

    def _current(self, log: BatchLog, row: str, shares: list[int] | None = None) -> DataFrame:
        """The log's rows that come from the newest delivery of their workbook."""
        workbook = ["account_id", "file_name"]
        newest = self.deliveries.read(shares).groupBy(*workbook).agg(F.max("received_at").alias("received_at"))
        return log.read(shares).join(newest, [*workbook, "received_at"], "left_semi").dropDuplicates([*workbook, row])

    def ledger_rows(self, shares: list[int] | None = None) -> DataFrame:
        """Current ledger rows with file_name and received_at: newest delivery per workbook."""
        return self._current(self.rows, "row_seq", shares).drop("batch").select(*LEDGER_ROWS.names)

    def ledger(self, shares: list[int] | None = None) -> DataFrame:
        return self.ledger_rows(shares).select(*S.LEDGER_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._current(self.rejects, "row_num").drop("batch")


def ingest_statements_stream(spark: SparkSession, source: str, state_root: str, max_files: int | None = None) -> DataFrame:
    """Ingest sheet-row deliveries as they land; returns the current ledger."""
    state = IngestState(spark, state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.ingest(batch, batch_id)

    _run(_read_stream(spark, source, "sheet_rows", max_files), handle, state_root)
    return state.ledger()


class WorkbookInbox(IngestState):
    """The ingest state of workbook files, and a report of those that could not be read.

    A damaged file holds no rows, so it never replaces a readable delivery.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.unreadable = BatchLog(spark, root, "unreadable", UNREADABLE)

    def take(self, files: DataFrame, batch_id: int) -> None:
        """Decode the files once, then store their rows, rejects and errors."""
        cells = kept(WB.decoded_workbooks(files))
        self.unreadable.append(cells.filter("error is not null"), batch_id)
        if self.unreadable.snapshot_due():
            self.unreadable.snapshot(self.unreadable.read())
        self.ingest(WB.sheet_rows(cells), batch_id)


def load_workbooks(spark: SparkSession, folder: str, state_root: str) -> WorkbookInbox:
    """Read all workbooks below ``folder`` at once. A run that was stopped continues under the same state folder."""
    inbox = WorkbookInbox(spark, state_root)
    if not inbox.deliveries.has_batch(0):
        inbox.take(WB.workbook_files(spark, folder), 0)
    return inbox


def workbook_stream(spark: SparkSession, folder: str, state_root: str, max_files: int | None = None) -> WorkbookInbox:
    """Read workbooks as they land below ``folder``, however old their files are."""
    inbox = WorkbookInbox(spark, state_root)
    reader = spark.readStream.format("binaryFile").schema(FILES).options(**WB.WORKBOOK_FILES).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    with WB.listed_in_few_tasks(spark):  # every batch lists its files anew
        _run(reader.load(folder), inbox.take, state_root)
    return inbox


# -- category totals ----------------------------------------------------------------------------


def category_summary_stream(spark: SparkSession, source: str, state_root: str, max_files: int | None = None) -> DataFrame:
    """Per-statement category totals kept current as deliveries land, redeliveries retracting."""
    state = IngestState(spark, state_root)
    summary = BatchLog(spark, state_root, "category_summary", SUMMARY)
    touched_log = BatchLog(spark, state_root, "category_summary_touched", STATEMENT_KEYS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        deliveries = state.ingest(batch, batch_id)
        touched = deliveries.select("account_id", S.statement_code("file_name").alias("month_code")).distinct().checkpoint()
        led = state.ledger(shares_of(touched)).join(touched, ["account_id", "month_code"], "left_semi")
        summary.append(A.category_summary(led), batch_id)
        touched_log.append(touched, batch_id)
        snapshot_latest(summary, touched_log, S.STATEMENT)

    _run(_read_stream(spark, source, "sheet_rows", max_files), handle, state_root)
    return latest_by_key(summary, touched_log, S.STATEMENT)


# -- review answers -----------------------------------------------------------------------------


def review_answers_stream(
    spark: SparkSession,
    source: str,
    state_root: str,
    suggested: DataFrame,
    search_replies: DataFrame,
    model_replies: DataFrame,
    max_files: int | None = None,
) -> DataFrame:
    """Final categories kept current as reviewer answers arrive; later answers replace earlier ones.

    ``suggested``: the fixed-snapshot suggestions with ``file_name``.
    """
    answers_schema = T.StructType(
        [
            T.StructField("account_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("row_num", T.LongType()),
            T.StructField("answer1", T.StringType()),
            T.StructField("answer2", T.StringType()),
            T.StructField("custom", T.StringType()),
            T.StructField("shown", T.StringType()),
            T.StructField("answered_at", T.TimestampNTZType()),
        ]
    )
    answers = BatchLog(spark, state_root, "answers", answers_schema)
    finals = BatchLog(spark, state_root, "finals", FINALS)
    touched_log = BatchLog(spark, state_root, "finals_touched", ROW_KEYS)
    sugg = kept(suggested)

    answered_row = ["account_id", "file_name", "row_num"]

    def decide(rows: DataFrame, keys: DataFrame, shares: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
        """Those of the rows that the keys name, and their decisions by the latest of all answers stored."""
        latest = C.classify_answer(answers.read(shares).drop("batch").join(keys, answered_row, "left_semi"))
        rows = rows.join(keys.withColumnRenamed("row_num", "row_seq"), ["account_id", "file_name", "row_seq"], "left_semi")
        rows = kept(rows)
        evidence = E.classify_with_evidence(E.search_items(C.rejected_items(rows, latest), search_replies), model_replies)
        return rows, C.apply_reviews(rows, latest, evidence)

    def handle(batch: DataFrame, batch_id: int) -> None:
        answers.append(batch, batch_id)
        rows, decided = decide(sugg, batch.select(*answered_row).distinct(), shares_of(batch))
        finals.append(decided, batch_id)
        touched_log.append(rows.select(*C.ROW_KEY), batch_id)
        if answers.snapshot_due():
            answers.snapshot(answers.read())
        snapshot_latest(finals, touched_log, C.ROW_KEY)

    _run(_read_stream(spark, source, "review_answers", max_files), handle, state_root)
    current = latest_by_key(finals, touched_log, C.ROW_KEY)
    # An answer can land before its row does. It is applied as soon as a run knows the row.
    waiting = sugg.join(touched_log.read().select(*C.ROW_KEY).distinct(), C.ROW_KEY, "left_anti")
    current = current.unionByName(decide(waiting, answers.read().select(*answered_row).distinct())[1])
    unanswered = sugg.join(current, C.ROW_KEY, "left_anti").select(
        *C.ROW_KEY,
        F.col("suggestion").alias("final_category"),
        F.lit("none").alias("source"),
        F.lit(False).alias("reviewed"),
    )
    return current.unionByName(unanswered)


# -- memory -----------------------------------------------------------------------------------


def memory_stream(
    spark: SparkSession, source: str, state_root: str, initial_memory: DataFrame, max_files: int | None = None
) -> DataFrame:
    """Each account's memory carried across statements in arrival order; one version per batch.

    In arrival order a batch's new workbooks come after everything an account
    had, so their decisions fold into the account's newest stored version.
    An account whose batch redelivers a workbook, or lands something older
    than what was processed, is recomputed from its initial memory and the
    decisions of all its current deliveries, which withdraws the decisions
    of the superseded delivery exactly.
    """
    state = IngestState(spark, state_root)
    versions = BatchLog(spark, state_root, "memory", MEMORY)
    touched_log = BatchLog(spark, state_root, "memory_touched", ACCOUNT_KEYS)
    init = initial_memory.checkpoint()

    def handle(batch: DataFrame, batch_id: int) -> None:
        shares = shares_of(batch)
        seen = state.deliveries.read(shares).filter(F.col("batch") < batch_id).drop("batch").checkpoint()
        deliveries = state.ingest(batch, batch_id).checkpoint()
        accounts = deliveries.select("account_id").distinct()
        current = state.ledger_rows(shares)
        if seen.isEmpty():
            # Only new accounts: every one starts from its initial memory.
            scope = current.join(accounts, "account_id", "left_semi")
            start = init.join(accounts, "account_id", "left_semi")
        else:
            full, incremental = _full_and_incremental(deliveries, seen)
            new_workbooks = deliveries.join(incremental, "account_id", "left_semi").select("account_id", "file_name").distinct()
            scope = current.join(full, "account_id", "left_semi").unionByName(
                current.join(new_workbooks, ["account_id", "file_name"], "left_semi")
            )
            start = _starting_memory(versions, touched_log, shares, init, full, incremental)
        decisions = scope.filter(
            F.col("item").isNotNull() & F.col("category").isNotNull() & (F.col("category") != "")
        ).select("account_id", "item", "category", F.struct("received_at", "month_code", "row_seq").alias("ord"))
        versions.append(M.upsert_memory(start, decisions), batch_id)
        touched_log.append(accounts, batch_id)
        snapshot_latest(versions, touched_log, ["account_id"])

    _run(_read_stream(spark, source, "sheet_rows", max_files), handle, state_root)
    return latest_by_key(versions, touched_log, ["account_id"])


def _starting_memory(
    versions: BatchLog, touched_log: BatchLog, shares: list[int], initial: DataFrame, full: DataFrame, incremental: DataFrame
) -> DataFrame:
    """Memory to start from: the newest stored version for continuing accounts, the initial one otherwise."""
    stored = latest_by_key(versions, touched_log, ["account_id"], shares).withColumnRenamed("pos", "first_pos")
    continuing = stored.join(incremental, "account_id", "left_semi")
    never_stored = incremental.join(stored.select("account_id").distinct(), "account_id", "left_anti")
    fresh = initial.join(full.unionByName(never_stored), "account_id", "left_semi")
    return continuing.unionByName(fresh.select(*continuing.columns))


def _full_and_incremental(deliveries: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch's accounts: re-run in full (redelivery or early landing) or continue incrementally."""
    accounts = deliveries.select("account_id").distinct()
    redelivered = deliveries.join(seen.select("account_id", "file_name"), ["account_id", "file_name"], "left_semi")
    landed_early = (
        deliveries.groupBy("account_id")
        .agg(F.min("received_at").alias("_first"))
        .join(seen.groupBy("account_id").agg(F.max("received_at").alias("_last")), "account_id")
        .filter(F.col("_first") <= F.col("_last"))
    )
    full = redelivered.select("account_id").unionByName(landed_early.select("account_id")).distinct().checkpoint()
    incremental = accounts.join(full, "account_id", "left_anti").checkpoint()
    return full, incremental


# -- categorization -----------------------------------------------------------------------------


def categorize_stream(
    spark: SparkSession,
    source: str,
    state_root: str,
    initial_memory: DataFrame,
    answers: DataFrame,
    search_replies: DataFrame,
    model_replies: DataFrame,
    max_files: int | None = None,
) -> DataFrame:
    """Categorize statements as they arrive, in arrival order, with the memory left by earlier ones.

    Arrival order puts a batch's new statements after everything an account
    already has, so in the common case a batch only categorizes its own
    statements, starting from the account's newest stored memory version.
    An account whose batch redelivers a workbook it already had, or lands
    something older than what was processed, is re-run from its initial
    memory over all its current statements: a redelivery moves its statement
    to the end and withdraws the old decisions. Both kinds of account go
    through one cascade run, since the cascade works per account.
    """
    state = IngestState(spark, state_root)
    results = BatchLog(spark, state_root, "categorized", CATEGORIZED)
    versions = BatchLog(spark, state_root, "memory", MEMORY)
    statements_log = BatchLog(spark, state_root, "statements_touched", STATEMENT_KEYS)
    accounts_log = BatchLog(spark, state_root, "accounts_touched", ACCOUNT_KEYS)
    init = kept(initial_memory)
    ans = kept(answers)

    def handle(batch: DataFrame, batch_id: int) -> None:
        shares = shares_of(batch)
        seen = state.deliveries.read(shares).filter(F.col("batch") < batch_id).drop("batch").checkpoint()
        deliveries = state.ingest(batch, batch_id).checkpoint()
        accounts = deliveries.select("account_id").distinct()
        current = state.ledger_rows(shares)
        if seen.isEmpty():
            # Only new accounts: every one starts from its initial memory.
            full = accounts
            incremental = accounts.limit(0)
            rows_scope = current.join(accounts, "account_id", "left_semi")
            start = init.join(accounts, "account_id", "left_semi")
        else:
            full, incremental = _full_and_incremental(deliveries, seen)
            new_workbooks = deliveries.join(incremental, "account_id", "left_semi").select("account_id", "file_name").distinct()
            rows_scope = current.join(full, "account_id", "left_semi").unionByName(
                current.join(new_workbooks, ["account_id", "file_name"], "left_semi")
            )
            start = _starting_memory(versions, accounts_log, shares, init, full, incremental)

        # Four branches below read the pending rows; keep one copy.
        pend = kept(C.pending_rows(rows_scope).select(*C.ROW_KEY, "item", "file_name", "received_at"))
        joined = C.answers_for_rows(pend, ans)
        rejected = C.rejected_items(pend, ans)
        evidence = E.classify_with_evidence(E.search_items(rejected, search_replies), model_replies)
        labels = E.label_items(pend.filter(F.col("item").isNotNull()), model_replies)
        rows = (
            joined.join(C.for_accounts(pend, evidence.select("item", F.col("category").alias("_evidence"))), ["account_id", "item"], "left")
            .join(C.for_accounts(pend, labels.select("item", F.col("label").alias("_label"), F.col("error").alias("_error"))), ["account_id", "item"], "left")
            .withColumn("ord", F.struct("received_at", "month_code", "row_seq"))
        )
        result, memory = learn_categories(rows, start)
        # Statements this batch decides: every statement of a re-run account, the new ones otherwise.
        all_deliveries = state.deliveries.read(shares).drop("batch")
        touched = (
            all_deliveries.join(full, "account_id", "left_semi")
            .unionByName(deliveries.join(incremental, "account_id", "left_semi").select(*all_deliveries.columns))
            .select("account_id", S.statement_code("file_name").alias("month_code"))
            .distinct()
        )
        results.append(result, batch_id)
        versions.append(memory.withColumnRenamed("first_pos", "pos"), batch_id)
        statements_log.append(touched, batch_id)
        accounts_log.append(accounts, batch_id)
        snapshot_latest(results, statements_log, S.STATEMENT)
        snapshot_latest(versions, accounts_log, ["account_id"])

    _run(_read_stream(spark, source, "sheet_rows", max_files), handle, state_root)
    return latest_by_key(results, statements_log, S.STATEMENT)
