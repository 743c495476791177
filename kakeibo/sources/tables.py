"""Input tables and the session-level settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Delivered inputs, one Parquet dataset each under a tables folder.
SHEET_ROWS = "sheet_rows"
MEMORY_FILES = "memory_files"
REVIEW_ANSWERS = "review_answers"
SEARCH_REPLIES = "search_replies"
MODEL_REPLIES = "model_replies"
CONTEXT_LINES = "context_lines"
CATEGORY_LABELS = "category_labels"

SCHEMAS = {
    SHEET_ROWS: (
        "account_id bigint, file_name string, row_num bigint, date_cell timestamp_ntz, "
        "date_text string, item string, amount decimal(18,2), note string, category string, "
        "width int, received_at timestamp_ntz"
    ),
    MEMORY_FILES: "account_id bigint, version bigint, saved_at timestamp_ntz, body string",
    REVIEW_ANSWERS: (
        "account_id bigint, file_name string, row_num bigint, answer1 string, answer2 string, "
        "custom string, shown string, answered_at timestamp_ntz"
    ),
    SEARCH_REPLIES: "query string, status int, body string, fetched_at timestamp_ntz",
    MODEL_REPLIES: "kind string, subject string, status int, body string, received_at timestamp_ntz",
    CONTEXT_LINES: "account_id bigint, month_code string, line_no bigint, line string",
    CATEGORY_LABELS: "list_name string, ordinal int, label string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Timestamps are naive local times, so they are read as TIMESTAMP_NTZ and
    never shifted by the session time zone.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state, made active for ``checkpoint()``.

    It is the context's checkpoint folder, else ``spark.checkpoint.dir``. Only
    a local-mode session (one machine, no cluster) without either gets a
    scratch folder of its own; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="kakeibo-checkpoints-")
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; iterative and streaming jobs need a shared folder")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for a job's own state and outputs.

    Spark gives each session a folder of its own within the configured one for
    ``checkpoint()``. State has to outlive the session, so it lies beside them.
    """
    own = checkpoint_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(own.rstrip("/"))
    return os.path.join(root, "kakeibo", *parts)


def one_file_each(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by key, to be written as a file per key.

    Creating files takes long for few bytes, so the rows keep as many tasks as
    there are partitions instead of being gathered by size. They are dealt by a
    hash, as Spark leaves out a repartition by keys that already deal the rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(*keys))


def kept(df: DataFrame) -> DataFrame:
    """Write an intermediate table to a new shared folder and read it back.

    Columnar files take a small part of what ``checkpoint()`` writes for the
    same rows. As such files look small whatever they hold, joins with the
    table are told to shuffle instead of broadcasting it.
    """
    path = state_path(df.sparkSession, "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).hint("merge")
