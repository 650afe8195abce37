"""The intake as one batch job: documents and policies in; bronze, silver, gold and errors out.

Each layer is written anew (a rerun replaces its rows rather than doubling them, and results of
the run before stay readable) and the next layer reads the written table back. That cuts the lineage at every layer:
a lost executor costs at most the current layer's tasks, and later layers scan
compact Parquet instead of re-parsing text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrecon.functions.fields import APP, Grammar
from docrecon.operators.ingest import extract_text, handle_errors, intake_records
from docrecon.operators.policies import one_policy_per_key
from docrecon.operators.reconcile import reconcile_claims
from docrecon.operators.silver import silver_claims
from docrecon.operators.skew import HOT_KEY_LIMIT, HOT_KEY_MIN_ROWS
from docrecon.plans.workspace import Workspace
from docrecon.schemas import BRONZE, GOLD, INGEST_ERRORS, SILVER
from docrecon.sources import commits
from docrecon.sources.fs import join, subfolders
from docrecon.sources.layers import read_table, save_rows, write_table


# Bronze text is parsed next, which costs far more CPU per byte than scanning it;
# small row groups let that parse run on many tasks.
TEXT_ROW_GROUP_BYTES = 8 * 1024 * 1024


@dataclass
class Layers:
    bronze: DataFrame
    silver: DataFrame
    gold: DataFrame
    errors: DataFrame


def read_bronze(spark: SparkSession, ws: Workspace, table_format: str = "parquet") -> DataFrame:
    """The committed bronze rows."""
    return read_table(spark, ws.bronze, BRONZE, table_format)


def read_errors(spark: SparkSession, ws: Workspace, table_format: str = "parquet") -> DataFrame:
    """The committed error table."""
    return read_table(spark, ws.errors, INGEST_ERRORS, table_format)


def write_documents(extracted: DataFrame, ws: Workspace, *, number: int | None = None,
                    table_format: str = "parquet") -> dict[str, str]:
    """Commit the readable documents to bronze and the others to the error table, from one scan.

    With a ``number`` they are added as that batch, or else they replace both tables. Returns the
    data folder of each table (by its place) that has new rows.
    """
    last = commits.last_batch(ws.bronze)
    folder = commits.new_folder(ws.intake, -1, last) if number is None else commits.new_folder(ws.intake, number)
    save_rows(intake_records(extracted), folder, partition_by=["kind"], row_group_bytes=TEXT_ROW_GROUP_BYTES,
              table_format=table_format)
    present, written = subfolders(folder), {}
    # Streams follow bronze, so it is committed last.
    for table, kind in ((ws.errors, "kind=error"), (ws.bronze, "kind=bronze")):
        rows = join(folder, kind) if kind in present else None
        if number is None:
            commits.commit_merge(table, -1, last, rows)
        else:
            commits.commit_batch(table, number, rows)
        if rows:
            written[table] = rows
    return written


def write_bronze(spark: SparkSession, documents: DataFrame, ws: Workspace, extractor=extract_text,
                 on_error: str = "separate") -> DataFrame:
    """Extract text once, write bronze and the error table, and return bronze read back.

    Bytes are dropped before the write. ``on_error`` as in ``handle_errors``.
    """
    write_documents(handle_errors(extractor(documents), on_error), ws)
    return read_bronze(spark, ws)


def write_silver(spark: SparkSession, bronze: DataFrame, ws: Workspace, grammar: Grammar = APP) -> DataFrame:
    """Parse bronze, commit silver and return it read back."""
    write_table(silver_claims(bronze, grammar), ws.silver)
    return read_table(spark, ws.silver, SILVER)


def write_gold(spark: SparkSession, silver: DataFrame, register: DataFrame, ws: Workspace, *,
               as_of: dt.datetime | None = None, hot_limit: int = HOT_KEY_LIMIT,
               hot_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Reconcile silver against the register, commit gold and return it read back."""
    gold = reconcile_claims(silver, one_policy_per_key(register), as_of=as_of,
                            hot_limit=hot_limit, hot_min_rows=hot_min_rows)
    write_table(gold, ws.gold)
    return read_table(spark, ws.gold, GOLD)


def claims_batch_run(spark: SparkSession, documents: DataFrame, register: DataFrame, ws: Workspace, *,
                     as_of: dt.datetime | None = None, grammar: Grammar = APP, extractor=extract_text,
                     on_error: str = "separate", hot_limit: int = HOT_KEY_LIMIT, hot_min_rows: int = HOT_KEY_MIN_ROWS) -> Layers:
    """Run every layer; ``documents`` has the binary-file schema, ``register`` the register schema."""
    bronze = write_bronze(spark, documents, ws, extractor, on_error)
    silver = write_silver(spark, bronze, ws, grammar)
    gold = write_gold(spark, silver, register, ws, as_of=as_of, hot_limit=hot_limit, hot_min_rows=hot_min_rows)
    return Layers(bronze=bronze, silver=silver, gold=gold, errors=read_errors(spark, ws))


def processing_receipts(documents: DataFrame, layers: Layers) -> DataFrame:
    """One receipt per document: success, error, and for successes the verdict and key."""
    outcome = layers.gold.select("path", "claim_status", "reason_detail", "is_duplicate", "surrogate_key",
                                 F.lit(True).alias("_ok"))
    failed = layers.errors.select("path", F.col("extract_error").alias("_error"))
    return (documents.select("path").join(outcome, "path", "left").join(failed, "path", "left")
            .select("path", F.coalesce(F.col("_ok"), F.lit(False)).alias("success"),
                    F.when(F.col("_ok").isNull(), F.coalesce(F.col("_error"), F.lit("Document was not processed")))
                    .alias("error"),
                    "claim_status", "reason_detail", "is_duplicate", "surrogate_key"))
