"""The three chained streaming queries and the running status counts.

* bronze: a binary-file stream of the landing folder (declared schema, ``*.pdf`` glob). Each
  micro-batch is decoded once; readable documents are committed to bronze and the others to the
  error table.
* silver: bronze batches, parsed statelessly.
* gold: silver batches, reconciled. The policy register is reread for every batch. Duplicates are
  judged against all earlier batches (``seen_keys``) and against earlier rows of the same batch.

Silver and gold follow the commits of the layer before: a micro-batch takes whole batches of it,
in order and no more than a given number, so a large backlog is worked off in steps. Every batch
is committed under its own number, and one that runs again after a crash replaces itself. So each
row lands exactly once across stops and restarts, and a batch never flags itself.

With ``names``, tables of the catalog show each batch as soon as it is committed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docrecon.operators.dedup import flag_resubmissions
from docrecon.operators.ingest import extract_text, handle_errors
from docrecon.operators.policies import one_policy_per_key
from docrecon.operators.reconcile import hot_references, policies_fit_broadcast, reconcile_flagged
from docrecon.operators.silver import silver_claims
from docrecon.plans.batch import write_documents
from docrecon.plans.workspace import Workspace
from docrecon.schemas import BRONZE, GOLD, SILVER, STREAMED_GOLD, columns
from docrecon.sources import commits
from docrecon.sources.documents import read_documents
from docrecon.sources.fs import join, make_folder
from docrecon.sources.layers import read_parts, read_table, register_batch, write_table
from docrecon.streaming.seen_keys import earlier_keys, remember

# Late files (modification time older than files already seen) must still be taken,
# so the file source may not age files out.
MAX_FILE_AGE = "36500d"

# How many batches of the layer before one micro-batch takes at most.
BATCHES_PER_TRIGGER = 8


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def append_stream(df: DataFrame, path: str, checkpoint: str, *, available_now: bool = True,
                  name: str | None = None, partition_by: list[str] | None = None,
                  table_format: str = "parquet") -> StreamingQuery:
    """Append a stream to a table through a checkpoint (exactly once per row)."""
    writer = (df.writeStream.format(table_format).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now).start()


def read_layer_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A folder of Parquet files as a stream: every file's rows once, then new ones as they land."""
    return (spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).option("recursiveFileLookup", "true")
            .parquet(path))


def follow_table(spark: SparkSession, table: str, schema, checkpoint: str, process: Callable[[DataFrame, int], None], *,
                 available_now: bool = True, batches_per_trigger: int = BATCHES_PER_TRIGGER,
                 table_format: str = "parquet") -> StreamingQuery:
    """Call ``process`` with the rows of every batch committed to ``table``, whole batches at a time.

    The stream itself holds only the names of the commits.
    """
    log = (spark.readStream.schema("folder string").option("maxFileAge", MAX_FILE_AGE)
           .option("maxFilesPerTrigger", batches_per_trigger).text(commits.commit_log(table)))

    def take(names: DataFrame, batch_id: int) -> None:
        numbers = sorted({int(row.file_name) for row in names.select("file_name").collect()})
        process(read_parts(spark, commits.batches(table, numbers), schema, table_format), batch_id)

    writer = log.select("_metadata.file_name").writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def _show(spark: SparkSession, names: Mapping[str, str] | None, table: str, batch_id: int, folder: str) -> None:
    if names:
        register_batch(spark, names[table], batch_id, folder)


def start_bronze(spark: SparkSession, landing: str, ws: Workspace, *, available_now: bool = True,
                 max_files_per_trigger: int | None = None,
                 extractor: Callable[[DataFrame], DataFrame] = extract_text, on_error: str = "separate",
                 names: Mapping[str, str] | None = None, table_format: str = "parquet",
                 bundled: bool = False) -> StreamingQuery:
    """Landing folder, of single documents or of bundles (see ``read_documents``), to bronze and the error table.

    ``extractor`` adds ``raw_text`` and ``extract_error`` to the documents, and ``on_error``
    says what becomes of those with an error (see ``handle_errors``).
    """
    docs = read_documents(spark, landing, stream=True, max_files_per_trigger=max_files_per_trigger,
                          max_file_age=MAX_FILE_AGE, bundled=bundled)

    def process(batch: DataFrame, batch_id: int) -> None:
        written = write_documents(handle_errors(extractor(batch), on_error), ws, number=batch_id, table_format=table_format)
        for table, folder in written.items():
            _show(spark, names, table, batch_id, folder)

    writer = docs.writeStream.foreachBatch(process).option("checkpointLocation", ws.checkpoint("bronze"))
    return _trigger(writer, available_now).start()


def start_silver(spark: SparkSession, ws: Workspace, *, available_now: bool = True,
                 batches_per_trigger: int = BATCHES_PER_TRIGGER, names: Mapping[str, str] | None = None,
                 table_format: str = "parquet") -> StreamingQuery:
    """Start the silver query: bronze batches parsed as they are committed."""

    def process(bronze: DataFrame, batch_id: int) -> None:
        folder = write_table(silver_claims(bronze), ws.silver, number=batch_id, table_format=table_format)
        _show(spark, names, ws.silver, batch_id, folder)

    return follow_table(spark, ws.bronze, BRONZE, ws.checkpoint("silver"), process, available_now=available_now,
                        batches_per_trigger=batches_per_trigger, table_format=table_format)


def gold_batch_writer(spark: SparkSession, ws: Workspace, load_register: Callable[[], DataFrame], *,
                      names: Mapping[str, str] | None = None, table_format: str = "parquet",
                      **hot) -> Callable[[DataFrame, int], None]:
    """The function that reconciles the silver rows of one micro-batch into gold."""

    def process(batch: DataFrame, batch_id: int) -> None:
        register = load_register()
        flagged = flag_resubmissions(batch, earlier_keys(spark, ws, batch, batch_id, table_format))
        # There are no more policies than lines, and counting lines is cheaper.
        gold = (reconcile_flagged(flagged, one_policy_per_key(register), hot=hot_references(batch, **hot),
                                  broadcast=policies_fit_broadcast(register) or None)
                .select(*columns(GOLD), F.lit(batch_id).cast("long").alias("batch_id")))
        folder = write_table(gold, ws.gold, number=batch_id, table_format=table_format)
        remember(spark, ws, read_parts(spark, commits.batches(ws.gold, [batch_id]), STREAMED_GOLD, table_format), batch_id)
        _show(spark, names, ws.gold, batch_id, folder)

    return process


def start_gold(spark: SparkSession, ws: Workspace, load_register: Callable[[], DataFrame], *,
               available_now: bool = True, batches_per_trigger: int = BATCHES_PER_TRIGGER,
               table_format: str = "parquet", **options) -> StreamingQuery:
    """Start the gold query: silver batches reconciled as they are committed."""
    process = gold_batch_writer(spark, ws, load_register, table_format=table_format, **options)
    return follow_table(spark, ws.silver, SILVER, ws.checkpoint("gold"), process, available_now=available_now,
                        batches_per_trigger=batches_per_trigger, table_format=table_format)


def start_status_counts(spark: SparkSession, ws: Workspace, *, available_now: bool = True) -> StreamingQuery:
    """Running counts per status over the streamed gold table (state kept in the checkpoint).

    A gold batch that ran again has written new files with a later processing time. Counts are
    kept for each attempt, and only the latest attempt of a batch is published.
    """
    gold = read_layer_stream(spark, make_folder(join(ws.gold, commits.BATCH_DATA)), STREAMED_GOLD)
    counts = gold.groupBy("batch_id", "processed_time", "claim_status").agg(F.count("*").alias("claims"))
    target = ws.table("status_counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("batch_id").agg(F.max("processed_time").alias("processed_time"))
        write_table(batch.join(latest, ["batch_id", "processed_time"])
                    .groupBy("claim_status").agg(F.sum("claims").alias("claims")), target)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", ws.checkpoint("status_counts")))
    return _trigger(writer, available_now).start()


def read_streamed_gold(spark: SparkSession, ws: Workspace, table_format: str = "parquet") -> DataFrame:
    """Snapshot of the streamed gold table, with ``batch_id``."""
    return read_table(spark, ws.gold, STREAMED_GOLD, table_format)


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for run-until-caught-up queries to finish, surfacing any failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
