"""The streaming deployment: three chained queries from landing folder to gold."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docrecon.operators.ingest import extract_text
from docrecon.plans.publish import PUBLISHED
from docrecon.plans.workspace import Workspace
from docrecon.schemas import with_batch
from docrecon.sources.fs import join
from docrecon.sources.layers import create_tables
from docrecon.streaming import layers


def claims_stream_run(spark: SparkSession, landing: str, ws: Workspace, load_register: Callable[[], DataFrame], *,
                      namespace: str = "claims", table_format: str = "parquet", available_now: bool = True,
                      max_files_per_trigger: int | None = None,
                      batches_per_trigger: int = layers.BATCHES_PER_TRIGGER,
                      extractor: Callable[[DataFrame], DataFrame] = extract_text, on_error: str = "separate",
                      bundled: bool = False,
                      **hot) -> list[StreamingQuery]:
    """Create the namespace and its tables if absent, then run bronze, silver and gold.

    With ``available_now`` every query processes what has landed and stops, so the
    three run one after another and each restart resumes from its checkpoint. With
    it off, the queries keep running and hand rows on through the tables.

    ``max_files_per_trigger`` bounds how many landed files one micro-batch of the bronze query
    takes, and ``batches_per_trigger`` how many batches of the layer before one of the others
    takes; neither changes a verdict. ``extractor``, ``on_error`` and ``bundled`` are those of ``start_bronze``.

    Every batch is readable by table name in ``namespace`` once it is committed, while the
    queries run. All tables are written in ``table_format``.
    """
    places = {"bronze": ws.bronze, "silver": ws.silver, "gold": ws.gold, "errors": ws.errors}
    create_tables(spark, namespace, join(ws.root, "named"),
                  {name: (with_batch(schema), ["batch_id"]) for name, (_, schema) in PUBLISHED.items()}, table_format)
    options = {"available_now": available_now, "table_format": table_format,
               "names": {places[layer]: f"{namespace}.{name}" for name, (layer, _) in PUBLISHED.items()}}

    def start(query: StreamingQuery) -> StreamingQuery:
        if available_now:
            layers.run_until_caught_up([query])
        return query

    return [
        start(layers.start_bronze(spark, landing, ws, max_files_per_trigger=max_files_per_trigger,
                                  extractor=extractor, on_error=on_error, bundled=bundled, **options)),
        start(layers.start_silver(spark, ws, batches_per_trigger=batches_per_trigger, **options)),
        start(layers.start_gold(spark, ws, load_register, batches_per_trigger=batches_per_trigger, **options, **hot)),
    ]
