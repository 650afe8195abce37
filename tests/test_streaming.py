import hashlib
import os

import pytest
from pyspark.sql import functions as F

from docrecon.operators.ingest import extract_pages_without
from docrecon.plans.batch import read_bronze, read_errors
from docrecon.plans.compaction import compact_claim_tables
from docrecon.plans.publish import table_rows
from docrecon.plans.workspace import Workspace
from docrecon.schemas import SILVER
from docrecon.sources.layers import read_table, write_table
from docrecon.streaming import layers, seen_keys
from docrecon.streaming.run import claims_stream_run
from forms import form, register


def namespace(ws):
    """A name of its own for the tables of each workspace."""
    return "claims_" + hashlib.sha256(ws.root.encode()).hexdigest()[:12]


def land(folder, name, text, mtime):
    target = os.path.join(folder, name)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "wb") as handle:
        handle.write(text if isinstance(text, bytes) else text.encode("utf-8"))
    os.utime(target, (mtime, mtime))


def test_duplicates_across_batches_and_restarts(spark, scratch):
    landing, ws = scratch + "/landing", Workspace(scratch + "/ws")
    reg = register(spark)

    def load():
        return reg
    land(landing, "intake/a/claim_1.pdf", form(), 1_770_000_000)
    land(landing, "intake/a/claim_2.pdf", form("POL-999", "Bruce Wayne"), 1_770_000_100)
    # Made-up unreadable bytes.
    land(landing, "intake/a/claim_3.pdf", b"%PDF-1.4\xff\xfe", 1_770_000_200)
    claims_stream_run(spark, landing, ws, load, namespace=namespace(ws))
    land(landing, "intake/b/claim_4.pdf", form(reason="again"), 1_770_000_300)
    land(landing, "intake/b/claim_5.pdf", form(reason="and again"), 1_770_000_400)
    claims_stream_run(spark, landing, ws, load, namespace=namespace(ws))
    claims_stream_run(spark, landing, ws, load, namespace=namespace(ws))
    gold = {r.path.rsplit("/", 1)[-1]: r for r in layers.read_streamed_gold(spark, ws).collect()}
    assert sorted(gold) == ["claim_1.pdf", "claim_2.pdf", "claim_4.pdf", "claim_5.pdf"]
    assert [gold[n].is_duplicate for n in sorted(gold)] == [False, False, True, True]
    assert gold["claim_1.pdf"].batch_id == 0 and gold["claim_4.pdf"].batch_id == 1
    assert read_errors(spark, ws).count() == 1
    assert read_bronze(spark, ws).count() == 4


def test_replayed_batch_does_not_flag_itself(spark, scratch):
    ws = Workspace(scratch + "/ws")
    reg = register(spark)
    silver_rows = spark.createDataFrame(
        [("p1", None, "k1", "POL-101", "John Smith", None, None, None)],
        "path string, ingested_time timestamp, surrogate_key string, reference_no string, claimant_name string, "
        "claim_date string, claim_amount decimal(18,2), claim_reason string")
    process = layers.gold_batch_writer(spark, ws, lambda: reg)
    process(silver_rows, 0)
    process(silver_rows, 0)
    rows = layers.read_streamed_gold(spark, ws).collect()
    assert len(rows) == 1 and rows[0].is_duplicate is False


def test_gold_batch_takes_few_jobs(spark, scratch):
    ws = Workspace(scratch + "/ws")
    reg = register(spark)
    rows = spark.createDataFrame([(f"p{i}", f"k{i // 2}") for i in range(40)], "path string, surrogate_key string")
    write_table(rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in SILVER]), ws.silver)
    process = layers.gold_batch_writer(spark, ws, lambda: reg)
    jobs = []
    for batch_id in range(2):
        spark.sparkContext.setJobGroup(f"{scratch}-{batch_id}", "one gold batch")
        process(read_table(spark, ws.silver, SILVER), batch_id)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}-{batch_id}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(jobs) <= 12, jobs
    flags = layers.read_streamed_gold(spark, ws).groupBy("batch_id").agg(F.count_if("is_duplicate").alias("n"))
    assert {r.batch_id: r.n for r in flags.collect()} == {0: 20, 1: 40}


def test_policy_change_between_batches(spark, scratch):
    from decimal import Decimal

    from forms import POLICY_ROWS

    landing, ws = scratch + "/landing", Workspace(scratch + "/ws")
    current = {"rows": POLICY_ROWS}

    def load():
        return register(spark, current["rows"])

    land(landing, "intake/a/c1.pdf", form("POL-777", "New Holder"), 1_770_000_000)
    claims_stream_run(spark, landing, ws, load, namespace=namespace(ws))
    current["rows"] = POLICY_ROWS + [(5, "POL-777", "New Holder", "Auto", "Active", Decimal("100.00"), None)]
    land(landing, "intake/b/c2.pdf", form("POL-777", "New Holder", date="2026-07-01"), 1_770_000_100)
    claims_stream_run(spark, landing, ws, load, namespace=namespace(ws))
    gold = {r.path.rsplit("/", 1)[-1]: r for r in layers.read_streamed_gold(spark, ws).collect()}
    assert gold["c1.pdf"].claim_status == "REJECTED - POLICY NOT FOUND"
    assert gold["c2.pdf"].claim_status == "REJECTED - COVERAGE EXCEEDED"


def test_one_file_batches_equal_one_batch(spark, scratch):
    texts = [form(), form("POL-102", "Sarah Connor"), form(reason="again"), form("POL-999"), form(reason="third")]
    results = []
    for label, per_trigger in (("single", None), ("files", 1)):
        landing, ws = f"{scratch}/{label}/landing", Workspace(f"{scratch}/{label}/ws")
        for i, text in enumerate(texts):
            land(landing, f"intake/x/c{i}.pdf", text, 1_770_000_000 + 60 * i)
        claims_stream_run(spark, landing, ws, lambda: register(spark), namespace=namespace(ws),
                          max_files_per_trigger=per_trigger)
        gold = layers.read_streamed_gold(spark, ws)
        results.append(sorted((r.path, r.claim_status, r.is_duplicate) for r in gold.collect()))
        assert gold.select("batch_id").distinct().count() == 1
    assert results[0] == results[1]
    assert [s for _, s, _ in results[0]].count("FLAGGED - DUPLICATE (UNDER REVIEW)") == 2


def test_replayed_gold_batch_counts_once_and_reads_by_name(spark, scratch):
    landing, ws = scratch + "/landing", Workspace(scratch + "/ws")
    for i in range(3):
        land(landing, f"intake/x/c{i}.pdf", form(reason=str(i)), 1_770_000_000 + 60 * i)
    load = lambda: register(spark)
    claims_stream_run(spark, landing, ws, load, namespace=namespace(ws))
    counts = []
    for _ in range(2):
        layers.run_until_caught_up([layers.start_status_counts(spark, ws)])
        counts.append(sorted(map(tuple, read_table(spark, ws.table("status_counts")).collect())))
        silver = read_table(spark, ws.silver, SILVER)
        layers.gold_batch_writer(spark, ws, load)(silver, 0)
    assert counts[0] == counts[1] and sum(n for _, n in counts[0]) == 3
    spark.catalog.refreshTable(f"{namespace(ws)}.gold_claims_report")
    assert spark.table(f"{namespace(ws)}.gold_claims_report").count() == layers.read_streamed_gold(spark, ws).count() == 3
    with pytest.raises(ValueError):
        claims_stream_run(spark, landing, Workspace(scratch + "/other"), load, namespace=namespace(ws))


def test_stream_keeps_errors_as_claims(spark, scratch):
    landing, ws = scratch + "/landing", Workspace(scratch + "/ws")
    for i in range(2):
        land(landing, f"intake/{i}/ok.pdf", form(reason=str(i), date=f"2026-05-1{i}") + "\fInvoice", 1_770_000_000 + i)
        # Made-up unreadable bytes.
        land(landing, f"intake/{i}/broken.pdf", b"%PDF-1.4\xff\xfe", 1_770_000_010 + i)
        claims_stream_run(spark, landing, ws, lambda: register(spark), namespace=namespace(ws),
                          extractor=extract_pages_without("Invoice"), on_error="keep")
    gold = {r.path: r.claim_status for r in layers.read_streamed_gold(spark, ws).collect()}
    assert gold == {"intake/0/ok.pdf": "APPROVED", "intake/1/ok.pdf": "APPROVED",
                    "intake/0/broken.pdf": "REJECTED - POLICY NOT FOUND",
                    "intake/1/broken.pdf": "FLAGGED - DUPLICATE (UNDER REVIEW)"}
    assert read_errors(spark, ws).count() == 0


def land_backlog(landing, n=10):
    """Made-up claims, of which every third repeats an earlier one."""
    for i in range(n):
        land(landing, f"intake/x/c{i}.pdf", form(amount=f"${100 + i % 7}.00", reason=str(i)), 1_770_000_000 + 60 * i)


def verdicts(gold):
    return sorted((r.path, r.claim_status, r.is_duplicate) for r in gold.collect())


def test_backlog_is_taken_in_steps_with_the_same_verdicts(spark, scratch, monkeypatch):
    monkeypatch.setattr(seen_keys, "RUNS", 2)
    results = []
    for per_trigger in (100, 1):
        landing, ws = f"{scratch}/{per_trigger}/landing", Workspace(f"{scratch}/{per_trigger}/ws")
        land_backlog(landing)
        claims_stream_run(spark, landing, ws, lambda: register(spark), namespace=namespace(ws),
                          max_files_per_trigger=1, batches_per_trigger=per_trigger)
        gold = layers.read_streamed_gold(spark, ws)
        results.append(verdicts(gold))
        assert gold.select("batch_id").distinct().count() == (10 if per_trigger == 1 else 1)
    assert results[0] == results[1] and sum(d for _, _, d in results[0]) == 3


def test_memory_reads_few_files_and_can_be_built_from_gold(spark, scratch, monkeypatch):
    monkeypatch.setattr(seen_keys, "RUNS", 2)
    ws = Workspace(scratch)
    silver = lambda keys: spark.createDataFrame([(f"p{k}", k) for k in keys], SILVER.fieldNames()[:1] + ["surrogate_key"])
    read, old = [], []
    for batch_id in range(17):
        batch = silver([f"k{batch_id}", "hot"])
        known = seen_keys.earlier_keys(spark, ws, batch, batch_id)
        read.append(len(known.inputFiles()))
        assert {r.surrogate_key for r in known.collect()} & {f"k{batch_id}", "hot"} == ({"hot"} if batch_id else set())
        gold = batch.where("surrogate_key <> 'hot'" if batch_id else "true").withColumn("is_duplicate", F.lit(False))
        write_table(gold.withColumn("batch_id", F.lit(batch_id).cast("long")), ws.gold, number=batch_id)
        seen_keys.remember(spark, ws, gold, batch_id)
        old.append(f"k{batch_id}")
    assert max(read) <= 8 and read[16] <= 4
    for place in (ws, Workspace(scratch + "/other")):
        if place is not ws:
            write_table(read_table(spark, ws.gold), place.gold, number=16)
        known = seen_keys.earlier_keys(spark, place, silver([*old, "new", "hot"]), 17)
        assert sorted(r.surrogate_key for r in known.collect()) == sorted([*old, "hot"])


def test_tables_are_readable_by_name_while_streams_run_and_after_a_merge(spark, scratch):
    landing, ws = scratch + "/landing", Workspace(scratch + "/ws")
    land_backlog(landing, 4)
    # Made-up unreadable bytes.
    land(landing, "intake/x/broken.pdf", b"%PDF-1.4\xff\xfe", 1_770_000_000)
    running = claims_stream_run(spark, landing, ws, lambda: register(spark), namespace=namespace(ws), table_format="orc",
                                available_now=False, max_files_per_trigger=1)
    for landed in (4, 9):
        for query in running:
            query.processAllAvailable()
        rows = {}
        for r in table_rows(spark, namespace(ws)).collect():
            rows[r.table_name] = rows.get(r.table_name, 0) + r.rows
        assert rows == {"bronze_claims": landed, "silver_claims": landed, "gold_claims_report": landed, "ingest_errors": 1}
        by_name = spark.table(f"{namespace(ws)}.gold_claims_report")
        assert verdicts(by_name) == verdicts(layers.read_streamed_gold(spark, ws, "orc"))
        earlier = layers.read_streamed_gold(spark, ws, "orc")
        report = {r.table_name: r for r in compact_claim_tables(spark, ws, "orc").collect()}
        assert all(r.rows_before == r.rows_after and r.files_after == 1 for r in report.values())
        assert report["gold"].rows_after == landed
        land_backlog(landing, 9)
    for query in running:
        query.stop()
    assert earlier.count() == 9 and sum(d for _, _, d in verdicts(earlier)) == 2


def test_bundles_stream_like_single_documents(spark, scratch):
    # The last document is made-up unreadable bytes.
    texts = {"a/claim_1.pdf": form().encode(), "a/claim_2.pdf": form(reason="again").encode(),
             "a/notes.txt": b"no claim", "b/claim_3.pdf": b"%PDF-1.4\xff\xfe"}
    for name, text in texts.items():
        land(scratch + "/single", name, text, 1_770_000_000)
    rows = spark.createDataFrame([(name, text) for name, text in texts.items()], "path string, content binary").select(
        "path", F.timestamp_seconds(F.lit(1_770_000_000)).alias("modificationTime"),
        F.length("content").cast("long").alias("length"), "content")
    rows.coalesce(1).write.parquet(scratch + "/bundles/first")
    found = []
    for landing, bundled in (("single", False), ("bundles", True)):
        ws = Workspace(f"{scratch}/ws-{landing}")
        layers.run_until_caught_up([layers.start_bronze(spark, f"{scratch}/{landing}", ws, bundled=bundled)])
        found.append([sorted(map(tuple, read(spark, ws).collect())) for read in (read_bronze, read_errors)])
    assert found[0] == found[1] and [len(rows) for rows in found[0]] == [2, 1]
