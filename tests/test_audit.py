import datetime as dt

import pyarrow.parquet as pq

from docrecon import tables
from docrecon.operators.audit import (apply_overrides, auditor_workload, decision_reversals, latest_decisions,
                                      unknown_override_targets)
from docrecon.schemas import DECISIONS, GOLD

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def decisions_frame(spark):
    # Made-up decision log: repeats, a reversal, a tie broken by auditor and an unknown path.
    rows = [
        ("a.pdf", "APPROVED", None, "auditor-01", at(1)),
        ("a.pdf", "APPROVED", None, "auditor-01", at(1)),
        ("a.pdf", "REJECTED", "Auditor Confirmed Duplicate: resent ", "auditor-02", at(5)),
        ("b.pdf", "APPROVED", " Zoë checked ", "auditor-01", at(2)),
        ("b.pdf", "REJECTED", None, "auditor-03", at(2)),
        ("zzz.pdf", "APPROVED", None, "auditor-04", at(3)),
    ]
    return spark.createDataFrame(rows, DECISIONS)


def test_latest_decision_and_counts(spark):
    latest = {r.path: r for r in latest_decisions(decisions_frame(spark)).collect()}
    assert latest["a.pdf"].new_status == "REJECTED" and latest["a.pdf"].decisions == 2
    assert latest["b.pdf"].audited_by == "auditor-03"


def test_overrides_unknown_targets_and_idempotence(spark):
    gold_rows = [("a.pdf",) + (None,) * (len(GOLD.fields) - 1), ("b.pdf",) + (None,) * (len(GOLD.fields) - 1)]
    gold = spark.createDataFrame(gold_rows, GOLD)
    log = decisions_frame(spark)
    latest = latest_decisions(log)
    applied = {r.path: r for r in apply_overrides(gold, latest).collect()}
    assert applied["a.pdf"].rejection_reason == "Auditor Override: Auditor Confirmed Duplicate: resent "
    assert applied["b.pdf"].rejection_reason == "Auditor Override: Manual Auditor Override"
    assert applied["a.pdf"].outcome == "REJECTED" and applied["a.pdf"].is_override
    twice = latest_decisions(log.unionByName(log))
    assert sorted(map(tuple, apply_overrides(gold, twice).collect())) == sorted(map(tuple, applied.values()))
    unknown = unknown_override_targets(latest, gold).collect()
    assert [(r.path, r.decisions) for r in unknown] == [("zzz.pdf", 1)]


def test_decision_reversals(spark):
    rows = {r.path: r for r in decision_reversals(decisions_frame(spark)).collect()}
    assert set(rows) == {"a.pdf", "b.pdf"}
    assert rows["a.pdf"].reversed and rows["a.pdf"].first_status == "APPROVED"
    assert rows["b.pdf"].final_status == "REJECTED"


def test_auditor_workload_matches_plain_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    files = {r["path"]: r["modificationTime"] for r in pq.read_table(f"{folder}/claim_files.parquet").to_pylist()}
    log = {tuple(r.values()) for r in pq.read_table(f"{folder}/audit_decisions.parquet").to_pylist()}
    expected = {}
    for path, status, comment, by, when in log:
        e = expected.setdefault(by, {"decisions": 0, "approved": 0, "dismissals": 0, "hours": []})
        e["decisions"] += 1
        e["approved"] += status == "APPROVED"
        e["dismissals"] += bool(comment and comment.startswith("Auditor Confirmed Duplicate: "))
        if path in files:
            e["hours"].append((when - files[path]).total_seconds() / 3600)
    for hot_min_rows in (100_000, 1):
        got = {r.audited_by: r for r in auditor_workload(tables.audit_decisions(spark, folder),
                                                          tables.claim_files(spark, folder),
                                                          hot_min_rows=hot_min_rows).collect()}
        assert set(got) == set(expected)
        for by, e in expected.items():
            assert (got[by].decisions, got[by].approved, got[by].dismissals) == (
                e["decisions"], e["approved"], e["dismissals"])
            if e["hours"]:
                assert abs(got[by].max_turnaround_hours - max(e["hours"])) < 1e-6
