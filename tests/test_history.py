"""Histories over made-up verdicts and decisions, against plain Python statements of the rules."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from docrecon import queries
from docrecon.operators import history
from docrecon.operators.audit import current_gold, latest_decisions
from docrecon.operators.ingest import bronze_records, extract_text
from docrecon.operators.policies import one_policy_per_key, validate_policies
from docrecon.operators.silver import silver_claims
from docrecon.schemas import DECISIONS, GOLD, POLICY_CHANGES
from forms import documents, form, register

START = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


def made_up_gold(spark, draw, n=60):
    rows = []
    for i in range(n):
        row = dict.fromkeys(GOLD.names)
        copy = draw.random() < 0.5
        row |= {"path": f"{i:03d}.pdf", "ingested_time": START + dt.timedelta(hours=draw.randrange(600)),
                "reference_no": draw.choice(["POL-1", "POL-1", "POL-2", "POL-3"]), "is_policy_found": True,
                "coverage_limit_db": Decimal("300.00"), "claim_amount": draw.choice([None, Decimal("100.00"), Decimal("50.50")]),
                "is_duplicate": copy, "claim_status": "FLAGGED - DUPLICATE" if copy else "APPROVED",
                "outcome": "DUPLICATE" if copy else "APPROVED"}
        rows.append(row)
    return rows, spark.createDataFrame([tuple(r[c] for c in GOLD.names) for r in rows], GOLD)


def made_up_decisions(spark, draw, n=50):
    rows = [(f"{draw.randrange(70):03d}.pdf", draw.choice(["APPROVED", "REJECTED"]), None, f"auditor-{draw.randrange(3)}",
             START + dt.timedelta(hours=draw.randrange(-50, 900))) for _ in range(n)]
    return rows, spark.createDataFrame(rows + rows[:5], DECISIONS)


@pytest.mark.parametrize("hot", [{}, {"min_rows": 2}])
def test_verdict_history(spark, hot):
    draw = random.Random(1)
    gold_rows, gold = made_up_gold(spark, draw)
    decision_rows, decisions = made_up_decisions(spark, draw)
    expected = set()
    for row in gold_rows:
        steps = [(row["ingested_time"], None, row["claim_status"])]
        steps += sorted((d[4], d[3], d[1]) for d in set(decision_rows) if d[0] == row["path"])
        ends = [s[0] for s in steps[1:]] + [None]
        expected |= {(row["path"], i + 1, s[2], s[0].timestamp(), e and e.timestamp(), s[1])
                     for i, (s, e) in enumerate(zip(steps, ends, strict=True))}
    found = history.verdict_history(gold, decisions, **hot).collect()
    assert len(found) == len(expected)
    assert {(r.path, r.period, r.claim_status, r.valid_from.timestamp(), r.valid_until and r.valid_until.timestamp(),
             r.decided_by) for r in found} == expected


def test_cumulative_coverage(spark):
    draw = random.Random(2)
    gold_rows, gold = made_up_gold(spark, draw)
    approved = history.approved_claims(current_gold(gold, latest_decisions(spark.createDataFrame([], DECISIONS))))
    expected = {}
    for reference in {r["reference_no"] for r in gold_rows}:
        claims = sorted((r["ingested_time"], r["path"], r["claim_amount"] or 0) for r in gold_rows
                        if r["reference_no"] == reference and r["outcome"] == "APPROVED")
        total, crossing = 0, None
        for _, path, amount in claims:
            total += amount
            crossing = crossing or (path if total > 300 else None)
        if crossing:
            expected[reference] = (len(claims), total, crossing)
    assert expected
    found = history.cumulative_coverage(approved).collect()
    assert {r.reference_no: (r.approved_claims, r.approved_amount, r.crossing_path) for r in found} == expected


def test_review_backlog_by_day(spark):
    draw = random.Random(3)
    gold_rows, gold = made_up_gold(spark, draw)
    decision_rows, decisions = made_up_decisions(spark, draw)
    waits = []
    for row in gold_rows:
        if row["is_duplicate"]:
            times = [d[4] for d in decision_rows if d[0] == row["path"]]
            waits.append((row["ingested_time"], max(min(times), row["ingested_time"]) if times else None))
    days = [t.date() for wait in waits for t in wait if t]
    expected = []
    for i in range((max(days) - min(days)).days + 1):
        day = min(days) + dt.timedelta(days=i)
        still = [a for a, b in waits if a.date() <= day and (b is None or b.date() > day)]
        expected.append((day, sum(a.date() == day for a, _ in waits), sum(b is not None and b.date() == day for _, b in waits),
                         len(still), min(still).timestamp() if still else None))
    found = history.review_backlog_by_day(history.review_waits(gold, decisions)).orderBy("day").collect()
    assert [(r.day, r.flagged, r.decided, r.waiting, r.oldest_waiting and r.oldest_waiting.timestamp())
            for r in found] == expected
    assert history.review_backlog_by_day(history.review_waits(gold.limit(0), decisions)).count() == 0


def test_policy_change_impact(spark):
    texts = [form(), form("POL-102", "Sarah Connor"), form("POL-200", "Ann Lee"), form("POL-101"), form(ref=None)]
    claims = silver_claims(bronze_records(extract_text(documents(spark, texts))))
    policies = one_policy_per_key(register(spark))
    rows = [(1, " pol-101", "John Smith", "Auto", "Expired", Decimal("5000.00"), None),
            (2, "POL-102", "Sarah Connor", "Home", "Active", Decimal("9000.00"), None),
            (3, "POL-200", "Ann Lee", "Auto", "Active", Decimal("5000.00"), None)]
    changes = validate_policies(spark.createDataFrame(rows, POLICY_CHANGES))
    found = {r.reference_no: (r.status_before, r.status_after) for r in
             history.policy_change_impact(claims, policies, changes).collect()}
    assert set(found) == {"POL-101", "POL-200"}
    assert found["POL-200"][0] == "REJECTED - POLICY NOT FOUND" and found["POL-101"][0] != found["POL-101"][1]
    assert history.policy_change_impact(claims, policies, changes.limit(0)).count() == 0


def test_reports_agree_with_committed_gold(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    gold = queries.reconcile_claims(spark, folder).drop("processed_time")
    current = queries.current_gold(spark, folder).where("NOT is_override").select(*gold.columns)
    assert current.exceptAll(gold).count() == 0
    counts = {r.claim_status: r.claims for r in queries.claim_status_counts(spark, folder).collect()}
    assert counts == {r.claim_status: r["count"] for r in gold.groupBy("claim_status").count().collect()}
    days = queries.status_by_day(spark, folder).collect()
    assert sum(r.claims for r in days) == gold.count() and {r.claim_status for r in days} == set(counts)
    assert sum(r.claims for r in queries.outcome_by_policy_type(spark, folder).collect()) == gold.count()
    mismatched = queries.claimant_mismatch_report(spark, folder)
    assert mismatched.count() == counts["REJECTED - CLAIMANT MISMATCH"]
    assert mismatched.where("lower(trim(claimant_name)) = lower(trim(policyholder_db))").count() == 0
    stamps = queries.audit_timestamps(spark, folder)
    assert {r.processed_text for r in stamps.select("processed_text").distinct().collect()} == {"2027-01-01 00:00:00"}
    traced = queries.trace_lineage(spark, folder)
    assert traced.where("bronze_found AND silver_found AND raw_text IS NOT NULL").count() == gold.count()
    receipts = queries.process_documents(spark, folder)
    assert receipts.where("success").count() == gold.count()
    assert receipts.where("NOT success AND error IS NULL").count() == 0
