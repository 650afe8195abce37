"""Findings over made-up claims, against plain Python statements of what they look for."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from docrecon.operators.audit import current_gold, latest_decisions
from docrecon.operators.findings import COMPARED, altered_resubmissions, approved_claims_audit
from docrecon.operators.ingest import bronze_records, extract_text
from docrecon.operators.policies import one_policy_per_key
from docrecon.operators.reconcile import reconcile_claims
from docrecon.operators.silver import silver_claims
from docrecon.plans.batch import claims_batch_run
from docrecon.plans.migration import migrate_field_grammar
from docrecon.plans.workspace import Workspace
from docrecon.schemas import DECISIONS, SILVER
from forms import BASE_TIME, documents, form, register


@pytest.mark.parametrize("hot", [{}, {"hot_min_rows": 2}])
def test_altered_resubmissions_equal_a_comparison_of_all_pairs(spark, hot):
    draw, rows, keys = random.Random(7), [], {}
    for i in range(400):
        details = (draw.choice(["POL-1", "POL-2", None]), draw.choice(["Ann Lee", "ANN LEE", "Bo", None]),
                   draw.choice(["2026-01-01", "01/01/2026", "2026-01-02"]), draw.choice([None, Decimal("1.00"), Decimal("2.50")]))
        reason = draw.choice(["Fire", "fire", "Flood", "Hail", None])
        plain = tuple(str(d).lower() for d in details)
        at = BASE_TIME + dt.timedelta(minutes=draw.randrange(300))
        rows.append((f"p{i:03}", at, str(plain), *details, reason))
        keys.setdefault(plain, []).append((at, f"p{i:03}"))
    expected = set()
    for path, at, _, *mine, reason in rows:
        plain = [d.lower() if isinstance(d, str) else d for d in mine]
        if min(keys[tuple(str(d).lower() for d in mine)]) != (at, path) or reason is None:
            continue
        matches = []
        for other, when, _, *theirs, why in rows:
            same = [a is not None and a == (b.lower() if isinstance(b, str) else b) for a, b in zip(plain, theirs)]
            if (when, other) < (at, path) and why is not None and why.lower() == reason.lower() and sum(same) == 3:
                matches.append((when, other, COMPARED[same.index(False)]))
        if matches:
            expected.add((path, *min(matches)[1:]))
    found = altered_resubmissions(spark.createDataFrame(rows, SILVER), **hot).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 5
    assert altered_resubmissions(spark.createDataFrame([], SILVER)).count() == 0


def test_approved_claims_with_faults(spark):
    texts = [form(), form(date="2026-13-01"), form(amount=None, date="30/02/2026"), form("POL-103", "Eve"),
             form(date="31/12/2024"), form(date="2026-06-01", reason="same day"), form(date="2026-06-02"), form("POL-999", date=None)]
    silver = silver_claims(bronze_records(extract_text(documents(spark, texts))))
    policies = one_policy_per_key(register(spark))
    paths = [r.path for r in silver.orderBy("path").collect()]
    decisions = spark.createDataFrame([(paths[i], "APPROVED", None, "a", BASE_TIME) for i in (3, 7)], DECISIONS)
    current = current_gold(reconcile_claims(silver, policies), latest_decisions(decisions))
    found = sorted((paths.index(r.path), r.finding, r.is_override) for r in approved_claims_audit(current, policies).collect())
    assert found == [(1, "NO VALID DATE", False), (2, "NO AMOUNT", False), (2, "NO VALID DATE", False),
                     (3, "REJECTED - POLICY EXPIRED", True), (4, "BEFORE COVER", False), (6, "AFTER SUBMISSION", False),
                     (7, "NO VALID DATE", True), (7, "REJECTED - POLICY NOT FOUND", True)]


def test_migration_reads_stored_text_and_keeps_decisions(spark, scratch):
    ws, target = Workspace(scratch + "/desk"), Workspace(scratch + "/new")
    texts = [form(), form("POL-102", "Sarah Connor"), form(reason="again"),
             form("POL-102", "Sarah Connor", labels=["Reference", "Name", "Claim Date", "Amount", "Reason for Claim"])]
    layers = claims_batch_run(spark, documents(spark, texts), register(spark), ws)
    path = layers.gold.where("is_duplicate").agg({"path": "min"}).first()[0]
    decisions = spark.createDataFrame([(path, "REJECTED", None, "a", BASE_TIME)], DECISIONS)
    results = [sorted(map(tuple, migrate_field_grammar(spark, register(spark), decisions, ws, target).collect())) for _ in range(2)]
    assert results[0] == results[1] and len(results[0]) == 4
    assert all(before == after for *_, before, after, decided in results[0] if decided)
    originals = [key for _, key, *_, copy, _, _, _ in results[0] if not copy]
    assert sorted(originals) == sorted({r[1] for r in results[0]})
    assert layers.gold.count() == 4
