import datetime as dt
from decimal import Decimal

from docrecon.operators.ingest import bronze_records, extract_text
from docrecon.operators.silver import silver_claims
from docrecon.plans.waves import reconcile_with_policy_updates
from docrecon.plans.workspace import Workspace
from docrecon.schemas import POLICY_CHANGES
from forms import documents, form, register

BEFORE = dt.datetime(2025, 12, 30, tzinfo=dt.timezone.utc)
AFTER = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def test_two_waves_with_a_policy_change_between(spark, scratch):
    wave1 = documents(spark, [form("POL-777", "New Holder"), form()], start=BEFORE)
    wave2 = documents(spark, [form("POL-777", "New Holder", date="2026-02-01"), form(reason="resent"),
                              form("POL-101", "John Smith", amount="$9,000.00")], start=AFTER)
    wave2 = wave2.selectExpr("replace(path, 'claim_', 'later_') AS path", "modificationTime", "length", "content")
    silver = silver_claims(bronze_records(extract_text(wave1.unionByName(wave2))))
    changes = spark.createDataFrame([
        (1, "pol-777", "New Holder", "Auto", "Active", Decimal("50000.00"), None),
        (2, "POL-101", "John Smith", "Auto", "Active", Decimal("10000.00"), None),
    ], POLICY_CHANGES)
    rows = {r.path.rsplit("/", 1)[-1]: r
            for r in reconcile_with_policy_updates(spark, silver, register(spark), changes,
                                                   Workspace(scratch)).collect()}
    assert {n: r.wave for n, r in rows.items()} == {
        "claim_0000.pdf": 1, "claim_0001.pdf": 1, "later_0000.pdf": 2, "later_0001.pdf": 2, "later_0002.pdf": 2}
    assert rows["claim_0000.pdf"].claim_status == "REJECTED - POLICY NOT FOUND"
    assert rows["claim_0001.pdf"].claim_status == "APPROVED"
    assert rows["claim_0001.pdf"].coverage_limit_db == Decimal("5000.00")
    assert rows["later_0000.pdf"].claim_status == "APPROVED" and rows["later_0000.pdf"].is_policy_found
    assert rows["later_0001.pdf"].claim_status == "FLAGGED - DUPLICATE (UNDER REVIEW)"
    assert rows["later_0002.pdf"].claim_status == "APPROVED"
    assert rows["later_0002.pdf"].coverage_limit_db == Decimal("10000.00")
