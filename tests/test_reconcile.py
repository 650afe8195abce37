import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from brute_force import reconcile as brute_reconcile
from docrecon import tables
from docrecon.operators.audit import current_gold, latest_decisions
from docrecon.operators.ingest import bronze_records, extract_text
from docrecon.operators.policies import one_policy_per_key
from docrecon.operators.reconcile import reconcile_claims
from docrecon.operators.reports import claim_kpis, status_counts
from docrecon.operators.silver import silver_claims
from docrecon.schemas import DECISIONS
from docrecon.sources.documents import documents_from_listing
from forms import POLICY_ROWS, documents, form, register

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def gold_for(spark, texts, policy_rows=None, **kw):
    bronze = bronze_records(extract_text(documents(spark, texts)))
    gold = reconcile_claims(silver_claims(bronze), one_policy_per_key(register(spark, policy_rows)), as_of=AS_OF, **kw)
    return gold


def by_order(gold):
    return [r for r in gold.orderBy("path").collect()]


SCENARIOS = [
    (form(), "APPROVED", Decimal("-3800.00")),
    (form("POL-102", "Sarah Connor", "2026-06-01", "$15,000.00"), "REJECTED - COVERAGE EXCEEDED", Decimal("5000.00")),
    (form("POL-999", "Bruce Wayne", "2026-06-10", "$5,000.00"), "REJECTED - POLICY NOT FOUND", Decimal("0.00")),
    (form("POL-101", "Emma Watson", "2026-06-15", "$450.00"), "REJECTED - CLAIMANT MISMATCH", Decimal("-4550.00")),
    (form("POL-103", "Alice Johnson", "2026-06-20", "$3,500.00"), "REJECTED - POLICY EXPIRED", Decimal("-21500.00")),
    (form(reason="Sent again"), "FLAGGED - DUPLICATE (UNDER REVIEW)", Decimal("-3800.00")),
]


@pytest.mark.parametrize("broadcast, hot_min_rows", [(True, 100_000), (False, 100_000), (False, 1)])
def test_golden_scenarios(spark, broadcast, hot_min_rows):
    gold = gold_for(spark, [t for t, _, _ in SCENARIOS], hot_min_rows=hot_min_rows, broadcast=broadcast)
    rows = by_order(gold)
    assert [r.claim_status for r in rows] == [s for _, s, _ in SCENARIOS]
    assert [r.amount_difference for r in rows] == [d for _, _, d in SCENARIOS]
    assert rows[0].reason_detail == "Verification check successful. All criteria matched."
    assert rows[1].reason_detail == ("Claim amount $15,000.00 exceeds policy limit of $10,000.00 "
                                     "(Diff: $5,000.00).")
    assert rows[4].reason_detail == "Policy 'POL-103' is expired or inactive (Status: Expired)."
    assert rows[2].is_name_matched is False and rows[2].coverage_limit_db is None
    assert all(r.processed_time == AS_OF.replace(tzinfo=None) or r.processed_time for r in rows)
    kpis = claim_kpis(current_gold(gold, latest_decisions(spark.createDataFrame([], DECISIONS)))).first()
    assert (kpis.total, kpis.approved, kpis.rejected, kpis.duplicates, kpis.approval_rate, kpis.review_required) == (
        6, 1, 4, 1, 16, True)


def test_override_moves_duplicate_to_approved(spark):
    gold = gold_for(spark, [t for t, _, _ in SCENARIOS])
    dup_path = by_order(gold)[5].path
    decisions = spark.createDataFrame(
        [(dup_path, "APPROVED", None, "auditor-01", dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))], DECISIONS)
    current = current_gold(gold, latest_decisions(decisions))
    kpis = claim_kpis(current).first()
    assert (kpis.approved, kpis.duplicates, kpis.approval_rate, kpis.review_required) == (2, 0, 33, False)
    row = current.where(f"path = '{dup_path}'").first()
    assert row.rejection_reason == "Auditor Override: Manual Auditor Override"
    assert row.is_override and not row.is_quarantined and row.outcome == "APPROVED"


def test_edge_cases(spark):
    texts = [
        form(amount="$5,000.00"),                       # equal to the limit: approved
        form(date="2026-01-02", amount="$5,000.01"),    # over the limit
        form(date="2026-01-03", amount=None),           # no amount: approved
        form(ref="pol-101", name="JOHN SMITH", amount="5000.00"),  # retyped copy of the first form
    ]
    rows = by_order(gold_for(spark, texts))
    assert [r.claim_status for r in rows] == [
        "APPROVED", "REJECTED - COVERAGE EXCEEDED", "APPROVED", "FLAGGED - DUPLICATE (UNDER REVIEW)"]


def test_policy_status_and_repeated_keys(spark):
    rows = [(1, " pol-101 ", "John Smith", "Auto", " active ", Decimal("5000.00"), None),
            (2, "POL-101", "Someone Else", "Auto", "Expired", Decimal("1.00"), None),
            (3, "POL-102", "Sarah Connor", "Home", "Suspended", None, None),
            (4, "POL-104", "Tony Stark", "Liab", None, Decimal("10.00"), None)]
    texts = [form(), form("POL-102", "Sarah Connor"), form("POL-104", "Tony Stark")]
    out = by_order(gold_for(spark, texts, rows))
    assert [r.claim_status for r in out] == ["APPROVED", "REJECTED - POLICY EXPIRED", "REJECTED - POLICY EXPIRED"]
    assert out[1].coverage_limit_db == Decimal("0.00")
    assert out[2].is_limit_exceeded is True and out[2].is_name_matched is True


def test_three_copies_in_one_batch(spark):
    rows = by_order(gold_for(spark, [form(), form(), form()]))
    assert [r.is_duplicate for r in rows] == [False, True, True]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_brute_force_on_given_tables(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    files = pq.read_table(f"{path}/claim_files.parquet").to_pylist()
    reg = pq.read_table(f"{path}/policy_register.parquet").to_pylist()
    expected = brute_reconcile(files, reg)
    docs = documents_from_listing(tables.claim_files(spark, path))
    silver = silver_claims(bronze_records(extract_text(docs)))
    for broadcast, hot_min_rows in ((True, 100_000), (False, 100_000), (False, 2)):
        gold = reconcile_claims(silver, one_policy_per_key(tables.policy_register(spark, path)),
                                hot_min_rows=hot_min_rows, broadcast=broadcast)
        got = {r.path: r for r in gold.collect()}
        assert set(got) == set(expected)
        for p, e in expected.items():
            g = got[p]
            for k in ("surrogate_key", "reference_no", "claimant_name", "claim_date", "claim_amount",
                      "claim_reason", "is_duplicate", "is_policy_found", "is_name_matched", "is_policy_active",
                      "is_limit_exceeded", "amount_difference", "claim_status"):
                assert g[k] == e[k], (p, k)
        counts = {r.claim_status: r.claims for r in status_counts(gold).collect()}
        assert sum(counts.values()) == len(expected)
        assert counts.get("FLAGGED - DUPLICATE (UNDER REVIEW)", 0) == len(expected) - len(
            {e["surrogate_key"] for e in expected.values()})


def test_empty_input(spark):
    gold = gold_for(spark, [])
    assert gold.count() == 0
    kpis = claim_kpis(current_gold(gold, latest_decisions(spark.createDataFrame([], DECISIONS)))).first()
    assert (kpis.total, kpis.approved, kpis.duplicates, kpis.approval_rate, kpis.review_required) == (
        0, 0, 0, None, False)


def test_repartitioning_changes_nothing(spark):
    texts = [t for t, _, _ in SCENARIOS] * 3
    bronze = bronze_records(extract_text(documents(spark, texts)))
    pol = one_policy_per_key(register(spark))
    a = reconcile_claims(silver_claims(bronze), pol, as_of=AS_OF).collect()
    b = reconcile_claims(silver_claims(bronze.repartition(7)), pol, as_of=AS_OF).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_seed_rows_are_the_test_policies():
    assert len(POLICY_ROWS) == 4


def test_shuffle_path_on_odd_rows(spark):
    texts = [form(ref=None), form(ref=None, name="Ann Other"), form("POL-102", "Sarah Connor"), form()]
    a = gold_for(spark, texts, broadcast=True).drop("processed_time").collect()
    b = gold_for(spark, texts, broadcast=False, hot_min_rows=1).drop("processed_time").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_broadcast_check_is_a_bound(spark):
    from docrecon.operators.reconcile import policies_fit_broadcast
    pol = one_policy_per_key(register(spark))
    assert policies_fit_broadcast(pol, 4) and not policies_fit_broadcast(pol, 3) and not policies_fit_broadcast(pol, 0)


def test_missing_name_with_found_policy_is_a_mismatch(spark):
    rows = by_order(gold_for(spark, [form(name=None)]))
    assert rows[0].claim_status == "REJECTED - CLAIMANT MISMATCH" and rows[0].claimant_name is None
    assert rows[0].reason_detail == "Claimant name 'None' does not match policyholder name 'John Smith'."


def test_approval_rate_is_exact_integer_percent(spark):
    from pyspark.sql import functions as F

    from docrecon.operators.reports import approval_rate_column
    df = spark.createDataFrame([(29, 100), (1, 6), (2, 6), (0, 0)], "a long, t long")
    got = [r[0] for r in df.select(approval_rate_column(F.col("a"), F.col("t"))).collect()]
    assert got == [29, 16, 33, None]
