import datetime as dt
from decimal import Decimal

from docrecon.operators.audit import current_gold, latest_decisions
from docrecon.operators.ingest import bronze_records, extract_text
from docrecon.operators.policies import one_policy_per_key
from docrecon.operators.reconcile import reconcile_claims
from docrecon.operators.reports import (audit_listing, claim_labels, claims_report, coverage_exceeded_report,
                                        money_texts, policy_claim_summary, review_queue, unmatched_references)
from docrecon.operators.silver import silver_claims
from docrecon.schemas import DECISIONS
from forms import documents, form, register

AS_OF = dt.datetime(2027, 1, 1, 8, 30, tzinfo=dt.timezone.utc)


def gold(spark):
    texts = [form(), form("POL-102", "Sarah Connor", amount="$1,234,567.80"), form("POL-999", amount="$0.50"),
             form(reason="copy"), form(ref=None, amount=None)]
    bronze = bronze_records(extract_text(documents(spark, texts)))
    return reconcile_claims(silver_claims(bronze), one_policy_per_key(register(spark)), as_of=AS_OF)


def by_path(df):
    return [r for r in df.orderBy("path").collect()]


def test_money_texts(spark):
    rows = by_path(money_texts(gold(spark)))
    assert [r.amount_text for r in rows] == ["$1,200.00", "$1,234,567.80", "$0.50", "$1,200.00", None]
    assert rows[0].difference_text == "$-3,800.00"


def test_claims_report_and_review_queue(spark):
    current = current_gold(gold(spark), latest_decisions(spark.createDataFrame([], DECISIONS)))
    rows = by_path(claims_report(current))
    assert rows[2].policy_owner == "NOT FOUND" and rows[2].limit_text == "N/A" and rows[2].policy_status == "N/A"
    assert rows[3].outcome_label == "DUPLICATE" and rows[0].short_key.endswith("...") and len(rows[0].short_key) == 15
    assert rows[4].ref_no == "N/A" and rows[4].amount == "$0.00" and rows[1].limit_text == "$10,000.00"
    queue = review_queue(current).collect()
    assert [q.label for q in queue] == ["Ref: POL-101 | John Smith | $1,200.00 (2027-01-01 08:30)"]


def test_listings_and_summaries(spark):
    g = gold(spark)
    listing = audit_listing(g).collect()
    assert [r.path for r in listing] == sorted(r.path for r in listing)
    exceeded = coverage_exceeded_report(g).collect()
    assert [r.amount_difference for r in exceeded] == [Decimal("1224567.80")]
    labels = {r.path: r.file_label for r in claim_labels(g).collect()}
    assert labels["intake/2026/06/01/claim_0000.pdf"] == "claim_0000.pdf (2027-01-01 08:30:00)"
    summary = {r.reference_no: r for r in policy_claim_summary(g).collect()}
    assert summary["POL-101"].claims == 2 and summary["POL-101"].approved == 1
    assert summary["POL-101"].approved_amount == Decimal("1200.00") and summary["POL-999"].approved_amount == 0
    unmatched = {r.reference_no: r.claims for r in unmatched_references(g).collect()}
    assert unmatched == {"POL-999": 1, None: 1}
