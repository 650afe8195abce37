from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docrecon.functions import fields as fl
from docrecon.functions.keys import surrogate_key
from docrecon.operators.ingest import bronze_records, extract_text
from docrecon.operators.silver import preset_differences, silver_claims
from forms import documents, form

APP_VECTOR = "dfc4449c71dfe2e944a62b9ff5f1914f1402d998d61d4d1b2fbd88a98c947b47"
NOTEBOOK_VECTOR = "82ef214dbc68b1c3a0e7b3c4ca38734c711bd7079da76cf5f9aa20dcd6d8e7ad"
EMPTY_VECTOR = "2dca6397f6798483d79ea9e0dcd45477d3fed0547a9194bef7440cfee3b2bf32"


def silver_of(spark, texts, grammar=fl.APP):
    bronze = bronze_records(extract_text(documents(spark, texts)))
    return {r["path"]: r for r in silver_claims(bronze, grammar).collect()}


def one(spark, text, grammar=fl.APP):
    return next(iter(silver_of(spark, [text], grammar).values()))


def test_key_vectors(spark):
    df = spark.createDataFrame([("POL-101", "john smith", "2026-05-12", Decimal("1200.00")),
                                (None, None, None, None)],
                               "r string, n string, d string, a decimal(18,2)")
    keys = [r[0] for r in df.select(surrogate_key(F.col("r"), F.col("n"), F.col("d"), F.col("a"))).collect()]
    assert keys == [APP_VECTOR, EMPTY_VECTOR]


@pytest.mark.parametrize("next_line", [False, True])
def test_same_line_and_next_line_values(spark, next_line):
    row = one(spark, form(next_line=next_line))
    assert (row.reference_no, row.claimant_name, row.claim_date, row.claim_amount) == (
        "POL-101", "John Smith", "2026-05-12", Decimal("1200.00"))
    assert row.claim_reason == "Windshield damage"
    assert row.surrogate_key == APP_VECTOR


def test_notebook_preset_key(spark):
    assert one(spark, form(), fl.NOTEBOOK).surrogate_key == NOTEBOOK_VECTOR


@pytest.mark.parametrize("amount, app, notebook", [
    ("12.5", Decimal("12.00"), Decimal("12.50")),
    ("1.2.3", Decimal("1.00"), None),
    ("$1,234.5", Decimal("1234.00"), Decimal("1234.50")),
    (",", None, None),
    ("-5.00", None, None),
])
def test_amount_presets(spark, amount, app, notebook):
    assert one(spark, form(amount=amount)).claim_amount == app
    assert one(spark, form(amount=amount), fl.NOTEBOOK).claim_amount == notebook


def test_amount_falls_through_to_later_label(spark):
    text = form(amount="USD 12.00") + "\fItemised Invoice\nTotal Amount: $9,345.95"
    assert one(spark, text).claim_amount == Decimal("9345.95")


def test_dates_kept_as_written(spark):
    assert one(spark, form(date="12/05/2026")).claim_date == "12/05/2026"
    assert one(spark, form(date="12/05/2026"), fl.NOTEBOOK).claim_date == "12"
    assert one(spark, form(date="5 May 2026")).claim_date is None
    assert one(spark, form(date="2026-13-45")).claim_date == "2026-13-45"


def test_names(spark):
    assert one(spark, form(name="o'neil-ray")).claimant_name == "O'Neil-Ray"
    assert one(spark, form(name="o'neil-ray"), fl.NOTEBOOK).claimant_name == "O'neil-ray"
    assert one(spark, form(name="KIT A. ROSBY")).claimant_name == "Kit A. Rosby"
    assert one(spark, form(name="José Ruiz")).claimant_name == "Jos"
    assert one(spark, form(name=None)).claimant_name is None
    blank_above_date = form(name="", next_line=True)
    assert one(spark, blank_above_date).claimant_name == "Claim Date"
    company = "Company Name: Acme\n" + form()
    assert one(spark, company).claimant_name == "Acme"
    assert one(spark, company, fl.NOTEBOOK).claimant_name == "John Smith"


def test_reference_forms(spark):
    assert one(spark, form(ref="pol-12")).reference_no == "POL-12"
    assert one(spark, form(ref="POL- 12")).reference_no == "POL-"
    labels = ["Ref", "Claimant Name", "Claim Date", "Claim Amount", "Reason for Claim"]
    assert one(spark, form(labels=labels)).reference_no is None
    alt = ["Reference No", "Claimant", "Date", "Amount", "Reason"]
    row = one(spark, form(labels=alt))
    assert (row.reference_no, row.claimant_name, row.claim_date, row.claim_amount) == (
        "POL-101", "John Smith", "2026-05-12", Decimal("1200.00"))


def test_crlf_tabs_and_long_reason(spark):
    reason = "Burst pipe " * 800
    text = form(name="\tjohn   smith\t", reason=reason + "\r").replace("\n", "\r\n")
    row = one(spark, text)
    assert row.claimant_name == "John   Smith"
    assert row.claim_reason == reason.strip()


def test_no_fields_share_one_key(spark):
    rows = silver_of(spark, ["nothing here", "still nothing"])
    assert {r.surrogate_key for r in rows.values()} == {EMPTY_VECTOR}


def test_form_feeds_removed_and_bad_bytes_contained(spark):
    # Made-up bytes that start like a PDF and then turn binary.
    docs = documents(spark, [form(reason="Hail\fdamage"), b"%PDF-1.4\n\xff\xfe\x00binary"])
    extracted = {r.path: r for r in extract_text(docs).collect()}
    good, bad = sorted(extracted.values(), key=lambda r: r.path)
    assert "Haildamage" in good.raw_text and good.extract_error is None
    assert bad.raw_text is None and bad.extract_error


def test_preset_differences(spark):
    bronze = bronze_records(extract_text(documents(spark, [form(), form(amount="12.5")])))
    diffs = preset_differences(bronze).collect()
    assert len(diffs) == 1
    assert diffs[0].app_claim_amount == Decimal("12.00") and diffs[0].nb_claim_amount == Decimal("12.50")


def test_zero_amount_key_text(spark):
    import hashlib

    row = one(spark, form(amount="$0.00"))
    assert row.claim_amount == Decimal("0.00")
    assert row.surrogate_key == hashlib.sha256(b"POL-101||john smith||2026-05-12||0.0").hexdigest()
    missing = one(spark, form(amount=None))
    assert missing.surrogate_key == hashlib.sha256(b"POL-101||john smith||2026-05-12||").hexdigest()
