import hashlib

import pytest

from docrecon.operators.ingest import extract_pages_without
from docrecon.plans.batch import claims_batch_run
from docrecon.plans.publish import publish_layers, table_summary
from docrecon.plans.workspace import Workspace
from forms import documents, form, register

# Made-up unreadable bytes.
BROKEN = b"%PDF-1.4\xff\xfe"


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_layers_are_readable_by_name(spark, scratch, table_format):
    layers = claims_batch_run(spark, documents(spark, [form(), form("POL-102"), BROKEN]), register(spark),
                              Workspace(scratch + "/desk"))
    namespace = "published_" + hashlib.sha256(scratch.encode()).hexdigest()[:12]
    for _ in range(2):
        publish_layers(spark, layers, namespace, scratch + "/tables", table_format)
        found = {r.table_name: (r.rows, r.paths) for r in table_summary(spark, namespace, table_format).collect()}
        assert found == {"bronze_claims": (2, 2), "silver_claims": (2, 2), "gold_claims_report": (2, 2),
                         "ingest_errors": (1, 1)}
    assert sorted(map(tuple, spark.table(f"{namespace}.gold_claims_report").collect())) == sorted(
        map(tuple, layers.gold.collect()))
    other = {"parquet": "orc", "orc": "parquet"}[table_format]
    for root, wanted in ((scratch + "/elsewhere", table_format), (scratch + "/tables", other)):
        with pytest.raises(ValueError):
            publish_layers(spark, layers, namespace, root, wanted)


def test_kept_errors_become_claims_without_fields(spark, scratch):
    files = documents(spark, [form(), BROKEN, "no fields at all", BROKEN])
    layers = claims_batch_run(spark, files, register(spark), Workspace(scratch), on_error="keep")
    gold = [(r.is_duplicate, r.claim_status) for r in layers.gold.orderBy("path").collect()]
    flagged = (True, "FLAGGED - DUPLICATE (UNDER REVIEW)")
    assert gold == [(False, "APPROVED"), (False, "REJECTED - POLICY NOT FOUND"), flagged, flagged]
    assert layers.errors.count() == 0
    assert layers.bronze.where("raw_text LIKE 'Parsing Error: _%'").count() == 2
    with pytest.raises(ValueError):
        claims_batch_run(spark, files, register(spark), Workspace(scratch), on_error="ignore")


def test_pages_left_out(spark):
    texts = ["one\fItemised Invoice\nTotal Amount: 5\ftwo", "Itemised Invoice", " Itemised Invoice\f", "", BROKEN]
    rows = extract_pages_without("Itemised Invoice")(documents(spark, texts)).orderBy("path").collect()
    assert [r.raw_text for r in rows] == ["onetwo", "", " Itemised Invoice", "", None]
    assert [r.extract_error is None for r in rows] == [True] * 4 + [False]
