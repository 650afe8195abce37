import datetime as dt
import os
from decimal import Decimal

from docrecon.operators.ingest import bronze_records, extract_text
from docrecon.operators.policies import one_policy_per_key
from docrecon.operators.reconcile import reconcile_claims
from docrecon.operators.silver import silver_claims
from docrecon.schemas import BRONZE, GOLD, POLICIES, POLICY_COLUMNS
from docrecon.sources.documents import read_documents
from docrecon.sources.layers import read_layer_json, write_layer_json, write_table
from docrecon.sources.policies_csv import (ensure_seeded, read_latest_policies, read_policies_csv, versions,
                                           write_policy_version)
from pyspark.sql import functions as F

from forms import documents, form, register


def land(folder, names_and_bytes, mtime=1_780_000_000):
    for name, data in names_and_bytes:
        target = os.path.join(folder, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as handle:
            handle.write(data)
        os.utime(target, (mtime, mtime))


def test_binary_scan_filters_and_relative_paths(spark, scratch):
    land(scratch, [("intake/2026/01/01/a.pdf", form().encode()), ("intake/2026/01/01/b.PDF", b"x"),
                   ("intake/2026/01/01/c.pdf.part", b"x"), ("intake/2026/01/01/_d.pdf", b"x"),
                   ("intake/2026/01/02/e.pdf", b""), ("intake/2026/01/02/f.pdf", b"y")])
    rows = read_documents(spark, scratch).collect()
    assert sorted(r.path for r in rows) == ["intake/2026/01/01/a.pdf", "intake/2026/01/02/f.pdf"]
    assert all(r.length == len(r.content) for r in rows)
    assert rows[0].modificationTime == dt.datetime.fromtimestamp(1_780_000_000)


def test_json_round_trip_is_exact(spark, scratch):
    texts = [form(name="Zoë Mardale", reason="Dégâts des eaux"), form("POL-999"), form(amount=None)]
    bronze = bronze_records(extract_text(documents(spark, texts)))
    gold = reconcile_claims(silver_claims(bronze), one_policy_per_key(register(spark)),
                            as_of=dt.datetime(2027, 1, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc))
    write_layer_json(gold, scratch + "/gold")
    back = read_layer_json(spark, scratch + "/gold", GOLD)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, gold.collect()))
    parts = [name for name in os.listdir(scratch + "/gold") if name.startswith("part-")]
    assert parts and all(name.endswith(".json.gz") for name in parts)


def test_json_skips_malformed_lines_and_missing_folder(spark, scratch):
    bronze = bronze_records(extract_text(documents(spark, [form()])))
    write_layer_json(bronze, scratch + "/bronze")
    with open(scratch + "/bronze/part-broken.json", "w") as handle:
        handle.write("{intake/broken.pdf\n")
    back = read_layer_json(spark, scratch + "/bronze", BRONZE)
    assert back.count() == 1 and len(back.collect()) == 1
    assert read_layer_json(spark, scratch + "/missing", BRONZE).count() == 0


def test_policy_csv_versions_and_seed(spark, scratch):
    root = scratch + "/policies"
    assert ensure_seeded(spark, root) == 1
    assert ensure_seeded(spark, root) == 1
    rows = [(1, " POL-1 ", "Ann O'Hara, Jr.", "Auto", "Active", None, dt.date(2026, 1, 1))]
    pol = one_policy_per_key(register(spark, rows)).select(*POLICY_COLUMNS)
    assert write_policy_version(pol, root) == 2 and versions(root) == [1, 2]
    seed = read_policies_csv(spark, root + "/v000001")
    assert seed.count() == 4
    latest = read_latest_policies(spark, root).first()
    assert latest.policyholder == "Ann O'Hara, Jr." and latest.coverage_limit == Decimal("0.00")


def test_policy_csv_keeps_quotes_commas_and_line_breaks(spark, scratch):
    row = ("POL-1", 'Acme "Best", Ltd\nBranch 2', "Auto", "Active", Decimal("5.00"), None)
    write_policy_version(spark.createDataFrame([row], POLICIES), scratch)
    assert [tuple(r) for r in read_latest_policies(spark, scratch).collect()] == [row]


def test_utc_text_at_a_clock_change(spark):
    from docrecon.functions.labels import utc_date, utc_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = F.timestamp_micros(F.lit(1_772_937_000_000_000))
        assert tuple(spark.range(1).select(utc_text(at), utc_date(at).cast("string")).first()) == (
            "2026-03-08 02:30:00", "2026-03-08")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_layers_are_written_compressed(spark, scratch):
    folder = write_table(spark.range(10), scratch + "/numbers")
    parts = [name for name in os.listdir(folder) if name.startswith("part-")]
    assert parts and all(name.endswith(".zstd.parquet") or name.endswith(".zst.parquet") for name in parts)
