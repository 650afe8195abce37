import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from docrecon.operators.policies import (lookup_policies, one_policy_per_key, register_conflicts, upsert_policies,
                                         validate_policies)
from docrecon.plans.policy_job import policy_version_history
from docrecon.plans.workspace import Workspace
from docrecon.schemas import POLICIES, POLICY_CHANGES, SILVER
from docrecon.sources import commits, register_versions
from docrecon.sources.layers import read_parts
from docrecon.sources.register_versions import versions
from forms import register

CHANGES = [
    (1, " pol-101 ", "  John Smith  ", None, "active", None, None),
    (2, "POL-555", None, "Home", None, Decimal("10.00"), dt.date(2026, 2, 2)),
    (2, "POL-555", None, "Home", None, Decimal("10.00"), dt.date(2026, 2, 2)),
    (3, "   ", "X", None, None, None, None),
    (4, "pol-", "X", None, None, None, None),
    (5, "POL-7", "   ", None, None, None, None),
    (6, "POL-8", "Y", None, None, Decimal("-1.00"), None),
    (7, None, "Z", None, None, None, None),
    (8, "POL-101", "Later Holder", None, None, Decimal("9.00"), None),
]


def test_validate_policies(spark):
    rows = {r.change_seq: r for r in validate_policies(spark.createDataFrame(CHANGES, POLICY_CHANGES)).collect()}
    assert len(rows) == 8
    assert rows[1].reference_no == "POL-101" and rows[1].policyholder == "John Smith"
    assert rows[1].policy_type == "General" and rows[1].coverage_limit == Decimal("0.00")
    assert rows[1].effective_date == dt.date(2026, 1, 1) and rows[1].is_valid
    assert rows[2].policyholder == "Unknown" and rows[2].policy_status == "Active"
    assert [rows[i].refusal for i in (3, 4, 5, 6, 7)] == [
        "blank key", "bare prefix", "blank holder", "negative limit", "blank key"]


def test_upsert_is_idempotent_and_replaces_whole_rows(spark):
    current = one_policy_per_key(register(spark))
    validated = validate_policies(spark.createDataFrame(CHANGES, POLICY_CHANGES))
    once = upsert_policies(current, validated)
    rows = {r.reference_no: r for r in once.collect()}
    assert rows["POL-101"].policyholder == "Later Holder" and rows["POL-101"].change_seq == 8
    assert rows["POL-101"].policy_type == "General"
    assert rows["POL-555"].change_seq == 2 and rows["POL-102"].change_seq is None
    assert len(rows) == 5
    twice = upsert_policies(once.drop("change_seq"), validated)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_first_line_wins_and_conflicts(spark):
    rows = [(5, " pol-9 ", "A", "T", "Active", None, None), (2, "POL-9", "B", "T", "Active", None, None),
            (3, "POL-9", "B", "T", "Active", None, None), (4, "", "C", None, None, None, None),
            (1, "POL-1", None, None, None, None, None)]
    reg = register(spark, rows)
    first = {r.reference_no: r for r in one_policy_per_key(reg).collect()}
    assert set(first) == {"POL-9", "POL-1"} and first["POL-9"].line_no == 2
    conflicts = register_conflicts(reg).collect()
    assert [(r.reference_no, r.lines, r.versions, r.first_line_no) for r in conflicts] == [("POL-9", 3, 2, 2)]


def test_lookup_one_row_per_key(spark):
    silver = spark.createDataFrame([(f"p{i}", None, "k", "POL-101" if i % 2 else "POL-9", None, None, None, None)
                                    for i in range(10)], SILVER)
    out = {r.reference_no: r for r in lookup_policies(silver, one_policy_per_key(register(spark))).collect()}
    assert out["POL-101"].is_policy_found and not out["POL-9"].is_policy_found


def test_version_history_of_maintenance_runs(spark, scratch):
    change = ("New Holder", "Auto", "Active", Decimal("10.00"), dt.date(2026, 1, 1))
    rows = [(1, "POL-900", *change, 1), (2, " pol-101 ", *change, 1), (3, "", *change, 2), (4, "POL-900", *change, 3),
            (5, "POL-900", "Other Holder", *change[1:], 4), (5, "POL-900", "Other Holder", *change[1:], 4)]
    changes = spark.createDataFrame(rows, T.StructType([*POLICY_CHANGES.fields, T.StructField("run", T.IntegerType())]))
    expected = [(1, 4, None, None), (2, 5, "POL-101", "updated"), (2, 5, "POL-900", "inserted"), (3, 5, None, None),
                (4, 5, None, None), (5, 5, "POL-900", "updated"), (6, 5, None, None)]
    for _ in range(2):
        history = policy_version_history(spark, register(spark), changes, 5, Workspace(scratch))
        assert sorted(map(tuple, history.collect()), key=str) == expected
    (inputs,) = [name for name in os.listdir(scratch) if name.startswith("history-")]
    root = f"{scratch}/{inputs}/policy_versions"
    assert versions(root) == [1, 2, 3, 4, 5, 6]
    assert [read_parts(spark, commits.batches(root, [v]), register_versions.CHANGES).count() for v in versions(root)] == [4, 2, 0, 0, 1, 0]


@pytest.mark.parametrize("base_every", [16, 2])
def test_every_version_can_be_read_as_of_its_number(spark, scratch, monkeypatch, base_every):
    monkeypatch.setattr(register_versions, "BASE_EVERY", base_every)
    draw, written = random.Random(3), []
    for version in range(1, 6):
        rows = [(f"POL-{i}", draw.choice(["A", None]), None, draw.choice(["Active", "Expired"]), None, None)
                for i in range(12) if draw.random() < 0.7]
        register_versions.add_version(spark, scratch, spark.createDataFrame(rows, POLICIES), version)
        written.append(sorted(rows))
    assert [sorted(map(tuple, register_versions.read_version(spark, scratch, v).collect())) for v in range(6)] == [[], *written]
    sizes = {r.version: r.policies for r in register_versions.version_history(spark, scratch).collect()}
    assert sizes == {v: len(rows) for v, rows in enumerate(written, 1)}
