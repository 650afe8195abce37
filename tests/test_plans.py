import re

from docrecon import queries, tables
from docrecon.operators.audit import current_gold, latest_decisions
from docrecon.operators.policies import one_policy_per_key
from docrecon.operators.reconcile import reconcile_claims
from docrecon.plans.batch import claims_batch_run, read_bronze, read_errors
from docrecon.plans.policy_job import policy_upsert_job
from docrecon.plans.workspace import Workspace
from docrecon.sources.layers import read_table

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|PythonUDF|CartesianProduct|BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_is_jvm_only_and_has_no_nested_loops(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    silver = queries.silver_inline(spark, folder)
    gold = reconcile_claims(silver, one_policy_per_key(tables.policy_register(spark, folder)))
    current = current_gold(gold, latest_decisions(tables.audit_decisions(spark, folder)))
    for df in (gold, current):
        text = plan_text(df)
        assert not FORBIDDEN.search(text), FORBIDDEN.search(text)


def test_bytes_are_dropped_before_bronze_is_written(spark, data_dir, scratch):
    ws = Workspace(scratch)
    claims_batch_run(spark, queries.documents(spark, f"{data_dir}/sf0.001"),
                     tables.policy_register(spark, f"{data_dir}/sf0.001"), ws)
    assert "content" not in read_table(spark, ws.bronze).columns
    assert "content" not in plan_text(read_bronze(spark, ws))


def test_batch_rerun_replaces_tables(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    ws = Workspace(scratch)
    docs = queries.documents(spark, folder)
    reg = tables.policy_register(spark, folder)
    first = claims_batch_run(spark, docs, reg, ws)
    counts = (first.gold.count(), read_bronze(spark, ws).count(), read_errors(spark, ws).count())
    second = claims_batch_run(spark, docs, reg, ws)
    assert (second.gold.count(), read_bronze(spark, ws).count(), read_errors(spark, ws).count()) == counts
    assert counts[0] + counts[2] == docs.count()
    assert (first.gold.count(), first.bronze.count(), first.errors.count()) == counts


def test_policy_job_rerun_gives_same_version(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    ws = Workspace(scratch)
    reg, changes = tables.policy_register(spark, folder), tables.policy_changes(spark, folder)
    one = policy_upsert_job(spark, reg, changes, ws)
    rows = sorted(map(tuple, one.policies.collect()))
    refused = one.refused.count()
    two = policy_upsert_job(spark, reg, changes, ws)
    assert two.version == one.version and sorted(map(tuple, two.policies.collect())) == rows
    assert two.refused.count() == refused


def test_shuffle_path_moves_wide_silver_rows_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    ws = Workspace(scratch)
    silver = claims_batch_run(spark, queries.documents(spark, folder), tables.policy_register(spark, folder), ws).silver
    gold = reconcile_claims(silver, one_policy_per_key(tables.policy_register(spark, folder)), broadcast=False)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = gold._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    wide_scans = [line for line in text.splitlines() if "FileScan parquet" in line and "claim_reason" in line]
    assert len(wide_scans) == 1
    assert not FORBIDDEN.search(text)


def test_policy_versions_all_stay_readable(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    ws = Workspace(scratch)
    reg, changes = tables.policy_register(spark, folder), tables.policy_changes(spark, folder)
    early = policy_upsert_job(spark, reg, changes.where("change_seq % 2 = 0"), ws)
    rows = sorted(map(tuple, early.policies.collect()), key=repr)
    late = policy_upsert_job(spark, reg, changes, ws)
    assert (early.version, late.version) == (1, 2)
    assert sorted(map(tuple, early.policies.collect()), key=repr) == rows
