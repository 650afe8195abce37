"""Policy maintenance: validate change requests, upsert, write a new register version.

The register is never modified in place. Each run writes the next free version (the keys it
changed, see ``register_versions``) and a report of refused changes that bears the version and a
fingerprint of the run's inputs. A rerun on the same inputs finds that report and writes
the same version again; every other version stays readable.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrecon.operators.policies import one_policy_per_key, upsert_policies, validate_policies
from docrecon.plans.workspace import Workspace
from docrecon.sources.fs import join, subfolders
from docrecon.sources.layers import read_table, write_table
from docrecon.sources.register_versions import add_version, read_version, version_history, versions


@dataclass
class PolicyVersion:
    version: int
    policies: DataFrame
    refused: DataFrame | None


def fingerprint(*tables: DataFrame, run: str = "") -> str:
    """A short text that depends on the rows of the tables, but not on their order, and on ``run``."""
    parts = [run]
    for table in tables:
        row = F.xxhash64(*table.columns).cast("decimal(20,0)")
        parts.append(str(table.agg(F.count("*"), F.sum(row)).first()))
    return hashlib.sha256("".join(parts).encode()).hexdigest()[:32]


def policy_upsert_job(spark: SparkSession, register: DataFrame, changes: DataFrame, ws: Workspace,
                      run: str = "") -> PolicyVersion:
    """Apply ``changes`` to ``register`` and commit the result as a version.

    Runs with different names write versions of their own even if their inputs are equal.
    """
    root, inputs = ws.table("policy_versions"), fingerprint(register, changes, run=run)
    earlier = [name for name in subfolders(ws.policy_refusals) if name.endswith(inputs)]
    version = int(earlier[0].split("-")[0][1:]) if earlier else max(versions(root), default=0) + 1
    validated = validate_policies(changes)
    refused_path = join(ws.policy_refusals, f"v{version:06d}-{inputs}")
    write_table(validated.where("NOT is_valid"), refused_path)
    add_version(spark, root, upsert_policies(one_policy_per_key(register), validated), version)
    return PolicyVersion(version=version, policies=read_version(spark, root, version),
                         refused=read_table(spark, refused_path, validated.schema))


def policy_version_history(spark: SparkSession, register: DataFrame, changes: DataFrame, runs: int,
                           ws: Workspace) -> DataFrame:
    """Maintain the register in ``runs`` runs and report what each version changed.

    ``changes`` has a column ``run`` from 1 to ``runs``. Version 1 is the register as it
    stands, and every run writes one more, even if it changes nothing. Each pair of inputs
    has versions of its own, so a rerun adds none.
    """
    ws = Workspace(ws.table(f"history-{fingerprint(register, changes)}"))
    root, log = ws.table("policy_versions"), ws.table("changes")
    write_table(changes, log)
    changes = read_table(spark, log, changes.schema)
    if not versions(root):
        add_version(spark, root, one_policy_per_key(register), 1)
    policies = read_version(spark, root, 1)
    for run in range(1, runs + 1):
        policies = policy_upsert_job(spark, policies.withColumn("line_no", F.lit(1)),
                                     changes.where(F.col("run") == run).drop("run"), ws, f"run {run}").policies
    return version_history(spark, root)
