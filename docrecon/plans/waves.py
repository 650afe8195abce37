"""Reconcile in two waves with a policy upsert in between.

Wave 1 (documents before the cutoff) is reconciled against the register and
committed. Policy changes are then applied, and wave 2 is reconciled against the
new policies, with duplicates judged against the committed wave-1 keys and earlier
wave-2 rows. Wave-1 verdicts are never recomputed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrecon.operators.dedup import flag_duplicates, flag_incremental
from docrecon.operators.policies import one_policy_per_key, upsert_policies, validate_policies
from docrecon.operators.reconcile import reconcile_flagged
from docrecon.plans.workspace import Workspace
from docrecon.schemas import GOLD, POLICIES, POLICY_COLUMNS
from docrecon.sources.fs import join
from docrecon.sources.layers import read_table, write_table

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def reconcile_with_policy_updates(spark: SparkSession, silver: DataFrame, register: DataFrame,
                                  changes: DataFrame, ws: Workspace, *,
                                  cutoff: dt.datetime = DEFAULT_CUTOFF,
                                  as_of: dt.datetime | None = None, **hot) -> DataFrame:
    """Reconcile wave 1, apply policy changes, reconcile wave 2; return both waves' gold rows."""
    before = F.col("ingested_time") < F.lit(cutoff).cast("timestamp")
    wave1_path, wave2_path = join(ws.gold, "wave_1"), join(ws.gold, "wave_2")

    current = one_policy_per_key(register)
    wave1 = reconcile_flagged(flag_duplicates(silver.where(before)), current, as_of=as_of, **hot)
    write_table(wave1, wave1_path)
    committed1 = read_table(spark, wave1_path, GOLD)

    upserted = upsert_policies(current, validate_policies(changes)).select(*POLICY_COLUMNS)
    write_table(upserted, join(ws.policies, "after_wave_1"))
    policies2 = read_table(spark, join(ws.policies, "after_wave_1"), POLICIES)

    flagged2 = flag_incremental(silver.where(~before), committed1.select("surrogate_key"), **hot)
    write_table(reconcile_flagged(flagged2, policies2, as_of=as_of, **hot), wave2_path)

    return (read_table(spark, wave1_path, GOLD).withColumn("wave", F.lit(1))
            .unionByName(read_table(spark, wave2_path, GOLD).withColumn("wave", F.lit(2))))
