"""Claims over time: past verdicts, money approved per policy, waiting reviews, policy changes.

None of these changes a verdict. Keys that hold very many rows, such as a fleet policy, are
cut by day, so no task gets all rows of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docrecon.functions.labels import utc_date
from docrecon.operators.dedup import flag_duplicates
from docrecon.operators.policies import upsert_policies
from docrecon.operators.reconcile import hot_references, reconcile_flagged
from docrecon.operators.skew import hot_keys, key_counts, left_join_hot_split, rank_within_key
from docrecon.schemas import DECISIONS, MONEY, columns


def verdict_history(gold: DataFrame, decisions: DataFrame, **hot) -> DataFrame:
    """One row per path and period: the rules' verdict, then every decision in its order.

    A period ends when the next begins; the last one has no end. Identical decisions count
    once, and decisions on paths without a verdict are left out. ``hot`` goes to ``hot_keys``.
    """
    first = gold.select("path", F.lit(False).alias("is_decision"), F.col("ingested_time").alias("valid_from"),
                        F.lit(None).cast("string").alias("decided_by"), "claim_status")
    later = (decisions.select(*columns(DECISIONS)).dropDuplicates().join(gold.select("path"), "path", "left_semi")
             .select("path", F.lit(True), "audited_time", "audited_by", "new_status"))
    steps = first.union(later)
    ranked = rank_within_key(steps, "path", ["is_decision", "valid_from", "decided_by", "claim_status"],
                             hot_keys(key_counts(later, "path"), "path", **hot), rank_col="period",
                             slice_by=F.struct("is_decision", utc_date(F.col("valid_from")).alias("day")))
    following = ranked.select("path", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_until"))
    return (ranked.join(following, ["path", "period"], "left")
            .select("path", "period", "claim_status", "valid_from", "valid_until", "decided_by"))


def approved_claims(current: DataFrame) -> DataFrame:
    """Approved claims with a known policy: its limit, the amount (0 if missing) and the day."""
    return (current.where((F.col("outcome") == "APPROVED") & F.col("is_policy_found"))
            .select("reference_no", F.col("coverage_limit_db").alias("coverage_limit"), "path", "ingested_time",
                    F.coalesce("claim_amount", F.lit(0).cast(MONEY)).alias("amount"),
                    utc_date(F.col("ingested_time")).alias("day")))


def cumulative_coverage(approved: DataFrame) -> DataFrame:
    """Policies whose ``approved_claims`` add up to more than the limit, and the claim that crossed it.

    Amounts are summed per day first. Only days of policies above their limit are then looked
    at claim by claim, each day starting from the sum of the days before.
    """
    policy = Window.partitionBy("reference_no")
    earlier = policy.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (approved.groupBy("reference_no", "coverage_limit", "day")
            .agg(F.sum("amount").alias("day_amount"), F.count("*").alias("day_claims"))
            .select("reference_no", "coverage_limit", "day",
                    F.coalesce(F.sum("day_amount").over(earlier), F.lit(0)).alias("before"),
                    F.sum("day_claims").over(policy).alias("approved_claims"),
                    F.sum("day_amount").over(policy).cast("decimal(28,2)").alias("approved_amount"))
            .where("approved_amount > coverage_limit"))
    within = Window.partitionBy("reference_no", "day").orderBy("ingested_time", "path").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (approved.drop("coverage_limit").join(days, ["reference_no", "day"])
            .withColumn("running", F.col("before") + F.sum("amount").over(within))
            .where("running > coverage_limit")
            .groupBy("reference_no", "coverage_limit", "approved_claims", "approved_amount")
            .agg(F.min(F.struct("ingested_time", "path")).alias("crossing"))
            .select("reference_no", "coverage_limit", "approved_claims", "approved_amount",
                    F.col("crossing.path").alias("crossing_path"),
                    F.col("crossing.ingested_time").alias("crossing_time")))


def review_waits(gold: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per flagged duplicate: when its wait began, and the days on which it began and ended (null: it waits)."""
    decided = decisions.groupBy("path").agg(F.min("audited_time").alias("decided_time"))
    ended = F.when(F.col("decided_time").isNotNull(), F.greatest("decided_time", "ingested_time"))
    return (gold.where("is_duplicate").select("path", "ingested_time").join(decided, "path", "left")
            .select("ingested_time", utc_date(F.col("ingested_time")).alias("began"), utc_date(ended).alias("ended")))


def review_backlog_by_day(waits: DataFrame) -> DataFrame:
    """Per day, from the first to the last with a change: waits begun, ended and open, and the oldest open one.

    Of the waits that end on one day only the oldest can be the oldest open one, so at most one
    row per day is spread over the days it covers. All else is one row per day as well.
    """
    changes = (waits.select(F.col("began").alias("day"), F.lit(1).alias("flagged"), F.lit(0).alias("decided"))
               .union(waits.where("ended IS NOT NULL").select("ended", F.lit(0), F.lit(1)))
               .groupBy("day").agg(F.sum("flagged").alias("flagged"), F.sum("decided").alias("decided")))
    calendar = changes.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    last = F.max(F.greatest("latest", "ended")).over(Window.partitionBy())
    oldest = (waits.groupBy("ended")
              .agg(F.min("ingested_time").alias("since"), F.min("began").alias("began"), F.max("began").alias("latest"))
              .withColumn("until", F.coalesce(F.date_sub("ended", 1), last)).where("began <= until")
              .select("since", F.explode(F.sequence("began", "until")).alias("day"))
              .groupBy("day").agg(F.min("since").alias("oldest_waiting")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(changes, "day", "left").join(oldest, "day", "left").na.fill(0, ["flagged", "decided"])
            .select("day", "flagged", "decided", F.sum(F.col("flagged") - F.col("decided")).over(so_far).alias("waiting"),
                    "oldest_waiting"))


def policy_change_impact(claims: DataFrame, policies: DataFrame, changes: DataFrame) -> DataFrame:
    """Claims whose status differs between ``policies`` and the register after the valid ``changes``.

    Only first submissions that cite a changed policy are judged, once with each register.
    """
    changed = changes.where("is_valid").select("reference_no").distinct()
    cited = left_join_hot_split(flag_duplicates(claims).where("NOT is_duplicate"), changed, "reference_no",
                                hot_references(claims), F.col("path"), matched_col="is_changed")
    cited = cited.where("is_changed").drop("is_changed")
    before = reconcile_flagged(cited, policies).select("path", "reference_no", "claim_amount",
                                                       F.col("claim_status").alias("status_before"))
    after = reconcile_flagged(cited, upsert_policies(policies, changes)).select(
        "path", F.col("claim_status").alias("status_after"))
    return before.join(after, "path").where("status_before <> status_after")
