"""Gold: reconcile every silver claim against the policy register.

``reconcile_claims`` is one plan: duplicate marking (a grouped min and a join on
``path``), one left join to the policies, and a single projection that computes
the flags once and folds the rule cascade over them. The policy join keeps the
hottest cited references out of the shuffle (``skew.left_join_hot_split``); AQE
turns the remaining shuffle join into a broadcast when the policy side is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrecon.functions import rules
from docrecon.functions.text import strip_ws
from docrecon.operators.dedup import first_submissions, flag_duplicates
from docrecon.operators.skew import HOT_KEY_LIMIT, HOT_KEY_MIN_ROWS, hot_keys, key_counts, left_join_hot_split
from docrecon.schemas import GOLD, MONEY, MONEY_DIFF, columns

POLICY_FIELDS = ["policyholder", "policy_type", "policy_status", "coverage_limit", "effective_date"]

# Policy tables up to this many rows (roughly 100 bytes each) are broadcast to every
# task; larger ones are joined by shuffle with the hot-key split.
BROADCAST_POLICY_ROWS = 500_000


def policies_fit_broadcast(policies: DataFrame, max_rows: int | None = BROADCAST_POLICY_ROWS) -> bool:
    """True when the policy table is proven small enough to broadcast (it is counted)."""
    if not max_rows:
        return False
    return policies.limit(max_rows + 1).count() <= max_rows


def hot_references(claims: DataFrame, *, hot_limit: int = HOT_KEY_LIMIT,
                   hot_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """The most cited references (at most ``hot_limit``), counted from a narrow scan of the claims."""
    return hot_keys(key_counts(claims.select("reference_no"), "reference_no"), "reference_no",
                    limit=hot_limit, min_rows=hot_min_rows)


def join_policies(claims: DataFrame, policies: DataFrame, *, hot_limit: int = HOT_KEY_LIMIT,
                  hot_min_rows: int = HOT_KEY_MIN_ROWS, hot: DataFrame | None = None,
                  broadcast: bool | None = None) -> DataFrame:
    """Claims plus their policy's fields and ``is_policy_found``; unmatched claims stay.

    ``policies`` must be one row per normalised reference (``one_policy_per_key``).
    A policy table proven small (``policies_fit_broadcast``) is broadcast, so claims
    are never shuffled by reference and hot references cost nothing. A larger one
    is joined by shuffle, with the hot references served from a bounded broadcast.
    ``hot`` may name the hot references up front (counted on the raw claims, so the
    count does not repeat work done on ``claims``).
    """
    right = policies.select("reference_no", *POLICY_FIELDS)
    if broadcast is None:
        broadcast = policies_fit_broadcast(policies)
    if broadcast:
        found = right.withColumn("is_policy_found", F.lit(True))
        return (claims.join(F.broadcast(found), "reference_no", "left")
                .withColumn("is_policy_found", F.coalesce(F.col("is_policy_found"), F.lit(False))))
    if hot is None:
        hot = hot_references(claims, hot_limit=hot_limit, hot_min_rows=hot_min_rows)
    return left_join_hot_split(claims, right, "reference_no", hot, F.col("path"), matched_col="is_policy_found")


def _lower_trim(col: Column) -> Column:
    return F.lower(strip_ws(col))


def side_by_side_columns() -> list[Column]:
    """The policy's holder, type, status and limit next to the claim (limit 0.00 when blank)."""
    found = F.col("is_policy_found")
    return [
        F.col("policyholder").alias("policyholder_db"),
        F.col("policy_type").alias("policy_type_db"),
        F.col("policy_status").alias("policy_status_db"),
        F.when(found, F.coalesce(F.col("coverage_limit"), F.lit(0).cast(MONEY))).alias("coverage_limit_db"),
    ]


def validation_flag_columns() -> list[Column]:
    """The four checks and the amount over (+) or under (-) the limit; never null."""
    found = F.col("is_policy_found")
    amount = F.coalesce(F.col("claim_amount"), F.lit(0).cast(MONEY))
    limit = F.coalesce(F.col("coverage_limit_db"), F.lit(0).cast(MONEY))
    name_match = F.coalesce(_lower_trim(F.col("claimant_name")) == _lower_trim(F.col("policyholder_db")), F.lit(False))
    active = F.coalesce(_lower_trim(F.col("policy_status_db")) == F.lit("active"), F.lit(False))
    return [
        found.alias("is_policy_found"),
        (found & name_match).alias("is_name_matched"),
        (found & active).alias("is_policy_active"),
        (found & (amount > limit)).alias("is_limit_exceeded"),
        F.when(found, (amount - limit).cast(MONEY_DIFF)).otherwise(F.lit(0).cast(MONEY_DIFF)).alias("amount_difference"),
    ]


def verdict_columns(rule_set=rules.CLAIM_RULES) -> list[Column]:
    """Status, fixed reason, outcome class and filled-in reason of the rule cascade."""
    status = rules.claim_status(rule_set)
    return [
        status.alias("claim_status"),
        rules.rejection_reason(rule_set).alias("rejection_reason"),
        rules.outcome_class(status).alias("outcome"),
        rules.reason_detail(rule_set).alias("reason_detail"),
    ]


def processed_at(as_of: dt.datetime | None) -> Column:
    """The run's processing instant: a caller-given ``as_of`` makes reruns reproducible."""
    return F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()


def apply_rules(joined: DataFrame, as_of: dt.datetime | None = None, rule_set=rules.CLAIM_RULES) -> DataFrame:
    """From claims with ``is_duplicate`` and their joined policy to gold rows.

    A claim column that ``joined`` lacks, such as the long reason, is left out.
    """
    staged = joined.select("*", *side_by_side_columns()).drop(*POLICY_FIELDS)
    staged = staged.select(*[c for c in staged.columns if c != "is_policy_found"], *validation_flag_columns())
    decided = staged.select("*", *verdict_columns(rule_set), processed_at(as_of).alias("processed_time"))
    return decided.select(*[c for c in columns(GOLD) if c in decided.columns])


def reconcile_flagged(flagged: DataFrame, policies: DataFrame, *, as_of: dt.datetime | None = None,
                      hot_limit: int = HOT_KEY_LIMIT, hot_min_rows: int = HOT_KEY_MIN_ROWS,
                      rule_set=rules.CLAIM_RULES, hot: DataFrame | None = None,
                      broadcast: bool | None = None) -> DataFrame:
    """Gold rows for silver rows that already carry ``is_duplicate``."""
    joined = join_policies(flagged, policies, hot_limit=hot_limit, hot_min_rows=hot_min_rows, hot=hot,
                           broadcast=broadcast)
    return apply_rules(joined, as_of, rule_set)


def reconcile_claims(silver: DataFrame, policies: DataFrame, *, as_of: dt.datetime | None = None,
                     hot_limit: int = HOT_KEY_LIMIT, hot_min_rows: int = HOT_KEY_MIN_ROWS,
                     rule_set=rules.CLAIM_RULES, broadcast: bool | None = None) -> DataFrame:
    """Silver claims and one-policy-per-key policies to the gold verdict table.

    With a policy table proven small, duplicates are marked (one shuffle by
    ``path``) and policies are joined map-side from a broadcast. Otherwise the
    policy lookup runs on a narrow ``(path, reference_no)`` projection; its result
    and the originals of every content key are then both joined to the full silver
    rows on ``path``. Two joins on the same key share one partitioning, so the wide
    silver rows (reasons can be kilobytes long) are still shuffled only once.
    """
    if broadcast is None:
        broadcast = policies_fit_broadcast(policies)
    if broadcast:
        return reconcile_flagged(flag_duplicates(silver), policies, as_of=as_of, rule_set=rule_set, broadcast=True)
    hot = hot_references(silver, hot_limit=hot_limit, hot_min_rows=hot_min_rows)
    policy_of_path = (join_policies(silver.select("path", "reference_no"), policies, hot=hot, broadcast=False)
                      .drop("reference_no"))
    originals = first_submissions(silver).select(F.col("original_path").alias("_original_path"),
                                                 F.lit(True).alias("_is_original"))
    joined = (silver.join(originals, F.col("path") == F.col("_original_path"), "left")
              .withColumn("is_duplicate", F.col("_is_original").isNull())
              .drop("_original_path", "_is_original")
              .join(policy_of_path, "path", "left"))
    return apply_rules(joined, as_of, rule_set)
