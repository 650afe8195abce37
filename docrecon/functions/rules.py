"""The reconciliation rule cascade, as data.

Each rule has a condition over the validation flags, the status it gives, a fixed
explanation and a filled-in explanation. The first rule that fires decides the
claim; the last rule always fires. Every flag is non-null before the cascade runs,
so a NULL can never fall through towards approval.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from docrecon.functions.money import format_money_or_none

DUPLICATE_STATUS = "FLAGGED - DUPLICATE (UNDER REVIEW)"
APPROVED = "APPROVED"


def _shown(col: Column) -> Column:
    """A value as inserted into an explanation; a missing value reads None."""
    return F.coalesce(col.cast("string"), F.lit("None"))


@dataclass(frozen=True)
class Rule:
    name: str
    fires: Callable[[], Column]
    status: str
    reason: str
    detail: Callable[[], Column]


# The cascade in order; statuses and explanations are the published texts.
CLAIM_RULES: tuple[Rule, ...] = (
    Rule("duplicate", lambda: F.col("is_duplicate"),
         DUPLICATE_STATUS,
         "Duplicate claim with identical details detected.",
         lambda: F.lit("This claim has identical details to an already processed claim.")),
    Rule("policy_not_found", lambda: ~F.col("is_policy_found"),
         "REJECTED - POLICY NOT FOUND",
         "Reference policy number not found in reference database.",
         lambda: F.concat(F.lit("Policy reference '"), _shown(F.col("reference_no")),
                          F.lit("' was not found in the reference policies database."))),
    Rule("policy_inactive", lambda: ~F.col("is_policy_active"),
         "REJECTED - POLICY EXPIRED",
         "Target policy is inactive or expired.",
         lambda: F.concat(F.lit("Policy '"), _shown(F.col("reference_no")),
                          F.lit("' is expired or inactive (Status: "), _shown(F.col("policy_status_db")),
                          F.lit(")."))),
    Rule("claimant_mismatch", lambda: ~F.col("is_name_matched"),
         "REJECTED - CLAIMANT MISMATCH",
         "Claimant name does not match policy owner.",
         lambda: F.concat(F.lit("Claimant name '"), _shown(F.col("claimant_name")),
                          F.lit("' does not match policyholder name '"), _shown(F.col("policyholder_db")),
                          F.lit("'."))),
    Rule("coverage_exceeded", lambda: F.col("is_limit_exceeded"),
         "REJECTED - COVERAGE EXCEEDED",
         "Claim amount exceeds the policy coverage limit.",
         lambda: F.concat(F.lit("Claim amount "), format_money_or_none(F.col("claim_amount")),
                          F.lit(" exceeds policy limit of "), format_money_or_none(F.col("coverage_limit_db")),
                          F.lit(" (Diff: "), format_money_or_none(F.col("amount_difference")), F.lit(")."))),
    Rule("approved", lambda: F.lit(True),
         APPROVED,
         "All validations passed. Policy matches and coverage approved.",
         lambda: F.lit("Verification check successful. All criteria matched.")),
)


def _cascade(rules, pick: Callable[[Rule], Column]) -> Column:
    *head, last = rules
    if not head:
        return pick(last)
    expr = F.when(head[0].fires(), pick(head[0]))
    for rule in head[1:]:
        expr = expr.when(rule.fires(), pick(rule))
    return expr.otherwise(pick(last))


def claim_status(rules=CLAIM_RULES) -> Column:
    """Status of the first rule that fires."""
    return _cascade(rules, lambda r: F.lit(r.status))


def rejection_reason(rules=CLAIM_RULES) -> Column:
    """Fixed explanation of the first rule that fires."""
    return _cascade(rules, lambda r: F.lit(r.reason))


def reason_detail(rules=CLAIM_RULES) -> Column:
    """Filled-in explanation of the first rule that fires."""
    return _cascade(rules, lambda r: r.detail())


def outcome_class(status: Column) -> Column:
    """APPROVED, DUPLICATE or REJECTED; exact and case-sensitive."""
    return (F.when(status == F.lit(APPROVED), F.lit("APPROVED"))
            .when(status.contains("DUPLICATE"), F.lit("DUPLICATE"))
            .otherwise(F.lit("REJECTED")))
