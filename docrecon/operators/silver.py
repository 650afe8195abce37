"""Silver: typed claim fields and the content key, one row per readable document.

Parsing is stateless and depends on a row's text only, so the same function serves
the batch job and the streaming query. All of it is built-in Column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrecon.functions import fields as fl
from docrecon.functions.keys import surrogate_key
from docrecon.functions.money import parse_amount
from docrecon.functions.text import normalize_reference
from docrecon.schemas import SILVER, columns


def raw_fields(bronze: DataFrame, grammar: fl.Grammar = fl.APP) -> DataFrame:
    """The five field values as written, before normalisation."""
    text = F.col("raw_text")
    return bronze.select(
        "path", "ingested_time",
        fl.extract_reference(text, grammar).alias("reference_raw"),
        fl.extract_claimant(text, grammar).alias("claimant_raw"),
        fl.extract_date(text, grammar).alias("claim_date"),
        fl.extract_amount(text, grammar).alias("amount_raw"),
        fl.extract_reason(text, grammar).alias("claim_reason"),
    )


def silver_claims(bronze: DataFrame, grammar: fl.Grammar = fl.APP) -> DataFrame:
    """Bronze rows to silver rows with the declared silver schema."""
    parsed = raw_fields(bronze, grammar).select(
        "path", "ingested_time",
        normalize_reference(F.col("reference_raw")).alias("reference_no"),
        grammar.store_name(F.col("claimant_raw")).alias("claimant_name"),
        "claim_date",
        parse_amount(F.col("amount_raw")).alias("claim_amount"),
        "claim_reason",
    )
    keyed = parsed.withColumn("surrogate_key", surrogate_key(
        F.col("reference_no"), grammar.key_name(F.col("claimant_name")),
        F.col("claim_date"), F.col("claim_amount")))
    return keyed.select(*columns(SILVER))


def preset_differences(bronze: DataFrame, left: fl.Grammar = fl.APP, right: fl.Grammar = fl.NOTEBOOK) -> DataFrame:
    """Documents the two grammars read differently (reference, name, date, amount).

    Names are compared case-blind; a NULL equals a NULL. Both parses come from one
    scan of the text.
    """
    text = F.col("raw_text")

    def fields_of(g: fl.Grammar, prefix: str):
        return [
            normalize_reference(fl.extract_reference(text, g)).alias(f"{prefix}_reference_no"),
            g.store_name(fl.extract_claimant(text, g)).alias(f"{prefix}_claimant_name"),
            fl.extract_date(text, g).alias(f"{prefix}_claim_date"),
            parse_amount(fl.extract_amount(text, g)).alias(f"{prefix}_claim_amount"),
        ]

    # Evaluate each grammar once: the comparison filters rows produced by ``inline``,
    # which Catalyst cannot push below, so the regular expressions are not copied
    # into the filter and run a second time.
    both = bronze.select(F.inline(F.array(F.struct(F.col("path"), *fields_of(left, "app"),
                                                   *fields_of(right, "nb")))))
    differs = (~F.col("app_reference_no").eqNullSafe(F.col("nb_reference_no"))
               | ~F.lower(F.col("app_claimant_name")).eqNullSafe(F.lower(F.col("nb_claimant_name")))
               | ~F.col("app_claim_date").eqNullSafe(F.col("nb_claim_date"))
               | ~F.col("app_claim_amount").eqNullSafe(F.col("nb_claim_amount")))
    return both.where(differs).select(
        "path", "app_reference_no", "nb_reference_no", "app_claimant_name", "nb_claimant_name",
        "app_claim_date", "nb_claim_date", "app_claim_amount", "nb_claim_amount")
