"""Exact money parsing and display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docrecon.schemas import MONEY


def parse_amount(raw: Column) -> Column:
    """Amount text with commas removed, read as decimal(18,2); null when empty or too large."""
    digits = F.nullif(F.regexp_replace(raw, ",", ""), F.lit(""))
    return digits.try_cast(MONEY)


def format_money(value: Column) -> Column:
    """``$`` + integer digits grouped by commas + two decimals: ``$-3,800.00``; null stays null."""
    return F.concat(F.lit("$"), F.format_number(value, 2))


def format_money_or_none(value: Column) -> Column:
    """Money text for free-text explanations, where a missing value reads ``None``."""
    return F.coalesce(format_money(value), F.lit("None"))
