"""Field grammars: how the five labelled claim fields are found in document text.

A grammar is data: one Java regular expression per field, whose group 1 is the
value. Labels are case-blind and unanchored, the leftmost match in the whole text
wins, and whitespace (newlines included) may surround the colon, so a value on the
line after its label is found too. ``\\s`` and ``\\d`` are ASCII classes in Java,
which is what the grammars intend: a non-ASCII letter ends a name.

Two presets ship. ``APP`` is the default. ``NOTEBOOK`` is the older grammar kept so
that a switch of preset can be judged (see ``operators.silver.preset_differences``);
its keys hash a capitalised name, so the two presets never share a duplicate history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from docrecon.functions import text as tx


@dataclass(frozen=True)
class Grammar:
    name: str
    reference: str
    claimant: str
    dates: tuple[str, ...]
    amount: str
    reason: str
    # How the claimant name is stored, and which form of it goes into the content key.
    store_name: Callable[[Column], Column]
    key_name: Callable[[Column], Column]


# Field patterns of the default grammar (group 1 is the value).
APP = Grammar(
    name="app",
    reference=r"(?i)Reference\s*(?:Number|No)?\s*:\s*([A-Z0-9-]+)",
    claimant=r"(?i)(?:Claimant\s*(?:Name)?|Name)\s*:\s*([A-Za-z \t.'-]+)",
    dates=(
        r"(?i)(?:Claim\s*)?Date\s*:\s*(\d{4}-\d{2}-\d{2})",
        r"(?i)(?:Claim\s*)?Date\s*:\s*(\d{2}/\d{2}/\d{4})",
    ),
    amount=r"(?i)(?:Claim\s*)?Amount\s*:\s*\$?([\d,]+(?:\.\d{2})?)",
    reason=r"(?i)Reason\s*(?:for\s*Claim)?\s*:\s*([^\n]+)",
    store_name=tx.title_case,
    key_name=F.lower,
)

# Field patterns of the notebook grammar (group 1 is the value).
NOTEBOOK = Grammar(
    name="notebook",
    reference=r"(?i)Reference\s*(?:No|Number)?\s*:\s*([A-Z0-9-]+)",
    claimant=r"(?i)Claimant\s*(?:Name)?\s*:\s*([A-Za-z \t.'-]+)",
    dates=(r"(?i)Claim\s*Date\s*:\s*([\d-]+)",),
    amount=r"(?i)Claim\s*Amount\s*:\s*\$?([\d,.]+)",
    reason=r"(?i)Reason\s*(?:for\s*Claim)?\s*:\s*([^\n]+)",
    store_name=tx.capitalize_words,
    key_name=lambda name: name,
)

PRESETS = {g.name: g for g in (APP, NOTEBOOK)}


def _find(text: Column, pattern: str) -> Column:
    """Group 1 of the leftmost match, or null when there is none."""
    return tx.empty_to_null(F.regexp_extract(text, pattern, 1))


def extract_reference(text: Column, grammar: Grammar = APP) -> Column:
    """Reference as written (case kept)."""
    return _find(text, grammar.reference)


def extract_claimant(text: Column, grammar: Grammar = APP) -> Column:
    """Claimant name as written, outer spaces and tabs removed; empty is null."""
    return tx.empty_to_null(tx.strip_blanks(F.regexp_extract(text, grammar.claimant, 1)))


def extract_date(text: Column, grammar: Grammar = APP) -> Column:
    """Claim date text, unparsed: the first pattern that matches anywhere wins."""
    return F.coalesce(*[_find(text, p) for p in grammar.dates])


def extract_amount(text: Column, grammar: Grammar = APP) -> Column:
    """Amount text after the label and an optional ``$``."""
    return _find(text, grammar.amount)


def extract_reason(text: Column, grammar: Grammar = APP) -> Column:
    """Rest of the reason line, outer whitespace removed; empty is null."""
    return tx.empty_to_null(tx.strip_ws(F.regexp_extract(text, grammar.reason, 1)))
