"""Claim forms and policies built for tests.

All names, references and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from docrecon.schemas import DOCUMENTS, POLICY_REGISTER

BASE_TIME = dt.datetime(2026, 6, 1, 9, 0, tzinfo=dt.timezone.utc)

POLICY_ROWS = [
    (1, "POL-101", "John Smith", "Auto Insurance", "Active", Decimal("5000.00"), dt.date(2025, 1, 1)),
    (2, "POL-102", "Sarah Connor", "Home Insurance", "Active", Decimal("10000.00"), dt.date(2024, 6, 15)),
    (3, "POL-103", "Alice Johnson", "Health Insurance", "Expired", Decimal("25000.00"), dt.date(2023, 1, 1)),
    (4, "POL-104", "Tony Stark", "Commercial Liability", "Active", Decimal("500000.00"), dt.date(2025, 1, 1)),
]


def form(ref="POL-101", name="John Smith", date="2026-05-12", amount="$1,200.00",
         reason="Windshield damage", next_line=False, labels=None) -> str:
    labels = labels or ["Reference Number", "Claimant Name", "Claim Date", "Claim Amount", "Reason for Claim"]
    sep = "\n" if next_line else " "
    lines = ["ACME MUTUAL", "Official Claim Request Document"]
    for label, value in zip(labels, [ref, name, date, amount, reason]):
        if value is None:
            continue
        lines.append(f"{label}:{sep}{value}")
    lines.append("Signed electronically")
    return "\n".join(lines)


def documents(spark, texts, start=BASE_TIME, step_minutes=10):
    """A file listing of the given texts (str or bytes), one minute step apart."""
    rows = []
    for i, text in enumerate(texts):
        content = text.encode("utf-8") if isinstance(text, str) else text
        rows.append((f"intake/2026/06/01/claim_{i:04d}.pdf", start + dt.timedelta(minutes=step_minutes * i),
                     len(content), bytearray(content)))
    return spark.createDataFrame(rows, DOCUMENTS)


def register(spark, rows=None):
    return spark.createDataFrame(rows or POLICY_ROWS, POLICY_REGISTER)
