"""The content key that identifies a claim across resubmissions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"


def amount_key_text(amount: Column) -> Column:
    """Plain decimal text of a two-place amount with one trailing zero dropped.

    ``1200.00`` -> ``1200.0``, ``1234.50`` -> ``1234.5``, ``1234.56`` stays, ``0.00`` -> ``0.0``:
    the shortest form that still keeps one digit after the point.
    """
    return F.regexp_replace(amount.cast("string"), "0$", "")


def surrogate_key(reference_no: Column, name: Column, claim_date: Column, claim_amount: Column) -> Column:
    """Lower-case hex SHA-256 of ``R||N||D||A``; a missing part is the empty text.

    Reason and path are deliberately left out, so a retyped resubmission of the
    same claim gets the same key.
    """
    parts = [reference_no, name, claim_date, amount_key_text(claim_amount)]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *[F.coalesce(p, F.lit("")) for p in parts]), 256)
