"""Whitespace, case and name normalisation.

Spark's ``trim`` removes spaces only, so outer whitespace is stripped with an
anchored regular expression over the ASCII whitespace class (space, tab, CR, LF,
FF, VT), the same class the field grammars use.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s without the UNICODE_CHARACTER_CLASS flag: [ \t\n\x0B\f\r].
OUTER_WS = r"^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove outer ASCII whitespace."""
    return F.regexp_replace(col, OUTER_WS, "")


def strip_blanks(col: Column) -> Column:
    """Remove outer spaces and tabs only (what a name run can end with)."""
    return F.regexp_replace(col, r"^[ \t]+|[ \t]+$", "")


def empty_to_null(col: Column) -> Column:
    """The empty text becomes null."""
    return F.nullif(col, F.lit(""))


def normalize_reference(col: Column) -> Column:
    """Comparison form of a policy reference: outer whitespace removed, upper case; empty is null."""
    return empty_to_null(F.upper(strip_ws(col)))


def normalize_name(col: Column) -> Column:
    """Comparison form of a person name: outer whitespace removed, lower case; empty is null."""
    return empty_to_null(F.lower(strip_ws(col)))


def title_case(col: Column) -> Column:
    """Capitalise every maximal run of ASCII letters; any non-letter ends a run.

    ``o'neil-ray`` becomes ``O'Neil-Ray``. ``initcap`` starts a word only after a
    space, so a space is put after every other non-letter, ``initcap`` runs, and
    exactly those added spaces are taken out again. All three steps are built-in
    expressions that stay inside whole-stage codegen.
    """
    spaced = F.regexp_replace(F.lower(col), r"([^a-z ])", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"([^a-zA-Z ]) ", "$1")


def capitalize_words(col: Column) -> Column:
    """Capitalise words separated by spaces only (``O'neil-ray``), as ``initcap`` does."""
    return F.initcap(col)


def base_name(path: Column) -> Column:
    """Text after the last '/', or the whole path when it has none."""
    return F.substring_index(path, "/", -1)
