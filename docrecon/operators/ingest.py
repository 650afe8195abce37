"""Bronze ingest: document bytes to raw text, with failures contained per document.

The default extractor reads UTF-8 text documents whose pages are separated by form
feeds; it is pure Catalyst (``is_valid_utf8``, ``replace``), so extraction runs in
whole-stage codegen with no Python worker. Jobs take another
extractor as an argument: a function that adds the same two columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrecon.functions.labels import utc_date
from docrecon.schemas import BRONZE, INGEST_ERRORS, INTAKE, columns
from docrecon.sources.documents import is_document

FORM_FEED = "\f"
UTF8_ERROR = "Text extraction failed: content is not valid UTF-8"
KEPT_ERROR = "Parsing Error: "


def extract_text(documents: DataFrame) -> DataFrame:
    """Add ``raw_text`` (strict UTF-8, form feeds removed) and ``extract_error``.

    Pages are the form-feed separated parts, joined in order with no separator.
    Invalid bytes give a null text and a message; the job never fails on them.
    """
    decoded = F.col("content").cast("string")
    valid = F.is_valid_utf8(decoded)
    return documents.withColumns({
        "raw_text": F.when(valid, F.replace(decoded, F.lit(FORM_FEED), F.lit(""))),
        "extract_error": F.when(~valid, F.lit(UTF8_ERROR)),
    })


def extract_pages_without(start: str) -> Callable[[DataFrame], DataFrame]:
    """An extractor like ``extract_text`` that leaves out every page beginning with ``start``.

    It keeps an attachment's numbers, such as an invoice total, apart from the form's own fields.
    """

    def extract(documents: DataFrame) -> DataFrame:
        decoded = F.col("content").cast("string")
        valid = F.is_valid_utf8(decoded)
        pages = F.filter(F.split(decoded, FORM_FEED), lambda page: ~page.startswith(start))
        return documents.withColumns({
            "raw_text": F.when(valid, F.array_join(pages, "")),
            "extract_error": F.when(~valid, F.lit(UTF8_ERROR)),
        })

    return extract


def handle_errors(extracted: DataFrame, on_error: str) -> DataFrame:
    """What becomes of documents without text: ``separate`` leaves them to the error table, and
    ``keep`` gives them the error as their text, so that they flow on as claims without fields."""
    if on_error == "separate":
        return extracted
    if on_error != "keep":
        raise ValueError(f"on_error is 'separate' or 'keep', not {on_error!r}")
    failed = F.col("extract_error").isNotNull()
    return extracted.withColumns({
        "raw_text": F.when(failed, F.concat(F.lit(KEPT_ERROR), "extract_error")).otherwise(F.col("raw_text")),
        "extract_error": F.lit(None).cast("string"),
    })


def bronze_records(extracted: DataFrame) -> DataFrame:
    """Readable documents: identity, time and text, without the bytes."""
    return (extracted.where(F.col("extract_error").isNull())
            .select("path", F.col("modificationTime").alias("ingested_time"), "length", "raw_text")
            .select(*columns(BRONZE)))


def ingest_errors(extracted: DataFrame) -> DataFrame:
    """Unreadable documents with their error message, as a side table."""
    return (extracted.where(F.col("extract_error").isNotNull())
            .select("path", F.col("modificationTime").alias("ingested_time"), "length", "extract_error")
            .select(*columns(INGEST_ERRORS)))


def intake_records(extracted: DataFrame) -> DataFrame:
    """Every document once, readable or not, tagged ``kind`` = 'bronze' or 'error'.

    Written partitioned by ``kind``, so the document bytes are read and decoded a single
    time for bronze and the error table.
    """
    failed = F.col("extract_error").isNotNull()
    return (extracted.select("path", F.col("modificationTime").alias("ingested_time"), "length", "raw_text",
                             "extract_error", F.when(failed, F.lit("error")).otherwise(F.lit("bronze")).alias("kind"))
            .select(*columns(INTAKE)))


def intake_by_day(files: DataFrame) -> DataFrame:
    """Per UTC day of modification time: files landed, documents, readable, unreadable, skipped."""
    doc = is_document()
    readable = doc & F.is_valid_utf8(F.col("content").cast("string"))
    return (files.groupBy(utc_date(F.col("modificationTime")).alias("day"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(doc).alias("documents"),
                 F.count_if(readable).alias("readable"),
                 F.count_if(doc & ~readable).alias("unreadable"))
            .withColumn("skipped", F.col("files") - F.col("documents"))
            .select("day", "files", "documents", "readable", "unreadable", "skipped"))
