"""Intake documents: the binary-file scan of the landing folder.

A document is a landed file whose base name ends in ``.pdf`` (case matters), does
not begin with ``_`` or ``.``, and is not empty. The scan declares its four-column
schema instead of inferring it and filters names by the ``*.pdf`` glob; the same
rule is applied again as a column predicate so that a table already holding a
file listing (same schema) is filtered identically.

Millions of small files are slow to list and to open one by one. They can be landed in bundles
instead: Parquet files of such listings, with many documents each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docrecon.functions.text import base_name
from docrecon.schemas import DOCUMENTS, columns
from docrecon.sources.fs import path_part

PDF_GLOB = "*.pdf"


def is_document(path: Column | None = None, length: Column | None = None) -> Column:
    """A ``*.pdf`` base name, not hidden, not empty."""
    path = F.col("path") if path is None else path
    length = F.col("length") if length is None else length
    name = base_name(path)
    return (name.endswith(".pdf") & ~name.startswith("_") & ~name.startswith(".")
            & (length > 0))


def documents_from_listing(files: DataFrame) -> DataFrame:
    """Keep the documents of a file listing with the binary-file schema."""
    return files.where(is_document()).select(*columns(DOCUMENTS))


def _relative_path(path: Column, folder: str) -> Column:
    """Path of a scanned file relative to the scanned folder."""
    root = path_part(folder).rstrip("/") + "/"
    start = F.locate(root, path)
    return F.when(start > 0, path.substr(start + F.lit(len(root)), F.lit(1 << 30))).otherwise(path)


def read_documents(spark: SparkSession, folder: str, *, stream: bool = False,
                   max_files_per_trigger: int | None = None, max_file_age: str | None = None,
                   bundled: bool = False) -> DataFrame:
    """Scan (or stream) a landing folder as documents, paths relative to the folder.

    In streaming mode each new file is taken once, in modification-time order, and
    the query's checkpoint remembers which files were seen. With ``bundled`` the files are
    bundles, and the documents in them keep the paths that they have there.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(DOCUMENTS).option("recursiveFileLookup", "true")
    reader = reader.format("parquet") if bundled else reader.format("binaryFile").option("pathGlobFilter", PDF_GLOB)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if stream and max_file_age:
        reader = reader.option("maxFileAge", max_file_age)
    scanned = reader.load(folder)
    if bundled:
        return documents_from_listing(scanned)
    return (scanned.withColumn("path", _relative_path(F.col("path"), folder))
            .where(is_document()).select(*columns(DOCUMENTS)))
