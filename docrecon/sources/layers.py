"""Layer tables: Parquet by default, JSON Lines as an interchange format, and DDL.

Batch layers are written with ``overwrite`` so a rerun replaces rather than appends. Every
write goes to a folder of its own (see ``commits``), so results read before it stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from docrecon.schemas import ddl
from docrecon.sources import commits, fs

FILE_BYTES = 128 * 1024 * 1024

# Microsecond timestamps survive a JSON round trip only with an explicit format.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_table(df: DataFrame, path: str, *, mode: str = "overwrite", number: int | None = None,
                row_group_bytes: int | None = None, table_format: str = "parquet") -> str:
    """Write a DataFrame to a table and return the folder that holds its rows.

    ``overwrite`` replaces all rows and ``append`` adds to them; a ``number`` adds them as that
    batch, or replaces the batch if it is run again. Results read earlier stay readable.

    ``row_group_bytes`` sets the Parquet row-group size. Readers split Parquet only
    at row-group boundaries, so tables whose readers are CPU-bound per byte (text
    that is parsed next) use small row groups to spread that work over more tasks.
    """
    last = commits.last_batch(path)
    if number is None and mode == "append":
        number = last + 1
    folder = commits.new_folder(path, -1, last) if number is None else commits.new_folder(path, number)
    save_rows(df, folder, row_group_bytes=row_group_bytes, table_format=table_format)
    if number is None:
        commits.commit_merge(path, -1, last, folder)
    else:
        commits.commit_batch(path, number, folder)
    return folder


def save_rows(df: DataFrame, folder: str, *, partition_by: list[str] | None = None, row_group_bytes: int | None = None,
              table_format: str = "parquet") -> None:
    """Write a new data folder. Parquet is compressed with Zstandard, as the layers repeat most of their text."""
    writer = df.write.format(table_format)
    if table_format == "parquet":
        writer = writer.option("compression", "zstd")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", str(row_group_bytes))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)


def read_parts(spark: SparkSession, parts: list[commits.Part], schema: T.StructType | None,
               table_format: str = "parquet") -> DataFrame:
    """The rows of some parts of a table."""
    folders = [folder for part in parts if (folder := part.folder)]
    if not folders:
        return spark.createDataFrame([], schema or T.StructType([]))
    reader = spark.read.format(table_format)
    return (reader.schema(schema) if schema else reader).load(folders)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               table_format: str = "parquet") -> DataFrame:
    """The rows a table holds now; later writes don't change the result. One never written reads as empty."""
    return read_parts(spark, commits.parts(path), schema, table_format)


def compact_table(spark: SparkSession, path: str, schema: T.StructType | None = None, table_format: str = "parquet",
                  file_bytes: int = FILE_BYTES) -> None:
    """Merge a table's small files into files of about ``file_bytes``, without changing a row.

    Parts at the start whose files are large already stay as they are, so the work doesn't grow
    with the table. Streams that write the table or follow its batches go on as before.
    """
    held = [(part, fs.file_sizes(part.folder) if part.folder else []) for part in commits.parts(path)]
    while held and (sizes := held[0][1]) and sum(sizes) >= 0.9 * file_bytes * len(sizes):
        held.pop(0)
    files = max(1, round(sum(sum(sizes) for _, sizes in held) / file_bytes))
    if sum(len(sizes) for _, sizes in held) <= files:
        return
    merged, (first, last) = [part for part, _ in held], (held[0][0].first, held[-1][0].last)
    folder = commits.new_folder(path, first, last)
    save_rows(read_parts(spark, merged, schema, table_format).coalesce(files), folder, table_format=table_format)
    commits.commit_merge(path, first, last, folder)


def data_files(path: str) -> int:
    """Number of files that hold the table's rows."""
    return sum(len(fs.file_sizes(part.folder)) for part in commits.parts(path) if part.folder)


def write_layer_json(df: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Layer records as gzipped JSON Lines: one object per line, many records per file."""
    (df.write.mode(mode).option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("compression", "gzip")
     .option("ignoreNullFields", "false").json(path))


def read_layer_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON layer records with a declared schema.

    Malformed lines are dropped, never returned as null rows. A missing folder
    gives no rows instead of an error.
    """
    try:
        return (spark.read.schema(schema).option("mode", "DROPMALFORMED")
                .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def register_batch(spark: SparkSession, table: str, number: int, folder: str) -> None:
    """Let the named table show the rows of ``folder`` as its partition ``batch_id=number``."""
    partition = f"PARTITION (batch_id={number})"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{folder}'")


def create_tables(spark: SparkSession, namespace: str, root: str, tables: dict, table_format: str = "parquet") -> None:
    """Create the namespace and empty typed tables at fixed locations, if absent.

    ``tables`` maps a table name to ``(schema, partition columns)``. Re-running is
    a no-op; existing data is never touched. A table of that name at another location is
    refused, since it would show another workspace's rows; so is one of another format.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name, (schema, partition_by) in tables.items():
        partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({ddl(schema)}) USING {table_format}"
                  f"{partitioned} LOCATION '{fs.join(root, name)}'")
        described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {namespace}.{name}")
                     .where("col_name IN ('Location', 'Provider')").collect()}
        if fs.path_part(described["Location"]) != fs.path_part(fs.join(root, name)):
            raise ValueError(f"{namespace}.{name} is at {described['Location']}; choose another namespace")
        if described["Provider"].lower() != table_format.lower():
            raise ValueError(f"{namespace}.{name} has the format {described['Provider']}, not {table_format}")
