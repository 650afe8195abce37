"""The policy register in numbered versions, each stored as the keys that it changed.

Any version can be read as of its number: the last change of every key up to there. Every
``BASE_EVERY`` versions the whole register is written as well, so a reader needs few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docrecon.schemas import POLICIES, POLICY_COLUMNS
from docrecon.sources import commits
from docrecon.sources.fs import file_names, join
from docrecon.sources.layers import read_parts, write_table

BASE_EVERY = 16
VALUES = [c for c in POLICY_COLUMNS if c != "reference_no"]
CHANGES = T.StructType([*POLICIES.fields, T.StructField("version", T.IntegerType()), T.StructField("change", T.StringType())])


def versions(root: str) -> list[int]:
    """Numbers of all versions, from 1."""
    return [int(name) for name in file_names(commits.commit_log(root))]


def add_version(spark: SparkSession, root: str, policies: DataFrame, version: int) -> None:
    """Write ``policies``, one row for each reference, as a version: what differs from the one before."""
    old = read_version(spark, root, version - 1).select("reference_no", F.struct(*VALUES).alias("old"))
    both = policies.select("reference_no", F.struct(*VALUES).alias("new")).join(old, "reference_no", "full")
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed").otherwise("updated")
    write_table(both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "reference_no", "new.*", F.lit(version).alias("version"), change.alias("change")), root, number=version)
    if version % BASE_EVERY == 0:
        write_table(read_version(spark, root, version), join(root, "bases"), number=version)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The register as it was in a version; version 0 is empty."""
    bases = join(root, "bases")
    base = max((number for number in versions(bases) if number <= version), default=0)
    changes = read_parts(spark, commits.batches(root, list(range(base + 1, version + 1))), CHANGES)
    if base:
        whole = read_parts(spark, commits.batches(bases, [base]), POLICIES)
        changes = changes.unionByName(whole.withColumns({"version": F.lit(base), "change": F.lit("inserted")}))
    last = F.max_by(F.struct("change", *VALUES), "version").alias("last")
    return (changes.groupBy("reference_no").agg(last).where("last.change <> 'removed'")
            .select("reference_no", *(F.col(f"last.{c}").alias(c) for c in VALUES)))


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Keys that each version changed, with the version's number of policies.

    The first version, and any other without changed keys, gives one row with a null key.
    """
    numbers = versions(root)
    changes = read_parts(spark, commits.batches(root, numbers), CHANGES)
    grown = changes.groupBy("version").agg((F.count_if(F.col("change") == "inserted") - F.count_if(F.col("change") == "removed")).alias("grown"))
    so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = (spark.createDataFrame([(n,) for n in numbers], "version int").join(grown, "version", "left")
             .select("version", F.coalesce(F.sum("grown").over(so_far), F.lit(0)).alias("policies")))
    return sizes.join(changes.where(F.col("version") > min(numbers, default=0)).select("version", "reference_no", "change"),
                      "version", "left")
