"""The raw lake: upstream records as gzip JSON lines, one folder per partition day.

Folders are named ``source_partition_date=YYYY-MM-DD``. The folder key is a
lineage field, never a business field, so reading the lake back can never
replace a record's ``created_date`` with a folder name. Writing uses dynamic
partition overwrite: a rerun replaces exactly the days it writes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.session import short_methods

PARTITION = "source_partition_date"

# Upper bound on records per lake file; gzip is not splittable, so large days
# are spread over several files that readers can take in parallel.
MAX_RECORDS_PER_FILE = 500_000


class EmptyExtract(ValueError):
    """There was nothing to land."""


def write_raw_lake(stamped: DataFrame, root: str, allow_empty: bool = False, counted: Observation | None = None) -> None:
    """Land stamped records; each day present in ``stamped`` replaces its folder.

    Without any record nothing is written and ``EmptyExtract`` is raised,
    unless ``allow_empty``, for ranges whose empty days are reported elsewhere.

    The rebalance hint lets adaptive execution split a large day over several
    writers and merge small days, instead of one task per day. Spark sorts each
    writer's records by day in any case; similar ones are put side by side in
    the same sort, which makes the lake and all that is stored or shuffled
    from it much smaller.

    ``counted`` receives the number of written records as ``rows``.
    """
    if not allow_empty and stamped.isEmpty():
        raise EmptyExtract("no records to land")
    # A missing day and an empty one share a folder. Spark would sort again if the day could be missing.
    dated = stamped.withColumn(PARTITION, F.coalesce(PARTITION, F.lit("")))
    laid_out = dated.hint("rebalance", PARTITION).sortWithinPartitions(PARTITION, *S.FACT_CLUSTER_COLUMNS)
    if counted is not None:
        # Behind the shuffle: a shuffled part that is computed again would count twice.
        laid_out = laid_out.observe(counted, F.count(F.lit(1)).alias("rows"))
    writer = (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .option("ignoreNullFields", "true")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(PARTITION)
    )
    with short_methods(stamped.sparkSession):
        writer.json(root)


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """Every lake record, all fields read as declared text (no inference)."""
    return spark.read.schema(S.LAKE_SCHEMA).option("basePath", root).json(root)


def read_raw_lake(spark: SparkSession, root: str, day: date) -> DataFrame:
    """One lake day as the 22 staging text columns; absent fields are NULL."""
    lake = read_lake(spark, root).where(F.col(PARTITION) == F.lit(day.isoformat()))
    return lake.select(*S.RAW_COLUMNS)


def read_raw_lake_range(spark: SparkSession, root: str, first: date, last: date) -> DataFrame:
    """The lake days in ``[first, last]``, pruned by folder, as staging text columns."""
    day = F.col(PARTITION)
    lake = read_lake(spark, root).where((day >= F.lit(first.isoformat())) & (day <= F.lit(last.isoformat())))
    return lake.select(*S.RAW_COLUMNS)
