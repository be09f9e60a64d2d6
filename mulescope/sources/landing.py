"""Landing raw CSV export files into an all-string table, once per file.

The landing table is Parquet partitioned by extract month; the set of files already
landed is read from its ``source_file`` column (one small dictionary-encoded column),
and a file offered again (a redelivery, or the same file in two folders) is skipped.
Records with too many fields are counted and kept aside, not landed cut short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.sources.exports import MOVEMENT_EXPORT_COLUMNS, read_export, split_malformed


def list_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """(path, name) of the files under ``folder``; only file metadata is read."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                    .option("recursiveFileLookup", True).load(folder).select("path"))
    return listing.withColumn("name", F.regexp_extract("path", r"([^/]+)$", 1))


def landed_files(spark: SparkSession, landing_path: str) -> set[str]:
    """Names of the files already in the landing table."""
    try:
        landed = spark.read.parquet(landing_path).select("source_file").distinct()
    except Exception as err:  # no table yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return set()
        raise
    return {r["source_file"] for r in landed.collect()}


def land_exports(spark: SparkSession, folder: str, landing_path: str,
                 columns=MOVEMENT_EXPORT_COLUMNS, pattern: str = "*.csv") -> dict:
    """Append every not-yet-landed export file under ``folder`` to the landing table.

    Returns a small report: files seen, landed now, skipped (already landed or offered
    twice), rows landed and malformed records found. The file list is driver-side
    metadata (one entry per daily file), never row data.
    """
    files = list_files(spark, folder, pattern).collect()
    done = landed_files(spark, landing_path)
    chosen: dict[str, str] = {}
    for r in sorted(files, key=lambda r: r["path"]):
        if r["name"] not in done and r["name"] not in chosen:
            chosen[r["name"]] = r["path"]
    report = {"files_seen": len(files), "files_landed": len(chosen),
              "files_skipped": len(files) - len(chosen), "rows_landed": 0, "malformed": 0}
    if not chosen:
        return report
    good, malformed = split_malformed(read_export(spark, sorted(chosen.values()), columns))
    report["rows_landed"], report["malformed"] = good.count(), malformed.count()
    if report["malformed"]:
        malformed.write.mode("append").parquet(landing_path.rstrip("/") + "_malformed")
    month = F.regexp_extract("source_file", r"(\d{6})\d{2}", 1)
    (good.select(*columns, "source_line", "source_file", month.alias("extract_month"))
         .write.mode("append").partitionBy("extract_month").parquet(landing_path))
    return report


def read_landing(spark: SparkSession, landing_path: str, columns=MOVEMENT_EXPORT_COLUMNS) -> DataFrame:
    """The landing table with export columns first, then file and line."""
    return spark.read.parquet(landing_path).select(
        *columns, "source_file", F.col("source_line").cast("long"))
