"""Reading raw landing tables.

A landing table is one or more Parquet or CSV files. Keep-first rules depend on
landing order, which Spark does not keep, so every read attaches it explicitly:
the file path and the row position inside that file, taken from the file
metadata at the scan, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.schemas import SOURCE_FILE, SOURCE_ROW, TABLES

FORMATS = ("parquet", "csv")

# Every value survives being written and read with these settings: quotes, commas, line breaks, white space at its ends, 'NA'.
# Only null and empty text become one, null. A record may span lines, so a file is read by one task.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "multiLine": "true", "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": "",
}


def with_landing_order(df: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Adds ``_source_file`` and ``_source_row`` from the scan's file metadata.

    Parquet exposes the exact row position. For CSV, each file split is read in
    order within one task, so the file key also carries the split's zero-padded
    start offset and the row position is the task's increasing id; sorting by
    (file key, row) then follows the file.
    """
    if fmt == "parquet":
        return df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE),
                         F.col("_metadata.row_index").cast("long").alias(SOURCE_ROW))
    key = F.concat(F.col("_metadata.file_path"), F.lit("#"),
                   F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0"))
    return df.select("*", key.alias(SOURCE_FILE), F.monotonically_increasing_id().alias(SOURCE_ROW))


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """A table's files as stored; CSV as text, so that codes such as 'NA' and '007' survive unchanged.

    Large CSV files without line breaks in values can be read with ``multi_line`` off, which splits them between tasks.
    """
    options = CSV_OPTIONS | {"multiLine": str(multi_line).lower()} if fmt == "csv" else {}
    return spark.read.format(fmt).options(**options).load(path)


def read_raw(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet",
             landing_order: bool = True, multi_line: bool = True) -> DataFrame:
    """One raw table as landed, optionally with its landing order."""
    df = read_table(spark, table_path(tables_dir, name, fmt), fmt, multi_line)
    return with_landing_order(df, fmt) if landing_order else df


def read_raw_tables(spark: SparkSession, tables_dir: str, names=TABLES, fmt: str = "parquet",
                    landing_order: bool = True) -> dict[str, DataFrame]:
    return {n: read_raw(spark, tables_dir, n, fmt, landing_order) for n in names}


def input_fingerprint(spark: SparkSession, tables_dir: str, names=TABLES, fmt: str = "parquet") -> str:
    """A short name for the current state of the raw tables' files: their paths, sizes and change times."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(tables_dir, n, fmt) for n in names]))
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}-{(row[1] or 0) & (2**64 - 1):016x}"


def discover_tables(spark: SparkSession, landing_dir: str, names=TABLES) -> dict[str, tuple[str, str]]:
    """Landing tables present in a folder or below it: name -> (path, format).

    Lists file names only (the ``binaryFile`` source never reads contents when
    only ``path`` is selected). A table may be a single ``<name>.parquet`` /
    ``<name>.csv`` file or a folder of part files named ``<name>`` or like such a
    file. If a table is there more than once, Parquet wins over CSV, then the
    first path. Finding none returns an empty map.
    """
    found: dict[str, tuple[str, str]] = {}
    known = "|".join(names)
    for fmt in FORMATS:
        # A folder's path ends at the folder, so that its part files count once.
        table = F.coalesce(F.nullif(F.regexp_extract("path", rf"^(.*/(?:{known})(?:\.{fmt})?)/[^/]+\.{fmt}$", 1), F.lit("")),
                           F.nullif(F.regexp_extract("path", rf"^(.*/(?:{known})\.{fmt})$", 1), F.lit("")))
        try:
            listing = (spark.read.format("binaryFile")
                       .option("pathGlobFilter", f"*.{fmt}")
                       .option("recursiveFileLookup", "true")
                       .load(landing_dir)
                       .select(table.alias("table")).filter("table is not null")
                       .distinct()
                       .collect())
        except Exception as exc:  # an empty or missing folder lists nothing
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                continue
            raise
        for path in sorted(row["table"] for row in listing):
            found.setdefault(path.rsplit("/", 1)[1].removesuffix(f".{fmt}"), (path, fmt))
    return {n: found[n] for n in names if n in found}
