"""Reading and writing lake layers: ``{root}/{layer}/{table}``.

Writes overwrite a table whole. Row counts are gathered with ``observe`` while
the write runs, so reporting a table's size costs no second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylake.config import materialize, release
from staylake.schemas import INGESTION_DATE, SOURCE_ROW
from staylake.sources.landing import CSV_OPTIONS, read_table

# CSV files can't be split between tasks, so none may grow without limit.
CSV_ROWS_PER_FILE = 1_000_000
# As no file is split, compressing costs no parallel reads. Each row repeats its landing file's path, which takes most of the plain text.
CSV_COMPRESSION = "gzip"


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_layer(spark: SparkSession, root: str, layer: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A table of a layer; a missing table raises, which fails the stage.

    A CSV layer's columns are text, except the row position and the ingestion time.
    """
    df = read_table(spark, layer_path(root, layer, name), fmt)
    if fmt == "csv":
        types = {SOURCE_ROW: "long", INGESTION_DATE: "timestamp"}
        df = df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})
    return df


def write_layer(df: DataFrame, root: str, layer: str, name: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> int:
    """Overwrites a table and returns the number of rows written."""
    obs = Observation(f"write_{layer}_{name}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        observed = observed.select([F.col(c).cast("string").alias(c) for c in observed.columns])
    writer = observed.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=str(CSV_ROWS_PER_FILE), compression=CSV_COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(layer_path(root, layer, name))
    return int(obs.get["rows"])


def write_if_nonempty(df: DataFrame, root: str, layer: str, name: str, fmt: str = "parquet",
                      skip_empty: bool = True) -> tuple[int, bool]:
    """Writes a table unless it has no rows; an empty result leaves the old table in place.

    Returns (rows, written). The frame is computed once, into a scratch table that
    is counted and then published.
    """
    if not skip_empty:
        return write_layer(df, root, layer, name, fmt), True
    table = materialize(df)
    try:
        if table.isEmpty():
            return 0, False
        return write_layer(table, root, layer, name, fmt), True
    finally:
        release(table)
