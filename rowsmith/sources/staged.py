"""Reading staged and production tables.

Each reader selects exactly the declared columns, so Parquet scans read only
those and the declared widths travel with the schema as column metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith import schemas


def declare(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns from ``df``, cast to its types and carrying its metadata."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields])


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Staged export rows: position, the 14 record columns and the export/arrival times."""
    return declare(spark.read.parquet(path), schemas.STAGED_TABLE_SCHEMA)


def staged_records(staged: DataFrame, with_position: bool = True) -> DataFrame:
    """The 14 record columns of staged rows, optionally led by ``source_file`` and ``line_no``."""
    cols = (schemas.POSITION_COLUMNS if with_position else []) + schemas.RECORD_COLUMNS
    return staged.select(*cols)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """The production employee table with its load time."""
    return declare(spark.read.parquet(path), schemas.MASTER_SCHEMA)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view so SQL users can query the staged rows."""
    df.createOrReplaceTempView(name)
    return df
