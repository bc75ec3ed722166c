"""Parquet and CSV readers and writers that round-trip values losslessly."""

import secrets
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidlens.functions.vectors import VECTOR, vector_from_text, vector_to_text
from bidlens.schema import TEXT, struct_of

# RFC 4180 quoting without trimming. Nulls are unquoted empty fields; empty strings are quoted.
_CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Multiline CSV files are not splittable, so cap the number of rows per file.
_CSV_ROWS_PER_FILE = 500_000


def write_parquet(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write Parquet, preserving vector types. Fails if ``path`` exists, unless ``overwrite``."""
    df.write.parquet(path, mode="overwrite" if overwrite else "error")


def append_parquet(writer: DataFrameWriter, path: str) -> None:
    """Append to a Parquet table without publishing uncommitted files left by a killed job.

    Hadoop's committer publishes everything in the staging directory for its attempt ID, which
    defaults to 0 for every job.
    """
    attempt_id = secrets.randbelow(2**31)
    writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
        path, mode="append"
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def materialize_parquet(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write ``df`` with `write_parquet` and return a DataFrame backed by the written files."""
    write_parquet(df, path, overwrite)
    return read_parquet(df.sparkSession, path, df.schema)


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, gzip: bool = False
) -> None:
    """Overwrite the directory at ``path`` with CSV files, each with a header.

    ``single_file`` writes all rows in one task, so use it only for small exports. With ``gzip``,
    the files are compressed and end in ``.csv.gz``.
    """
    csv_df = df.withColumns(
        {c: vector_to_text(F.col(c)) for c in _vector_columns(df.schema)}
    )
    writer = (csv_df.coalesce(1) if single_file else csv_df).write.mode("overwrite")
    rows_per_file = 0 if single_file else _CSV_ROWS_PER_FILE
    compression = _FAST_GZIP if gzip else {}
    writer.options(**_CSV_FORMAT, **compression, maxRecordsPerFile=rows_per_file).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, failing on headers or rows that do not match ``schema``."""
    vector_cols = _vector_columns(schema)
    csv_schema = struct_of(
        **{f.name: TEXT if f.name in vector_cols else f.dataType for f in schema}
    )
    # Spark reads any string equal to nullValue as null, even when quoted. A random sentinel
    # ensures that only unquoted empty fields become null.
    options = {"nullValue": uuid.uuid4().hex, "multiLine": True, "enforceSchema": False}
    df = spark.read.options(**_CSV_FORMAT, **options).csv(
        path, csv_schema, mode="FAILFAST"
    )
    return df.withColumns({name: vector_from_text(F.col(name)) for name in vector_cols})


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so scans need no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _vector_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == VECTOR]
