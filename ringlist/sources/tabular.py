"""Headed text tables (CSV with a header row), read as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    if fs.getFileStatus(p).isDirectory():
        return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))
    return True


def write_tabular(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row; nulls become blank cells."""
    (df.write.mode("overwrite").option("header", True).option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_tabular(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed text table with every column as a string, keeping values as written
    (white space included) and dropping rows whose every cell is null or blank.

    A missing folder, or one holding no header, reads as an empty table with no columns."""
    empty = spark.createDataFrame([], StructType([]))
    if not _exists(spark, path):
        return empty
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    # Spark names blank header cells itself, so the header line is read as it stands.
    header = spark.read.option("header", False).option("multiLine", True).csv(path).first()
    if header is None or not any((cell or "").strip() for cell in header):
        return empty
    all_blank = F.lit(True)
    for c in raw.columns:
        cell = F.col(f"`{c}`")
        all_blank = all_blank & (cell.isNull() | (cell == F.lit("")))
    return raw.filter(~all_blank)
