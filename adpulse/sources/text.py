"""Delimited text hand-over files with a header, read back through a glob with declared
types, and headerless lookup files.

Options are chosen so that a write followed by a read returns the same values: NULL is an
unquoted empty field, the empty string is ``""``, quotes are doubled, white space is kept,
and doubles are written in Java's round-trip form.  Lines end with a line feed alone, so a
value may hold a carriage return; one with a line feed fails the write, as it would split
its row.  The header must name the declared
columns (``enforceSchema=False``), so a file with other columns is rejected instead of
being bound by position.
"""

import uuid

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "quote": '"', "escape": '"', "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# On read, an unquoted empty field is NULL and a quoted empty field is the empty string;
# the null spelling below is drawn anew in every process, so that no text is ever equal to it.
_READ_OPTIONS = {
    "quote": '"', "escape": '"', "emptyValue": "", "nullValue": f"null-{uuid.uuid4().hex}",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST", "lineSep": "\n",
}


def _check_text_columns(df: DataFrame):
    bad = [f.name for f in df.schema.fields
           if isinstance(f.dataType, (VectorUDT, T.ArrayType, T.MapType, T.StructType))]
    if bad:
        raise ValueError(f"columns {bad} cannot be written to a delimited text file; "
                         "write vectors and nested values as Parquet")


def _one_line_values(df: DataFrame) -> DataFrame:
    """The same rows; running them fails at a text value that holds a line feed."""
    checked = {f.name: F.when(F.col(f"`{f.name}`").contains("\n"), F.raise_error(
                   F.lit(f"column {f.name} holds a line feed and cannot be written as delimited text")))
               .otherwise(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(checked)


def write_delimited(df: DataFrame, path: str, sep: str, header: bool = True,
                    overwrite: bool = False) -> None:
    """Write ``df`` as delimited text; fails when ``path`` exists unless ``overwrite``."""
    _check_text_columns(df)
    (_one_line_values(df).write.mode("overwrite" if overwrite else "errorifexists")
       .options(header=header, sep=sep, **_WRITE_OPTIONS).csv(path))


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Comma-separated files with a header line."""
    write_delimited(df, path, ",", True, overwrite)


def write_tsv(df: DataFrame, path: str, overwrite: bool = False, header: bool = True) -> None:
    """Tab-separated files, with a header line unless ``header=False``."""
    write_delimited(df, path, "\t", header, overwrite)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str,
                   header: bool = True) -> DataFrame:
    """Read delimited part files (``path`` may be a glob) with a declared schema.

    Files without a header are read line by line: the file reader skips lines of white
    space only, which in a tab-separated file are rows of NULLs or blanks.
    """
    if header:
        return (spark.read.schema(schema).options(sep=sep, header=True, enforceSchema=False, **_READ_OPTIONS)
                .csv(path))
    options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in _READ_OPTIONS.items() if k != "lineSep"}
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(F.from_csv("value", schema.toDDL(), options | {"sep": sep}).alias("_row")).select("_row.*")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_delimited(spark, path, schema, ",")


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    return read_delimited(spark, path, schema, "\t", header)


def write_parquet(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Spark's columnar default format; fails when ``path`` exists unless ``overwrite``."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def part_glob(folder: str, ext: str) -> str:
    """Glob matching every part file Spark wrote into ``folder``."""
    return f"{folder.rstrip('/')}/part-*{ext}"
