"""File sources: Parquet tables by name, CSV (plain or gzip) and inline lookup text."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

from quarry.session import path_exists

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
SPACED_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_table(spark: SparkSession, source_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read the table ``<source_dir>/<name>.parquet``, or ``<name>.csv`` if only that is there.

    CSV may be a file or a folder of files, plain or compressed (``<name>.csv.gz``); its types are
    found from its values. Selecting ``columns`` here only documents intent: Catalyst prunes the scan
    to the columns a plan uses either way.
    """
    path = f"{source_dir.rstrip('/')}/{name}"
    only_csv = not path_exists(spark, f"{path}.parquet") and path_exists(spark, f"{path}.csv*")
    df = load_csv(spark, f"{path}.csv*") if only_csv else spark.read.parquet(f"{path}.parquet")
    return df.select(*columns) if columns else df


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables from one folder into a dict keyed by name."""
    return {name: read_table(spark, source_dir, name) for name in names}


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             null_value: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header row and doubled quotes inside quoted fields.

    With no ``schema`` the types are inferred, which costs an extra pass over the
    data; production jobs should pass a schema. ``null_value`` names a text (such
    as ``NULL``) that stands for a missing value.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", multi_line))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def column_types(raw: DataFrame) -> dict[str, str]:
    """The type of every text column, found from all its values in one pass.

    ``bigint`` if all are whole numbers within 64 bits, ``double`` if some have a fraction,
    ``timestamp_ntz`` if all read like 2024-05-01 09:30:00.000000, else ``string``. Plus signs and
    leading zeros make text, as a number would lose them. NULLs don't count.
    """
    whole, fraction = r"^(0|-?[1-9][0-9]*)\z", r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
    flags = []
    for k, name in enumerate(raw.columns):
        c = F.col(f"`{name}`")
        fits = F.regexp_substr(c, F.lit("^[^.]*")).try_cast("bigint").isNotNull()
        time = c.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}\z") & c.try_cast("timestamp_ntz").isNotNull()
        kinds = (c.rlike(whole) & fits, c.rlike(fraction) & ~c.isin("-0") & fits, time)
        flags += [F.bool_and(F.when(c.isNotNull(), flag)).alias(f"{kind}{k}") for kind, flag in zip(("bigint", "double", "timestamp_ntz"), kinds, strict=True)]
    found = raw.agg(*flags).first()
    return {name: next((kind for kind in ("bigint", "double", "timestamp_ntz") if found[f"{kind}{k}"]), "string")
            for k, name in enumerate(raw.columns)}


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header, in the form that ``write_csv`` writes, with types found from the values.

    No value changes: an unquoted empty field is NULL, a quoted one is empty text, and line breaks
    inside text stay.
    """
    header = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("lineSep", "\r\n").option("multiLine", True)
    names = header.csv(path).columns
    raw = read_csv_export(spark, path, StructType([StructField(name, StringType()) for name in names]))
    types = column_types(raw)
    return raw.select(*[F.col(f"`{name}`").cast(types[name]).alias(name) for name in names])


def write_csv(df: DataFrame, path: str, compression: str = "none", timestamps: str = TIMESTAMP_TEXT) -> None:
    """Write CSV files that keep every value: NULL is an empty field, text is always quoted.

    Each file starts with a header line. Records end with CR LF, quotes inside text are doubled
    and line breaks inside text stay as they are. Fields hold text, numbers, booleans, dates or
    timestamps; a table of a single column should hold no NULL, as readers skip empty lines.
    """
    quoted = lambda text: F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))

    def field(name, kind):
        if isinstance(kind, StringType):
            return quoted(F.col(name))
        if isinstance(kind, (TimestampType, TimestampNTZType)):
            return F.date_format(name, timestamps)
        return F.col(name).cast("string")

    line = F.concat_ws(",", *[F.coalesce(field(f.name, f.dataType), F.lit("")) for f in df.schema.fields])
    header = ",".join('"' + name.replace('"', '""') + '"' for name in df.columns) + "\r\n"
    # The lower 33 bits number the rows of a partition, and each partition becomes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    (df.select(F.concat(F.when(first, header).otherwise(""), line).alias("value"))
     .write.option("lineSep", "\r\n").option("compression", compression).text(path))


def read_csv_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read what ``write_csv`` wrote, plain or compressed, failing on any malformed record.

    An unquoted empty field is NULL and a quoted one is empty text. Spark tells them apart only
    when its NULL marker is some other text, so the marker is a random one that no value holds.
    """
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("lineSep", "\r\n").option("mode", "FAILFAST")
            .option("nullValue", uuid.uuid4().hex).option("timestampFormat", TIMESTAMP_TEXT).option("timestampNTZFormat", TIMESTAMP_TEXT).csv(path))


def inline_lookup(spark: SparkSession, text: str, schema: StructType | str) -> DataFrame:
    """Turn headerless tab-separated text into a small DataFrame with ``schema``.

    Meant for fixed lookup lists kept in code (a few hundred lines at most).
    """
    rows = [line.split("\t") for line in re.split(r"\r?\n", text) if line.strip()]
    raw = spark.createDataFrame(rows, schema=_as_strings(spark, schema))
    target = _as_struct(spark, schema)
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in target.fields])


def _as_struct(spark: SparkSession, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def _as_strings(spark: SparkSession, schema: StructType | str) -> str:
    return ", ".join(f"`{f.name}` string" for f in _as_struct(spark, schema).fields)
