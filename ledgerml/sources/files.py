"""Delimited text in, CSV / JSON / Parquet out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerml.sources.quoted import read_records

# Fields that pandas reads as missing.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                  "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def read_delimited(spark: SparkSession, path: str, sep: str = ",", names: Sequence[str] | None = None) -> DataFrame:
    """All columns as text, with missing tokens as null and any other field unchanged.

    Without ``names`` the first line is the header, stripped of surrounding white space. Quoted
    fields may hold line breaks; large files are still read by many tasks.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true"}
    header = names is None
    if header:
        names = [c.strip() for c in spark.read.options(header=True, **options).csv(path).columns]
    fields = F.from_csv("record", ", ".join(f"c{i} string" for i in range(len(names))), options)
    # As a generator each record is parsed once, whatever is done with its fields later.
    raw = read_records(spark, path, sep, header).select(F.inline(F.array(fields))).toDF(*names)
    return raw.select([F.when(~F.col(f"`{c}`").isin(MISSING_TOKENS), F.col(f"`{c}`")).alias(c) for c in raw.columns])


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """CSV with a header row; header names are stripped of surrounding white space.

    With a schema, values are read as typed. Without one, the missing tokens
    become null and each column takes the narrowest of bigint, double, timestamp
    and string that holds all its values, decided in one aggregate pass.
    """
    if schema is not None:
        df = spark.read.options(header=True, escape='"', nullValue="").schema(schema).csv(path)
        return df.toDF(*[c.strip() for c in df.columns])
    text = read_delimited(spark, path)
    candidates = ["bigint", "double", "timestamp"]
    checks = []
    for c in text.columns:
        ref = F.col(f"`{c}`")
        checks.append(F.count(ref).alias(f"{c}\u0000n"))
        for t in candidates:
            checks.append(F.count(ref.try_cast(t)).alias(f"{c}\u0000{t}"))
    counts = text.agg(*checks).first().asDict()
    cols = []
    for c in text.columns:
        n = counts[f"{c}\u0000n"]
        kind = next((t for t in candidates if n > 0 and counts[f"{c}\u0000{t}"] == n), "string")
        cols.append(F.col(f"`{c}`").cast(kind).alias(c) if kind != "string" else F.col(f"`{c}`"))
    return text.select(cols)


def read_tsv(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Tab-separated text with no header; all columns as strings, named by the caller."""
    return read_delimited(spark, path, "\t", names)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write with a header row; one folder of part files, written in parallel."""
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON lines."""
    df.write.mode(mode).json(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet and return the table as read back, so that it isn't computed twice."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
