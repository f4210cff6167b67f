"""Records of delimited text whose quoted fields hold line breaks, read by many tasks.

A task that starts in the middle of a file cannot tell whether its first line lies inside a
quoted field. So a first pass notes for each byte range how it ends if it starts inside or
outside quotes. A running combination of these notes, one short row per range, tells where
each range really starts, and a second pass cuts all ranges into records. Records that cross
from one range into the next are joined from their pieces.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHOLE, CONTINUED, BEGUN = 0, 1, 2


def read_records(spark: SparkSession, path: str, sep: str = ",", header: bool = False) -> DataFrame:
    """One row ``record`` for each record, line breaks kept; blank lines, and each file's header if it has one, left out.

    Lines end with a line feed, with or without a carriage return; where a record ends with both, its inner
    line breaks become plain line feeds. A quote counts only at the start of a field.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.make_valid_utf8("value").alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"))
    ends_inside = _quote_rule(sep)
    # Other lines leave the state as it is.
    quoted = lines.withColumn("value", F.when(F.col("value").contains('"'), F.col("value")))
    ends = quoted.mapInPandas(_range_ends(ends_inside), "file string, start long, outside boolean, inside boolean")
    # A range either ends the same way however it starts, or keeps the state, or turns it round.
    order = Window.partitionBy("file").orderBy("start")
    turns = F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(order)
    fixed = F.last(F.when(F.col("outside") == F.col("inside"), F.col("outside").cast("int") - F.col("turns")), True).over(order)
    crossed = (ends.withColumn("turns", turns).withColumn("open", F.pmod(F.coalesce(fixed, F.lit(0)) + F.col("turns"), F.lit(2)) == 1)
               .withColumn("entered", F.lag("open", 1, False).over(order)).where("open or entered")
               .select("file", "start", "entered").collect())
    entered = {(r["file"], r["start"]) for r in crossed if r["entered"]}
    pieces = lines.mapInPandas(_cut(ends_inside, entered, header), "file string, start long, part int, record string")
    plain = F.when(F.col("record").endswith("\r"), F.replace(F.left("record", F.length("record") - 1), F.lit("\r\n"), F.lit("\n")))
    plain = F.coalesce(plain, F.col("record")).alias("record")
    whole = pieces.where(F.col("part") == WHOLE).select(plain)
    if not crossed:
        return whole
    begun = F.sum((F.col("part") == BEGUN).cast("int")).over(Window.partitionBy("file").orderBy("start", "part"))
    joined = (pieces.where(F.col("part") != WHOLE).withColumn("number", begun).groupBy("file", "number")
              .agg(F.sort_array(F.collect_list(F.struct("start", "part", "record"))).alias("pieces")))
    return whole.unionByName(joined.select(F.array_join("pieces.record", "\n").alias("record")).select(plain))


def _quote_rule(sep: str) -> Callable[[str, bool], bool]:
    """Whether a line ends inside quotes, given whether it starts inside them."""
    other, closing = f"[^{re.escape(sep)}]*+", '[^"]*+(?:""[^"]*+)*+"'
    fields = f'(?:{re.escape(sep)}(?:"{closing}{other}|(?!"){other}))*+'
    from_outside, from_inside = re.compile(fields), re.compile(f"{closing}{other}{fields}")
    return lambda line, inside: not (from_inside.fullmatch(line) if inside else from_outside.fullmatch(sep + line))


def _range_ends(ends_inside: Callable[[str, bool], bool]):
    def note(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ends: dict[tuple, tuple[bool, bool]] = {}
        for batch in batches:
            for key, lines in batch.groupby(["file", "start"], sort=False)["value"]:
                outside, inside = ends.get(key, (False, True))
                for line in lines.dropna():
                    outside, inside = ends_inside(line, outside), ends_inside(line, inside)
                ends[key] = outside, inside
        yield pd.DataFrame([(*key, *end) for key, end in ends.items()], columns=["file", "start", "outside", "inside"])
    return note


def _cut(ends_inside: Callable[[str, bool], bool], entered: set[tuple[str, int]], header: bool):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, inside, part, held, skip = None, False, WHOLE, [], False

        def rest() -> list[tuple]:
            return [(*key, part or BEGUN, "\n".join(held))] if held else []

        for batch in batches:
            found, plain = [], []
            for new, lines in batch.groupby(["file", "start"], sort=False)["value"]:
                if new != key:
                    found += rest()
                    key, inside, held, skip = new, new in entered, [], header and new[1] == 0
                    part = CONTINUED if inside else WHOLE
                if not (inside or held or skip or any(ends_inside(line, False) for line in lines if '"' in line)):
                    # Every line is a record.
                    plain.append(lines[~lines.isin(["", "\r"])].index)
                    continue
                for line in lines:
                    held.append(line)
                    if '"' in line:
                        inside = ends_inside(line, inside)
                    if inside:
                        continue
                    record = "\n".join(held)
                    blank = part == WHOLE and record in ("", "\r")
                    if not blank and not skip:
                        found.append((*key, part, record))
                    skip, part, held = skip and blank, WHOLE, []
            for rows in plain:
                yield batch.loc[rows].rename(columns={"value": "record"}).assign(part=WHOLE)
            yield pd.DataFrame(found, columns=["file", "start", "part", "record"])
        yield pd.DataFrame(rest(), columns=["file", "start", "part", "record"])
    return cut
