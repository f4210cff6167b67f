"""Remove passages of consecutive lines that already occurred elsewhere in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerml.llm.rowkeys import row_key


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 3) -> DataFrame:
    r"""Remove every line covered by a window of lines that occurred before.

    A window is ``window`` consecutive \n-separated lines of one document, of which one
    at least has a word. Of equal windows the first stays, by id (null first) and then by
    place in the text; the lines of all later ones go, and overlapping windows merge. Lines
    that a later window shares with its own first one stay.
    Lines are compared exactly, by a hash of 96 bits.

    Returns all columns with ``text_col`` shortened, plus ``n_lines`` and
    ``n_removed_lines``. Null texts stay null with 0 lines; texts of fewer lines than a
    window are left as they are; a text whose lines all go becomes empty. Rows that are
    equal in id and text count as one document and keep the same lines. Existing columns
    named like the added ones are replaced.
    """
    data = docs.drop("n_lines", "n_removed_lines")
    keyed = data.withColumn("__key", row_key(id_col, text_col)).withColumn("__lines", F.split(text_col, "\n"))
    rest = [c for c in data.columns if c != text_col]

    lines = F.col("__lines")
    slim = keyed.select("__key", "__lines").where(F.size("__lines") >= window)
    window_at = slim.select("__key", F.posexplode(F.arrays_zip(
        *[F.slice(lines, 1 + i, F.size(lines) - (window - 1)).alias(f"l{i}") for i in range(window)])).alias("at", "w"))
    parts = [F.col(f"w.l{i}") for i in range(window)]
    hashed = (window_at.where(F.concat(*parts).rlike(r"[^\x20\x09-\x0D]"))
              .select("__key", "at", F.xxhash64(*parts).alias("h"), F.hash(*parts).alias("g")))
    place = F.struct("__key", "at")
    repeated = hashed.groupBy("h", "g").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    # A repeat that overlaps the first window leaves that one's lines alone.
    start = F.when(F.col("first.__key") == F.col("__key"), F.greatest("at", F.col("first.at") + window)).otherwise(F.col("at"))
    later = (hashed.join(repeated.drop("last"), ["h", "g"]).where(place != F.col("first"))
             .groupBy("__key").agg(F.collect_set(F.struct(start.alias("start"), "at")).alias("__at")))

    joined = keyed.select("__key", "__lines", *rest).join(later, "__key", "left")
    covered = F.flatten(F.transform("__at", lambda w: F.sequence(w["start"], w["at"] + (window - 1))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), covered)
    text = F.concat_ws("\n", F.transform(kept, lambda i: F.get(F.col("__lines"), i)))
    n_lines = F.greatest(F.size("__lines"), F.lit(0))
    return joined.select(
        *rest,
        F.when(F.col("__lines").isNull(), F.lit(None)).when(F.col("__at").isNull(), F.concat_ws("\n", "__lines"))
        .otherwise(text).alias(text_col),
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("__at").isNull(), F.lit(0)).otherwise(n_lines - F.size(kept)).cast("long").alias("n_removed_lines"),
    ).select(*data.columns, "n_lines", "n_removed_lines")
