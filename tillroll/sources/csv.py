"""Header CSV files, as the raw extracts arrive.

Values are read as text and bound to columns by header name.  Fields are
quoted when they hold a delimiter, quote or line break, with inner quotes
doubled; surrounding white space is kept on write and on read.

A quoted field may hold line breaks, so a task that starts in the middle of a file
can't tell by itself where the next record starts.  Large files are
therefore read in two passes.  The first counts the quotes in each part of a file: after an even number a
line break ends a record.  The second joins the lines of each record, knowing for
every part whether it starts within quotes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.text import missing_to_null
from tillroll.session import spark_context

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}
_READ = {**_COMMON, "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "inferSchema": "false"}
# A record that lies in one part of a file, the end of one begun in an earlier part, and the start of one.
WHOLE, END, START = range(3)


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 header CSV at ``path``, replacing what was there."""
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read header CSV as text; missing-value words come back NULL.

    ``columns`` selects by header name, so file column order is irrelevant.
    Quoted fields may span lines.  Many tasks read one large file; in a folder of
    small files, each task reads whole ones.
    """
    df = spark.read.options(**_READ).csv(path)
    names = columns or tuple(df.columns)
    lines = spark.read.text(path, lineSep="\n")
    if spark_context(spark) is not None and lines.rdd.getNumPartitions() > len(lines.inputFiles()):
        df = parse_records(file_records(lines), df.columns)
    return df.select(*[missing_to_null(F.col(f"`{c}`")).alias(c) for c in names])


def parse_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """Text columns from whole CSV records in a column ``record``."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    options = {k: v for k, v in _READ.items() if k not in ("header", "inferSchema")}
    return records.select(F.from_csv("record", schema.simpleString(), options).alias("r")).select("r.*")


def file_records(lines: DataFrame) -> DataFrame:
    """The records of CSV files, without headers and empty lines, from their lines as Spark reads them.

    Lines are joined where they are read.  Only a record that lies across two parts of a
    file is put together elsewhere; if there is one, the files are read once more.
    """
    part = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    counted = lines.select(*part, quotes.alias("quotes")).groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    # One row a part of a file, and only parts that start within quotes reach the driver.
    within = {(r["file"], r["block"]) for r in counted.withColumn("before", before).where("before % 2 = 1").collect()}
    joined = lines.select(*part, "value", quotes.cast("long").alias("quotes")).mapInArrow(
        _join_lines(within), "file string, block long, kind int, record string"
    )
    records = joined.where(F.col("kind") == WHOLE).select("record")
    if within:
        pieces = joined.where(F.col("kind") != WHOLE)
        order = Window.partitionBy("file").orderBy("block", "kind")
        numbered = pieces.withColumn("number", F.sum((F.col("kind") == START).cast("int")).over(order))
        in_order = F.array_sort(F.collect_list(F.struct("block", "kind", "record")))
        across = numbered.groupBy("file", "number").agg(F.array_join(F.transform(in_order, lambda p: p["record"]), "\n").alias("record"))
        records = records.union(across.select("record"))
    # A line break may be preceded by a carriage return.
    return records.select(F.regexp_replace("record", "\r$", "").alias("record")).where(F.trim("record") != "")


def _join_lines(within: set[tuple[str, int]]):
    """Records from lines; ``within`` names the (file, block) parts that start inside quotes."""

    def join(batches):
        at, open_lines, kind, header = None, [], WHOLE, False
        rows: list[tuple] = []

        def put(record_kind: int, lines: list[str]) -> None:
            nonlocal header
            if header:
                header = False
            else:
                rows.append((*at, record_kind, "\n".join(lines)))

        def end_part() -> None:
            if open_lines:
                put(END if kind == END else START, open_lines)

        for batch in batches:
            files, blocks, lines = (batch.column(c).to_pylist() for c in ("file", "block", "value"))
            quotes = batch.column("quotes").to_numpy()
            cuts = [i for i in range(len(lines)) if i == 0 or blocks[i] != blocks[i - 1] or files[i] != files[i - 1]]
            for low, high in zip(cuts, [*cuts[1:], len(lines)]):
                if (files[low], blocks[low]) != at:
                    end_part()
                    at, open_lines = (files[low], blocks[low]), []
                    kind, header = END if at in within else WHOLE, blocks[low] == 0
                inside = bool(open_lines) or kind == END
                closed = (np.cumsum(quotes[low:high]) + inside) % 2 == 0
                start = low
                for end in (low + 1 + np.flatnonzero(closed)).tolist():
                    put(kind, [*open_lines, *lines[start:end]])
                    open_lines, kind, start = [], WHOLE, end
                open_lines += lines[start:high]
            yield _pieces(rows)
            rows.clear()
        end_part()
        yield _pieces(rows)

    return join


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int64(), pa.int32(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["file", "block", "kind", "record"])
