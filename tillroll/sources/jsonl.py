"""JSON-lines files of order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.json import json_objects
from tillroll.schemas import EVENT_WIRE


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, NULLs as JSON null, replacing ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType = EVENT_WIRE) -> DataFrame:
    """Read JSON lines with a fixed schema; a line that is not one JSON object, an empty one too, fails the read.

    Every line is checked, also where no column is needed, as in a count.
    """
    line = F.col("value")
    broken = F.raise_error(F.concat(F.lit("not a JSON object: "), F.substring(line, 1, 200)))
    return spark.read.text(path).select(F.inline(F.coalesce(json_objects(line, schema), broken))).select(*schema.names)
