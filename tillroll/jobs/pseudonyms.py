"""A copy of the shop's data without customer ids and emails, for use elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.pseudonym import pseudonym
from tillroll.session import run_together

PERSONAL = ("customer_id", "email")


def pseudonymise(tables: dict[str, DataFrame], secret: str, root: str) -> dict[str, str]:
    """Write each table to ``root`` with pseudonyms for its customer ids and emails; returns the paths.

    All other columns and all rows stay as they are.  The same secret gives the
    same pseudonyms in every table and every later copy, so copies still join.
    """
    paths = {name: f"{root}/{name}" for name in tables}

    def write(name: str) -> None:
        df = tables[name]
        hidden = {c: pseudonym(F.col(c), secret, c) for c in PERSONAL if c in df.columns}
        df.withColumns(hidden).write.parquet(paths[name])

    run_together({name: lambda name=name: write(name) for name in tables})
    return paths
