"""Intermediate tables of the corpus jobs, kept where every executor and the driver can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import fresh_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet to a new folder in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not the work behind the table.
    """
    path = f"{fresh_dir(frame.sparkSession, name)}/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
