"""Small metadata records beside stored data.

A record is one JSON document in a folder of its own name, which no other writer uses.  So writers never
wait for each other or replace what is there, and an interrupted write leaves an empty folder that
readers pass over.  What the records mean together is worked out when they are read.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def unique_name() -> str:
    """A name that nobody else uses; later names of one machine sort behind earlier ones."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_record(spark: SparkSession, folder: str, record: dict) -> dict:
    """Add ``record`` to ``folder``; returns it with its ``name``."""
    record = record | {"name": unique_name()}
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.text(f"{folder}/{record['name']}")
    return record


def read_records(spark: SparkSession, folder: str) -> list[dict]:
    """All records of ``folder`` by name; none if there is no such folder."""
    try:
        lines = spark.read.option("recursiveFileLookup", "true").text(folder).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise
    return sorted((json.loads(r[0]) for r in lines), key=lambda r: r["name"])


def newest(records: list[dict]) -> dict | None:
    """The record of the highest ``version``; of several written at once, the last by name."""
    return max(records, key=lambda r: (r["version"], r["name"]), default=None)
