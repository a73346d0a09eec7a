"""What the jobs of this package share: their input table, names for helper columns, and the folder of vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plinth.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` (``doc_id, text, lang, source, n_chars``)."""
    return read_table(spark, data_dir, "documents")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores added as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
