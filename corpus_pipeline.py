"""Turn the table ``documents`` into packed training sequences.

The stages run in order; each gets what the last one kept, written as Parquet in the session's
shared work folder and read again.  All but the last return the columns of ``documents``.

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/data/corpus")
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import decontamination, line_dedup, packing, quality_rules, simhash_dedup
from plinth.llm.jobs import documents, tokenizer_file
from plinth.session import run_dir
from plinth.sources.tables import read_table


def reject_bad_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive or unlike running text of their language."""
    return quality_rules.keep_good(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs; a character count follows its text."""
    cleaned = line_dedup.remove_repeated_lines(docs, count_column=None)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    return decontamination.keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and cut into sequences whose lengths are powers of two."""
    return packing.pack_documents(docs, packing.read_text(tokenizer_file("word_bpe_49k.json")), end_id=1)


STAGES = [
    ("quality rules", reject_bad_text),
    ("line dedup", delete_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
