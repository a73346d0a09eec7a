"""Business documents: JSON objects whose ``BusinessRecords`` array holds one record per business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields read from each record; anything else in a record is ignored.
BUSINESS_RECORD_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("open", T.BooleanType()),
])

DOCUMENT_FIELD = "BusinessRecords"

RECORD_COLUMNS = [
    "business_id", "name", "full_address", "city", "state", "categories",
    "latitude", "longitude", "stars", "review_count", "is_open",
]


def _typed_record(raw) -> list:
    """Columns of one record from its raw JSON text, each field converted on its own.

    A record is read as a map of field name to raw JSON text, so a value of an unexpected type
    only nulls that field, never the record or the document.
    """
    m = F.from_json(raw, T.MapType(T.StringType(), T.StringType()))
    text = {c: F.element_at(m, c) for c in ("business_id", "name", "full_address", "city", "state")}
    opened = F.element_at(m, "open")
    return [
        *[text[c].alias(c) for c in ("business_id", "name", "full_address", "city", "state")],
        F.from_json(F.element_at(m, "categories"), T.ArrayType(T.StringType())).alias("categories"),
        F.element_at(m, "latitude").try_cast("double").alias("latitude"),
        F.element_at(m, "longitude").try_cast("double").alias("longitude"),
        F.element_at(m, "stars").try_cast("double").alias("stars"),
        F.element_at(m, "review_count").try_cast("bigint").alias("review_count"),
        F.when(opened == "true", F.lit(True)).when(opened == "false", F.lit(False)).alias("is_open"),
    ]


def unnest_business_records(docs: DataFrame, body_col: str = "body", id_col: str = "doc_id",
                            field: str = DOCUMENT_FIELD) -> DataFrame:
    """One row per element of each document's record array, with its 0-based ``record_pos``.

    The body is parsed with an explicit schema (no inference pass over the data): first the
    record array as raw JSON elements, then each record by itself.  A body that is not an object
    holding the array contributes no rows; a missing or JSON-null field is NULL.
    """
    doc_schema = T.StructType([T.StructField(field, T.ArrayType(T.StringType()))])
    parsed = docs.select(
        F.col(id_col).alias("doc_id"),
        F.from_json(F.col(body_col), doc_schema, {"mode": "PERMISSIVE"}).alias("_doc"),
    )
    exploded = parsed.select("doc_id", F.posexplode(F.col(f"_doc.{field}")).alias("record_pos", "_r"))
    return exploded.select("doc_id", F.col("record_pos").cast("int").alias("record_pos"), *_typed_record(F.col("_r")))


def read_json_records(spark: SparkSession, path: str, field: str = DOCUMENT_FIELD) -> DataFrame:
    """Read multi-line JSON files holding ``{field: [record, ...]}`` into one row per record."""
    doc_schema = T.StructType([T.StructField(field, T.ArrayType(BUSINESS_RECORD_SCHEMA))])
    docs = spark.read.schema(doc_schema).option("multiLine", True).json(path)
    return docs.select(
        F.input_file_name().alias("src"),
        F.posexplode(F.col(field)).alias("record_pos", "_r"),
    ).select(
        "src",
        F.col("record_pos").cast("int").alias("record_pos"),
        *[F.col(f"_r.{c}").alias(c) for c in RECORD_COLUMNS[:-1]],
        F.col("_r.open").alias("is_open"),
    )
