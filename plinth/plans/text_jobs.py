"""Jobs over raw text and document inputs: the tagged-line join and business record search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plinth.operators.search import find_by_city, find_nearby
from plinth.operators.tagged import tagged_join
from plinth.session import run_dir
from plinth.sinks.writers import export_pairs, read_back, write_table
from plinth.sources.business import unnest_business_records
from plinth.sources.lines import parse_tagged_lines
from plinth.sources.tables import read_table

# Search parameters of the business jobs.
CITY = "tempe"
CATEGORIES = ["Fashion", "Food", "Cafes"]
LOCATION = (33.42, -111.94)
MAX_MILES = 100.0


def read_tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed-relation lines split into ``line_id, tag, join_key, line``."""
    return parse_tagged_lines(read_table(spark, data_dir, "tagged_lines")).rows


def tagged_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged lines that are not blank but lack a tag or key."""
    return parse_tagged_lines(read_table(spark, data_dir, "tagged_lines")).rejects


def tagged_equijoin(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every pair of lines with equal key and different tags, exported as ``left<TAB>right``;
    keyless lines are quarantined."""
    out = run_dir(spark, "tagged_equijoin", out_dir)
    parsed = parse_tagged_lines(read_table(spark, data_dir, "tagged_lines"))
    write_table(parsed.rejects, f"{out}/rejects")
    pairs = tagged_join(parsed.rows)
    write_table(pairs, f"{out}/pairs")
    res = read_back(pairs, f"{out}/pairs")
    export_pairs(res, f"{out}/pairs_text")
    return res


def business_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return unnest_business_records(read_table(spark, data_dir, "business_docs"))


def load_business_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per business record of the JSON documents, written as a table."""
    out = run_dir(spark, "load_business_records", out_dir)
    recs = business_records(spark, data_dir)
    write_table(recs, f"{out}/records")
    return read_back(recs, f"{out}/records")


def _save_matches(matches: DataFrame, path: str) -> None:
    matches.select("name", "full_address", "city", "state").write.mode("errorifexists") \
        .option("header", True).option("escape", '"').csv(path)


def find_business_by_city(spark: SparkSession, data_dir: str, city: str = CITY,
                          out_dir: str | None = None) -> DataFrame:
    """Records in ``city`` (case and surrounding spaces ignored); names and addresses saved as CSV."""
    out = run_dir(spark, "find_business_by_city", out_dir)
    matches = find_by_city(business_records(spark, data_dir), city)
    write_table(matches, f"{out}/matches")
    res = read_back(matches, f"{out}/matches")
    _save_matches(res, f"{out}/matches_csv")
    return res


def find_business_nearby(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records in any wanted category within the radius; names and addresses saved as CSV."""
    out = run_dir(spark, "find_business_nearby", out_dir)
    matches = find_nearby(business_records(spark, data_dir), CATEGORIES, *LOCATION, MAX_MILES)
    write_table(matches, f"{out}/matches")
    res = read_back(matches, f"{out}/matches")
    _save_matches(res, f"{out}/matches_csv")
    return res
