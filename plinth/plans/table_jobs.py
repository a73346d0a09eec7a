"""Generic table jobs over ``accounts`` and ``purchases``: range split by value, column bounds,
global sort into a new table, equi-join into a new table, and the comma-terminated text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.text import table_line
from plinth.operators.layout import equal_width_partition
from plinth.operators.relational import column_bounds, equi_join, sort_with_position
from plinth.session import run_dir
from plinth.sinks.writers import export_table_text, read_back, write_table
from plinth.sources.tables import read_table


def equal_width_partition_balance(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Accounts split into ``n`` equal-width balance ranges between the smallest and largest balance."""
    return equal_width_partition(read_table(spark, data_dir, "accounts"), "balance", n)


def column_bounds_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest purchase amount."""
    return column_bounds(read_table(spark, data_dir, "purchases"), "amount")


def sort_accounts(accounts: DataFrame) -> DataFrame:
    order = [F.col("balance").asc_nulls_last(), F.col("account_id").asc()]
    return sort_with_position(accounts, order)


def parallel_sort_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts sorted by balance (NULLs last, ties by id) into a new table, then exported as text."""
    out = run_dir(spark, "parallel_sort_accounts", out_dir)
    ranked = sort_accounts(read_table(spark, data_dir, "accounts"))
    write_table(ranked, f"{out}/sorted")
    res = read_back(ranked, f"{out}/sorted")
    export_table_text(res, f"{out}/sorted_text", sort_by=["sort_pos"])
    return res


def join_accounts_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = read_table(spark, data_dir, "accounts")
    purchases = read_table(spark, data_dir, "purchases")
    return equi_join(accounts, purchases, "account_id", "account_id", split_hot_keys=True)


def parallel_join_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts joined with their purchases into a new table (right key renamed
    ``account_id_2``), then exported as text."""
    out = run_dir(spark, "parallel_join_purchases", out_dir)
    joined = join_accounts_purchases(spark, data_dir)
    write_table(joined, f"{out}/joined")
    res = read_back(joined, f"{out}/joined")
    export_table_text(res, f"{out}/joined_text")
    return res


def export_table_text_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The purchases table as comma-terminated text lines (strings quoted, NULL as None)."""
    out = run_dir(spark, "export_table_text", out_dir)
    purchases = read_table(spark, data_dir, "purchases")
    lines = purchases.select(table_line(purchases).alias("line"))
    lines.write.mode("errorifexists").text(f"{out}/lines")
    return lines  # not read back: a string may hold line breaks


def sort_and_join_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sort accounts into a new table, join accounts with purchases into another, export both.

    Returns one row per written table with its path and row count.
    """
    out = run_dir(spark, "sort_and_join_run", out_dir)
    sorted_ = parallel_sort_accounts(spark, data_dir, f"{out}/sort")
    joined = parallel_join_purchases(spark, data_dir, f"{out}/join")
    return sorted_.select(F.lit("sorted_accounts").alias("table"), F.lit(f"{out}/sort/sorted").alias("path")) \
        .groupBy("table", "path").count().withColumnRenamed("count", "rows").unionByName(
            joined.select(F.lit("joined_purchases").alias("table"), F.lit(f"{out}/join/joined").alias("path"))
            .groupBy("table", "path").count().withColumnRenamed("count", "rows"))


def join_and_sort(left: DataFrame, right: DataFrame, left_key: str, right_key: str, joined_path: str,
                  sort_by: str, sorted_path: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Join two tables into a new one, sort that into another, and return the sorted one.

    Columns are the left ones, then the right ones; the right key, and right names that clash, get ``_2``.
    Null keys match nothing.  The sorted table has each row's position by ``sort_by`` as ``sort_pos``, from
    1 on, with nulls last and equal values in the order of ``ties``.  Both tables are also exported as text
    lines beside them (``<path>_text``).  Fails if one of the tables exists.
    """
    joined = equi_join(left, right, left_key, right_key, split_hot_keys=left_key != right_key)
    write_table(joined, joined_path)
    joined = read_back(joined, joined_path)
    export_table_text(joined, f"{joined_path}_text")
    order = [F.col(f"`{sort_by}`").asc_nulls_last(), *[F.col(f"`{c}`").asc_nulls_last() for c in ties]]
    ranked = sort_with_position(joined, order)
    write_table(ranked, sorted_path)
    ranked = read_back(ranked, sorted_path)
    export_table_text(ranked, f"{sorted_path}_text", sort_by=["sort_pos"])
    return ranked


def sort_and_join_any_tables(spark: SparkSession, data_dir: str, left: str = "customer", left_key: str = "c_custkey",
                             right: str = "orders", right_key: str = "o_custkey", joined: str = "customer_orders",
                             sort_by: str = "o_totalprice", sorted_: str = "customer_orders_by_price",
                             ties: tuple[str, ...] = ("o_orderkey",), out_dir: str | None = None) -> DataFrame:
    """Two named tables joined on any key into a new table, and that sorted by any column into another.

    By default customers with their orders, by price.
    """
    out = run_dir(spark, "sort_and_join_any_tables", out_dir)
    return join_and_sort(read_table(spark, data_dir, left), read_table(spark, data_dir, right), left_key, right_key,
                         f"{out}/{joined}", sort_by, f"{out}/{sorted_}", ties)
