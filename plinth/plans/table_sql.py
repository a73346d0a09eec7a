"""Reference SQL (DuckDB dialect) for the generic table jobs, over views named after the tables."""

EQUAL_WIDTH_BALANCE_PARTS_SQL = """WITH b AS (SELECT min(balance) AS lo, max(balance) AS hi FROM accounts)
SELECT a.*, CAST(CASE
    WHEN b.lo = b.hi THEN 0
    WHEN a.balance <= b.lo + (b.hi - b.lo) * 1 / 5 THEN 0
    WHEN a.balance <= b.lo + (b.hi - b.lo) * 2 / 5 THEN 1
    WHEN a.balance <= b.lo + (b.hi - b.lo) * 3 / 5 THEN 2
    WHEN a.balance <= b.lo + (b.hi - b.lo) * 4 / 5 THEN 3
    ELSE 4 END AS INTEGER) AS part
FROM accounts a, b WHERE a.balance IS NOT NULL"""

AMOUNT_BOUNDS_SQL = "SELECT min(amount) AS lo, max(amount) AS hi FROM purchases"

ACCOUNTS_SORTED_BY_BALANCE_SQL = """SELECT CAST(row_number() OVER (ORDER BY balance NULLS LAST, account_id) AS BIGINT) AS sort_pos, *
FROM accounts"""

ACCOUNTS_JOIN_PURCHASES_SQL = """SELECT a.*, p.purchase_id, p.account_id AS account_id_2, p.status, p.amount,
       p.placed_at, p.recorded_at
FROM accounts a JOIN purchases p ON a.account_id = p.account_id"""

PURCHASES_TEXT_LINES_SQL = """SELECT
  coalesce(CAST(purchase_id AS VARCHAR), 'None') || ',' ||
  coalesce(CAST(account_id AS VARCHAR), 'None') || ',' ||
  coalesce('''' || replace(replace(status, '\\', '\\\\'), '''', '\\''') || '''', 'None') || ',' ||
  coalesce(CAST(amount AS VARCHAR), 'None') || ',' ||
  coalesce('''' || strftime(placed_at, '%Y-%m-%d %H:%M:%S') || '''', 'None') || ',' ||
  coalesce('''' || strftime(recorded_at, '%Y-%m-%d %H:%M:%S') || '''', 'None') || ',' AS line
FROM purchases"""

CUSTOMER_ORDERS_BY_PRICE_SQL = """SELECT CAST(row_number() OVER (ORDER BY o_totalprice NULLS LAST, o_orderkey) AS BIGINT) AS sort_pos,
       c.*, o_orderkey, o_custkey AS o_custkey_2, o.* EXCLUDE (o_orderkey, o_custkey)
FROM customer c JOIN orders o ON c_custkey = o_custkey"""
