"""Reference SQL (DuckDB dialect) stating what the rating jobs return, over views named after
the input tables."""

_VALID_LINES = """rl AS (
  SELECT line_id, src, line,
         CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS clean
  FROM rating_lines),
f AS (SELECT *, string_split(clean, '::') AS parts FROM rl),
v AS (
  SELECT *,
    len(parts) = 4
    AND regexp_full_match(trim(parts[1], ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[1], ' ') AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(parts[2], ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[2], ' ') AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(parts[3], ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
    AND regexp_full_match(trim(parts[4], ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[4], ' ') AS BIGINT) IS NOT NULL
    AS ok,
    trim(clean, ' ') = '' AS blank
  FROM f),
parsed AS (
  SELECT line_id, CAST(trim(parts[1], ' ') AS BIGINT) AS userid, CAST(trim(parts[2], ' ') AS BIGINT) AS movieid,
         CAST(trim(parts[3], ' ') AS DOUBLE) AS rating, CAST(trim(parts[4], ' ') AS BIGINT) AS ts
  FROM v WHERE ok)"""

_RANGE_PART = """CASE WHEN rating >= 0 AND rating <= 1 THEN 0 WHEN rating > 1 AND rating <= 2 THEN 1
          WHEN rating > 2 AND rating <= 3 THEN 2 WHEN rating > 3 AND rating <= 4 THEN 3
          WHEN rating > 4 AND rating <= 5 THEN 4 END"""

_LAYOUTS = f"""rng AS (
  SELECT userid, movieid, rating, {_RANGE_PART} AS part FROM ratings WHERE rating BETWEEN 0 AND 5),
rr AS (
  SELECT userid, movieid, rating,
         CAST((row_number() OVER (ORDER BY ts, userid, movieid, rating NULLS FIRST) - 1) % 5 AS INTEGER) AS part
  FROM ratings)"""

LOADED_RATINGS_SQL = f"WITH {_VALID_LINES} SELECT userid, movieid, rating FROM parsed"

REJECTED_RATING_LINES_SQL = f"WITH {_VALID_LINES} SELECT line_id, src, line FROM v WHERE NOT ok AND NOT blank"

RANGE_LAYOUT_SQL = f"WITH {_LAYOUTS} SELECT userid, movieid, rating, CAST(part AS INTEGER) AS part FROM rng"

RANGE_MANIFEST_SQL = f"""WITH {_LAYOUTS}, parts AS (SELECT range AS part FROM range(5))
SELECT CAST(p.part AS INTEGER) AS part, CAST(p.part AS DOUBLE) AS lo, CAST(p.part + 1 AS DOUBLE) AS hi,
       CAST(count(r.part) AS BIGINT) AS row_count
FROM parts p LEFT JOIN rng r ON r.part = p.part GROUP BY p.part"""

ROUND_ROBIN_LAYOUT_SQL = f"WITH {_LAYOUTS} SELECT * FROM rr"

ROUND_ROBIN_MANIFEST_SQL = """SELECT 5 AS num_parts, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) % 5 AS INTEGER) AS next_part FROM ratings"""

BOTH_LAYOUTS_RANGE_QUERY_SQL = f"""WITH {_LAYOUTS}
SELECT 'rangeratingspart' || part AS fragment, userid, movieid, rating FROM rng WHERE rating BETWEEN 1.5 AND 3.5
UNION ALL
SELECT 'roundrobinratingspart' || part, userid, movieid, rating FROM rr WHERE rating BETWEEN 1.5 AND 3.5"""

BOTH_LAYOUTS_POINT_QUERY_SQL = f"""WITH {_LAYOUTS}
SELECT 'rangeratingspart' || part AS fragment, userid, movieid, rating FROM rng WHERE rating = 4.5
UNION ALL
SELECT 'roundrobinratingspart' || part, userid, movieid, rating FROM rr WHERE rating = 4.5"""

RANGE_LAYOUT_NARROW_SCAN_SQL = f"""WITH {_LAYOUTS}
SELECT 'rangeratingspart' || part AS fragment, userid, movieid, rating FROM rng WHERE rating BETWEEN 1.2 AND 1.8"""

ROUND_ROBIN_RANGE_SCAN_SQL = f"""WITH {_LAYOUTS}
SELECT 'roundrobinratingspart' || part AS fragment, userid, movieid, rating FROM rr WHERE rating BETWEEN 1.5 AND 3.5"""

RANGE_LAYOUT_POINT_SCAN_SQL = f"""WITH {_LAYOUTS}
SELECT 'rangeratingspart' || part AS fragment, userid, movieid, rating FROM rng WHERE rating = 4.5"""

ROUND_ROBIN_POINT_SCAN_SQL = f"""WITH {_LAYOUTS}
SELECT 'roundrobinratingspart' || part AS fragment, userid, movieid, rating FROM rr WHERE rating = 4.5"""

RANGE_INSERTED_LINES_SQL = f"""WITH {_VALID_LINES}
SELECT line_id, userid, movieid, rating, CAST({_RANGE_PART} AS INTEGER) AS part
FROM parsed WHERE rating BETWEEN 0 AND 5"""

ROUND_ROBIN_INSERTED_LINES_SQL = f"""WITH {_VALID_LINES}, n AS (SELECT count(*) AS n FROM ratings)
SELECT line_id, userid, movieid, rating,
       CAST((n.n + row_number() OVER (ORDER BY line_id) - 1) % 5 AS INTEGER) AS part
FROM parsed, n"""

RATINGS_SORTED_BY_RATING_SQL = """SELECT CAST(row_number() OVER (ORDER BY rating NULLS LAST, ts, userid, movieid) AS BIGINT) AS sort_pos,
       userid, movieid, rating, ts FROM ratings"""

STREAM_LOADED_RATINGS_SQL = f"WITH {_VALID_LINES} SELECT line_id, userid, movieid, rating FROM parsed"

STREAM_ROUND_ROBIN_FRAGMENT_SIZES_SQL = f"""WITH {_VALID_LINES},
total AS (SELECT (SELECT count(*) FROM ratings) + (SELECT count(*) FROM parsed) AS n)
SELECT CAST(p.range AS INTEGER) AS part,
       CAST(total.n // 5 + CASE WHEN p.range < total.n % 5 THEN 1 ELSE 0 END AS BIGINT) AS row_count,
       CAST(total.n % 5 AS INTEGER) AS next_part
FROM range(5) p, total"""

STORED_LAYOUT_QUERIES_SQL = f"""WITH {_VALID_LINES}, {_LAYOUTS},
grown_rng AS (
  SELECT * FROM rng UNION ALL SELECT userid, movieid, rating, {_RANGE_PART} FROM parsed WHERE rating BETWEEN 0 AND 5),
grown_rr AS (
  SELECT * FROM rr UNION ALL
  SELECT userid, movieid, rating, CAST(((SELECT count(*) FROM ratings) + row_number() OVER (ORDER BY line_id) - 1) % 5 AS INTEGER)
  FROM parsed),
stored AS (
  SELECT 'rangeratingspart' || part AS fragment, userid, movieid, rating FROM grown_rng
  UNION ALL SELECT 'roundrobinratingspart' || part, userid, movieid, rating FROM grown_rr)
SELECT 'range' AS query, * FROM stored WHERE rating BETWEEN 1.5 AND 3.5
UNION ALL SELECT 'point', * FROM stored WHERE rating = 4.5"""

CURRENT_RATINGS_SQL = f"""WITH {_VALID_LINES},
offered AS (SELECT userid, movieid, rating, ts FROM ratings UNION ALL SELECT userid, movieid, rating, ts FROM parsed)
SELECT userid, movieid, rating, ts, CAST({_RANGE_PART} AS INTEGER) AS part FROM offered WHERE rating BETWEEN 0 AND 5
QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY ts DESC, rating DESC) = 1"""
