"""Reference SQL (DuckDB dialect) for the tagged-line and business record jobs."""

_TAGGED = """t AS (
  SELECT line_id, line, string_split(line, ',') AS parts, trim(line, ' ') = '' AS blank FROM tagged_lines),
k AS (
  SELECT line_id, line, blank, len(parts) AS n,
         trim(parts[1], ' ') AS tag, CASE WHEN len(parts) >= 2 THEN trim(parts[2], ' ') END AS join_key
  FROM t),
valid AS (SELECT * FROM k WHERE NOT blank AND n >= 2 AND tag <> '' AND join_key <> '')"""

TAGGED_LINES_SQL = f"WITH {_TAGGED} SELECT line_id, tag, join_key, line FROM valid"

REJECTED_TAGGED_LINES_SQL = f"""WITH {_TAGGED}
SELECT line_id, line FROM k WHERE NOT blank AND NOT (n >= 2 AND tag <> '' AND coalesce(join_key, '') <> '')"""

TAGGED_PAIRS_SQL = f"""WITH {_TAGGED}
SELECT a.join_key, a.tag AS left_tag, a.line_id AS left_line_id, a.line AS left_line,
       b.tag AS right_tag, b.line_id AS right_line_id, b.line AS right_line
FROM valid a JOIN valid b ON a.join_key = b.join_key AND a.tag < b.tag"""

_RECORDS = """d AS (
  SELECT doc_id, CAST(json_extract(body, '$.BusinessRecords') AS JSON[]) AS recs FROM business_docs
  WHERE json_valid(body)),
r AS (
  SELECT doc_id, CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS record_pos, unnest(recs) AS rec FROM d),
records AS (
  SELECT doc_id, record_pos,
    rec->>'business_id' AS business_id, rec->>'name' AS name, rec->>'full_address' AS full_address,
    rec->>'city' AS city, rec->>'state' AS state,
    CASE WHEN json_type(rec, '$.categories') = 'ARRAY' THEN CAST(rec->'categories' AS VARCHAR[]) END AS categories,
    TRY_CAST(rec->>'latitude' AS DOUBLE) AS latitude, TRY_CAST(rec->>'longitude' AS DOUBLE) AS longitude,
    TRY_CAST(rec->>'stars' AS DOUBLE) AS stars, TRY_CAST(rec->>'review_count' AS BIGINT) AS review_count,
    TRY_CAST(rec->>'open' AS BOOLEAN) AS is_open
  FROM r)"""

BUSINESS_RECORDS_SQL = f"WITH {_RECORDS} SELECT * FROM records"

BUSINESSES_IN_TEMPE_SQL = f"""WITH {_RECORDS}
SELECT doc_id, record_pos, name, full_address, city, state FROM records
WHERE lower(trim(city, ' ')) = 'tempe'"""

BUSINESSES_NEARBY_SQL = f"""WITH {_RECORDS},
dist AS (
  SELECT *, 2 * 3959 * asin(sqrt(least(1.0,
      pow(sin((radians(latitude) - radians(33.42)) / 2), 2)
      + cos(radians(33.42)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(-111.94)) / 2), 2)))) AS distance_miles
  FROM records WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND categories IS NOT NULL)
SELECT doc_id, record_pos, name, full_address, city, state, distance_miles FROM dist
WHERE list_has_any(categories, ['Fashion', 'Food', 'Cafes']) AND distance_miles <= 100"""
