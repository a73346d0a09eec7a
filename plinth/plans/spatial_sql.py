"""Reference SQL (DuckDB dialect) stating what the spatial jobs return.

Each statement reads the input tables as views of the same names.  They are plain, unoptimised
definitions (nested-loop range joins) used to check the grid-based jobs on small data.
"""

_ZONES = """zones_n AS (
  SELECT zone_id, least(x1, x2) AS xmin, least(y1, y2) AS ymin,
         greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
  FROM zones
  WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))"""

_POINTS = """points_v AS (
  SELECT point_id, x, y FROM points WHERE isfinite(x) AND isfinite(y))"""

_WINDOWS = """windows_n AS (
  SELECT window_id, least(x1, x2) AS xmin, least(y1, y2) AS ymin,
         greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
  FROM query_windows)"""

NORMALIZED_ZONES_SQL = f"WITH {_ZONES} SELECT * FROM zones_n"

POINTS_IN_FIXED_WINDOW_SQL = f"""WITH {_POINTS}
SELECT point_id FROM points_v WHERE x BETWEEN -30 AND 45 AND y BETWEEN 10 AND 50"""

ZONES_IN_FIXED_WINDOW_SQL = f"""WITH {_ZONES}
SELECT zone_id FROM zones_n WHERE xmin >= -30 AND xmax <= 45 AND ymin >= 10 AND ymax <= 50"""

ZONE_POINT_PAIRS_SQL = f"""WITH {_ZONES}, {_POINTS}
SELECT z.zone_id, p.point_id FROM zones_n z JOIN points_v p
  ON p.x BETWEEN z.xmin AND z.xmax AND p.y BETWEEN z.ymin AND z.ymax"""

ZONE_POINT_ID_LISTS_SQL = f"""WITH {_ZONES}, {_POINTS}
SELECT z.zone_id, CAST(coalesce(list_sort(list(p.point_id) FILTER (WHERE p.point_id IS NOT NULL)), []) AS BIGINT[]) AS point_ids
FROM zones_n z LEFT JOIN points_v p
  ON p.x BETWEEN z.xmin AND z.xmax AND p.y BETWEEN z.ymin AND z.ymax
GROUP BY z.zone_id"""

POINTS_PER_ZONE_SQL = f"""WITH {_ZONES}, {_POINTS}
SELECT z.zone_id, CAST(count(p.point_id) AS BIGINT) AS points
FROM zones_n z LEFT JOIN points_v p
  ON p.x BETWEEN z.xmin AND z.xmax AND p.y BETWEEN z.ymin AND z.ymax
GROUP BY z.zone_id"""

ZONE_CONTAINMENT_SQL = f"""WITH {_ZONES}
SELECT o.zone_id AS outer_id, i.zone_id AS inner_id
FROM zones_n o JOIN zones_n i
  ON o.zone_id <> i.zone_id AND o.xmin <= i.xmin AND i.xmax <= o.xmax
 AND o.ymin <= i.ymin AND i.ymax <= o.ymax"""

POINTS_PER_WINDOW_SQL = f"""WITH {_WINDOWS}, {_POINTS}
SELECT w.window_id, CAST(count(p.point_id) AS BIGINT) AS points
FROM windows_n w LEFT JOIN points_v p
  ON p.x BETWEEN w.xmin AND w.xmax AND p.y BETWEEN w.ymin AND w.ymax
GROUP BY w.window_id"""

WINDOW_POINT_PAIRS_SQL = f"""WITH {_WINDOWS}, {_POINTS}
SELECT w.window_id, p.point_id FROM windows_n w JOIN points_v p
  ON p.x BETWEEN w.xmin AND w.xmax AND p.y BETWEEN w.ymin AND w.ymax"""

WINDOW_ZONE_PAIRS_SQL = f"""WITH {_WINDOWS}, {_ZONES}
SELECT w.window_id, z.zone_id FROM windows_n w JOIN zones_n z
  ON w.xmin <= z.xmin AND z.xmax <= w.xmax AND w.ymin <= z.ymin AND z.ymax <= w.ymax"""

_POINT_LINE_FIELDS = """pl AS (
  SELECT line_id, src, line,
         CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS clean
  FROM point_lines),
f AS (
  SELECT *, string_split(clean, ',') AS parts FROM pl),
v AS (
  SELECT *, len(parts) = 3
      AND regexp_full_match(trim(parts[1], ' '), '[+-]?[0-9]+')
      AND TRY_CAST(trim(parts[1], ' ') AS BIGINT) IS NOT NULL
      AND regexp_full_match(trim(parts[2], ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
      AND regexp_full_match(trim(parts[3], ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(parts[2], ' ') AS DOUBLE))
      AND isfinite(TRY_CAST(trim(parts[3], ' ') AS DOUBLE)) AS ok,
      trim(clean, ' ') = '' AS blank
  FROM f)"""

PARSED_POINT_LINES_SQL = f"""WITH {_POINT_LINE_FIELDS}
SELECT line_id, CAST(trim(parts[1], ' ') AS BIGINT) AS id,
       CAST(trim(parts[2], ' ') AS DOUBLE) AS x, CAST(trim(parts[3], ' ') AS DOUBLE) AS y
FROM v WHERE ok"""

REJECTED_POINT_LINES_SQL = f"""WITH {_POINT_LINE_FIELDS}
SELECT line_id, src, line FROM v WHERE NOT ok AND NOT blank"""

POINT_LINE_COUNTS_PER_ZONE_SQL = f"""WITH {_ZONES}, {_POINT_LINE_FIELDS},
parsed AS (SELECT CAST(trim(parts[2], ' ') AS DOUBLE) AS x, CAST(trim(parts[3], ' ') AS DOUBLE) AS y FROM v WHERE ok)
SELECT z.zone_id, CAST(count(p.x) AS BIGINT) AS points
FROM zones_n z LEFT JOIN parsed p
  ON p.x BETWEEN z.xmin AND z.xmax AND p.y BETWEEN z.ymin AND z.ymax
GROUP BY z.zone_id"""

_ROWS = """p AS (SELECT row_number() OVER () AS rid, x, y FROM points WHERE isfinite(x) AND isfinite(y))"""

_ORDERED_PAIRS = """pairs AS (
  SELECT CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN a.x ELSE b.x END AS x1,
         CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN a.y ELSE b.y END AS y1,
         CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN b.x ELSE a.x END AS x2,
         CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN b.y ELSE a.y END AS y2,
         (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d2
  FROM p a JOIN p b ON a.rid < b.rid)"""

FARTHEST_PAIR_ALL_PAIRS_SQL = f"""WITH {_ROWS}, {_ORDERED_PAIRS}
SELECT x1, y1, x2, y2, sqrt(d2) AS distance FROM pairs ORDER BY d2 DESC, x1, y1, x2, y2 LIMIT 1"""

CLOSEST_PAIR_ALL_PAIRS_SQL = f"""WITH {_ROWS}, {_ORDERED_PAIRS}
SELECT x1, y1, x2, y2, sqrt(d2) AS distance FROM pairs ORDER BY d2, x1, y1, x2, y2 LIMIT 1"""

CLOSEST_DISTINCT_LOCATIONS_SQL = """WITH p AS (SELECT DISTINCT x, y FROM points WHERE isfinite(x) AND isfinite(y))
SELECT a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM p a JOIN p b ON a.x < b.x OR (a.x = b.x AND a.y < b.y)
ORDER BY (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y), x1, y1, x2, y2 LIMIT 1"""

ROUNDED_DISTINCT_LOCATIONS_SQL = """SELECT DISTINCT round(x, 9) AS x, round(y, 9) AS y
FROM points WHERE isfinite(x) AND isfinite(y)"""

_WINDOW_ROWS = f"""{_WINDOWS},
p AS (
  SELECT w.window_id, row_number() OVER () AS rid, pt.x, pt.y
  FROM windows_n w JOIN points pt
    ON isfinite(pt.x) AND isfinite(pt.y) AND pt.x BETWEEN w.xmin AND w.xmax AND pt.y BETWEEN w.ymin AND w.ymax),
pairs AS (
  SELECT a.window_id,
         CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN a.x ELSE b.x END AS x1,
         CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN a.y ELSE b.y END AS y1,
         CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN b.x ELSE a.x END AS x2,
         CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN b.y ELSE a.y END AS y2,
         (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d2
  FROM p a JOIN p b ON a.window_id = b.window_id AND a.rid < b.rid)"""

WINDOW_FARTHEST_PAIR_ALL_PAIRS_SQL = f"""WITH {_WINDOW_ROWS}
SELECT window_id, x1, y1, x2, y2, sqrt(d2) AS distance FROM pairs
QUALIFY row_number() OVER (PARTITION BY window_id ORDER BY d2 DESC, x1, y1, x2, y2) = 1"""

WINDOW_CLOSEST_PAIR_ALL_PAIRS_SQL = f"""WITH {_WINDOW_ROWS}
SELECT window_id, x1, y1, x2, y2, sqrt(d2) AS distance FROM pairs
QUALIFY row_number() OVER (PARTITION BY window_id ORDER BY d2, x1, y1, x2, y2) = 1"""

ZONE_OVERLAP_PAIRS_SQL = f"""WITH {_ZONES}
SELECT a.zone_id AS zone_id_1, b.zone_id AS zone_id_2,
       (least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin)) * (least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin)) AS overlap_area
FROM zones_n a JOIN zones_n b
  ON a.zone_id < b.zone_id AND greatest(a.xmin, b.xmin) <= least(a.xmax, b.xmax)
 AND greatest(a.ymin, b.ymin) <= least(a.ymax, b.ymax)"""

ZONES_PER_WINDOW_SQL = f"""WITH {_WINDOWS}, {_ZONES}
SELECT w.window_id, CAST(count(z.zone_id) AS BIGINT) AS zones
FROM windows_n w LEFT JOIN zones_n z
  ON w.xmin <= z.xmin AND z.xmax <= w.xmax AND w.ymin <= z.ymin AND z.ymax <= w.ymax
GROUP BY w.window_id"""


def _hull_sql(source: str, key: str | None) -> str:
    """Strict hull corners per group of ``source(key, x, y)``.

    For each x only the lowest (highest) location can be on the lower (upper) chain, and only if
    it is a strict running minimum (maximum) from the left or the right.  Such a candidate is a
    corner when every slope to it from candidates on its left is below (above) every slope from
    it to candidates on its right.
    """
    k = key or "0"
    kc = f"{key}, " if key else ""
    same = f"q.{key} = c.{key} AND " if key else ""
    sel = f"{key}, " if key else ""

    def chain(agg, cmp_edge):
        return f"""(
  SELECT {sel}x, y FROM (
    SELECT {sel}x, y,
           {agg}(y) OVER (PARTITION BY {k} ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lm,
           {agg}(y) OVER (PARTITION BY {k} ORDER BY x ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS rm
    FROM (SELECT {kc}x, {agg}(y) AS y FROM src GROUP BY {kc}x) e)
  WHERE lm IS NULL OR rm IS NULL OR y {cmp_edge} lm OR y {cmp_edge} rm)"""

    low = chain("min", "<")
    high = chain("max", ">")
    return f"""WITH src AS (SELECT DISTINCT {kc}x, y FROM {source}),
low AS {low},
high AS {high}
SELECT {sel}x, y FROM low c
WHERE coalesce((SELECT max((c.y - q.y) / (c.x - q.x)) FROM low q WHERE {same}q.x < c.x), -'inf'::DOUBLE)
    < coalesce((SELECT min((q.y - c.y) / (q.x - c.x)) FROM low q WHERE {same}q.x > c.x), 'inf'::DOUBLE)
UNION
SELECT {sel}x, y FROM high c
WHERE coalesce((SELECT min((c.y - q.y) / (c.x - q.x)) FROM high q WHERE {same}q.x < c.x), 'inf'::DOUBLE)
    > coalesce((SELECT max((q.y - c.y) / (q.x - c.x)) FROM high q WHERE {same}q.x > c.x), -'inf'::DOUBLE)"""


CONVEX_HULL_CORNERS_SQL = _hull_sql(
    "(SELECT x, y FROM points WHERE isfinite(x) AND isfinite(y))", None)

WINDOW_HULL_CORNERS_SQL = f"""WITH {_WINDOWS},
inside AS (
  SELECT w.window_id, p.x, p.y FROM windows_n w JOIN points p
    ON isfinite(p.x) AND isfinite(p.y) AND p.x BETWEEN w.xmin AND w.xmax AND p.y BETWEEN w.ymin AND w.ymax),
hull AS ({_hull_sql("inside", "window_id")})
SELECT * FROM hull"""

ZONE_HULL_CORNERS_SQL = f"""WITH {_ZONES},
inside AS (
  SELECT z.zone_id, p.x, p.y FROM zones_n z JOIN points p
    ON isfinite(p.x) AND isfinite(p.y) AND p.x BETWEEN z.xmin AND z.xmax AND p.y BETWEEN z.ymin AND z.ymax),
hull AS ({_hull_sql("inside", "zone_id")})
SELECT * FROM hull"""


def _union_sql(rects: str, key: str | None) -> str:
    """Outline vertices per group of ``rects(key, xmin, ymin, xmax, ymax)`` by brute force: every
    point of the grid spanned by the group's edge coordinates, tested on its four quadrants."""
    kc = f"{key}, " if key else ""
    on = f"r.{key} = g.{key} AND " if key else ""
    gk = f"g.{key}, " if key else ""
    return f"""WITH r AS (SELECT * FROM {rects} WHERE xmax > xmin AND ymax > ymin),
xs AS (SELECT DISTINCT {kc}xmin AS x FROM r UNION SELECT DISTINCT {kc}xmax FROM r),
ys AS (SELECT DISTINCT {kc}ymin AS y FROM r UNION SELECT DISTINCT {kc}ymax FROM r),
g AS (SELECT {"xs." + key + ", " if key else ""}xs.x, ys.y FROM xs JOIN ys ON {"xs." + key + " = ys." + key if key else "TRUE"}),
q AS (
  SELECT {gk}g.x, g.y,
    max(CASE WHEN r.xmin <= g.x AND g.x < r.xmax AND r.ymin <= g.y AND g.y < r.ymax THEN 1 ELSE 0 END) AS ne,
    max(CASE WHEN r.xmin < g.x AND g.x <= r.xmax AND r.ymin <= g.y AND g.y < r.ymax THEN 1 ELSE 0 END) AS nw,
    max(CASE WHEN r.xmin <= g.x AND g.x < r.xmax AND r.ymin < g.y AND g.y <= r.ymax THEN 1 ELSE 0 END) AS se,
    max(CASE WHEN r.xmin < g.x AND g.x <= r.xmax AND r.ymin < g.y AND g.y <= r.ymax THEN 1 ELSE 0 END) AS sw
  FROM g JOIN r ON {on}r.xmin <= g.x AND g.x <= r.xmax AND r.ymin <= g.y AND g.y <= r.ymax
  GROUP BY {gk}g.x, g.y)
SELECT {kc}x, y FROM q WHERE ne + sw <> nw + se"""


UNION_VERTICES_SQL = f"WITH {_ZONES}, " + _union_sql("zones_n", None)[len("WITH "):]

WINDOW_UNION_VERTICES_SQL = f"""WITH {_WINDOWS}, {_ZONES},
inside AS (
  SELECT w.window_id, z.xmin, z.ymin, z.xmax, z.ymax FROM windows_n w JOIN zones_n z
    ON w.xmin <= z.xmin AND z.xmax <= w.xmax AND w.ymin <= z.ymin AND z.ymax <= w.ymax),
""" + _union_sql("inside", "window_id")[len("WITH "):]

NEAREST_POINT_ALL_PAIRS_SQL = f"""WITH {_POINT_LINE_FIELDS}, {_POINTS},
parsed AS (
  SELECT line_id, CAST(trim(parts[1], ' ') AS BIGINT) AS id,
         CAST(trim(parts[2], ' ') AS DOUBLE) AS x, CAST(trim(parts[3], ' ') AS DOUBLE) AS y
  FROM v WHERE ok),
pairs AS (
  SELECT l.line_id, p.point_id, (l.x - p.x) * (l.x - p.x) + (l.y - p.y) * (l.y - p.y) AS square
  FROM parsed l, points_v p),
best AS (SELECT line_id, arg_min(point_id, (square, point_id)) AS point_id, min(square) AS square FROM pairs GROUP BY line_id)
SELECT line_id, id, point_id, sqrt(square) AS distance FROM parsed LEFT JOIN best USING (line_id)"""

POINTS_PER_WINDOW_CELL_SQL = f"""WITH {_WINDOWS}, {_POINTS}
SELECT w.window_id, CAST(floor(p.x / 0.25) AS BIGINT) AS cell_x, CAST(floor(p.y / 0.25) AS BIGINT) AS cell_y,
       CAST(count(*) AS BIGINT) AS points
FROM windows_n w JOIN points_v p ON p.x BETWEEN w.xmin AND w.xmax AND p.y BETWEEN w.ymin AND w.ymax
GROUP BY ALL"""

CONNECTED_ZONES_SQL = f"""WITH RECURSIVE {_ZONES},
z AS (SELECT * FROM zones_n WHERE xmax > xmin AND ymax > ymin),
touching AS (
  SELECT a.zone_id AS a, b.zone_id AS b FROM z a JOIN z b
    ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax),
reached AS (SELECT zone_id, zone_id AS other FROM z UNION SELECT r.zone_id, t.b FROM reached r JOIN touching t ON r.other = t.a),
homes AS (SELECT zone_id, min(other) AS group_id FROM reached GROUP BY zone_id),
members AS (SELECT h.group_id, z.* FROM homes h JOIN z USING (zone_id)),
xs AS (SELECT group_id, x, lead(x) OVER (PARTITION BY group_id ORDER BY x) AS x_next
  FROM (SELECT group_id, xmin AS x FROM members UNION SELECT group_id, xmax FROM members)),
ys AS (SELECT group_id, y, lead(y) OVER (PARTITION BY group_id ORDER BY y) AS y_next
  FROM (SELECT group_id, ymin AS y FROM members UNION SELECT group_id, ymax FROM members)),
covered AS (
  SELECT DISTINCT m.group_id, x, x_next, y, y_next FROM members m
    JOIN xs ON xs.group_id = m.group_id AND x >= xmin AND x_next <= xmax
    JOIN ys ON ys.group_id = m.group_id AND y >= ymin AND y_next <= ymax),
areas AS (SELECT group_id, sum((x_next - x) * (y_next - y)) AS covered_area FROM covered GROUP BY group_id)
SELECT group_id, CAST(count(*) AS BIGINT) AS zones, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax,
       any_value(covered_area) AS covered_area
FROM members JOIN areas USING (group_id) GROUP BY group_id"""
