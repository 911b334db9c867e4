"""Independent DuckDB statements for the jobs whose result SQL can state.

Tests run these over the raw tables (registered as views named after them)
and compare with the Spark jobs. They share ``FACT_ROWS``: a CTE chain that
derives the fact-table rows ``r`` with plain SQL arithmetic for tiles,
distances and areas (DuckDB's spatial extension is not needed).
"""

from __future__ import annotations

# Digits of a zoom-15 quadkey, most significant first: x bit + 2 * y bit.
_QK_DIGITS = " || ".join(
    f"CAST(((tx >> {b}) & 1) + 2 * ((ty >> {b}) & 1) AS VARCHAR)" for b in range(14, -1, -1))

# ``least`` leaves out NULLs, so an unknown point needs a test of its own.
_HAVERSINE = """CASE WHEN {lat1} + {lon1} + {lat2} + {lon2} IS NOT NULL THEN 2 * 6371.01 * asin(sqrt(least(1.0,
    pow(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))) END"""

FACT_ROWS = f"""
WITH roster_rows AS (SELECT DISTINCT * FROM members WHERE uid IS NOT NULL),
valid AS (
  SELECT * FROM roster_rows
  WHERE uid IN (SELECT uid FROM roster_rows GROUP BY uid HAVING count(*) = 1)),
cs AS (
  SELECT DISTINCT ON (id) * FROM changesets
  WHERE created_at > TIMESTAMP '2015-01-01 00:00:00' AND uid IN (SELECT uid FROM valid)),
cs1 AS (
  SELECT *, (min_lon + max_lon) / 2 AS center_lon, (min_lat + max_lat) / 2 AS center_lat
  FROM cs),
cs2 AS (
  SELECT *,
    CAST(least(greatest(floor((center_lon + 180) / 360 * 32768), 0), 32767) AS BIGINT) AS tx,
    CAST(least(greatest(floor((0.5 - ln((1 + sin(radians(least(greatest(center_lat, -85.05112878), 85.05112878))))
       / (1 - sin(radians(least(greatest(center_lat, -85.05112878), 85.05112878))))) / (4 * pi())) * 32768), 0), 32767)
       AS BIGINT) AS ty
  FROM cs1),
geom AS (
  SELECT id, uid, string_split(tags['hashtags'], ';') AS hashtags,
    split_part(tags['created_by'], ' ', 1) AS created_by,
    CAST(created_at AS DATE) AS _day, num_changes, center_lon, center_lat,
    CASE WHEN center_lon IS NULL OR center_lat IS NULL THEN NULL ELSE {_QK_DIGITS} END AS quadkey,
    min_lat, min_lon, max_lat, max_lon,
    {_HAVERSINE.format(lon1="min_lon", lat1="min_lat", lon2="max_lon", lat2="max_lat")} AS diameter,
    CASE WHEN min_lat = max_lat OR min_lon = max_lon THEN 0.0
      ELSE 2 * 6371010.0 * 6371010.0 * abs(
        atan(tan(radians(max_lon - min_lon) / 2) * sin(radians(max_lat)))
        - atan(tan(radians(max_lon - min_lon) / 2) * sin(radians(min_lat)))) END AS area
  FROM cs2),
hist AS (
  SELECT DISTINCT changeset, type, id, version, coalesce(visible, true) AS visible,
    cardinality(tags) > 0 AS tagged,
    tags['highway'] IS NOT NULL AS hw, tags['building'] IS NOT NULL AS bd,
    tags['amenity'] IS NOT NULL AS am
  FROM planet_history
  WHERE (cardinality(tags) > 0 OR type IN ('way', 'relation') OR (type = 'node' AND version > 1))
    AND changeset IN (SELECT id FROM geom)),
totals AS (
  SELECT changeset,
    CAST(count_if(hw AND version = 1) AS BIGINT) AS new_highways,
    CAST(count_if(bd AND version = 1) AS BIGINT) AS new_buildings,
    CAST(count_if(am AND version = 1) AS BIGINT) AS new_amenities,
    CAST(count_if(hw AND version > 1) AS BIGINT) AS edited_highways,
    CAST(count_if(bd AND version > 1) AS BIGINT) AS edited_buildings,
    CAST(count_if(am AND version > 1) AS BIGINT) AS edited_amenities,
    CAST(count_if(type = 'node' AND version > 1 AND NOT tagged AND visible) AS BIGINT) AS edited_vertices,
    CAST(count_if(NOT visible) AS BIGINT) AS deleted_elements,
    CAST(count_if(NOT visible AND type = 'node') AS BIGINT) AS deleted_nodes,
    CAST(count_if(version > 1) AS BIGINT) AS edited_elements,
    CAST(count_if(version > 1 AND tagged) AS BIGINT) AS edited_features,
    CAST(count_if(version = 1) AS BIGINT) AS new_features
  FROM hist GROUP BY changeset),
mcs AS (
  SELECT g.*, t.* EXCLUDE (changeset) FROM geom g JOIN totals t ON g.id = t.changeset
  WHERE g.diameter < 1000),
pts AS (
  SELECT uid, quadkey, _day, avg(center_lon) AS lon, avg(center_lat) AS lat
  FROM (SELECT DISTINCT uid, quadkey, _day, center_lon, center_lat FROM mcs)
  GROUP BY uid, quadkey, _day),
grp AS (
  SELECT uid, quadkey, _day,
    CAST(sum(new_highways) AS BIGINT) AS new_highways, CAST(sum(new_buildings) AS BIGINT) AS new_buildings,
    CAST(sum(new_amenities) AS BIGINT) AS new_amenities, CAST(sum(edited_highways) AS BIGINT) AS edited_highways,
    CAST(sum(edited_buildings) AS BIGINT) AS edited_buildings, CAST(sum(edited_amenities) AS BIGINT) AS edited_amenities,
    CAST(sum(new_features) AS BIGINT) AS new_features, CAST(sum(edited_features) AS BIGINT) AS edited_features,
    CAST(sum(edited_vertices) AS BIGINT) AS edited_vertices, CAST(sum(edited_elements) AS BIGINT) AS edited_elements,
    CAST(sum(deleted_elements) AS BIGINT) AS deleted_elements, CAST(sum(deleted_nodes) AS BIGINT) AS deleted_nodes,
    CAST(sum(num_changes) AS BIGINT) AS sum_edits, count(id) AS total_changesets, min(id) AS arbitrary_changeset,
    min(min_lon) AS min_lon, max(max_lon) AS max_lon, min(min_lat) AS min_lat, max(max_lat) AS max_lat,
    sum(area) AS total_area
  FROM mcs GROUP BY uid, quadkey, _day),
r0 AS (
  SELECT grp.*, pts.lon, pts.lat, v.* EXCLUDE (uid),
    CASE WHEN v.chapter_lon IS NOT NULL AND v.chapter_lat IS NOT NULL THEN
      {_HAVERSINE.format(lon1="v.chapter_lon", lat1="v.chapter_lat", lon2="pts.lon", lat2="pts.lat")}
    END AS km_to_university
  FROM grp JOIN pts USING (uid, quadkey, _day) JOIN valid v USING (uid)),
r AS (
  SELECT *, new_highways + edited_highways AS highways,
    new_buildings + edited_buildings AS buildings,
    new_amenities + edited_amenities AS amenities,
    new_features + edited_features AS all_feats
  FROM r0)
"""

DAILY_ACTIVITY = FACT_ROWS + """,
d AS (
  SELECT _day AS day, CAST(sum(all_feats) AS BIGINT) AS all_feats, CAST(sum(buildings) AS BIGINT) AS buildings,
    CAST(sum(highways) AS BIGINT) AS highways, CAST(sum(amenities) AS BIGINT) AS amenities,
    count(DISTINCT uid) AS users, count(DISTINCT chapter_id) AS chapters
  FROM r GROUP BY _day)
SELECT day,
  avg(all_feats) OVER w AS all_feats_rolling_avg, all_feats,
  avg(buildings) OVER w AS buildings_rolling_avg, buildings,
  avg(highways) OVER w AS highways_rolling_avg, highways,
  avg(amenities) OVER w AS amenities_rolling_avg, amenities,
  avg(users) OVER w AS users_rolling_avg, users,
  avg(chapters) OVER w AS chapters_rolling_avg, chapters
FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
"""


def _with(*ctes: str) -> str:
    """FACT_ROWS extended by further named CTEs."""
    return FACT_ROWS + "".join(f",\n{c}" for c in ctes)


# --- intake and validation ---------------------------------------------------

CHANGESET_INTAKE = """
SELECT * FROM (SELECT DISTINCT ON (id) * FROM changesets)
WHERE NOT (
  ((min_lat IS NULL)::INT + (min_lon IS NULL)::INT + (max_lat IS NULL)::INT + (max_lon IS NULL)::INT) BETWEEN 1 AND 3
  OR coalesce(min_lat > max_lat OR min_lon > max_lon
     OR min_lat < -90 OR max_lat > 90 OR min_lat > 90 OR max_lat < -90
     OR min_lon < -180 OR max_lon > 180 OR min_lon > 180 OR max_lon < -180, false))
"""

ROSTER_VALIDATION = """
WITH d AS (SELECT *, count(*) AS n FROM members GROUP BY ALL)
SELECT uid, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows, count(*) > 1 AS invalid,
  list_sort(list_distinct(list(chapter_id))) AS chapter_ids
FROM d GROUP BY uid HAVING sum(n) > 1
"""

HISTORY_ORPHANS = """
SELECT changeset, count(*) AS row_count, count(DISTINCT (type, id, version)) AS distinct_versions,
  min(edited_at) AS first_edit, max(edited_at) AS last_edit
FROM planet_history WHERE changeset NOT IN (SELECT id FROM changesets WHERE id IS NOT NULL)
GROUP BY changeset
"""

CHANGESETS_WITHOUT_HISTORY = """
SELECT DISTINCT id, uid, created_at, num_changes FROM changesets
WHERE num_changes > 0
  AND id NOT IN (SELECT changeset FROM planet_history WHERE changeset IS NOT NULL)
"""

BBOX_QUALITY_REPORT = f"""
WITH a AS (
  SELECT date_trunc('month', created_at)::DATE AS month_start, count(*) AS row_count,
    count(*) - count(DISTINCT id) AS repeated_rows
  FROM changesets GROUP BY 1),
d AS (SELECT DISTINCT ON (id) * FROM changesets),
b AS (
  SELECT date_trunc('month', created_at)::DATE AS month_start, count(*) AS changesets,
    count_if(min_lat IS NULL AND min_lon IS NULL AND max_lat IS NULL AND max_lon IS NULL) AS null_box,
    count_if(min_lat IS NOT NULL AND min_lon IS NOT NULL AND max_lat IS NOT NULL AND max_lon IS NOT NULL
      AND (min_lat = max_lat OR min_lon = max_lon)) AS flat_box,
    count_if({_HAVERSINE.format(lon1="min_lon", lat1="min_lat", lon2="max_lon", lat2="max_lat")} >= 1000) AS oversized_box,
    count_if(is_open) AS open_changesets,
    count_if(created_at <= TIMESTAMP '2015-01-01 00:00:00') AS before_cutoff
  FROM d GROUP BY 1)
SELECT a.month_start, a.row_count, a.repeated_rows, b.changesets::BIGINT, b.null_box::BIGINT,
  b.flat_box::BIGINT, b.oversized_box::BIGINT, b.open_changesets::BIGINT, b.before_cutoff::BIGINT
FROM a JOIN b USING (month_start)
"""

# --- building the fact table ---------------------------------------------------

CHANGESET_GEOMETRY = _with("x AS (SELECT 1)") + """
SELECT id, uid, hashtags, created_by, _day, num_changes, center_lon, center_lat, quadkey,
  min_lat, min_lon, max_lat, max_lon, diameter, area FROM geom
"""

CHANGESET_TOTALS = _with("x AS (SELECT 1)") + "SELECT * FROM totals"

MEMBER_CHANGESETS = _with("x AS (SELECT 1)") + """
SELECT id, uid, hashtags, created_by, _day, num_changes, center_lon, center_lat, quadkey,
  min_lat, min_lon, max_lat, max_lon, diameter, area, new_highways, new_buildings, new_amenities,
  edited_highways, edited_buildings, edited_amenities, edited_vertices, deleted_elements,
  deleted_nodes, edited_elements, edited_features, new_features FROM mcs
"""

LATEST_SNAPSHOT_DATE = "SELECT CAST(max(created_at) AS DATE) AS latest_day FROM changesets"

SNAPSHOT_ROW_COUNT = _with("x AS (SELECT 1)") + """
SELECT (SELECT strftime(CAST(max(created_at) AS DATE), '%Y-%m-%d') FROM changesets) AS ds,
  count(*) AS row_count FROM r
"""

DATASET_PROFILE = _with("x AS (SELECT 1)") + """
SELECT count(*) AS row_count, max(_day) AS latest_day, 0::BIGINT AS null_centroids,
  count(DISTINCT uid) AS mappers, count(DISTINCT chapter) AS chapters FROM r
"""

# --- layers ------------------------------------------------------------------------

DAILY_ACTIVITY_PREVIEW = DAILY_ACTIVITY + " ORDER BY day LIMIT 100"


def _chapter_tiles(with_mappers: bool, where: str = "") -> str:
    sel = "count(DISTINCT b.uid) AS mappers" if with_mappers else "b.q8 AS quadkey"
    return _with(f"""b AS (SELECT *, substr(quadkey, 1, 8) AS q8 FROM r {where}),
p AS (SELECT _day, chapter, q8, avg(lon) AS lon, avg(lat) AS lat
      FROM (SELECT DISTINCT _day, chapter, q8, lon, lat FROM b) GROUP BY ALL)""") + f"""
SELECT strftime(b._day, '%Y-%m-%d') AS date, b.chapter, {sel},
  CAST(sum(b.amenities) AS INT) AS amenities, CAST(sum(b.buildings) AS INT) AS buildings,
  CAST(sum(b.highways) AS INT) AS highways,
  CAST(sum(b.all_feats) - sum(b.amenities) - sum(b.buildings) - sum(b.highways) AS INT) AS other,
  any_value(p.lon) AS lon, any_value(p.lat) AS lat
FROM b JOIN p ON b._day = p._day AND b.q8 = p.q8 AND b.chapter IS NOT DISTINCT FROM p.chapter
GROUP BY b._day, b.chapter, b.q8
"""


DAILY_CHAPTER_ACTIVITY = _chapter_tiles(False)
WORKSHOP_CHAPTER_ACTIVITY = _chapter_tiles(True, "WHERE _day >= DATE '2023-01-01'")


def _tile_summary(period: str, zooms: list[int], with_zoom: bool) -> str:
    z = ", ".join(str(v) for v in zooms)
    return _with(f"""b AS (SELECT *, {period} AS st, zoom, substr(quadkey, 1, zoom) AS t
      FROM r, (SELECT unnest([{z}]) AS zoom)),
p AS (SELECT zoom, st, uid, t, avg(lon) AS lon, avg(lat) AS lat
      FROM (SELECT DISTINCT zoom, st, uid, t, lon, lat FROM b) GROUP BY ALL),
s AS (SELECT zoom, st, uid, t, min(chapter_id) AS chapter_id, CAST(sum(all_feats) AS BIGINT) AS all_feats
      FROM b GROUP BY ALL)""") + f"""
SELECT {"CAST(zoom AS INT) AS zoom, " if with_zoom else ""}chapter_id,
  CAST(epoch(CAST(st AS TIMESTAMP)) AS BIGINT) AS timestamp, all_feats, lon, lat
FROM s JOIN p USING (zoom, st, uid, t)
"""


WEEKLY_TILE_SUMMARY = _tile_summary("CAST(date_trunc('week', _day) AS DATE)", [8, 10], True)
DAILY_TILE_SUMMARY = _tile_summary("_day", [10], False)

DAILY_POINTS = _with("x AS (SELECT 1)") + """
SELECT chapter_id, CAST(epoch(CAST(_day AS TIMESTAMP)) AS BIGINT) AS timestamp,
  all_feats, amenities, buildings, highways, lon, lat FROM r
"""

# --- reports ---------------------------------------------------------------------------

HASHTAG_COUNTS = _with("x AS (SELECT 1)") + """
SELECT h AS hashtag, count(*) AS count FROM (SELECT unnest(hashtags) AS h FROM mcs) GROUP BY h
"""

_MONTHLY = """
SELECT CAST(date_trunc('month', _day) + INTERVAL 14 DAY AS DATE) AS month,
  CAST(sum(new_buildings) AS BIGINT) AS new_buildings, CAST(sum(new_highways) AS BIGINT) AS new_highways,
  CAST(sum(new_amenities) AS BIGINT) AS new_amenities, CAST(sum(edited_buildings) AS BIGINT) AS edited_buildings,
  CAST(sum(edited_highways) AS BIGINT) AS edited_highways, CAST(sum(edited_amenities) AS BIGINT) AS edited_amenities,
  count(DISTINCT uid) AS users, count(DISTINCT chapter) AS chapters
FROM r WHERE _day < DATE '2024-10-01' GROUP BY 1
"""

MONTHLY_ACTIVITY = _with("x AS (SELECT 1)") + _MONTHLY

RECENT_MONTHLY_ACTIVITY = _with(f"m AS ({_MONTHLY})") + """
SELECT CAST(w AS INT) AS window_days, m.* FROM m, (SELECT unnest([1200, 365]) AS w)
WHERE month > DATE '2024-10-01' - CAST(w AS INT)
"""

_PERIOD = "_day >= DATE '2024-01-01' AND _day < DATE '2024-08-18'"

PERIOD_PARTICIPATION = _with("x AS (SELECT 1)") + f"""
SELECT (SELECT count(DISTINCT uid) FROM r WHERE {_PERIOD}) AS mappers,
  (SELECT count(DISTINCT chapter) FROM r WHERE {_PERIOD}) AS chapters,
  (SELECT count(*) FROM (SELECT uid, min(_day) AS f FROM r GROUP BY uid)
   WHERE f >= DATE '2024-01-01' AND f < DATE '2024-08-18') AS first_time_mappers
"""

PERIOD_OBJECT_BREAKDOWN = _with(f"""s AS (SELECT
  coalesce(sum(new_buildings), 0) AS nb, coalesce(sum(new_highways), 0) AS nh,
  coalesce(sum(new_amenities), 0) AS na, coalesce(sum(new_features), 0) AS nf,
  coalesce(sum(edited_buildings), 0) AS eb, coalesce(sum(edited_highways), 0) AS eh,
  coalesce(sum(edited_amenities), 0) AS ea, coalesce(sum(edited_features), 0) AS ef
  FROM r WHERE {_PERIOD})""") + """
SELECT kind, category, CAST(objects AS BIGINT) AS objects FROM (
  SELECT 'new' AS kind, 'buildings' AS category, nb AS objects FROM s
  UNION ALL SELECT 'new', 'highways', nh FROM s UNION ALL SELECT 'new', 'amenities', na FROM s
  UNION ALL SELECT 'new', 'other', nf - nb - nh - na FROM s
  UNION ALL SELECT 'edited', 'buildings', eb FROM s UNION ALL SELECT 'edited', 'highways', eh FROM s
  UNION ALL SELECT 'edited', 'amenities', ea FROM s UNION ALL SELECT 'edited', 'other', ef - eb - eh - ea FROM s)
"""

TOP_CHAPTERS = _with("x AS (SELECT 1)") + f"""
SELECT chapter, count(DISTINCT uid) AS Mappers, CAST(sum(new_features) AS BIGINT) AS new_features,
  CAST(sum(edited_features) AS BIGINT) AS edited_features, CAST(sum(sum_edits) AS BIGINT) AS sum_edits,
  CAST(sum(all_feats) AS BIGINT) AS all_feats, CAST(sum(highways) AS BIGINT) AS highways,
  CAST(sum(buildings) AS BIGINT) AS buildings, CAST(sum(amenities) AS BIGINT) AS amenities
FROM r WHERE {_PERIOD} AND chapter IS NOT NULL GROUP BY chapter
ORDER BY all_feats DESC, chapter ASC LIMIT 5
"""

TOP_HOME_COUNTRIES = _with("x AS (SELECT 1)") + f"""
SELECT country, CAST(sum(new_features) AS BIGINT) AS new_features, CAST(sum(new_buildings) AS BIGINT) AS new_buildings,
  CAST(sum(new_highways) AS BIGINT) AS new_highways, CAST(sum(new_amenities) AS BIGINT) AS new_amenities,
  CAST(sum(edited_features) AS BIGINT) AS edited_features, count(DISTINCT chapter) AS chapters,
  count(DISTINCT uid) AS mappers
FROM r WHERE {_PERIOD} AND country IS NOT NULL GROUP BY country
ORDER BY new_features DESC, country ASC LIMIT 15
"""

EDIT_CONCENTRATION = _with("x AS (SELECT 1)") + f"""
SELECT uid, quadkey, _day, lon, lat, new_features, ln(1 + all_feats) AS marker_size FROM r WHERE {_PERIOD}
"""

MONTHLY_TOTALS = _with("x AS (SELECT 1)") + """
SELECT CAST(date_trunc('month', _day) + INTERVAL 14 DAY AS DATE) AS month,
  CAST(sum(new_features) AS BIGINT) AS new_features, CAST(sum(new_buildings) AS BIGINT) AS new_buildings,
  CAST(sum(new_highways) AS BIGINT) AS new_highways, CAST(sum(new_amenities) AS BIGINT) AS new_amenities,
  CAST(sum(edited_features) AS BIGINT) AS edited_features, count(DISTINCT chapter) AS chapters,
  count(DISTINCT uid) AS mappers
FROM r GROUP BY 1
"""

ACTIVE_CONTRIBUTORS = _with(f"""a AS (SELECT uid, count(DISTINCT _day) AS d, bool_or({_PERIOD}) AS p
  FROM r GROUP BY uid HAVING count(DISTINCT _day) >= 42)""") + """
SELECT count(*) AS active_contributors, coalesce(count_if(p), 0)::BIGINT AS active_in_period FROM a
"""


def _monthly_rolling(measure: str, name: str) -> str:
    return _with(f"""m AS (SELECT CAST(date_trunc('month', _day) + INTERVAL 14 DAY AS DATE) AS month,
  {measure} AS {name} FROM r GROUP BY 1)""") + f"""
SELECT month, {name}, CASE WHEN count({name}) OVER w = 7 THEN avg({name}) OVER w END AS {name}_rolling_7
FROM m WINDOW w AS (ORDER BY month ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


MONTHLY_CHAPTERS_ROLLING = _monthly_rolling("count(DISTINCT chapter)", "chapters")
MONTHLY_MAPPERS_ROLLING = _monthly_rolling("count(DISTINCT uid)", "mappers")

EDITOR_TOOL_USAGE = _with("x AS (SELECT 1)") + """
SELECT CAST(date_trunc('month', _day) AS DATE) AS month_start, created_by AS editor, count(*) AS changesets
FROM mcs WHERE created_by IS NOT NULL GROUP BY 1, 2
"""

HASHTAG_MONTHLY_TREND = _with("x AS (SELECT 1)") + """
SELECT month_start, hashtag, count(*) AS occurrences, count(DISTINCT uid) AS mappers FROM (
  SELECT CAST(date_trunc('month', _day) AS DATE) AS month_start, uid, unnest(hashtags) AS hashtag FROM mcs)
GROUP BY 1, 2
"""

MAPPER_ACTIVITY_SUMMARY = _with("x AS (SELECT 1)") + """
SELECT uid, min(chapter_id) AS chapter_id, min(_day) AS first_day, max(_day) AS last_day,
  count(DISTINCT _day) AS active_days, count(DISTINCT quadkey) AS tiles,
  CAST(sum(total_changesets) AS BIGINT) AS changesets, CAST(sum(all_feats) AS BIGINT) AS all_feats,
  CAST(sum(sum_edits) AS BIGINT) AS sum_edits
FROM r GROUP BY uid
"""

CHAPTER_LEADERBOARD = _with("""g AS (SELECT chapter_id, min(chapter) AS chapter, count(DISTINCT uid) AS mappers,
  CAST(sum(all_feats) AS BIGINT) AS all_feats, CAST(sum(sum_edits) AS BIGINT) AS sum_edits
  FROM r GROUP BY chapter_id)""") + """
SELECT *, CAST(rank() OVER (ORDER BY all_feats DESC) AS INT) AS rank FROM g
"""

TOP_MAPPERS_PER_CHAPTER = _with("""g AS (SELECT chapter_id, uid, CAST(sum(all_feats) AS BIGINT) AS all_feats
  FROM r GROUP BY ALL)""") + """
SELECT chapter_id, place, uid, all_feats FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY chapter_id ORDER BY all_feats DESC, uid) AS INT) AS place FROM g)
WHERE place <= 3
"""

COHORT_MONTHLY_RETENTION = _with("""m AS (SELECT DISTINCT uid, CAST(date_trunc('month', _day) AS DATE) AS month FROM r),
c AS (SELECT uid, min(month) AS cohort FROM m GROUP BY uid),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)""") + """
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_since,
  count(DISTINCT uid) AS active_mappers, any_value(cohort_size) AS cohort_size
FROM m JOIN c USING (uid) JOIN s USING (cohort) GROUP BY 1, 2
"""

CHAPTER_MONTHLY_ACTIVITY = _with("x AS (SELECT 1)") + """
SELECT CAST(date_trunc('month', _day) AS DATE) AS month_start, chapter_id, count(DISTINCT uid) AS mappers,
  CAST(sum(total_changesets) AS BIGINT) AS changesets, CAST(sum(sum_edits) AS BIGINT) AS sum_edits,
  CAST(sum(all_feats) AS BIGINT) AS all_feats, CAST(sum(buildings) AS BIGINT) AS buildings,
  CAST(sum(highways) AS BIGINT) AS highways, CAST(sum(amenities) AS BIGINT) AS amenities
FROM r GROUP BY 1, 2
"""

CHAPTER_ENGAGEMENT = _with("x AS (SELECT 1)") + """
SELECT chapter_id, count(DISTINCT uid) AS members,
  count(DISTINCT uid) FILTER (WHERE uid IN (SELECT uid FROM r)) AS editing_members,
  (count(DISTINCT uid) FILTER (WHERE uid IN (SELECT uid FROM r)))::DOUBLE / count(DISTINCT uid) AS editing_share
FROM valid GROUP BY chapter_id
"""

CAMPUS_DISTANCE_BY_CHAPTER = _with("x AS (SELECT 1)") + """
SELECT chapter_id, count(*) AS row_count, median(km_to_university) AS median_km,
  avg(CASE WHEN km_to_university < 50 THEN 1.0 ELSE 0.0 END) AS local_share
FROM r WHERE km_to_university IS NOT NULL GROUP BY chapter_id
"""

# --- country attribution --------------------------------------------------------------

GEO_ROWS = [
    """parts AS (
  SELECT ADM0_A3 AS edit_A3, NAME AS edit_country, CONTINENT AS edit_continent,
    SUBREGION AS edit_subregion, p AS part, geometry[p] AS rings
  FROM countries, range(1, len(geometry) + 1) t(p))""",
    """edges AS (
  SELECT edit_A3, part, k AS ring_no, rings[k][i].lon AS ax, rings[k][i].lat AS ay,
    rings[k][i + 1].lon AS bx, rings[k][i + 1].lat AS by
  FROM parts, range(1, len(rings) + 1) t(k), range(1, len(rings[k])) u(i))""",
    """ringflags AS (
  SELECT r.uid, r.quadkey, r._day, e.edit_A3, e.part, e.ring_no,
    sum(CASE WHEN ((e.ay > r.lat) <> (e.by > r.lat))
              AND r.lon < e.ax + (r.lat - e.ay) * (e.bx - e.ax) / (e.by - e.ay) THEN 1 ELSE 0 END) AS crossings,
    bool_or((e.bx - e.ax) * (r.lat - e.ay) - (e.by - e.ay) * (r.lon - e.ax) = 0
      AND r.lon BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
      AND r.lat BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)) AS on_edge
  FROM r JOIN edges e ON true GROUP BY ALL)""",
    """partin AS (
  SELECT uid, quadkey, _day, edit_A3, part FROM ringflags
  GROUP BY ALL
  HAVING bool_or(ring_no = 1 AND (on_edge OR crossings % 2 = 1))
     AND NOT bool_or(ring_no > 1 AND NOT on_edge AND crossings % 2 = 1))""",
    """tagged AS (SELECT DISTINCT uid, quadkey, _day, edit_A3 FROM partin)""",
    """geo AS (
  SELECT r.*, c.edit_A3, c.edit_country, c.edit_continent, c.edit_subregion
  FROM r JOIN tagged USING (uid, quadkey, _day)
  JOIN (SELECT DISTINCT edit_A3, edit_country, edit_continent, edit_subregion FROM parts) c USING (edit_A3))""",
]

TAG_EDIT_COUNTRIES = _with(*GEO_ROWS) + """
SELECT uid, quadkey, _day, edit_country, edit_A3, edit_continent, edit_subregion FROM geo
"""

_TOP_COUNTRIES = """
SELECT month, CAST(rank AS INT) AS rank, edit_country, all_feats FROM (
  SELECT month, edit_country, all_feats,
    row_number() OVER (PARTITION BY month ORDER BY all_feats DESC, edit_country) AS rank
  FROM (SELECT CAST(date_trunc('month', _day) + INTERVAL 14 DAY AS DATE) AS month, edit_country,
          CAST(sum(all_feats) AS BIGINT) AS all_feats
        FROM geo GROUP BY 1, 2)
  WHERE month > DATE '2024-10-01' - 90)
WHERE rank <= 15
"""

TOP_EDITED_COUNTRIES = _with(*GEO_ROWS) + _TOP_COUNTRIES

TOP_COUNTRY_CHAPTERS = _with(*GEO_ROWS, f"t AS ({_TOP_COUNTRIES})",
                             "lead AS (SELECT edit_country FROM t WHERE rank = 1 ORDER BY month DESC LIMIT 1)") + """
SELECT edit_country, chapter, count(DISTINCT uid) AS mappers, CAST(sum(all_feats) AS BIGINT) AS all_feats
FROM geo WHERE edit_country IN (SELECT edit_country FROM lead) AND chapter IS NOT NULL
GROUP BY 1, 2 ORDER BY all_feats DESC, chapter LIMIT 5
"""

MEDIAN_CAMPUS_DISTANCE = _with(*GEO_ROWS) + """
SELECT CAST(date_trunc('month', _day) + INTERVAL 14 DAY AS DATE) AS month,
  median(km_to_university) FILTER (WHERE edit_continent = 'Africa') AS africa,
  median(km_to_university) FILTER (WHERE edit_continent = 'Asia') AS asia,
  median(km_to_university) FILTER (WHERE edit_continent = 'Europe') AS europe
FROM geo GROUP BY 1
"""

_GENDER_MEASURES = """count(DISTINCT uid) AS mappers, count(DISTINCT chapter_id) AS chapters,
  CAST(sum(highways) AS BIGINT) AS highways, CAST(sum(buildings) AS BIGINT) AS buildings,
  CAST(sum(amenities) AS BIGINT) AS amenities, CAST(sum(all_feats) AS BIGINT) AS all_feats"""

MONTHLY_GENDER_ACTIVITY = _with(*GEO_ROWS) + f"""
SELECT CAST(date_trunc('month', _day) + INTERVAL 14 DAY AS DATE) AS month, lower(coalesce(gender, '')) AS gender,
  {_GENDER_MEASURES}
FROM geo WHERE lower(coalesce(gender, '')) <> '' GROUP BY 1, 2
"""

GENDER_TOTALS = _with(*GEO_ROWS) + f"""
SELECT lower(coalesce(gender, '')) AS gender, {_GENDER_MEASURES} FROM geo GROUP BY 1
"""

_AFRICA = "edit_continent = 'Africa' AND _day > DATE '2018-01-01'"

CONTINENT_DAILY_MAPPERS = _with(*GEO_ROWS, f"d AS (SELECT _day AS day, count(DISTINCT uid) AS mappers FROM geo WHERE {_AFRICA} GROUP BY 1)") + """
SELECT day, mappers, CASE WHEN count(mappers) OVER w = 7 THEN avg(mappers) OVER w END AS mappers_rolling_7
FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

CONTINENT_CUMULATIVE_FEATURES = _with(*GEO_ROWS, f"d AS (SELECT _day AS day, CAST(sum(all_feats) AS BIGINT) AS all_feats FROM geo WHERE {_AFRICA} GROUP BY 1)") + """
SELECT day, all_feats, CAST(sum(all_feats) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
  AS cumulative_all_feats FROM d
"""

EDITS_PER_COUNTRY = _with(*GEO_ROWS) + """
SELECT edit_A3, count(DISTINCT uid) AS mappers, count(DISTINCT chapter) AS chapters,
  CAST(sum(all_feats) AS BIGINT) AS features_edited, 2023 AS year
FROM geo WHERE year(_day) = 2023 GROUP BY edit_A3
"""

COUNTRY_MONTHLY_ACTIVITY = _with(*GEO_ROWS) + """
SELECT CAST(date_trunc('month', _day) AS DATE) AS month_start, edit_A3, min(edit_country) AS edit_country,
  count(DISTINCT uid) AS mappers, count(DISTINCT chapter_id) AS chapters,
  CAST(sum(new_features) AS BIGINT) AS new_features, CAST(sum(edited_features) AS BIGINT) AS edited_features,
  CAST(sum(all_feats) AS BIGINT) AS all_feats
FROM geo GROUP BY 1, 2
"""

HOME_VS_EDIT_COUNTRY = _with(*GEO_ROWS) + """
SELECT country AS home_country, edit_A3, count(*) AS row_count, count(DISTINCT uid) AS mappers,
  CAST(sum(all_feats) AS BIGINT) AS all_feats, coalesce(country = min(edit_country), false) AS is_local
FROM geo GROUP BY country, edit_A3
"""

STREAM_DAILY_ACTIVITY = _with("x AS (SELECT 1)") + """
SELECT _day AS day, CAST(sum(all_feats) AS BIGINT) AS all_feats, CAST(sum(buildings) AS BIGINT) AS buildings,
  CAST(sum(highways) AS BIGINT) AS highways, CAST(sum(amenities) AS BIGINT) AS amenities,
  count(DISTINCT uid) AS users, count(DISTINCT chapter_id) AS chapters
FROM r GROUP BY _day
"""

MAPPER_STREAKS = _with("""d AS (SELECT DISTINCT uid, _day FROM r),
a AS (SELECT uid, _day, _day - CAST(row_number() OVER (PARTITION BY uid ORDER BY _day) AS INT) AS anchor FROM d),
runs AS (SELECT uid, anchor, count(*) AS len, max(_day) AS e FROM a GROUP BY ALL),
latest AS (SELECT max(_day) AS l FROM r)""") + """
SELECT uid, count(*) AS streaks, max(len) AS longest_streak, max(e) AS last_day,
  CAST(CASE WHEN max(e) = (SELECT l FROM latest) THEN arg_max(len, e) ELSE 0 END AS BIGINT) AS current_streak
FROM runs GROUP BY uid
"""

CHAPTER_TILE_OVERLAP = _with("x AS (SELECT 1)") + """
SELECT substr(quadkey, 1, 12) AS tile, count(DISTINCT chapter_id) AS chapters, count(DISTINCT uid) AS mappers,
  count(*) AS row_count, CAST(sum(all_feats) AS BIGINT) AS all_feats
FROM r GROUP BY 1 HAVING count(DISTINCT chapter_id) > 1
"""


def _tile_x(lon: str, z: int) -> str:
    n = 1 << z
    return f"CAST(least(greatest(floor(({lon} + 180) / 360 * {n}), 0), {n - 1}) AS INT)"


def _tile_y(lat: str, z: int) -> str:
    n = 1 << z
    s = f"sin(radians(least(greatest({lat}, -85.05112878), 85.05112878)))"
    return (f"CAST(least(greatest(floor((0.5 - ln((1 + {s}) / (1 - {s})) / (4 * pi())) * {n}), 0), "
            f"{n - 1}) AS INT)")


_TILE_CTES = [
    """wk AS (SELECT uid, CAST(date_trunc('week', _day) AS DATE) AS st, substr(quadkey, 1, 8) AS t,
  lon, lat, all_feats FROM r),
wkp AS (SELECT st, uid, t, avg(lon) AS lon, avg(lat) AS lat
  FROM (SELECT DISTINCT st, uid, t, lon, lat FROM wk) GROUP BY ALL),
wks AS (SELECT st, uid, t, CAST(sum(all_feats) AS BIGINT) AS all_feats FROM wk GROUP BY ALL),
z8 AS (SELECT lon, lat, all_feats FROM wks JOIN wkp USING (st, uid, t)),
dy AS (SELECT uid, _day, substr(quadkey, 1, 10) AS t, lon, lat, all_feats FROM r),
dyp AS (SELECT _day, uid, t, avg(lon) AS lon, avg(lat) AS lat
  FROM (SELECT DISTINCT _day, uid, t, lon, lat FROM dy) GROUP BY ALL),
dys AS (SELECT _day, uid, t, CAST(sum(all_feats) AS BIGINT) AS all_feats FROM dy GROUP BY ALL),
z10 AS (SELECT lon, lat, all_feats FROM dys JOIN dyp USING (_day, uid, t))""",
    "pairs AS ("
    + f"SELECT 'z8agg' AS layer, 2 AS z, {_tile_x('lon', 2)} AS x, {_tile_y('lat', 2)} AS y, all_feats FROM z8"
    + "".join(f" UNION ALL SELECT 'z10agg', {z}, {_tile_x('lon', z)}, {_tile_y('lat', z)}, all_feats FROM z10"
              for z in (3, 4, 5))
    + f" UNION ALL SELECT 'z15agg', 6, {_tile_x('lon', 6)}, {_tile_y('lat', 6)}, all_feats FROM r"
    + f""" UNION ALL SELECT 'z15agg_bbox', 6, CAST(xs.x AS INT), CAST(ys.y AS INT), all_feats FROM
      (SELECT {_tile_x('min_lon', 6)} AS x0, {_tile_x('max_lon', 6)} AS x1,
              {_tile_y('max_lat', 6)} AS y0, {_tile_y('min_lat', 6)} AS y1, all_feats FROM r) b,
      range(b.x0, b.x1 + 1) xs(x), range(b.y0, b.y1 + 1) ys(y))""",
    """pyramid AS (SELECT layer, CAST(z AS INT) AS z, x, y, count(*) AS features,
  CAST(sum(all_feats) AS BIGINT) AS all_feats FROM pairs GROUP BY ALL)""",
]

TILE_PYRAMID = _with(*_TILE_CTES) + "SELECT * FROM pyramid"

MERGE_TILE_LAYERS = _with(*_TILE_CTES) + """
SELECT z, x, y, list_sort(list_distinct(list(layer))) AS layers, CAST(sum(features) AS BIGINT) AS features,
  CAST(sum(all_feats) AS BIGINT) AS all_feats
FROM pyramid GROUP BY z, x, y
"""

EXPORT_DASHBOARD = _with("x AS (SELECT 1)") + """
SELECT 'daily_activity.csv' AS file, count(DISTINCT _day) AS records FROM r
UNION ALL SELECT 'daily_chapter_activity.geojson', count(*)
  FROM (SELECT DISTINCT _day, chapter, substr(quadkey, 1, 8) FROM r)
UNION ALL SELECT 'z8_weekly.geojsonseq', count(*)
  FROM (SELECT DISTINCT date_trunc('week', _day), uid, substr(quadkey, 1, 8) FROM r)
UNION ALL SELECT 'z10_weekly.geojsonseq', count(*)
  FROM (SELECT DISTINCT date_trunc('week', _day), uid, substr(quadkey, 1, 10) FROM r)
UNION ALL SELECT 'z10_daily.geojsonseq', count(*)
  FROM (SELECT DISTINCT _day, uid, substr(quadkey, 1, 10) FROM r)
UNION ALL SELECT 'z15_daily.geojsonseq', count(*) FROM r
UNION ALL SELECT 'z15_daily_bboxes.geojsonseq', count(*) FROM r
"""


def _fact_rows_until(day: str) -> str:
    """FACT_ROWS restricted to changesets created before ``day`` ends."""
    cut = "FROM changesets\n  WHERE created_at > TIMESTAMP '2015-01-01 00:00:00'"
    assert cut in FACT_ROWS
    return FACT_ROWS.replace(cut, cut + f" AND created_at < DATE '{day}' + 1")


SNAPSHOT_SERIES_COUNTS = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_fact_rows_until(d)} SELECT '{d}' AS ds, count(*) AS row_count, "
    f"CAST(sum(all_feats) AS BIGINT) AS all_feats FROM r)"
    for d in ("2024-10-06", "2024-10-13", "2024-10-20"))

CHAPTER_INDEX = _with("""c AS (SELECT chapter_id,
  arg_max({'chapter': chapter, 'city': city, 'country': country, 'university': university},
          {'d': _day, 'u': uid}) AS p FROM r GROUP BY chapter_id)""") + """
SELECT p.chapter AS chapter, chapter_id, p.city AS city, p.country AS country, p.university AS university,
  p.chapter AS "Chapter Name"
FROM c
"""


# --- uploads and element history ----------------------------------------------

CAMPAIGN_RESULTS = _with("""u AS (SELECT mcs.*, unnest(list_distinct(hashtags)) AS hashtag FROM mcs)""") + """
SELECT hashtag, min(_day) AS first_day, max(_day) AS last_day, count(*) AS changesets, count(DISTINCT uid) AS mappers,
  count(DISTINCT chapter_id) AS chapters, CAST(sum(new_buildings + edited_buildings) AS BIGINT) AS buildings,
  CAST(sum(new_highways + edited_highways) AS BIGINT) AS highways,
  CAST(sum(new_amenities + edited_amenities) AS BIGINT) AS amenities,
  CAST(sum(new_features + edited_features) AS BIGINT) AS all_feats
FROM u JOIN valid USING (uid) GROUP BY hashtag
"""

# Both states are grouped apart and joined row by row.
REFRESH_CHANGES = _with(
    "closed AS (SELECT mcs.*, c.closed_at FROM mcs JOIN (SELECT DISTINCT id, closed_at FROM changesets) c USING (id))",
    *[f"""{name} AS (SELECT uid, quadkey, _day, count(*) AS n, sum(new_features + edited_features) AS feats
  FROM closed WHERE closed_at < TIMESTAMP '{end}' GROUP BY ALL)""" for name, end in (("before", "2024-06-10"), ("after", "2024-10-21"))]) + """
SELECT _day AS day, count(*) FILTER (before.n IS NULL) AS added_rows, count(*) FILTER (before.n <> after.n) AS changed_rows,
  CAST(coalesce(sum(before.feats), 0) AS BIGINT) AS feats_before, CAST(sum(after.feats) AS BIGINT) AS feats_after,
  _day <= DATE '2024-06-09' AS already_published
FROM after LEFT JOIN before USING (uid, quadkey, _day) GROUP BY _day HAVING count(*) FILTER (before.n IS DISTINCT FROM after.n) > 0
"""

FEATURE_SURVIVAL = _with(
    "versions AS (SELECT DISTINCT ON (type, id, version) * FROM planet_history)",
    """created AS (SELECT v.type, v.id, mcs.uid FROM versions v JOIN mcs ON v.changeset = mcs.id
  WHERE v.version = 1 AND (cardinality(v.tags) > 0 OR v.type IN ('way', 'relation')))""",
    """life AS (SELECT c.type, c.id, c.uid, count_if(v.version > 1) > 0 AS edited,
    count_if(v.version > 1 AND v.uid IS DISTINCT FROM c.uid) > 0 AS edited_by_others, NOT arg_max(v.visible, v.version) AS deleted
  FROM created c JOIN versions v USING (type, id) GROUP BY ALL)""") + """
SELECT chapter_id, count(*) AS created, CAST(count_if(edited) AS BIGINT) AS edited,
  CAST(count_if(edited_by_others) AS BIGINT) AS edited_by_others, CAST(count_if(deleted) AS BIGINT) AS deleted,
  (count(*) - count_if(deleted)) / count(*) AS surviving_share
FROM life JOIN valid USING (uid) GROUP BY chapter_id
"""

MAPPED_ROAD_KM = _with(
    """roads AS (SELECT DISTINCT ON (v.id) v.id, mcs.uid, v.nds FROM planet_history v JOIN mcs ON v.changeset = mcs.id
  WHERE v.type = 'way' AND v.version = 1 AND list_contains(map_keys(v.tags), 'highway'))""",
    """places AS (SELECT id, arg_max({'lat': lat, 'lon': lon}, version) AS p FROM planet_history
  WHERE type = 'node' AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY id)""",
    """parts AS (SELECT id, unnest(range(1, len(nds))) AS i FROM roads WHERE len(nds) > 1)""",
    f"""segments AS (SELECT r.id, {_HAVERSINE.format(lon1="a.p.lon", lat1="a.p.lat", lon2="b.p.lon", lat2="b.p.lat")} AS km
  FROM parts JOIN roads r USING (id) LEFT JOIN places a ON a.id = r.nds[i] LEFT JOIN places b ON b.id = r.nds[i + 1]
  WHERE a.id IS NOT NULL AND b.id IS NOT NULL)""",
    "lengths AS (SELECT id, count(*) AS known, sum(km) AS km FROM segments GROUP BY id)") + """
SELECT chapter_id, count(*) AS roads, CAST(sum(greatest(len(nds) - 1, 0)) AS BIGINT) AS segments,
  CAST(sum(greatest(len(nds) - 1, 0) - coalesce(known, 0)) AS BIGINT) AS missing_segments, coalesce(sum(km), 0) AS km
FROM roads LEFT JOIN lengths USING (id) JOIN valid USING (uid) GROUP BY chapter_id
"""

# All pairs of places with one amenity value.
DUPLICATE_AMENITIES = f"""
WITH now AS (SELECT id, unnest(arg_max({{'amenity': tags['amenity'], 'changeset': changeset, 'visible': visible, 'lat': lat, 'lon': lon}}, version))
  FROM planet_history WHERE type = 'node' GROUP BY id),
places AS (SELECT * FROM now WHERE visible AND amenity IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (SELECT a.id, a.amenity, a.changeset, b.id AS other,
    1000 * {_HAVERSINE.format(lon1="a.lon", lat1="a.lat", lon2="b.lon", lat2="b.lat")} AS metres
  FROM places a JOIN places b ON a.amenity = b.amenity AND a.id <> b.id)
SELECT id, amenity, changeset, count(*) AS duplicates, arg_min(other, (metres, other)) AS nearest_id, min(metres) AS distance_m
FROM pairs WHERE metres <= 20 GROUP BY id, amenity, changeset
"""

# A snapshot of a day holds the fact rows up to that day.
SQL_RELATIONS = _with("""stats AS (SELECT r.* FROM r JOIN (VALUES (DATE '2024-10-06'), (DATE '2024-10-13'), (DATE '2024-10-20')) d(ds)
  ON r._day <= d.ds)""") + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS relation, count(*) AS row_count, count(DISTINCT uid) AS mappers, max(_day) AS latest_day FROM {rows}"
    for name, rows in (("member_changesets", "mcs"), ("daily_rollup", "r"), ("daily_stats", "stats")))

VOLUNTEER_HOURS = _with(
    "moments AS (SELECT DISTINCT uid, edited_at AS moment FROM planet_history WHERE edited_at > TIMESTAMP '2015-01-01 00:00:00' AND uid IN (SELECT uid FROM valid))",
    "starts AS (SELECT *, coalesce(moment - lag(moment) OVER w > INTERVAL 1 HOUR, true) AS begins FROM moments WINDOW w AS (PARTITION BY uid ORDER BY moment))",
    "numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY uid ORDER BY moment) AS session FROM starts)",
    "sessions AS (SELECT uid, session, min(moment) AS first, max(moment) AS last FROM numbered GROUP BY uid, session)") + """
SELECT chapter_id, CAST(date_trunc('month', first) AS DATE) AS month_start, count(DISTINCT uid) AS mappers, count(*) AS sessions,
  sum(epoch_us(last) - epoch_us(first)) / 3600000000.0 AS hours
FROM sessions JOIN valid USING (uid) GROUP BY ALL
"""

STANDING_FEATURES = _with(
    "versions AS (SELECT DISTINCT ON (type, id, version) * FROM planet_history WHERE type IN ('node', 'way'))",
    "created AS (SELECT v.type, v.id, mcs.uid FROM versions v JOIN mcs ON v.changeset = mcs.id WHERE v.version = 1 AND (cardinality(v.tags) > 0 OR v.type = 'way'))",
    "latest AS (SELECT DISTINCT ON (type, id) * FROM versions ORDER BY type, id, version DESC)",
    """places AS (SELECT id, arg_max({'lon': lon, 'lat': lat}, version) AS p FROM planet_history
  WHERE type = 'node' AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY id)""",
    """now AS (SELECT l.type, l.id, c.uid, l.version, l.tags, CASE l.type WHEN 'node' THEN [l.id] ELSE l.nds END AS nodes
  FROM latest l JOIN created c USING (type, id) WHERE l.visible AND cardinality(l.tags) > 0)""",
    "stops AS (SELECT type, id, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS i FROM now)",
    """lines AS (SELECT s.type, s.id, list(p ORDER BY i) FILTER (p IS NOT NULL) AS points, count(*) FILTER (p IS NULL) AS missing
  FROM stops s LEFT JOIN places ON places.id = s.node GROUP BY s.type, s.id)""") + """
SELECT type, id, chapter_id, version, tags, coalesce(points, []) AS points, coalesce(missing, 0) AS missing_nodes
FROM now LEFT JOIN lines USING (type, id) JOIN valid USING (uid)
"""
