"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is a complete query over views named like the tables
(station_hours, rejoined_hours, feature_sets, feature_labels). Tests run them in DuckDB and
compare with the Spark jobs; they share the cleaning steps below, written once
as common table expressions.
"""

from __future__ import annotations

from airshed import config as C

FEATURES = list(C.TEMPO_FEATURES)
# Columns delivered as text; the others are already doubles.
TEXT_COLUMNS = ("ozone", "t2m")
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
POS_INF = r"(?i)^\s*[+]?(inf|infinity)\s*$"
NEG_INF = r"(?i)^\s*-(inf|infinity)\s*$"
ISO = r"^\s*([0-9]{4})-([0-9]{2})-([0-9]{2})\s*$"
US = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$"
CLOCK = r"^\s*([0-9]{1,2}):([0-9]{2})\s*$"


def _text_number(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{NUMBER}') THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) "
            f"WHEN regexp_matches({c}, '{POS_INF}') THEN 'inf'::DOUBLE "
            f"WHEN regexp_matches({c}, '{NEG_INF}') THEN '-inf'::DOUBLE END")


_VALUES = ["ozone", *FEATURES]
_META = "row_index, site_num, latitude, longitude, date_gmt, time_gmt, received_at"
_COERCED = ", ".join(f"{_text_number(c) if c in TEXT_COLUMNS else c}::DOUBLE AS {c}" for c in _VALUES)
_FINITE = ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in _VALUES)
_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in _VALUES)
_SITE = ("CASE WHEN regexp_matches(trim(site_num, ' \t'), '^[0-9]+$') "
         "THEN coalesce(nullif(ltrim(trim(site_num, ' \t'), '0'), ''), '0') ELSE trim(site_num, ' \t') END")
_KEY = (f"coalesce({_SITE}, 'nan') || '|' || coalesce(CAST(CAST(round_even(latitude, 6) AS DECIMAL(12,6)) AS VARCHAR), 'nan')"
        " || '|' || coalesce(CAST(CAST(round_even(longitude, 6) AS DECIMAL(12,6)) AS VARCHAR), 'nan')")

BASE = f"""
coerced AS (SELECT {_META}, {_COERCED} FROM station_hours),
finite AS (SELECT {_META}, {_FINITE} FROM coerced),
parts AS (
  SELECT *,
    CASE WHEN regexp_matches(date_gmt, '{ISO}') THEN TRY_CAST(regexp_extract(date_gmt, '{ISO}', 1) AS INT)
         ELSE TRY_CAST(regexp_extract(date_gmt, '{US}', 3) AS INT) END AS _y,
    CASE WHEN regexp_matches(date_gmt, '{ISO}') THEN TRY_CAST(regexp_extract(date_gmt, '{ISO}', 2) AS INT)
         ELSE TRY_CAST(regexp_extract(date_gmt, '{US}', 1) AS INT) END AS _m,
    CASE WHEN regexp_matches(date_gmt, '{ISO}') THEN TRY_CAST(regexp_extract(date_gmt, '{ISO}', 3) AS INT)
         ELSE TRY_CAST(regexp_extract(date_gmt, '{US}', 2) AS INT) END AS _d,
    TRY_CAST(regexp_extract(time_gmt, '{CLOCK}', 1) AS INT) AS _h,
    TRY_CAST(regexp_extract(time_gmt, '{CLOCK}', 2) AS INT) AS _mi
  FROM finite),
timed AS (
  SELECT * EXCLUDE (_y, _m, _d, _h, _mi),
    CASE WHEN _h BETWEEN 0 AND 23 AND _mi BETWEEN 0 AND 59 AND _y IS NOT NULL AND _m IS NOT NULL AND _d IS NOT NULL
         THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', _y, _m, _d, _h, _mi) AS TIMESTAMP) END AS reading_time
  FROM parts),
keyed AS (SELECT *, CAST(reading_time AS DATE) AS reading_date, {_KEY} AS station_key FROM timed),
clean_training AS (SELECT * FROM keyed WHERE {_ALL_PRESENT} AND ozone >= 0),
clean_cv AS (SELECT * FROM clean_training WHERE reading_time IS NOT NULL),
predicted AS (
  SELECT *, ozone AS observed,
    (22500 + 30 * t2m - 15 * humidity + 12 * column_amount_o3 + 20 * o3) / 1000.0 AS predicted
  FROM clean_cv),
dates AS (SELECT reading_date, CAST(ntile(10) OVER (ORDER BY reading_date) AS INT) AS fold
          FROM (SELECT DISTINCT reading_date FROM clean_cv)),
temporal AS (SELECT p.*, d.fold FROM predicted p JOIN dates d USING (reading_date)),
located AS (SELECT * FROM clean_training
            WHERE reading_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
neighbours AS (
  SELECT *,
    lag(row_index) OVER w AS prev_row_index, lag(ozone) OVER w AS prev_ozone, lag(reading_time) OVER w AS prev_time
  FROM located WINDOW w AS (PARTITION BY latitude, longitude ORDER BY reading_time, row_index)),
runs0 AS (
  SELECT *, CAST(sum(CASE WHEN prev_time IS NOT NULL AND ozone = prev_ozone
                           AND epoch(reading_time) - epoch(prev_time) = 3600 THEN 0 ELSE 1 END)
             OVER (PARTITION BY latitude, longitude ORDER BY reading_time, row_index
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT) AS run_id
  FROM neighbours),
runs AS (SELECT *, count(*) OVER (PARTITION BY latitude, longitude, run_id) AS run_length FROM runs0)
"""

_METRICS = """
  count(*)::BIGINT AS n,
  CASE WHEN count(*) <= 1 THEN NULL
       WHEN var_pop(observed) = 0 THEN CASE WHEN max(abs(observed - predicted)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - avg((observed - predicted) ^ 2) / var_pop(observed) END AS r2,
  sqrt(avg((observed - predicted) ^ 2)) AS rmse,
  avg(abs(observed - predicted)) AS mae,
  CASE WHEN var_pop(observed) > 0 THEN sqrt(avg((observed - predicted) ^ 2) / var_pop(observed)) END AS rse
"""

_F = ", ".join(FEATURES)

SCAN_REQUIRED_COLUMNS_SQL = f"SELECT row_index, {_F}, ozone, site_num, latitude, longitude, date_gmt, time_gmt FROM station_hours"

FEATURE_SET_COLUMNS_SQL = """
SELECT DISTINCT feature_set, CAST(position AS INT) AS position, feature FROM feature_sets WHERE feature_set = 'TEMPO'
"""

COERCE_NUMBERS_SQL = f"WITH {BASE} SELECT row_index, ozone, {_F} FROM coerced"
NONFINITE_TO_NULL_SQL = f"WITH {BASE} SELECT row_index, ozone, {_F} FROM finite"
DROP_INCOMPLETE_SQL = f"WITH {BASE} SELECT row_index, ozone, {_F} FROM finite WHERE {_ALL_PRESENT}"
NONNEGATIVE_TARGET_SQL = f"WITH {BASE} SELECT row_index, ozone FROM finite WHERE ozone >= 0"
CLEAN_FOR_TRAINING_SQL = f"WITH {BASE} SELECT row_index, ozone, {_F}, latitude, longitude, site_num FROM clean_training"
CLEAN_FOR_CV_SQL = f"WITH {BASE} SELECT row_index, reading_time, reading_date, station_key, ozone, {_F} FROM clean_cv"
PARSE_READING_TIME_SQL = f"WITH {BASE} SELECT row_index, reading_time FROM keyed"
READING_DATE_SQL = f"WITH {BASE} SELECT row_index, reading_date FROM keyed"
STATION_KEY_SQL = f"WITH {BASE} SELECT row_index, station_key FROM keyed"

STAGE_TYPED_OBSERVATIONS_SQL = f"""WITH {BASE}
SELECT row_index, trim(site_num, ' \t') AS site_num, latitude, longitude, reading_time, reading_date, station_key,
       ozone, {_F}, received_at FROM keyed"""

REGRESSION_METRICS_SQL = f"WITH {BASE} SELECT {_METRICS} FROM predicted"

FOLD_METRICS_TEMPORAL_SQL = f"""WITH {BASE}
SELECT 'temporal' AS protocol, fold, 'fold' AS fold_label, {_METRICS}, min(reading_date) AS date_from, max(reading_date) AS date_to
FROM temporal GROUP BY fold
UNION ALL
SELECT 'temporal', 0, 'overall', {_METRICS}, min(reading_date), max(reading_date) FROM temporal
"""

POOLED_METRICS_BY_PROTOCOL_SQL = f"""WITH {BASE}, m AS (SELECT {_METRICS} FROM predicted)
SELECT p.protocol, 0 AS fold, 'overall' AS fold_label, m.* FROM m,
  (VALUES ('random'), ('temporal'), ('spatial')) p(protocol)
"""

CALIBRATION_LINE_SQL = f"""WITH {BASE}
SELECT count(*)::BIGINT AS n,
  CASE WHEN var_pop(observed) > 0 THEN regr_slope(predicted, observed) END AS slope,
  CASE WHEN var_pop(observed) > 0 THEN regr_intercept(predicted, observed) END AS intercept
FROM predicted
"""

SCATTER_SUMMARY_SQL = f"""WITH {BASE},
q AS (SELECT greatest(1.0, 1.05 * quantile_cont(v, 0.998)) AS hi
      FROM (SELECT unnest([observed, predicted]) AS v FROM predicted)),
l AS (SELECT CASE WHEN var_pop(observed) > 0 THEN regr_slope(predicted, observed) END AS slope,
             CASE WHEN var_pop(observed) > 0 THEN regr_intercept(predicted, observed) END AS intercept,
             {_METRICS} FROM predicted)
SELECT q.hi, l.intercept AS line_at_0, l.intercept + l.slope * q.hi AS line_at_hi, l.r2, l.rmse, l.mae FROM q, l
"""

_MISSING_UNION = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, avg(CASE WHEN {c} IS NULL OR isnan({c}) THEN 1.0 ELSE 0.0 END) AS missing_fraction FROM m"
     for c in _VALUES]
    + ["SELECT 'reading_time', avg(CASE WHEN reading_time IS NULL THEN 1.0 ELSE 0.0 END) FROM m",
       "SELECT 'station_key', avg(CASE WHEN station_key IS NULL THEN 1.0 ELSE 0.0 END) FROM m"])

MISSING_PROFILE_SQL = f"""WITH {BASE},
m AS (SELECT c.*, k.reading_time, k.station_key FROM coerced c JOIN keyed k USING (row_index))
SELECT * FROM ({_MISSING_UNION}) ORDER BY missing_fraction DESC, column_name ASC LIMIT 20
"""

_SURVIVORS_STALLED = "(SELECT row_index FROM runs WHERE run_length < 8)"

CLEANING_FUNNEL_SQL = f"""WITH {BASE},
staged AS (
  SELECT CASE WHEN NOT ({_ALL_PRESENT}) THEN 'incomplete'
              WHEN ozone < 0 THEN 'negative'
              WHEN row_index IN {_SURVIVORS_STALLED} THEN 'kept'
              ELSE 'stalled' END AS stage
  FROM finite f),
counts AS (SELECT stage, count(*)::BIGINT AS rows FROM staged GROUP BY stage),
stages AS (SELECT * FROM (VALUES ('loaded', 0), ('incomplete', 1), ('negative', 2), ('stalled', 3), ('kept', 4)) s(stage, o))
SELECT s.stage, CASE WHEN s.stage = 'loaded' THEN (SELECT count(*) FROM finite)
                     ELSE coalesce(c.rows, 0) END::BIGINT AS rows
FROM stages s LEFT JOIN counts c USING (stage) ORDER BY s.o
"""

PREVIOUS_READING_SQL = f"WITH {BASE} SELECT row_index, prev_row_index, prev_ozone, prev_time FROM neighbours"
CONSTANT_RUNS_SQL = f"WITH {BASE} SELECT row_index, run_id, run_length FROM runs"
DROP_STALLED_RUNS_SQL = f"WITH {BASE} SELECT row_index, ozone FROM runs WHERE run_length < 8"

STALLED_RUN_REPORT_SQL = f"""WITH {BASE},
long_runs AS (SELECT latitude, longitude, run_id, count(*) AS n FROM runs WHERE run_length >= 8
              GROUP BY latitude, longitude, run_id)
SELECT latitude, longitude, count(*)::BIGINT AS stalled_runs, sum(n)::BIGINT AS stalled_rows, max(n)::BIGINT AS longest_run
FROM long_runs GROUP BY latitude, longitude
"""

STATION_INVENTORY_SQL = f"""WITH {BASE}
SELECT station_key, count(*)::BIGINT AS rows, min(reading_time) AS first_time, max(reading_time) AS last_time,
       count(DISTINCT reading_date)::BIGINT AS days
FROM clean_cv GROUP BY station_key
"""

TEMPORAL_FOLDS_SQL = f"WITH {BASE} SELECT row_index, fold FROM temporal"

FOLD_ROLES_SQL = f"""WITH {BASE}
SELECT CAST(h.held_out AS INT) AS held_out, t.row_index, CASE WHEN t.fold = h.held_out THEN 'validation' ELSE 'train' END AS role
FROM temporal t, (SELECT range AS held_out FROM range(1, 11)) h
"""

FOLD_PROFILE_TEMPORAL_SQL = f"""WITH {BASE}
SELECT fold, ((SELECT count(*) FROM temporal) - count(*))::BIGINT AS n_train, count(*)::BIGINT AS n_validation,
       min(reading_date) AS date_from, max(reading_date) AS date_to
FROM temporal GROUP BY fold
"""

EXTREME_WEIGHTS_SQL = f"""WITH {BASE}, t AS (SELECT quantile_cont(ozone, 0.97) AS threshold FROM clean_training)
SELECT row_index, CASE WHEN ozone > t.threshold THEN 3.0 ELSE 1.0 END::DOUBLE AS weight, t.threshold FROM clean_training, t
"""

_MINMAX_UNION = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i} AS position, min({f})::DOUBLE AS min_value, max({f})::DOUBLE AS max_value FROM clean_training"
    for i, f in enumerate(FEATURES, 1))

MINMAX_STATS_SQL = f"WITH {BASE} {_MINMAX_UNION}"

_SCALED = ", ".join(
    f"({f} - (SELECT min({f}) FROM clean_training)) / "
    f"coalesce(nullif((SELECT max({f}) - min({f}) FROM clean_training), 0), 1) AS {f}"
    for f in FEATURES)

MINMAX_SCALE_SQL = f"WITH {BASE} SELECT row_index, {_SCALED} FROM clean_training"

_FOLD_MINMAX_UNION = " UNION ALL ".join(
    f"SELECT h.held_out, '{f}' AS feature, min(t.{f})::DOUBLE AS min_value, max(t.{f})::DOUBLE AS max_value, "
    f"quantile_cont(t.ozone, 0.97) AS weight_threshold FROM temporal t, h WHERE t.fold <> h.held_out GROUP BY h.held_out"
    for f in FEATURES)

FOLD_PREPROCESS_TEMPORAL_SQL = f"""WITH {BASE}, h AS (SELECT CAST(range AS INT) AS held_out FROM range(1, 11))
{_FOLD_MINMAX_UNION}
"""

FITTED_LINE_FOLDS_SQL = f"""WITH {BASE},
h AS (SELECT CAST(range AS INT) AS held_out FROM range(1, 11)),
side AS (SELECT h.held_out, min(t.o3) AS lo, max(t.o3) AS hi, quantile_cont(t.ozone, 0.97) AS thr
         FROM temporal t, h WHERE t.fold <> h.held_out GROUP BY h.held_out),
pts AS (SELECT s.held_out, (t.o3 - s.lo) / coalesce(nullif(s.hi - s.lo, 0), 1) AS x, t.ozone AS y,
               CASE WHEN t.ozone > s.thr THEN 3.0 ELSE 1.0 END::DOUBLE AS w
        FROM temporal t JOIN side s ON t.fold <> s.held_out),
sums AS (SELECT held_out, sum(w) AS sw, sum(w * x) AS sx, sum(w * y) AS sy, sum(w * x * x) AS sxx, sum(w * x * y) AS sxy
         FROM pts GROUP BY held_out),
coef AS (SELECT held_out, (sw * sxy - sx * sy) / (sw * sxx - sx * sx) AS b,
                (sy - (sw * sxy - sx * sy) / (sw * sxx - sx * sx) * sx) / sw AS a FROM sums)
SELECT t.row_index, t.fold, t.ozone AS observed,
       c.a + c.b * (t.o3 - s.lo) / coalesce(nullif(s.hi - s.lo, 0), 1) AS predicted
FROM temporal t JOIN side s ON s.held_out = t.fold JOIN coef c ON c.held_out = t.fold
"""

_FOLDED_UNION = " UNION ALL ".join(f"SELECT protocol, fold, '{f}' AS feature, {f} AS v FROM folded" for f in FEATURES)

FOLD_FEATURE_DRIFT_SQL = f"""WITH RECURSIVE {BASE},
sizes AS MATERIALIZED (SELECT station_key, count(*) AS size, row_number() OVER (ORDER BY count(*) DESC, station_key DESC) AS i
          FROM clean_cv GROUP BY station_key),
dealt AS (
  SELECT 0::BIGINT AS i, 0::BIGINT AS fold, [0, 0, 0, 0, 0, 0, 0, 0, 0, 0]::BIGINT[] AS load
  UNION ALL
  SELECT s.i, list_position(d.load, list_min(d.load))::BIGINT,
         list_transform(d.load, lambda x, slot: x + CASE WHEN slot = list_position(d.load, list_min(d.load)) THEN s.size ELSE 0 END)::BIGINT[]
  FROM dealt d JOIN sizes s ON s.i = d.i + 1),
folded AS MATERIALIZED (
  SELECT 'temporal' AS protocol, fold, {_F} FROM temporal
  UNION ALL
  SELECT 'spatial', d.fold, {_F} FROM clean_cv c JOIN sizes s USING (station_key) JOIN dealt d ON d.i = s.i),
long AS ({_FOLDED_UNION})
SELECT protocol, CAST(h.range AS INT) AS fold, feature, CASE WHEN l.fold = h.range THEN 'held_out' ELSE 'train' END AS side,
       count(*)::BIGINT AS n, avg(v) AS mean_value, min(v) AS min_value, max(v) AS max_value
FROM long l, range(1, 11) h GROUP BY ALL
"""

_FEEDS = {"weather": C.WEATHER_FEATURES, "ozone": ("o3",)}


def _stalled_requests(table: str) -> str:
    columns = [*C.WEATHER_FEATURES, "o3"]
    before = ", ".join(f"lag({c}) OVER w AS before_{c}" for c in columns)
    fresh = ", ".join(
        f"CASE WHEN epoch(reading_time) - epoch(before_time) = 3600"
        f" AND ({' OR '.join(f'({c} = before_{c}) IS NOT NULL' for c in feed)})"
        f" AND NOT ({' OR '.join(f'coalesce({c} <> before_{c}, false)' for c in feed)}) THEN 0 ELSE 1 END AS new_{name}"
        for name, feed in _FEEDS.items())
    numbers = ", ".join(f"sum(new_{name}) OVER (PARTITION BY latitude, longitude ORDER BY reading_time, row_index) AS {name}_id" for name in _FEEDS)
    lengths = ", ".join(f"count(*) OVER (PARTITION BY latitude, longitude, {name}_id) AS {name}_run" for name in _FEEDS)
    return f"""WITH station_hours AS (
  SELECT * EXCLUDE (request_id), request_id AS row_index, NULL::VARCHAR AS ozone, NULL::TIMESTAMP AS received_at FROM {table}),
{BASE},
placed AS (SELECT * FROM keyed WHERE reading_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
lagged AS (SELECT *, lag(reading_time) OVER w AS before_time, {before} FROM placed
           WINDOW w AS (PARTITION BY latitude, longitude ORDER BY reading_time, row_index)),
fresh AS (SELECT *, {fresh} FROM lagged),
numbered AS (SELECT *, {numbers} FROM fresh),
counted AS (SELECT row_index, {lengths} FROM numbered)
SELECT '{table}' AS source, row_index AS request_id, weather_run, ozone_run, weather_run >= 8 OR ozone_run >= 8 AS stalled
FROM keyed LEFT JOIN counted USING (row_index)"""


STALLED_RUNS_SCORING_SQL = f"""SELECT * FROM ({_stalled_requests("scoring_hours")})
UNION ALL
SELECT * FROM ({_stalled_requests("scoring_feed")})
"""

_WEATHER = ", ".join(f"{_text_number(c) if c in TEXT_COLUMNS else c}::DOUBLE AS {c}" for c in C.WEATHER_FEATURES)
_SAME = " + ".join(f"coalesce(isfinite(a.{c}) AND a.{c} = b.{c}, false)::INT" for c in C.WEATHER_FEATURES)
# Readings that share 14 of 16 values share at least one of any three.
_WEATHER_PAIRS = " UNION ALL ".join(f"""
  SELECT a.source, a.row_index, b.row_index AS other FROM weather a JOIN weather b ON a.source = b.source AND a.{c} = b.{c}
  WHERE {_SAME} >= 14 AND (abs(a.latitude - b.latitude) > 0.25 OR abs(a.longitude - b.longitude) > 0.25)""" for c in ("t2m", "sp", "u10"))
NEAR_DUPLICATE_READINGS_SQL = f"""WITH delivered AS (
  SELECT 'station_hours' AS source, * FROM station_hours UNION ALL BY NAME SELECT 'rejoined_hours' AS source, * FROM rejoined_hours),
weather AS (SELECT source, row_index, latitude, longitude, {_WEATHER} FROM delivered WHERE isfinite(latitude) AND isfinite(longitude))
SELECT source, row_index, min(other) AS match_row_index FROM ({_WEATHER_PAIRS}) GROUP BY ALL"""

# Query name -> reference SQL, for the jobs these constants describe.
BY_QUERY = {
    "scan_required_columns": SCAN_REQUIRED_COLUMNS_SQL,
    "feature_set_columns": FEATURE_SET_COLUMNS_SQL,
    "coerce_numbers": COERCE_NUMBERS_SQL,
    "nonfinite_to_null": NONFINITE_TO_NULL_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "nonnegative_target": NONNEGATIVE_TARGET_SQL,
    "clean_for_training": CLEAN_FOR_TRAINING_SQL,
    "clean_for_cv": CLEAN_FOR_CV_SQL,
    "parse_reading_time": PARSE_READING_TIME_SQL,
    "reading_date": READING_DATE_SQL,
    "station_key": STATION_KEY_SQL,
    "stage_typed_observations": STAGE_TYPED_OBSERVATIONS_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "fold_metrics_temporal": FOLD_METRICS_TEMPORAL_SQL,
    "pooled_metrics_by_protocol": POOLED_METRICS_BY_PROTOCOL_SQL,
    "calibration_line": CALIBRATION_LINE_SQL,
    "scatter_summary": SCATTER_SUMMARY_SQL,
    "missing_profile": MISSING_PROFILE_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "previous_reading": PREVIOUS_READING_SQL,
    "constant_runs": CONSTANT_RUNS_SQL,
    "drop_stalled_runs": DROP_STALLED_RUNS_SQL,
    "stalled_run_report": STALLED_RUN_REPORT_SQL,
    "station_inventory": STATION_INVENTORY_SQL,
    "temporal_folds": TEMPORAL_FOLDS_SQL,
    "fold_roles": FOLD_ROLES_SQL,
    "fold_profile_temporal": FOLD_PROFILE_TEMPORAL_SQL,
    "extreme_weights": EXTREME_WEIGHTS_SQL,
    "minmax_stats": MINMAX_STATS_SQL,
    "minmax_scale": MINMAX_SCALE_SQL,
    "fold_preprocess_temporal": FOLD_PREPROCESS_TEMPORAL_SQL,
    "fitted_line_folds": FITTED_LINE_FOLDS_SQL,
    "fold_feature_drift": FOLD_FEATURE_DRIFT_SQL,
    "stalled_runs_scoring": STALLED_RUNS_SCORING_SQL,
    "near_duplicate_readings": NEAR_DUPLICATE_READINGS_SQL,
    "stream_typed_observations": STAGE_TYPED_OBSERVATIONS_SQL,
    "stream_clean_readings": CLEAN_FOR_TRAINING_SQL,
    "stream_stalled_runs": DROP_STALLED_RUNS_SQL,
    "stream_cleaning_funnel": CLEANING_FUNNEL_SQL,
    "stream_missing_profile": MISSING_PROFILE_SQL,
}
