"""Reference SQL for queries whose result plain SQL states exactly.

Each constant is DuckDB SQL over the tables registered as views under their
own names; the test suite runs it and compares the rows with the Spark job.
"""

from __future__ import annotations

NULL_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE listing_id IS NULL) AS listing_id,
  count(*) FILTER (WHERE listed_at IS NULL) AS listed_at,
  count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at,
  count(*) FILTER (WHERE price_usd IS NULL OR isnan(price_usd)) AS price_usd,
  count(*) FILTER (WHERE make_year IS NULL OR isnan(make_year)) AS make_year,
  count(*) FILTER (WHERE mileage_kmpl IS NULL OR isnan(mileage_kmpl)) AS mileage_kmpl,
  count(*) FILTER (WHERE engine_cc IS NULL) AS engine_cc,
  count(*) FILTER (WHERE fuel_type IS NULL) AS fuel_type,
  count(*) FILTER (WHERE owner_count IS NULL) AS owner_count,
  count(*) FILTER (WHERE brand IS NULL) AS brand,
  count(*) FILTER (WHERE transmission IS NULL) AS transmission,
  count(*) FILTER (WHERE color IS NULL) AS color,
  count(*) FILTER (WHERE insurance_valid IS NULL) AS insurance_valid,
  count(*) FILTER (WHERE service_history IS NULL) AS service_history,
  count(*) FILTER (WHERE accidents_reported IS NULL) AS accidents_reported,
  count(*) FILTER (WHERE description IS NULL) AS description
  FROM car_listings)
SELECT column_name, null_count,
  CASE WHEN n = 0 THEN 0.0 ELSE round(100.0 * null_count / n, 2) END AS null_pct
FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE null_count)
"""

VALIDATE_RAW_LISTINGS_SQL = """
SELECT rule, failing, failing = 0 AS passed FROM (
  SELECT 'price_positive' AS rule, count(*) FILTER (WHERE NOT coalesce(price_usd > 0 AND NOT isnan(price_usd), false)) AS failing FROM car_listings
  UNION ALL SELECT 'year_min', count(*) FILTER (WHERE NOT coalesce(make_year >= 1900 AND NOT isnan(make_year), false)) FROM car_listings
  UNION ALL SELECT 'year_max', count(*) FILTER (WHERE NOT coalesce(make_year <= 2025, false) OR isnan(make_year)) FROM car_listings
  UNION ALL SELECT 'accidents_nonnegative', count(*) FILTER (WHERE NOT coalesce(accidents_reported >= 0, false)) FROM car_listings)
"""

LABEL_COUNTERS_SQL = """
SELECT model_version, endpoint, status, error_type, count(*) AS calls
FROM (SELECT DISTINCT ON (event_id) * FROM prediction_log)
GROUP BY ALL
"""

REQUEST_HEALTH_SQL = """
SELECT minute, requests, predictions, requests - predictions AS errors,
  (requests - predictions) / requests AS error_rate,
  CASE WHEN (requests - predictions) / requests > 0.25 THEN 'unhealthy'
       WHEN (requests - predictions) / requests > 0.10 THEN 'degraded' ELSE 'healthy' END AS health
FROM (SELECT date_trunc('minute', ts) AS minute, count(*) AS requests,
             count(*) FILTER (WHERE status = 200) AS predictions
      FROM (SELECT DISTINCT ON (event_id) * FROM prediction_log) GROUP BY 1)
"""

LATEST_GAUGE_SQL = """
SELECT instance, metric, mount_point, arg_max(ts, (ts, sample_id)) AS ts, arg_max(value, (ts, sample_id)) AS value
FROM metric_samples GROUP BY instance, metric, mount_point
"""

MONITORING_STATUS_SQL = """
SELECT check_id, checked_at, monitor, model_drift_detected IS NOT NULL AS model_checked,
  CASE WHEN coalesce(model_drift_detected, false) THEN 'CRITICAL'
       WHEN coalesce(data_drift_detected, false) THEN 'WARNING' ELSE 'HEALTHY' END AS status
FROM (SELECT DISTINCT ON (check_id) * FROM drift_checks)
"""

TOP_DRIFTED_SQL = """
SELECT check_id, rank::INTEGER AS rank, feature, method, score FROM (
  SELECT check_id, feature, method, score,
    row_number() OVER (PARTITION BY check_id ORDER BY
      CASE WHEN method IN ('ks', 'chisquare', 'z') THEN 1 - score ELSE score END DESC, feature) AS rank
  FROM (SELECT DISTINCT ON (check_id, feature) * FROM drift_scores) WHERE score IS NOT NULL)
WHERE rank <= 5
"""

DRIFT_HISTORY_SQL = """
SELECT check_id, checked_at, monitor, drift_share, data_drift_detected, seq, seq = count(*) OVER () AS is_latest
FROM (SELECT *, row_number() OVER (ORDER BY checked_at, check_id) AS seq
      FROM (SELECT DISTINCT ON (check_id) * FROM drift_checks)
      WHERE checked_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
        AND checked_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
"""

RETRAIN_DECISION_SQL = """
WITH c AS (SELECT DISTINCT ON (check_id) * FROM drift_checks),
r AS (SELECT c.check_id, c.checked_at,
  list_filter([
    CASE WHEN coalesce(data_drift_detected AND drift_share > 0.2, false) THEN 'dataset_drift' END,
    CASE WHEN coalesce(model_drift_detected, false) THEN 'model_degraded' END,
    CASE WHEN coalesce(failed_tests > 3, false) THEN 'failed_tests' END,
    CASE WHEN coalesce(len(drifted_features) > 3, false) THEN 'drifted_features' END], lambda x: x IS NOT NULL) AS reasons,
  EXISTS (SELECT 1 FROM model_runs m WHERE m.status = 'FINISHED'
          AND m.finished_at > c.checked_at - INTERVAL 24 HOUR AND m.finished_at <= c.checked_at) AS suppressed
  FROM c)
SELECT check_id, checked_at, reasons, len(reasons) > 0 AS needed, suppressed,
  len(reasons) > 0 AND NOT suppressed AS retrain FROM r
"""

BATCH_SUMMARY_SQL = """
SELECT batch_id, count(*) AS total, count(*) FILTER (WHERE ok) AS successful,
  count(*) - count(*) FILTER (WHERE ok) AS failed,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (SELECT batch_id, received_at,
  coalesce(make_year BETWEEN 1900 AND 2024, false)
  AND (mileage_kmpl IS NULL OR coalesce(mileage_kmpl BETWEEN 0 AND 100000 AND NOT isnan(mileage_kmpl), false))
  AND coalesce(engine_cc BETWEEN 0 AND 100000, false)
  AND coalesce(fuel_type IN ('Petrol', 'Diesel', 'Electric'), false)
  AND coalesce(owner_count BETWEEN 0 AND 100, false)
  AND coalesce(brand IN ('Toyota', 'Honda', 'Ford', 'Hyundai', 'Chevrolet', 'Volkswagen', 'Nissan', 'Kia', 'BMW', 'Tesla'), false)
  AND coalesce(transmission IN ('Automatic', 'Manual'), false)
  AND coalesce(color IN ('Black', 'Blue', 'Gray', 'Red', 'Silver', 'White'), false)
  AND coalesce(insurance_valid IN ('Yes', 'No'), false)
  AND coalesce(accidents_reported BETWEEN 0 AND 10, false) AS ok
  FROM score_requests WHERE batch_id IS NOT NULL)
GROUP BY batch_id
"""

EVENT_RATE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) ts FROM prediction_log),
g AS (SELECT unnest(generate_series(date_trunc('minute', min(ts)) + INTERVAL 1 MINUTE,
                                    date_trunc('minute', max(ts)) + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS t FROM e),
m AS (SELECT date_trunc('minute', ts) AS m, count(*) AS n FROM e GROUP BY 1)
SELECT t, coalesce(sum(n), 0)::BIGINT AS calls, coalesce(sum(n), 0) / 300.0 AS rate_per_s
FROM g LEFT JOIN m ON m.m >= g.t - INTERVAL 5 MINUTE AND m.m < g.t
GROUP BY t
"""

ORACLE_SQL = {
    "null_profile": NULL_PROFILE_SQL,
    "validate_raw_listings": VALIDATE_RAW_LISTINGS_SQL,
    "monitoring_status": MONITORING_STATUS_SQL,
    "top_drifted": TOP_DRIFTED_SQL,
    "drift_history": DRIFT_HISTORY_SQL,
    "retrain_decision": RETRAIN_DECISION_SQL,
    "batch_summary": BATCH_SUMMARY_SQL,
}

# Numeric columns of the listing table, in schema order, and its text columns.
_LISTING_NUMERIC = ["listing_id", "price_usd", "make_year", "mileage_kmpl", "engine_cc", "owner_count",
                    "accidents_reported"]
_LISTING_TEXT = ["fuel_type", "brand", "transmission", "color", "insurance_valid", "service_history", "description"]
_IMPUTE_NUMERIC = ["price_usd", "make_year", "mileage_kmpl", "engine_cc", "owner_count", "accidents_reported"]
_IMPUTE_TEXT = ["fuel_type", "brand", "transmission", "color", "insurance_valid", "service_history"]


def _present(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)"


NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_present(c)}) AS count,
  avg({c}::DOUBLE) FILTER (WHERE {_present(c)}) AS mean, stddev_samp({c}::DOUBLE) FILTER (WHERE {_present(c)}) AS std,
  min({c}::DOUBLE) FILTER (WHERE {_present(c)}) AS min,
  quantile_cont({c}::DOUBLE, 0.25) FILTER (WHERE {_present(c)}) AS q25,
  quantile_cont({c}::DOUBLE, 0.5) FILTER (WHERE {_present(c)}) AS median,
  quantile_cont({c}::DOUBLE, 0.75) FILTER (WHERE {_present(c)}) AS q75,
  max({c}::DOUBLE) FILTER (WHERE {_present(c)}) AS max FROM car_listings""" for c in _LISTING_NUMERIC)

IMPUTE_MEDIAN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, quantile_cont({c}::DOUBLE, 0.5) FILTER (WHERE {_present(c)}) AS median,
  CASE WHEN count(*) FILTER (WHERE {_present(c)}) = 0 THEN 0
       ELSE count(*) FILTER (WHERE NOT ({_present(c)})) END AS filled FROM car_listings""" for c in _IMPUTE_NUMERIC)

IMPUTE_MODE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  coalesce((SELECT v FROM (SELECT {"coalesce(service_history, 'None')" if c == "service_history" else c} AS v, count(*) AS n
            FROM car_listings GROUP BY 1) WHERE v IS NOT NULL ORDER BY n DESC, v LIMIT 1), 'Unknown') AS mode,
  {"0::BIGINT" if c == "service_history" else f"(SELECT count(*) FROM car_listings WHERE {c} IS NULL)"} AS filled"""
    for c in _IMPUTE_TEXT)

CATEGORICAL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_distinct,
  coalesce(list(v ORDER BY n DESC, v) FILTER (WHERE r <= 10), []::VARCHAR[]) AS top_values,
  coalesce(list(n ORDER BY n DESC, v) FILTER (WHERE r <= 10), []::BIGINT[]) AS top_counts
FROM (SELECT v, n, row_number() OVER (ORDER BY n DESC, v) AS r
      FROM (SELECT {c} AS v, count(*) AS n FROM car_listings WHERE {c} IS NOT NULL GROUP BY 1))""" for c in _LISTING_TEXT)

DUPLICATE_COUNT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM car_listings GROUP BY ALL)
SELECT sum(copies)::BIGINT AS rows, count(*) AS distinct_rows, (sum(copies) - count(*))::BIGINT AS duplicate_rows,
  CASE WHEN sum(copies) = 0 THEN 0.0 ELSE 100.0 * (sum(copies) - count(*)) / sum(copies) END AS duplicate_pct,
  (SELECT count(*) FROM (SELECT listing_id FROM d GROUP BY listing_id HAVING count(*) > 1)) AS repeated_keys
FROM d
"""

QUALITY_SCORE_SQL = f"""
WITH m AS (SELECT count(*) AS n, {" + ".join(
    f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c in ("price_usd", "make_year", "mileage_kmpl") else "") + ")"
    for c in ["listing_id", "listed_at", "loaded_at", "price_usd", "make_year", "mileage_kmpl", "engine_cc", "fuel_type",
              "owner_count", "brand", "transmission", "color", "insurance_valid", "service_history",
              "accidents_reported", "description"])} AS missing FROM car_listings),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM car_listings)),
p AS (SELECT CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * missing / (n * 16) END AS null_pct,
             CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * (n - distinct_rows) / n END AS duplicate_pct FROM m, d)
SELECT null_pct, duplicate_pct, round(100 - least(2 * null_pct, 30) - least(3 * duplicate_pct, 20), 2) AS score FROM p
"""

_REQUEST_ERRORS = """list_filter([
    CASE WHEN NOT coalesce(make_year BETWEEN 1900 AND 2024, false) THEN 'make_year' END,
    CASE WHEN mileage_kmpl IS NOT NULL AND NOT coalesce(mileage_kmpl BETWEEN 0 AND 100000 AND NOT isnan(mileage_kmpl), false) THEN 'mileage_kmpl' END,
    CASE WHEN NOT coalesce(engine_cc BETWEEN 0 AND 100000, false) THEN 'engine_cc' END,
    CASE WHEN NOT coalesce(fuel_type IN ('Petrol', 'Diesel', 'Electric'), false) THEN 'fuel_type' END,
    CASE WHEN NOT coalesce(owner_count BETWEEN 0 AND 100, false) THEN 'owner_count' END,
    CASE WHEN NOT coalesce(brand IN ('Toyota', 'Honda', 'Ford', 'Hyundai', 'Chevrolet', 'Volkswagen', 'Nissan', 'Kia', 'BMW', 'Tesla'), false) THEN 'brand' END,
    CASE WHEN NOT coalesce(transmission IN ('Automatic', 'Manual'), false) THEN 'transmission' END,
    CASE WHEN NOT coalesce(color IN ('Black', 'Blue', 'Gray', 'Red', 'Silver', 'White'), false) THEN 'color' END,
    CASE WHEN NOT coalesce(insurance_valid IN ('Yes', 'No'), false) THEN 'insurance_valid' END,
    CASE WHEN NOT coalesce(accidents_reported BETWEEN 0 AND 10, false) THEN 'accidents_reported' END],
  lambda x: x IS NOT NULL)"""

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, len(errors) = 0 AS valid, errors FROM (SELECT request_id, {_REQUEST_ERRORS} AS errors FROM score_requests)
"""

INPUT_WARNINGS_SQL = f"""
SELECT request_id, CASE WHEN len(errors) > 0 THEN 'error' WHEN len(w) > 0 THEN 'warning' ELSE 'valid' END AS status,
  CASE WHEN len(errors) > 0 THEN []::VARCHAR[] ELSE w END AS warnings
FROM (SELECT request_id, {_REQUEST_ERRORS} AS errors,
  list_filter([CASE WHEN coalesce(2025 - make_year > 30, false) THEN 'old_car' END,
               CASE WHEN coalesce(accidents_reported > 5, false) THEN 'many_accidents' END,
               CASE WHEN coalesce(brand IN ('Tesla', 'BMW', 'Volkswagen') AND 2025 - make_year > 20, false) THEN 'old_luxury' END],
              lambda x: x IS NOT NULL) AS w FROM score_requests)
"""

PREDICTION_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM prediction_log),
days AS (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM e),
s AS (SELECT ts::DATE AS day, count(*) AS count, avg(value) AS value_mean, min(value) AS value_min,
        max(value) AS value_max, stddev_pop(value) AS value_std, avg(confidence) AS confidence_mean,
        min(confidence) AS confidence_min, max(confidence) AS confidence_max,
        avg(latency_s * 1000.0) AS latency_mean_ms, quantile_cont(latency_s * 1000.0, 0.95) AS latency_p95_ms,
        quantile_cont(latency_s * 1000.0, 0.99) AS latency_p99_ms
      FROM e WHERE status = 200 GROUP BY 1)
SELECT day, coalesce(count, 0) AS count, coalesce(value_mean, 0.0) AS value_mean, coalesce(value_min, 0.0) AS value_min,
  coalesce(value_max, 0.0) AS value_max, coalesce(value_std, 0.0) AS value_std,
  coalesce(confidence_mean, 0.0) AS confidence_mean, coalesce(confidence_min, 0.0) AS confidence_min,
  coalesce(confidence_max, 0.0) AS confidence_max, coalesce(latency_mean_ms, 0.0) AS latency_mean_ms,
  coalesce(latency_p95_ms, 0.0) AS latency_p95_ms, coalesce(latency_p99_ms, 0.0) AS latency_p99_ms
FROM days LEFT JOIN s USING (day)
"""

ORACLE_SQL.update({
    "numeric_profile": NUMERIC_PROFILE_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "impute_mode": IMPUTE_MODE_SQL,
    "categorical_profile": CATEGORICAL_PROFILE_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "quality_score": QUALITY_SCORE_SQL,
    "validate_requests": VALIDATE_REQUESTS_SQL,
    "input_warnings": INPUT_WARNINGS_SQL,
})


def _iqr_chain(source: str, columns: list[str]) -> tuple[str, str]:
    """CTEs filtering ``source`` column by column with the 1.5 x IQR rule; returns (ctes, last name)."""
    ctes, prev = [], source
    for i, c in enumerate(columns, start=1):
        ctes.append(f"""b{i} AS (SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3,
    count(*) AS rows_before FROM {prev}),
  s{i} AS (SELECT {prev}.* FROM {prev}, b{i}
    WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)
      AND {c} BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))""")
        prev = f"s{i}"
    return ",\n  ".join(ctes), prev


_INGESTED = """ingested AS (SELECT listing_id, listed_at, loaded_at,
    CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd END AS price_usd,
    CASE WHEN isnan(make_year) THEN NULL ELSE make_year END AS make_year,
    CASE WHEN isnan(mileage_kmpl) THEN NULL ELSE mileage_kmpl END AS mileage_kmpl,
    engine_cc, fuel_type, owner_count, brand, transmission, color, insurance_valid, service_history,
    accidents_reported, description FROM car_listings)"""

_IQR_CTES, _IQR_LAST = _iqr_chain("ingested", _IMPUTE_NUMERIC)

IQR_FILTER_SQL = f"""
WITH {_INGESTED},
  {_IQR_CTES}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {i}::INTEGER AS step, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  rows_before, rows_before - (SELECT count(*) FROM s{i}) AS removed FROM b{i}""" for i, c in enumerate(_IMPUTE_NUMERIC, start=1))

_MEDIAN_FILL = ",\n    ".join(
    f"coalesce({c}::DOUBLE, (SELECT quantile_cont({c}::DOUBLE, 0.5) FROM ingested)) AS {c}" for c in _IMPUTE_NUMERIC)
_MODE_FILL = ",\n    ".join(
    f"""coalesce({c}, (SELECT coalesce((SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM filled0 WHERE {c} IS NOT NULL
        GROUP BY 1) ORDER BY n DESC, v LIMIT 1), 'Unknown'))) AS {c}""" for c in _IMPUTE_TEXT)
_CLEAN_CTES, _CLEAN_LAST = _iqr_chain("deduped", _IMPUTE_NUMERIC)

CLEAN_LISTINGS_SQL = f"""
WITH {_INGESTED},
  filled0 AS (SELECT listing_id, listed_at, price_usd, make_year, mileage_kmpl, engine_cc, fuel_type, owner_count, brand,
    transmission, color, insurance_valid, coalesce(service_history, 'None') AS service_history, accidents_reported
    FROM ingested),
  imputed AS (SELECT listing_id, listed_at,
    {_MEDIAN_FILL},
    {_MODE_FILL}
    FROM filled0),
  deduped AS (SELECT DISTINCT * FROM imputed),
  {_CLEAN_CTES}
SELECT listing_id, listed_at, price_usd, trunc(make_year)::BIGINT AS make_year, mileage_kmpl, engine_cc, fuel_type,
  owner_count, brand, transmission, color, insurance_valid, service_history,
  trunc(accidents_reported)::BIGINT AS accidents_reported
FROM {_CLEAN_LAST}
WHERE price_usd >= 0 AND trunc(make_year) BETWEEN 1900 AND 2025 AND trunc(accidents_reported) >= 0
"""

ORACLE_SQL.update({"iqr_filter": IQR_FILTER_SQL, "clean_listings": CLEAN_LISTINGS_SQL})

_CLEAN_BODY = CLEAN_LISTINGS_SQL.strip()[len("WITH "):]

ENGINEER_LISTING_FEATURES_SQL = f"""
WITH clean AS (WITH {_CLEAN_BODY})
SELECT listing_id, listed_at, price_usd, mileage_kmpl, engine_cc, owner_count, 2025 - make_year AS car_age,
  CASE WHEN accidents_reported > 0 THEN 1 ELSE 0 END AS has_accident,
  CASE service_history WHEN 'None' THEN 0 WHEN 'Partial' THEN 1 WHEN 'Full' THEN 2 WHEN 'Complete' THEN 2
       WHEN 'Full Service History' THEN 2 ELSE 0 END AS service_history_encoded,
""" + ",\n".join(
    f"  (coalesce({src} = '{lvl}', false))::INTEGER AS {src}_{lvl.lower()}"
    for src, lvl in [("fuel_type", "Electric"), ("fuel_type", "Petrol"), ("transmission", "Manual"),
                     ("insurance_valid", "Yes"), ("brand", "Chevrolet"), ("brand", "Ford"), ("brand", "Honda"),
                     ("brand", "Hyundai"), ("brand", "Kia"), ("brand", "Nissan"), ("brand", "Tesla"), ("brand", "Toyota"),
                     ("brand", "Volkswagen"), ("color", "Blue"), ("color", "Gray"), ("color", "Red"), ("color", "Silver"),
                     ("color", "White")]) + "\nFROM clean"

SPLIT_SUMMARY_SQL = f"""
WITH f AS ({ENGINEER_LISTING_FEATURES_SQL})
SELECT CASE WHEN listing_id % 5 = 0 THEN 'test' ELSE 'train' END AS split, count(*) AS rows, avg(price_usd) AS mean,
  stddev_samp(price_usd) AS std, min(price_usd) AS min, max(price_usd) AS max
FROM f GROUP BY 1
"""

LEVEL_COUNTS_SQL = f"""
WITH f AS ({ENGINEER_LISTING_FEATURES_SQL}),
l AS (SELECT 'car_age' AS feature, car_age::BIGINT AS value FROM f
      UNION ALL SELECT 'has_accident', has_accident::BIGINT FROM f
      UNION ALL SELECT 'service_history_encoded', service_history_encoded::BIGINT FROM f)
SELECT feature, value, count(*) AS rows, count(*) / (SELECT count(*) FROM f) AS share FROM l GROUP BY 1, 2
"""

ONE_HOT_LEVELS_SQL = f"""
WITH clean AS (WITH {_CLEAN_BODY}),
l AS (SELECT 'fuel_type' AS source_column, fuel_type AS level FROM clean
      UNION ALL SELECT 'brand', brand FROM clean UNION ALL SELECT 'transmission', transmission FROM clean
      UNION ALL SELECT 'color', color FROM clean UNION ALL SELECT 'insurance_valid', insurance_valid FROM clean),
c AS (SELECT source_column, level, count(*) AS rows FROM l WHERE level IS NOT NULL GROUP BY 1, 2)
SELECT source_column, level, lower(source_column || '_' || level) AS output_column, rows,
       count(*) OVER (PARTITION BY lower(source_column || '_' || level)) > 1 AS name_clash
FROM c WHERE level <> (SELECT min(level) FROM c c2 WHERE c2.source_column = c.source_column)
"""

ORACLE_SQL.update({
    "engineer_listing_features": ENGINEER_LISTING_FEATURES_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "level_counts": LEVEL_COUNTS_SQL,
    "one_hot_levels": ONE_HOT_LEVELS_SQL,
})

DRIFT_ALERTS_SQL = """
WITH checks AS (SELECT DISTINCT ON (check_id) * FROM drift_checks),
stacked AS (
  SELECT 'data_drift' AS rule, 'warning' AS severity, monitor, 300 AS hold, checked_at, check_id,
         coalesce(data_drift_detected, false) AS met FROM checks
  UNION ALL SELECT 'performance_drift', 'critical', monitor, 600, checked_at, check_id, model_drift_detected
  FROM checks WHERE model_drift_detected IS NOT NULL
  UNION ALL SELECT 'features_drifted', 'warning', monitor, 600, checked_at, check_id,
         coalesce(len(drifted_features) > 3, false) FROM checks),
marked AS (SELECT *, coalesce(sum((NOT met)::INT) OVER (PARTITION BY rule, monitor ORDER BY checked_at, check_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM stacked),
runs AS (SELECT rule, severity, monitor, hold, run, min(checked_at) FILTER (WHERE met) AS started_at,
           max(checked_at) FILTER (WHERE met) AS last_at, max(checked_at) FILTER (WHERE NOT met) AS ended_at
         FROM marked GROUP BY ALL)
SELECT rule, severity, monitor, started_at, started_at + to_seconds(hold) AS fired_at, ended_at
FROM runs WHERE coalesce(ended_at, last_at) >= started_at + to_seconds(hold)
"""

ORACLE_SQL["drift_alerts"] = DRIFT_ALERTS_SQL
