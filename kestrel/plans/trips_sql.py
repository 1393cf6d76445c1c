"""Reference SQL (DuckDB dialect) for the taxi trip queries, over ``taxi_trip_lines``.
Tests run each statement in DuckDB and compare it with the Spark job."""

# A finite decimal after trimming spaces; anything else is NULL.
_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(expr: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({expr}), {_DECIMAL}) "
            f"AND isfinite(TRY_CAST(trim({expr}) AS DOUBLE)) "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END")


def _ts(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, "
            r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
            f"THEN TRY_CAST({expr} AS TIMESTAMP) END")


# Every line parsed into the 17 positional trip fields plus its field count.
PARSED_TRIPS_CTE = f"""
WITH pieces AS (SELECT string_split(line, ',') AS f, line FROM taxi_trip_lines),
trips AS (
    SELECT f[1] AS medallion, f[2] AS hack_license,
           {_ts('f[3]')} AS pickup_datetime, {_ts('f[4]')} AS dropoff_datetime,
           {_num('f[5]')} AS trip_time_in_secs, {_num('f[6]')} AS trip_distance,
           {_num('f[7]')} AS pickup_longitude, {_num('f[8]')} AS pickup_latitude,
           {_num('f[9]')} AS dropoff_longitude, {_num('f[10]')} AS dropoff_latitude,
           f[11] AS payment_type, {_num('f[12]')} AS fare_amount, {_num('f[13]')} AS surcharge,
           {_num('f[14]')} AS mta_tax, {_num('f[15]')} AS tip_amount,
           {_num('f[16]')} AS tolls_amount, {_num('f[17]')} AS total_amount,
           CAST(len(f) AS INTEGER) AS n_fields, line
    FROM pieces
),
basic AS (
    SELECT * FROM trips WHERE n_fields = 17 AND trip_distance IS NOT NULL AND trip_distance <> 0
      AND fare_amount IS NOT NULL AND fare_amount <> 0
),
positive AS (
    SELECT * FROM trips WHERE n_fields = 17 AND trip_time_in_secs > 60 AND trip_distance > 0
      AND fare_amount > 0 AND total_amount > 0
),
regression AS (
    SELECT * FROM basic WHERE trip_time_in_secs BETWEEN 120 AND 3600
      AND fare_amount BETWEEN 3 AND 200 AND trip_distance BETWEEN 1 AND 50 AND tolls_amount >= 3
)
"""

TRIP_COLUMNS_SQL = """medallion, hack_license, pickup_datetime, dropoff_datetime, trip_time_in_secs,
    trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount, n_fields"""

PARSE_LINES_SQL = PARSED_TRIPS_CTE + f"SELECT {TRIP_COLUMNS_SQL} FROM trips"
CLEAN_BASIC_SQL = PARSED_TRIPS_CTE + f"SELECT {TRIP_COLUMNS_SQL} FROM basic"
CLEAN_POSITIVE_SQL = PARSED_TRIPS_CTE + f"SELECT {TRIP_COLUMNS_SQL} FROM positive"
CLEAN_REGRESSION_SQL = PARSED_TRIPS_CTE + f"SELECT {TRIP_COLUMNS_SQL} FROM regression"

LINE_QUALITY_REPORT_SQL = PARSED_TRIPS_CTE + """
SELECT (SELECT count(*) FROM trips) AS lines,
       (SELECT count(*) FROM trips WHERE n_fields = 17) AS lines_17_fields,
       (SELECT count(*) FROM trips WHERE trip_distance IS NULL OR fare_amount IS NULL) AS non_numeric_distance_or_fare,
       (SELECT count(*) FROM basic) AS basic_rows,
       (SELECT count(*) FROM positive) AS positive_rows,
       (SELECT count(*) FROM regression) AS regression_rows,
       (SELECT count(*) - count(DISTINCT line) FROM trips) AS repeated_lines
"""

TOP_TAXIS_BY_DRIVERS_SQL = PARSED_TRIPS_CTE + """
SELECT medallion, count(DISTINCT hack_license) AS drivers FROM basic
GROUP BY medallion ORDER BY drivers DESC, medallion ASC LIMIT 10
"""

TOP_TAXIS_BY_DRIVERS_ALL_LINES_SQL = PARSED_TRIPS_CTE + """
SELECT medallion, count(DISTINCT hack_license) AS drivers FROM trips
GROUP BY medallion ORDER BY drivers DESC, medallion ASC LIMIT 10
"""

TOP_DRIVERS_PER_MINUTE_SQL = PARSED_TRIPS_CTE + """
SELECT hack_license, avg(CASE WHEN trip_time_in_secs = 0 THEN 0.0
                              ELSE total_amount / (trip_time_in_secs / 60.0) END) AS mean_rate
FROM basic GROUP BY hack_license HAVING mean_rate IS NOT NULL
ORDER BY mean_rate DESC, hack_license ASC LIMIT 10
"""

TOP_DRIVERS_PER_MINUTE_POSITIVE_SQL = PARSED_TRIPS_CTE + """
SELECT hack_license, avg(total_amount / (trip_time_in_secs / 60.0)) AS mean_rate
FROM positive GROUP BY hack_license ORDER BY mean_rate DESC, hack_license ASC LIMIT 10
"""

TOP_DRIVERS_PER_MINUTE_POOLED_SQL = PARSED_TRIPS_CTE + """
SELECT hack_license, CASE WHEN sum(trip_time_in_secs) = 0 THEN 0.0
                          ELSE sum(total_amount) / (sum(trip_time_in_secs) / 60.0) END AS pooled_rate
FROM basic WHERE total_amount IS NOT NULL AND trip_time_in_secs IS NOT NULL
GROUP BY hack_license ORDER BY pooled_rate DESC, hack_license ASC LIMIT 10
"""

TOP_DRIVERS_PER_MILE_SQL = PARSED_TRIPS_CTE + """
SELECT hack_license, avg((surcharge + tip_amount) / trip_distance) AS mean_value
FROM basic GROUP BY hack_license HAVING mean_value IS NOT NULL
ORDER BY mean_value DESC, hack_license ASC LIMIT 10
"""

BEST_HOUR_SURCHARGE_SQL = PARSED_TRIPS_CTE + """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, avg(surcharge / trip_distance) AS mean_value
FROM basic WHERE pickup_datetime IS NOT NULL GROUP BY 1 HAVING mean_value IS NOT NULL
ORDER BY mean_value DESC, hour ASC LIMIT 1
"""

BEST_HOUR_SURCHARGE_POOLED_SQL = PARSED_TRIPS_CTE + """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, sum(surcharge) / sum(trip_distance) AS pooled_value
FROM basic WHERE pickup_datetime IS NOT NULL AND surcharge IS NOT NULL GROUP BY 1
HAVING sum(trip_distance) <> 0 ORDER BY pooled_value DESC, hour ASC LIMIT 1
"""

CARD_SHARE_BY_HOUR_SQL = PARSED_TRIPS_CTE + """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) FILTER (WHERE payment_type = 'CRD') AS crd,
       count(*) FILTER (WHERE payment_type = 'CSH') AS csh,
       count(*) FILTER (WHERE payment_type = 'CRD') * 1.0
         / (count(*) FILTER (WHERE payment_type = 'CRD') + count(*) FILTER (WHERE payment_type = 'CSH')) AS card_share
FROM basic WHERE pickup_datetime IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE payment_type = 'CRD') > 0 AND count(*) FILTER (WHERE payment_type = 'CSH') > 0
ORDER BY hour
"""

TOP_TRIPS_SURCHARGE_SQL = PARSED_TRIPS_CTE + """
SELECT pickup_datetime, medallion, hack_license, surcharge / trip_distance AS value
FROM positive WHERE surcharge IS NOT NULL
ORDER BY value DESC, pickup_datetime ASC NULLS LAST, medallion ASC NULLS LAST, hack_license ASC NULLS LAST
LIMIT 10
"""

HOURLY_SUMMARY_SQL = PARSED_TRIPS_CTE + """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips, avg(fare_amount) AS mean_fare,
       avg(surcharge / trip_distance) AS mean_surcharge_per_mile,
       count(*) FILTER (WHERE payment_type = 'CRD') * 1.0
         / nullif(count(*) FILTER (WHERE payment_type = 'CRD') + count(*) FILTER (WHERE payment_type = 'CSH'), 0) AS card_share
FROM basic WHERE pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

FARE_DISTANCE_OLS_SQL = PARSED_TRIPS_CTE + """
SELECT regr_slope(fare_amount, trip_distance) AS slope,
       regr_intercept(fare_amount, trip_distance) AS intercept, count(*) AS n
FROM regression
"""
