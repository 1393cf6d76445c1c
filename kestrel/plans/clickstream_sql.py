"""Reference SQL (DuckDB dialect) for the clickstream queries, over the raw table
``behavior_log``. Tests run each statement in DuckDB and compare it with the Spark job.

The shop zone has kept UTC+8 without daylight saving since 1991, so the SQL converts with a
fixed eight-hour shift; the Spark jobs use the zone's full rules.
"""

# Prepared events: exact duplicates once, positive epochs, wall clock at UTC+8, ids as
# text, inside [2017-11-25, 2017-12-04).
PREPARED_EVENTS_CTE = """
WITH raw AS (
    SELECT DISTINCT user_id, item_id, category_id, behavior, epoch
    FROM behavior_log WHERE epoch > 0
), conv AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id,
           CAST(category_id AS VARCHAR) AS category_id, behavior, epoch,
           make_timestamp(epoch * 1000000) + INTERVAL 8 HOUR AS ts
    FROM raw
), events AS (
    SELECT user_id, item_id, category_id, behavior, ts, CAST(ts AS DATE) AS date,
           strftime(ts, '%H:%M:%S') AS time, epoch
    FROM conv
    WHERE ts >= TIMESTAMP '2017-11-25 00:00:00' AND ts < TIMESTAMP '2017-12-04 00:00:00'
)
"""

PROFILE_NULLS_SQL = """
SELECT 'user_id' AS "column", CAST(count(*) - count(user_id) AS BIGINT) AS nulls, count(user_id) AS non_nulls FROM behavior_log
UNION ALL SELECT 'item_id', count(*) - count(item_id), count(item_id) FROM behavior_log
UNION ALL SELECT 'category_id', count(*) - count(category_id), count(category_id) FROM behavior_log
UNION ALL SELECT 'behavior', count(*) - count(behavior), count(behavior) FROM behavior_log
UNION ALL SELECT 'epoch', count(*) - count(epoch), count(epoch) FROM behavior_log
"""

VALUE_COUNTS_SQL = """
SELECT behavior, count(*) AS n FROM behavior_log WHERE behavior IS NOT NULL
GROUP BY behavior ORDER BY n DESC, behavior ASC
"""

PROFILE_DUPLICATES_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM behavior_log)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM behavior_log)) AS surplus
FROM behavior_log
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT user_id, item_id, category_id, behavior, epoch FROM behavior_log"

NORMALIZE_TIME_SQL = """
SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id,
       CAST(category_id AS VARCHAR) AS category_id, behavior,
       make_timestamp(epoch * 1000000) + INTERVAL 8 HOUR AS ts,
       CAST(make_timestamp(epoch * 1000000) + INTERVAL 8 HOUR AS DATE) AS date,
       strftime(make_timestamp(epoch * 1000000) + INTERVAL 8 HOUR, '%H:%M:%S') AS time
FROM behavior_log WHERE epoch > 0
"""

TIME_WINDOW_SQL = """
SELECT * FROM (""" + NORMALIZE_TIME_SQL + """) t
WHERE ts >= TIMESTAMP '2017-11-25 00:00:00' AND ts < TIMESTAMP '2017-12-04 00:00:00'
"""

PROFILE_DESCRIBE_SQL = """
WITH raw AS (
    SELECT DISTINCT user_id, item_id, category_id, behavior, epoch FROM behavior_log
    WHERE epoch > 0
      AND make_timestamp(epoch * 1000000) + INTERVAL 8 HOUR >= TIMESTAMP '2017-11-25 00:00:00'
      AND make_timestamp(epoch * 1000000) + INTERVAL 8 HOUR < TIMESTAMP '2017-12-04 00:00:00'
)
SELECT 'user_id' AS "column", count(user_id) AS count, avg(user_id) AS mean,
       stddev_samp(user_id) AS stddev, min(user_id) AS min, max(user_id) AS max FROM raw
UNION ALL SELECT 'item_id', count(item_id), avg(item_id), stddev_samp(item_id), min(item_id), max(item_id) FROM raw
UNION ALL SELECT 'category_id', count(category_id), avg(category_id), stddev_samp(category_id), min(category_id), max(category_id) FROM raw
UNION ALL SELECT 'epoch', count(epoch), avg(epoch), stddev_samp(epoch), min(epoch), max(epoch) FROM raw
"""

PREPARED_EVENTS_SQL = PREPARED_EVENTS_CTE + """
SELECT user_id, item_id, category_id, behavior, ts, date, time FROM events
"""

TRAFFIC_TOTALS_SQL = PREPARED_EVENTS_CTE + """
SELECT count(*) FILTER (WHERE behavior = 'pv') AS page_views, count(DISTINCT user_id) AS users
FROM events
"""

DAILY_PAGE_VIEWS_SQL = PREPARED_EVENTS_CTE + """
SELECT date, count(*) AS page_views FROM events WHERE behavior = 'pv' GROUP BY date ORDER BY date
"""

DAILY_UNIQUE_VISITORS_SQL = PREPARED_EVENTS_CTE + """
SELECT date, count(DISTINCT user_id) AS visitors FROM events GROUP BY date ORDER BY date
"""

REPEAT_BUYER_RATE_SQL = PREPARED_EVENTS_CTE + """
, per_user AS (SELECT user_id, count(*) FILTER (WHERE behavior = 'buy') AS b FROM events GROUP BY user_id)
SELECT count(*) FILTER (WHERE b > 1) AS repeat_buyers, count(*) AS users,
       round(100.0 * count(*) FILTER (WHERE b > 1) / nullif(count(*), 0), 5) AS repeat_rate
FROM per_user
"""

CONVERSION_FUNNEL_SQL = PREPARED_EVENTS_CTE + """
, t AS (
    SELECT count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'fav') AS fav,
           count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'buy') AS buy
    FROM events
)
SELECT pv, fav, cart, buy,
       round((fav + cart) / nullif(pv, 0), 5) * 100 AS view_to_interest,
       round(buy / nullif(fav + cart, 0), 5) * 100 AS interest_to_buy,
       round(buy / nullif(pv, 0), 5) * 100 AS view_to_buy
FROM t
"""

BEHAVIOR_COUNTS = """
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'buy') AS buy
"""

BEHAVIOR_BY_HOUR_SQL = PREPARED_EVENTS_CTE + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, """ + BEHAVIOR_COUNTS + """
FROM events GROUP BY 1 ORDER BY 1
"""

BEHAVIOR_BY_WEEKDAY_SQL = PREPARED_EVENTS_CTE + """
SELECT CAST(dayofweek(date) AS INTEGER) AS weekday, """ + BEHAVIOR_COUNTS + """
FROM events WHERE date BETWEEN DATE '2017-11-27' AND DATE '2017-12-03' GROUP BY 1 ORDER BY 1
"""

ITEM_RANKING_SQL = PREPARED_EVENTS_CTE + """
SELECT item_id, """ + BEHAVIOR_COUNTS + """
FROM events WHERE item_id IS NOT NULL GROUP BY item_id ORDER BY buy DESC, item_id ASC
"""

CATEGORY_RANKING_SQL = PREPARED_EVENTS_CTE + """
SELECT category_id, """ + BEHAVIOR_COUNTS + """
FROM events WHERE category_id IS NOT NULL GROUP BY category_id ORDER BY buy DESC, category_id ASC
"""

CATEGORY_CONVERSION_SQL = PREPARED_EVENTS_CTE + """
SELECT category_id, """ + BEHAVIOR_COUNTS + """,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers,
       count(DISTINCT item_id) AS items,
       count(*) FILTER (WHERE behavior = 'buy') / nullif(count(*) FILTER (WHERE behavior = 'pv'), 0) AS view_to_buy
FROM events WHERE category_id IS NOT NULL GROUP BY category_id ORDER BY buy DESC, category_id
"""

TRAFFIC_CONVERSION_REPORT_SQL = PREPARED_EVENTS_CTE + """
, per_user AS (SELECT user_id, count(*) FILTER (WHERE behavior = 'buy') AS b FROM events GROUP BY user_id),
t AS (
    SELECT count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'fav') AS fav,
           count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'buy') AS buy,
           count(DISTINCT user_id) AS users
    FROM events
), r AS (SELECT count(*) FILTER (WHERE b > 1) AS repeat_buyers FROM per_user)
SELECT 'page_views' AS metric, CAST(pv AS DOUBLE) AS value FROM t
UNION ALL SELECT 'users', CAST(users AS DOUBLE) FROM t
UNION ALL SELECT 'repeat_buyer_rate', round(100.0 * repeat_buyers / nullif(users, 0), 5) FROM t, r
UNION ALL SELECT 'view_to_interest', round((fav + cart) / nullif(pv, 0), 5) * 100 FROM t
UNION ALL SELECT 'interest_to_buy', round(buy / nullif(fav + cart, 0), 5) * 100 FROM t
UNION ALL SELECT 'view_to_buy', round(buy / nullif(pv, 0), 5) * 100 FROM t
"""

BUYERS_CTE = PREPARED_EVENTS_CTE + """
, buyers AS (
    SELECT user_id, CAST(DATE '2017-12-04' - max(date) AS INTEGER) AS r, count(*) AS f
    FROM events WHERE behavior = 'buy' GROUP BY user_id
)
"""

RECENCY_RANK_SQL = BUYERS_CTE + """
SELECT user_id, r, CAST(dense_rank() OVER (ORDER BY r) AS INTEGER) AS r_rank
FROM buyers ORDER BY r_rank DESC, user_id ASC
"""

FREQUENCY_RANK_SQL = BUYERS_CTE + """
SELECT user_id, f, CAST(dense_rank() OVER (ORDER BY f DESC) AS INTEGER) AS f_rank
FROM buyers ORDER BY f_rank DESC, user_id ASC
"""

RF_SCORE_SQL = BUYERS_CTE + """
, ranked AS (
    SELECT user_id, r, CAST(dense_rank() OVER (ORDER BY r) AS INTEGER) AS r_rank,
           f, CAST(dense_rank() OVER (ORDER BY f DESC) AS INTEGER) AS f_rank
    FROM buyers
), scored AS (
    SELECT user_id, r, r_rank, CAST(6 - ntile(5) OVER (ORDER BY r_rank, user_id) AS INTEGER) AS r_score,
           f, f_rank, CAST(6 - ntile(5) OVER (ORDER BY f_rank, user_id) AS INTEGER) AS f_score
    FROM ranked
)
SELECT user_id, r, r_rank, r_score, f, f_rank, f_score, CAST(r_score + f_score AS INTEGER) AS score
FROM scored ORDER BY score DESC, user_id ASC
"""

USER_PROFILE_SQL = PREPARED_EVENTS_CTE + """
SELECT user_id, count(*) AS events, """ + BEHAVIOR_COUNTS + """,
       min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(DATE '2017-12-04' - max(date) FILTER (WHERE behavior = 'buy') AS INTEGER) AS r,
       CASE WHEN count(*) FILTER (WHERE behavior = 'buy') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') END AS f
FROM events GROUP BY user_id
"""

INTENT_FEATURES_SQL = PREPARED_EVENTS_CTE + """
SELECT user_id, item_id, CAST(category_id AS DOUBLE) AS category_num, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(CASE WHEN behavior = 'pv' THEN 0 WHEN behavior IN ('fav', 'cart', 'buy') THEN 1 END AS INTEGER) AS label
FROM events
"""

DAILY_TRAFFIC_SQL = PREPARED_EVENTS_CTE + """
SELECT date, count(*) FILTER (WHERE behavior = 'pv') AS page_views, count(DISTINCT user_id) AS visitors
FROM events GROUP BY date ORDER BY date
"""

HOURLY_BEHAVIOR_SQL = PREPARED_EVENTS_CTE + """
SELECT date, CAST(hour(ts) AS INTEGER) AS hour, """ + BEHAVIOR_COUNTS + """
FROM events GROUP BY 1, 2 ORDER BY 1, 2
"""
