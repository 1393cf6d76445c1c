"""Reference SQL (DuckDB dialect) for the keyed summaries and movie records. Tests run each
statement in DuckDB and compare it with the Spark job."""

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""

MOVIE_AVG_RATING_SQL = """
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n FROM ratings
WHERE rating IS NOT NULL GROUP BY movie_id
"""

MOVIE_AVG_RATING_WITH_TITLES_SQL = """
SELECT m.movie_id, m.title, m.genres, avg(r.rating) AS avg_rating, count(r.rating) AS n
FROM movies m LEFT JOIN ratings r ON r.movie_id = m.movie_id
GROUP BY m.movie_id, m.title, m.genres
"""

FOLLOWER_BUCKET_MEANS_SQL = """
SELECT CAST(CASE WHEN pos >= 0 THEN pos // 100 ELSE -((-pos) // 100) END AS BIGINT) AS bucket,
       count(*) AS accounts, avg(followers) AS mean_followers, avg(following) AS mean_following
FROM accounts GROUP BY 1 ORDER BY 1
"""

STUDENT_GRADE_SUMMARY_SQL = """
SELECT first_name, last_name, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS mean_score, count(*) AS courses
FROM grades GROUP BY first_name, last_name
"""

NEST_INFO_SQL = """
SELECT m.movie_id, m.title, {'rating': avg(r.rating), 'genres': m.genres} AS info
FROM movies m LEFT JOIN ratings r ON r.movie_id = m.movie_id
GROUP BY m.movie_id, m.title, m.genres
"""

EMBED_RATINGS_SQL = """
SELECT m.movie_id, m.title,
       coalesce(list({'user_id': r.user_id, 'rating': r.rating, 'rated_at': r.rated_at}
                     ORDER BY r.user_id, r.rated_at, r.rating NULLS FIRST)
                FILTER (WHERE r.movie_id IS NOT NULL), []) AS ratings
FROM movies m LEFT JOIN ratings r ON r.movie_id = m.movie_id
GROUP BY m.movie_id, m.title
"""

GROUP_BY_GENRE_RATING_SQL = """
SELECT m.genres, r.rating, list(DISTINCT m.movie_id ORDER BY m.movie_id) AS movies
FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rating IS NOT NULL GROUP BY m.genres, r.rating
"""
