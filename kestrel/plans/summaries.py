"""Keyed summaries and document-shaped records: film ratings, follower buckets, student
grades, and movie records with embedded ratings or reference lists.

Scale notes: ratings are aggregated per movie (partial aggregation) before they meet the
catalogue, so a blockbuster's millions of ratings never cross a join; Spark picks
the join by the catalogue's size. Embedding all ratings of a movie into one record is what the
document shape asks for: that record necessarily lives in one task, so very popular movies make
large records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.nested import embed_children, group_references, nest_attributes
from kestrel.session import shared_root
from kestrel.sources.files import sink_documents
from kestrel.sources.tables import read_table

# Width of the follower position buckets.
BUCKET_WIDTH = 100

RATING_FIELDS = ["user_id", "rating", "rated_at"]


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Number of ratings at each non-NULL rating value: ``rating, n``."""
    return (ratings.where(F.col("rating").isNotNull()).groupBy("rating")
            .agg(F.count(F.lit(1)).alias("n")).orderBy("rating"))


def movie_avg_rating(ratings: DataFrame) -> DataFrame:
    """Mean of the non-NULL ratings per movie id and their count: ``movie_id, avg_rating,
    n``; repeated rows and re-ratings each count."""
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id")
            .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n")))


def movie_avg_rating_with_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalogue movie with title, genres, mean rating (NULL without ratings) and
    rating count (0 without ratings); ratings of unknown ids are ignored."""
    per_movie = movie_avg_rating(ratings)
    return (movies.select("movie_id", "title", "genres")
            .join(per_movie, on="movie_id", how="left")
            .select("movie_id", "title", "genres", "avg_rating",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def bucketed_follow_means(accounts: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """Accounts, mean followers and mean following per bucket ``pos / width`` truncated
    toward zero (so -150 falls in bucket -1 and -50 in bucket 0)."""
    bucket = F.expr(f"pos div {int(width)}").cast("bigint")
    return (accounts.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.avg("followers").alias("mean_followers"),
                 F.avg("following").alias("mean_following"))
            .orderBy("bucket"))


def student_grade_summary(grades: DataFrame) -> DataFrame:
    """Per student (the exact first and last name pair): lowest, highest and mean numeric
    score (NULL scores skipped) and number of course rows."""
    return grades.groupBy("first_name", "last_name").agg(
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("courses"))


def nest_info(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie records with ``info`` = struct of mean rating (NULL without ratings) and
    genres text."""
    per_movie = movie_avg_rating(ratings).select("movie_id", F.col("avg_rating").alias("rating"))
    flat = movies.select("movie_id", "title", "genres").join(per_movie, on="movie_id", how="left")
    return nest_attributes(flat.select("movie_id", "title", "rating", "genres"), "info",
                           ["rating", "genres"])


def embed_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie records each carrying the array of all its ratings ``(user_id, rating,
    rated_at)``, repeats included, sorted by user, time, then rating (NULL first); empty
    for a movie without ratings."""
    return embed_children(movies.select("movie_id", "title"),
                          ratings.select("movie_id", *RATING_FIELDS), "movie_id", "ratings",
                          RATING_FIELDS, sort_by=["user_id", "rated_at", "rating"])


def group_by_genre_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One reference record per (genres text, rating value) listing, in ascending order,
    the movies that received that rating. Ratings are reduced to distinct (movie, rating)
    pairs before they meet the catalogue."""
    pairs = ratings.where(F.col("rating").isNotNull()).select("movie_id", "rating").distinct()
    joined = pairs.join(movies.select("movie_id", "genres"), on="movie_id", how="inner")
    return group_references(joined, ["genres", "rating"], "movie_id", "movies")


def write_documents(movies: DataFrame, ratings: DataFrame, collection: str) -> DataFrame:
    """Append movie documents with embedded ratings to a JSON collection folder (earlier
    records stay) and return the appended rows, which are computed once."""
    shared_root(movies.sparkSession)  # makes sure checkpoints go to the shared folder
    docs = embed_ratings(movies, ratings).checkpoint(eager=True)
    sink_documents(docs, collection)
    return docs


# ---------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------

def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select("user_id", "movie_id", "rating", "rated_at")


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies").select("movie_id", "title", "genres")


def rating_histogram_job(spark, data_dir):
    """Ratings per rating value."""
    return rating_histogram(_ratings(spark, data_dir))


def movie_avg_rating_job(spark, data_dir):
    """Mean rating per movie id."""
    return movie_avg_rating(_ratings(spark, data_dir))


def movie_avg_rating_with_titles_job(spark, data_dir):
    """Mean rating and count for every catalogue movie."""
    return movie_avg_rating_with_titles(_movies(spark, data_dir), _ratings(spark, data_dir))


def follower_bucket_means_job(spark, data_dir):
    """Follower and following means per position bucket."""
    return bucketed_follow_means(read_table(spark, data_dir, "accounts"))


def student_grade_summary_job(spark, data_dir):
    """Score summary per student."""
    return student_grade_summary(read_table(spark, data_dir, "grades"))


def nest_info_job(spark, data_dir):
    """Movies with an embedded info sub-record."""
    return nest_info(_movies(spark, data_dir), _ratings(spark, data_dir))


def embed_ratings_job(spark, data_dir):
    """Movies with their embedded ratings."""
    return embed_ratings(_movies(spark, data_dir), _ratings(spark, data_dir))


def group_by_genre_rating_job(spark, data_dir):
    """Reference records per genres text and rating value."""
    return group_by_genre_rating(_movies(spark, data_dir), _ratings(spark, data_dir))


def write_documents_job(spark, data_dir):
    """Append the movie documents to the ``collections/movies`` folder under the shared
    root and return them."""
    collection = f"{shared_root(spark)}/collections/movies"
    return write_documents(_movies(spark, data_dir), _ratings(spark, data_dir), collection)
