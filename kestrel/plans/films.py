"""What to watch next: films that the same people rated alike, and films a rater should like.

Scale notes: the catalogue has a fixed size however many ratings there are, so per-film numbers may be
sent to every task, and there are at most as many film pairs as the catalogue allows. Ratings grow
without bound: films are dealt out in pairs of blocks, so that one task finishes the sums of its film
pairs and passes on only the strongest; ratings are moved, not sums. Bounds on the similarity by the films' numbers of raters were measured and
rule out only one common rating in twenty-five, so every pair with a common rater is worked out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import unit_hash
from kestrel.operators.ranking import numbered, top_k_per_group
from kestrel.session import shared_root
from kestrel.sources.tables import read_table

#: Films in a block, and so the most ratings of a rater that are paired with as many others at a time.
RATINGS_PER_SPLIT = 1024
#: Settings of the factor model: factors, passes, and how strongly factors and offsets are held back.
FACTORS = 8
PASSES = 8
REGULARISATION = 0.3
OFFSET_WEIGHT = 10

#: The ten most similar films of every film. Ratings count in half stars, so all sums are whole.
SIMILAR_FILMS_SQL = """
    WITH latest AS (
        SELECT user_id, movie_id, (2 * arg_max(rating, (rated_at, rating)))::BIGINT AS r
        FROM ratings WHERE rating IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)
        GROUP BY ALL),
    norms AS (SELECT movie_id, sum(r * r)::BIGINT AS norm FROM latest GROUP BY ALL),
    pairs AS (
        SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_raters, sum(a.r * b.r)::DOUBLE AS dot
        FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
    ranked AS (
        SELECT p.*, dot / sqrt(n.norm::DOUBLE * s.norm) AS similarity,
               row_number() OVER (PARTITION BY p.movie_id ORDER BY dot * dot / s.norm DESC, similar_id) AS rank
        FROM pairs p JOIN norms n USING (movie_id) JOIN norms s ON s.movie_id = similar_id)
    SELECT r.movie_id, rank::INT AS rank, similar_id, title AS similar_title, common_raters, similarity
    FROM ranked r JOIN movies m ON m.movie_id = similar_id WHERE rank <= 10
"""


def latest_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One rating per user and catalogue film: the latest that isn't NULL, the highest of equally late."""
    known = movies.select("movie_id").distinct()
    return (ratings.where(F.col("rating").isNotNull()).groupBy("user_id", "movie_id")
            .agg(F.max(F.struct("rated_at", "rating"))["rating"].alias("rating"))
            .join(known, "movie_id", "left_semi"))


def _of_two_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, bool]]:
    """Ratings of whole raters for one pair of blocks, and whether they are the last of this pair."""
    held = np.zeros((0, 8), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.column_stack([c.to_numpy() for c in batch.columns])])
        starts = np.flatnonzero((held[1:, :3] != held[:-1, :3]).any(axis=1)) + 1
        if len(starts):
            done, held = held[:starts[-1]], held[starts[-1]:]
            ends = np.flatnonzero((done[1:, :2] != done[:-1, :2]).any(axis=1)) + 1
            *ended, rest = np.split(done, ends)
            yield from ((part, True) for part in ended)
            yield rest, bool((rest[-1, :2] != held[0, :2]).any())
    if len(held):
        yield held, True


def _strongest_pairs(batches: Iterator[pa.RecordBatch], size: int, k: int) -> Iterator[pa.RecordBatch]:
    """For every film of two blocks, those of the other that can be among its ``k`` most similar.

    Sums are whole numbers. Films that rounding can't tell from the last of the ``k`` are kept too.
    """
    common, dot = np.zeros((2, size * size))
    ids, norms = np.zeros((2, 2, size), np.int64)
    for rows, last in _of_two_blocks(batches):
        low, high = rows[0, :2]
        sides = [rows[rows[:, 3] == block] for block in (low, high)]
        for side, (_, _, _, _, place, _, film, norm) in enumerate(part.T for part in sides):
            ids[side, place], norms[side, place] = film, norm
        one, other = sides
        first, end = (np.searchsorted(other[:, 2], one[:, 2], way) for way in ("left", "right"))
        met = end - first
        left = np.repeat(np.arange(len(one)), met)
        right = np.arange(len(left)) + np.repeat(first - np.cumsum(met) + met, met)
        pair = one[left, 4] * size + other[right, 4]
        common += np.bincount(pair, minlength=size * size)
        dot += np.bincount(pair, one[left, 5] * other[right, 5], size * size)
        if not last:
            continue
        for side in range(1 + (low < high)):
            raters, sums = (x.reshape(size, size).T if side else x.reshape(size, size) for x in (common, dot))
            strength = np.where(raters > 0, sums**2 / np.maximum(norms[1 - side], 1), -1.0)
            if low == high:
                np.fill_diagonal(strength, -1.0)
            least = np.partition(strength, -k, axis=1)[:, -k] if k < size else np.zeros(size)
            film, similar = np.nonzero((strength >= 0) & (strength >= least[:, None] * (1 - 1e-9)))
            columns = [ids[side, film], ids[1 - side, similar], raters[film, similar].astype(np.int64),
                       sums[film, similar].astype(np.int64), norms[side, film], norms[1 - side, similar]]
            yield pa.record_batch([pa.array(c) for c in columns],
                                  names=["movie_id", "similar_id", "common_raters", "dot", "norm", "similar_norm"])
        common[:], dot[:], ids[:], norms[:] = 0, 0, 0, 0


def similar_films(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per film, the ``k`` films whose ratings point most nearly the same way (cosine).

    A missing rating counts as 0. Ratings are taken in half stars, the steps they come in: all sums are
    then whole numbers, and equal similarities are recognised as equal and ordered by film id.
    """
    shared_root(ratings.sparkSession)
    rated = (latest_ratings(ratings, movies)
             .select("user_id", "movie_id", F.round(2 * F.col("rating")).cast("long").alias("r")).checkpoint())
    films, count = numbered(rated.groupBy("movie_id").agg(F.sum(F.col("r") * F.col("r")).alias("norm")), ["movie_id"], "number")
    size, number = RATINGS_PER_SPLIT, F.col("number") - 1
    rated = rated.join(films, "movie_id").select(
        "user_id", "movie_id", "r", "norm", F.floor(number / size).alias("own"), (number % size).alias("place"))
    # A film meets those of another block only for raters who rated some of these.
    others = rated.groupBy("user_id").agg(F.collect_set("own").alias("others"))
    dealt = rated.join(others, "user_id").withColumn("other", F.explode("others")).select(
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "user_id", "own", "place", "r",
        "movie_id", "norm")
    blocks = -(-count // size)
    pairs = (dealt.repartition(max(1, blocks * (blocks + 1) // 2), "low", "high")
             .sortWithinPartitions("low", "high", "user_id").mapInArrow(
                 lambda batches: _strongest_pairs(batches, size, k),
                 "movie_id long, similar_id long, common_raters long, dot long, norm long, similar_norm long"))
    # For one film, dot^2 / similar_norm orders like the cosine; as decimals it keeps ties exact.
    dot = F.col("dot").cast("decimal(10,0)")
    best = top_k_per_group(pairs.withColumn("strength", dot * dot / F.col("similar_norm").cast("decimal(16,0)")),
                           ["movie_id"], [F.desc("strength"), "similar_id"], k)
    norm = F.sqrt(F.col("norm").cast("double") * F.col("similar_norm"))
    titles = movies.select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return best.join(titles, "similar_id").select(
        "movie_id", "rank", "similar_id", "similar_title", "common_raters",
        F.least(F.col("dot") / norm, F.lit(1.0)).alias("similarity"))


class TasteModel:
    """Expected ratings: the mean, an offset of the rater and the film, and how their factors agree.

    Offsets are pulled towards 0 where there are few ratings. The factors, fitted by alternating least
    squares, explain what the offsets leave.
    """

    def __init__(self, rated: DataFrame, factors: int = FACTORS, regularisation: float = REGULARISATION):
        shared_root(rated.sparkSession)
        self.mean = rated.agg(F.avg("rating")).first()[0] or 0.0
        weight = F.count(F.lit(1)) + OFFSET_WEIGHT
        films = rated.groupBy("movie_id").agg((F.sum(F.col("rating") - self.mean) / weight).alias("film_offset"))
        rest = rated.join(films, "movie_id").withColumn("rest", F.col("rating") - self.mean - F.col("film_offset"))
        raters = rest.groupBy("user_id").agg((F.sum("rest") / weight).alias("rater_offset"))
        # The solver wants ids that fit 32 bits.
        films, count = numbered(films, ["movie_id"], "film")
        raters, _ = numbered(raters, ["user_id"], "rater")
        fitted = (rest.join(raters, "user_id").join(films.select("movie_id", "film"), "movie_id")
                  .select(F.col("rater").cast("int"), F.col("film").cast("int"),
                          (F.col("rest") - F.col("rater_offset")).cast("float").alias("rest")))
        self.films = films.select("movie_id", "film_offset", F.array().cast("array<float>").alias("film_factors"))
        self.raters = raters.select("user_id", "rater_offset", F.array().cast("array<float>").alias("rater_factors"))
        if count:
            model = ALS(userCol="rater", itemCol="film", ratingCol="rest", rank=factors, maxIter=PASSES,
                        regParam=regularisation, seed=1).fit(fitted)
            self.films = (films.join(model.itemFactors, F.col("film") == F.col("id"))
                          .select("movie_id", "film_offset", F.col("features").alias("film_factors")))
            self.raters = (raters.join(model.userFactors, F.col("rater") == F.col("id"))
                           .select("user_id", "rater_offset", F.col("features").alias("rater_factors")))

    def expected(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` of ``user_id`` and ``movie_id`` with the rating that the model expects."""
        agree = F.aggregate(F.arrays_zip("rater_factors", "film_factors"), F.lit(0.0), lambda total, f: (
            total + f["rater_factors"].cast("double") * f["film_factors"]))
        known = (pairs.join(self.films, "movie_id", "left").join(self.raters, "user_id", "left")
                 .withColumn("expected", F.lit(self.mean) + F.coalesce("film_offset", F.lit(0.0))
                             + F.coalesce("rater_offset", F.lit(0.0)) + F.coalesce(agree, F.lit(0.0))))
        return known.select(*pairs.columns, "expected")


def held_out_errors(ratings: DataFrame, movies: DataFrame, share: float = 0.1, seed: int = 3) -> dict[str, float]:
    """Root mean squared error on a held-out share of the ratings, of the model and of film means."""
    rated = latest_ratings(ratings, movies)
    held_out = unit_hash(seed, "user_id", "movie_id") < share
    training = rated.where(~held_out)
    model = TasteModel(training)
    means = training.groupBy("movie_id").agg(F.avg("rating").alias("film_mean"))
    judged = model.expected(rated.where(held_out)).join(means, "movie_id")
    errors = judged.agg(*(F.sqrt(F.avg(F.pow(F.col("rating") - F.col(guess), 2))).alias(name)
                          for name, guess in (("model", "expected"), ("film_means", "film_mean")))).first()
    return errors.asDict()


def recommend(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For every rater, the ``k`` rated films they haven't rated that the model expects them to like most.

    A film counts as seen once the user rated it, a NULL rating included. Raters without a usable
    rating get the films liked best in general. Equal expectations are ordered by film id.
    """
    spark = ratings.sparkSession
    model = TasteModel(latest_ratings(ratings, movies).checkpoint())
    films = model.films.orderBy("movie_id").toPandas()  # bounded by the catalogue
    shared = spark.sparkContext.broadcast((films["movie_id"].to_numpy(), films["film_offset"].to_numpy(),
                                           np.array(films["film_factors"].tolist(), float)))
    seen = ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    raters = seen.join(model.raters, "user_id", "left")
    mean = model.mean

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, offsets, factors = shared.value
        for batch in batches:
            rows = []
            for user, known, offset, own in batch.itertuples(index=False):
                scores = offsets + (0 if own is None or not len(own) else factors @ np.asarray(own, float))
                scores[np.isin(ids, known)] = -np.inf
                top = np.argsort(-scores, kind="stable")[:k]
                base = mean + (0 if pd.isna(offset) else offset)
                rows += [(user, rank + 1, ids[i], base + scores[i]) for rank, i in enumerate(top) if scores[i] > -np.inf]
            yield pd.DataFrame(rows, columns=["user_id", "rank", "movie_id", "expected_rating"])

    found = raters.select("user_id", "seen", "rater_offset", "rater_factors").mapInPandas(
        chosen, "user_id long, rank int, movie_id long, expected_rating double")
    return (found.join(movies.select("movie_id", "title"), "movie_id")
            .select("user_id", "rank", "movie_id", "title", "expected_rating"))


def similar_films_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film's ten most similar films."""
    return similar_films(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen films for every rater."""
    return recommend(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))
