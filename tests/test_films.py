"""Film recommendations: exact similarity, and a taste model that learns made-up tastes."""

from __future__ import annotations

import re

import numpy as np
import pytest

from kestrel.plans import films


@pytest.fixture(scope="module")
def catalogue(spark):
    return spark.createDataFrame([(i, f"Film {i}", "x") for i in range(40)], "movie_id long, title string, genres string")


def test_similar_films_order_ties_exactly(spark, catalogue, monkeypatch):
    """Films 1, 2 and 3 are equally similar to film 0, since only the direction of ratings counts."""
    monkeypatch.setattr(films, "RATINGS_PER_SPLIT", 2)
    ratings = [(u, m, r, 5) for u in range(6) for m, r in ((0, 2.0), (3, 4.0), (2, 1.0), (1, 0.5))]
    ratings += [(7, 4, 3.0, 5), (7, 0, 1.0, 4), (7, 0, None, 9), (7, 99, 5.0, 1), (8, 5, 2.0, 1)]
    table = spark.createDataFrame(ratings + ratings[:9], "user_id long, movie_id long, rating double, rated_at long")
    found = {(r.movie_id, r["rank"]): r for r in films.similar_films(table, catalogue).collect()}
    assert [found[0, rank].similar_id for rank in (1, 2, 3, 4)] == [1, 2, 3, 4]
    assert (found[1, 1].similar_id, found[1, 1].similarity, found[1, 1].common_raters) == (2, 1.0, 6)
    assert found[0, 4].similarity == pytest.approx(2 * 6 / np.sqrt(6 * 16 + 4) / 6)
    assert max(rank for _, rank in found) == 4 and all(movie not in (5, 99) for movie, _ in found)


def test_similar_films_shuffle_no_sums(spark, catalogue, monkeypatch):
    """With several blocks of films and several portions of made-up ratings, against one plain product."""
    monkeypatch.setattr(films, "RATINGS_PER_SPLIT", 16)
    draw = np.random.default_rng(8)
    stars = draw.integers(1, 11, (400, 40)) * (draw.random((400, 40)) < 0.8)
    table = spark.createDataFrame([(int(u), int(m), float(stars[u, m]) / 2, 1) for u, m in np.argwhere(stars)],
                                  "user_id long, movie_id long, rating double, rated_at long")
    found = films.similar_films(table, catalogue, 3)
    cosine = stars.T @ stars / np.sqrt(np.outer((stars**2).sum(axis=0), (stars**2).sum(axis=0)))
    np.fill_diagonal(cosine, 0)
    rows = {(r.movie_id, r["rank"]): r for r in found.collect()}
    assert len(rows) == 3 * 40
    for (film, rank), row in rows.items():
        assert row.similar_id == np.argsort(-cosine[film])[rank - 1]
        assert row.common_raters == (stars[:, film] * stars[:, row.similar_id] > 0).sum()
        assert row.similarity == pytest.approx(cosine[film, row.similar_id])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"HashAggregate\(keys=\[[^]]*similar_id", plan)


@pytest.fixture(scope="module")
def tastes(spark):
    """Two groups of made-up raters who like opposite halves of the catalogue."""
    draw = np.random.default_rng(4)
    rows = [(user, film, 4.5 if (user + film) % 2 else 1.5, 1) for user in range(60) for film in range(40)
            if draw.random() < 0.5]
    return spark.createDataFrame(rows + [(99, 0, None, 1)], "user_id long, movie_id long, rating double, rated_at long")


def test_model_beats_film_means(tastes, catalogue):
    errors = films.held_out_errors(tastes, catalogue)
    assert errors["model"] < 0.5 * errors["film_means"]


def test_recommendations_are_unseen_and_liked(tastes, catalogue):
    seen = {(r.user_id, r.movie_id) for r in tastes.collect()}
    rows = films.recommend(tastes, catalogue, 5).collect()
    assert len(rows) == 61 * 5 and not seen & {(r.user_id, r.movie_id) for r in rows}
    assert np.mean([(r.user_id + r.movie_id) % 2 for r in rows if r.user_id != 99]) > 0.95
    for user in (0, 99):
        own = sorted((r for r in rows if r.user_id == user), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert sorted((r.expected_rating for r in own), reverse=True) == [r.expected_rating for r in own]


def test_no_ratings(tastes, catalogue):
    assert films.similar_films(tastes.limit(0), catalogue).count() == 0
    assert films.recommend(tastes.limit(0), catalogue).count() == 0
