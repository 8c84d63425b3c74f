"""Graph, model and approximate jobs against brute force on small data.

Descriptions built here are made up for the tests.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.functions import fold
from marquee.plans import graph, models
from marquee.plans.workspace import catalog_for
from tests.conftest import data_dir
from tests.test_functions_and_reports import Tables, _movie


@pytest.fixture(scope="module")
def small_catalog(spark):
    return catalog_for(spark, data_dir("sf0.001"))


def _cast_sets(t):
    by_movie = defaultdict(set)
    for r in t.table("movie_cast").collect():
        by_movie[r.movie_id].add(r.person_id)
    return by_movie


def test_components_match_union_find(small_catalog):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for people in _cast_sets(small_catalog).values():
        people = sorted(people)
        for p in people:
            find(p)
        for p in people[1:]:
            a, b = find(people[0]), find(p)
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.person_id: (r.component, r.size) for r in graph.collaboration_components(small_catalog).collect()}
    assert got == want


def test_separation_matches_breadth_first_search(small_catalog):
    movies = _cast_sets(small_catalog)
    person_movies = defaultdict(set)
    for m, people in movies.items():
        for p in people:
            person_movies[p].add(m)
    source = min(person_movies)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        p = queue.popleft()
        for m in person_movies[p]:
            for q in movies[m]:
                if q not in dist:
                    dist[q] = dist[p] + 1
                    queue.append(q)
    via = {source: 0}
    for q, d in dist.items():
        if d > 0:
            via[q] = sum(1 for m in person_movies[q] if any(dist.get(o) == d - 1 for o in movies[m]))
    got = {r.person_id: (r.distance, r.movies_via) for r in graph.separation_degrees(small_catalog, source).collect()}
    assert got == {p: (d, via[p]) for p, d in dist.items()}
    assert graph.separation_degrees(small_catalog, "nobody").count() == 0


def test_person_rank_matches_power_iteration(small_catalog):
    weights = defaultdict(float)
    for people in _cast_sets(small_catalog).values():
        for a, b in itertools.combinations(sorted(people), 2):
            weights[(a, b)] += 1
            weights[(b, a)] += 1
    nodes = sorted({a for a, _ in weights})
    index = {p: i for i, p in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), v in weights.items():
        w[index[b], index[a]] = v
    w = w / w.sum(axis=0)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * w @ r
    got = {row.person_id: row.score for row in graph.person_rank(small_catalog).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-8)
    assert max(abs(got[p] - r[index[p]]) for p in nodes) < 1e-8


def _jaccard_pairs(texts, threshold):
    def grams(t):
        w = [x for x in re.findall(r"\w+", t.lower()) if 3 <= len(x) <= 84]
        return {" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))}
    g = {m: grams(t) for m, t in texts.items()}
    return {(a, b) for a, b in itertools.combinations(sorted(g), 2)
            if len(g[a] & g[b]) / len(g[a] | g[b]) >= threshold}


def test_near_duplicates_group_copies(spark):
    base = ("river journey brings sister mother home across winter mountains while stranger king "
            "waits near island city before night falls over quiet harbour lights and old towers")
    other = "ghost heist planned carefully inside museum vault during festival crowd chaos tonight again"
    texts = {"m1": base, "m2": base, "m3": base + " finally", "m4": other, "m5": other.upper(),
             "m6": "completely different words about desert racing cars speed engines dust"}
    t = Tables(spark, movie_data=[_movie(m) for m in texts], movie_description=list(texts.items()))
    got = {r.movie_id: r.copy_of for r in models.near_duplicate_descriptions(t).collect()}
    assert got == {"m2": "m1", "m3": "m1", "m5": "m4"}
    linked = {(min(a, b), max(a, b)) for a, b in got.items()}
    assert linked <= _jaccard_pairs(texts, 0.8) | {("m1", "m3")}


def test_texts_on_one_template_are_no_copies(spark):
    template = " ".join(f"shared{i}" for i in range(36))
    texts = {f"m{i:03}": f"{template} " + " ".join(f"own{i}x{j}" for j in range(9)) for i in range(400)}
    texts["m900"] = texts["m007"] + " finally"
    texts |= {"w1": "...", "w2": "is it", "w3": "??"}
    t = Tables(spark, movie_description=list(texts.items()))
    got = [tuple(r) for r in models.near_duplicate_descriptions(t).collect()]
    assert got == [("m900", "m007", pytest.approx(43 / 44))]


def test_rating_model_finds_a_signal_and_takes_many_genres(spark):
    ratings = {f"m{i}": round(6.1 + (i * 37 % 39) / 10, 1) for i in range(1200)}
    t = Tables(spark, movie_data=[_movie(m, f"genre {i % 40}", rating=r, length=int(r * 20))
                                  for i, (m, r) in enumerate(ratings.items())])
    scored = models.predict_rating(t).withColumn("trained", models.training_half("movie_id"))
    rows = scored.where(~F.col("trained")).collect()
    mean = sum(ratings.values()) / len(ratings)
    error = sum(abs(r.predicted_rating - ratings[r.movie_id]) for r in rows)
    assert error < 0.5 * sum(abs(mean - ratings[r.movie_id]) for r in rows)


def test_genre_and_win_models_find_a_signal(spark):
    genres = ["Drama"] * 5 + ["Comedy"] * 3 + ["Horror"] * 2 + ["Western"]
    of = {f"m{i}": genres[i % len(genres)] for i in range(1100)}
    t = Tables(spark, movie_data=[_movie(m, g) for m, g in of.items()], movie_description=list(of.items()),
               awards=[(0, "A", "Best Film", "Winner"), (1, "B", "Best Film", "Nominee"), (2, "B", "Best Cast", "Nominee")],
               movies_awards=[(m, i % 3) for i, m in enumerate(of)])
    unseen = {r.movie_id for r in t.table("movie_data").where(~models.training_half("movie_id")).collect()}
    rows = [r for r in models.predict_genre(t).collect() if r.movie_id in unseen]
    wrong = sum(r.predicted_genre != of[r.movie_id].lower() for r in rows)
    assert wrong < 0.5 * sum(of[m] != "Drama" for m in unseen)
    links = [r for r in models.predict_award_win(t).collect() if r.movie_id in unseen]
    loss = -np.mean([np.log(r.p_win if r.award_id == 0 else 1 - r.p_win) for r in links])
    share = np.mean([r.award_id == 0 for r in links])
    assert loss < -0.5 * (share * np.log(share) + (1 - share) * np.log(1 - share))


def test_models_score_every_row(small_catalog):
    movies = small_catalog.table("movie_data").count()
    genres = {r.g for r in small_catalog.table("movie_data").select(fold("genre").alias("g")).collect()}
    g = models.predict_genre(small_catalog)
    assert g.count() == movies and {r.predicted_genre for r in g.collect()} <= genres
    r = models.predict_rating(small_catalog)
    assert r.count() == movies and r.where(F.col("predicted_rating").isNull()).count() == 0
    w = models.predict_award_win(small_catalog)
    assert w.count() == small_catalog.table("movies_awards").count()
    assert w.where((F.col("p_win") < 0) | (F.col("p_win") > 1) | F.col("p_win").isNull()).count() == 0
    topics = models.description_topics(small_catalog)
    described = small_catalog.table("movie_description").where(F.col("description").isNotNull()).count()
    assert topics.count() == described
