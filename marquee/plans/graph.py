"""Co-credit graph of stored movies: groups, distances and influence.

People are linked when both have cast rows in the same movie. Components,
distances and ranks are computed on the person–movie bipartite graph, so no
job materialises the pairs of a movie. Each iteration is a distributed join and
aggregation, checkpointed to the shared checkpoint folder so the plan stays
short and lost work is one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.session import shuffle_partitions, work_dir


def _memberships(t) -> DataFrame:
    return t.table("movie_cast").select("person_id", "movie_id").distinct()


def collaboration_components(t) -> DataFrame:
    """person_id, component (smallest person_id in its group), size.

    Each person is linked to the smallest person of each of their movies,
    which connects the same people as all pairs would.
    """
    people = _memberships(t).checkpoint()
    first = people.groupBy("movie_id").agg(F.min("person_id").alias("b"))
    labels = connected_components(people.join(first, "movie_id").select(F.col("person_id").alias("a"), "b"))
    alone = F.coalesce("component", "person_id")
    labels = (people.select("person_id").distinct()
              .join(labels.withColumnRenamed("node", "person_id"), "person_id", "left")
              .select("person_id", alone.alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("person_id", "component", "size")


def separation_degrees(t, source: str, max_distance: int | None = None) -> DataFrame:
    """Fewest co-credit hops from ``source`` to every reachable person.

    person_id, distance, movies_via (distinct movies linking the person to
    someone one hop closer; 0 for the source). Breadth-first: each round goes
    from the people reached last to their movies, and on to the people in these.
    Every person and every movie is passed once, so all rounds together move
    each cast entry twice, however many rounds there are.
    """
    cast = t.table("movie_cast").select("person_id", "movie_id")
    spark = cast.sparkSession
    work_dir(spark)
    parts = shuffle_partitions(spark)
    # Both stay where they are while the search goes on.
    by_movie = cast.repartition(parts, "movie_id").distinct().persist()
    by_person = by_movie.repartition(parts, "person_id").persist()
    try:
        start = by_person.where(F.col("person_id") == source).select("person_id").distinct()
        reached = [start.select("person_id", F.lit(0).alias("distance"), F.lit(0).cast("bigint").alias("movies_via")).checkpoint()]
        movies = None
        while (max_distance is None or len(reached) <= max_distance) and not reached[-1].isEmpty():
            last = reached[-1].select("person_id")
            # People of one movie are at most a hop apart: only the round before
            # can have been to the movies, and only the last one found the people.
            new = by_person.join(last, "person_id").select("movie_id").distinct()
            movies = (new if movies is None else new.join(movies, "movie_id", "left_anti")).checkpoint()
            people = by_movie.join(movies, "movie_id").groupBy("person_id").agg(F.count("*").alias("movies_via"))
            reached.append(people.join(last, "person_id", "left_anti")
                           .select("person_id", F.lit(len(reached)).alias("distance"), "movies_via").checkpoint())
        return reduce(DataFrame.unionByName, reached)
    finally:
        for df in (by_person, by_movie):
            df.unpersist()


def person_rank(t, damping: float = 0.85, tolerance: float = 1e-10, max_iterations: int = 1000,
                checkpoint_every: int = 5) -> DataFrame:
    """PageRank of the weighted co-credit graph: person_id, score (scores sum to 1).

    Edge weight is the number of shared movies; a person passes their score
    to neighbours in proportion to weight. People without edges are left
    out. Iterates until the largest change is below ``tolerance``, and raises
    an error if ``max_iterations`` run out first.

    Scores travel by way of the movies: each person gives every movie an equal
    part per colleague, and gets the sum of each movie less their own part. So
    an iteration moves a row per cast entry, not one per pair of people.
    """
    links = _memberships(t)
    spark = links.sparkSession
    work_dir(spark)
    casts = links.groupBy("movie_id").agg((F.count("*") - 1).alias("others")).where("others > 0")
    links = links.join(casts, "movie_id").checkpoint()
    parts = shuffle_partitions(spark)
    # Both stay where they are while scores move between them.
    by_person, by_movie = (links.select("person_id", "movie_id").repartition(parts, c).persist() for c in ("person_id", "movie_id"))
    people = links.groupBy("person_id").agg(F.count("*").alias("movies"), F.sum("others").alias("colleagues")).checkpoint()
    n = people.count()
    ranks = people.withColumn("score", F.lit(1.0 / n if n else 0.0))
    held = None
    try:
        for i in range(max_iterations if n else 0):
            given = ranks.select("person_id", (F.col("score") / F.col("colleagues")).alias("part"))
            sums = by_person.join(given, "person_id").groupBy("movie_id").agg(F.sum("part").alias("sum"))
            incoming = by_movie.join(sums, "movie_id").groupBy("person_id").agg(F.sum("sum").alias("_in"))
            gained = F.col("_in") - F.col("movies") * F.col("score") / F.col("colleagues")
            new = ranks.join(incoming, "person_id").select(
                "person_id", "movies", "colleagues", "score", (F.lit((1.0 - damping) / n) + F.lit(damping) * gained).alias("_new"))
            new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.persist()
            change = new.agg(F.max(F.abs(F.col("_new") - F.col("score")))).first()[0]
            if held is not None:
                held.unpersist()
            held = new
            ranks = new.select("person_id", "movies", "colleagues", F.col("_new").alias("score"))
            if change < tolerance:
                return ranks.select("person_id", "score").checkpoint()
    finally:
        for df in (by_person, by_movie):
            df.unpersist()
    if n:
        raise RuntimeError(f"ranks did not settle within {max_iterations} iterations")
    return ranks.select("person_id", "score")
