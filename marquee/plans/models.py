"""Models over the stored catalogue: genre, rating and award-win predictions,
description topics, and near-copy descriptions.

Training and scoring run as Spark ML pipelines (distributed aggregation of
gradients and statistics), with the searchable words of titles and
descriptions as count features. Every model trains on a fixed half of the
movies, chosen by a hash of movie_id, and scores every row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (
    CountVectorizerModel,
    FeatureHasher,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import fold, words
from marquee.plans.analytics import award_counts_per_movie
from marquee.session import work_dir

UNKNOWN = "(unknown)"
HASHED_FEATURES = 1 << 16


def training_half(movie_id: Column | str) -> Column:
    """True for the fixed half of movies models train on (hash of movie_id)."""
    c = F.col(movie_id) if isinstance(movie_id, str) else movie_id
    return F.pmod(F.xxhash64(c), F.lit(2)) == 0


def _word_list(c: str) -> Column:
    """All searchable words of a text in order, never null."""
    return F.coalesce(words(c, distinct=False), F.array().cast("array<string>"))


def _movies_with_text(t) -> DataFrame:
    d = t.table("movie_description").select("movie_id", "description")
    m = t.table("movie_data").join(d, "movie_id", "left")
    return m.withColumn("words", F.coalesce(words(F.concat_ws(" ", "title", "description"), distinct=False),
                                            F.array().cast("array<string>")))


def _genres_by_words(texts: DataFrame, train: DataFrame, movies: DataFrame, prior_words: float = 1_000.0) -> DataFrame:
    """movie_id and guess for ``movies``, by naive Bayes over all words of ``train``.

    ``texts`` has one row per movie: movie_id and its words, repeated ones included.

    A word speaks for a genre by how much more often it occurs there than in
    all genres; each genre counts as having ``prior_words`` words of average
    text besides its own, so that few occurrences say little.
    """
    word = F.explode("words").alias("word")
    there = texts.join(train, "movie_id").select("label", word).groupBy("word", "label").agg(F.count("*").alias("there"))
    everywhere = there.groupBy("word").agg(F.sum("there").alias("everywhere")).checkpoint()
    total = everywhere.agg(F.sum("everywhere")).first()[0] or 0
    # One row per genre, so a single array of them fits every task.
    genres = (train.groupBy("label").agg(F.count("*").alias("movies"))
              .join(there.groupBy("label").agg(F.sum("there").alias("words")), "label", "left")
              .select("label", F.log("movies").alias("start"),
                      F.log(prior_words / (F.coalesce("words", F.lit(0)) + prior_words)).alias("each"))
              .agg(F.collect_list(F.struct("label", "start", "each")).alias("genres")))
    uses = texts.join(movies.select("movie_id"), "movie_id", "left_semi").select("movie_id", word)
    known = uses.join(everywhere.select("word"), "word", "left_semi").groupBy("movie_id").agg(F.count("*").alias("size"))
    starts = (movies.select("movie_id").join(known, "movie_id", "left").join(F.broadcast(genres))
              .select("movie_id", "size", F.inline("genres"))
              .select("movie_id", "label", (F.col("start") + F.coalesce("size", F.lit(0)) * F.col("each")).alias("points")))
    weight = F.log1p(F.col("there") * total / (prior_words * F.col("everywhere")))
    spoken = (uses.join(there.join(everywhere, "word").select("word", "label", weight.alias("weight")), "word")
              .select("movie_id", "label", F.col("weight").alias("points")))
    return (starts.unionByName(spoken).groupBy("movie_id", "label").agg(F.sum("points").alias("points"))
            .groupBy("movie_id").agg(F.max_by("label", F.struct("points", "label")).alias("guess")))


def predict_genre(t) -> DataFrame:
    """movie_id, predicted_genre (a folded genre seen in training) for every stored movie.

    Naive Bayes over every word of titles and descriptions, however rare. A
    quarter of the training half is held back to judge it: where the words do no
    better there than the most common genre, that genre is the prediction. It is
    null where no movie of the training half has a genre.
    """
    work_dir(t.table("movie_data").sparkSession)
    m = _movies_with_text(t).withColumn("label", fold("genre"))
    # Not counted per movie: that would keep nearly every word of a task in memory.
    texts = m.select("movie_id", "words").checkpoint()
    train = m.where(training_half("movie_id") & F.col("label").isNotNull()).select("movie_id", "label").checkpoint()
    held_back = F.pmod(F.xxhash64("movie_id", F.lit("judge")), F.lit(4)) == 0
    usual = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    usual = F.lit(usual and usual.label).cast("string")
    judged = train.where(held_back)
    gain = _genres_by_words(texts, train.where(~held_back), judged).join(judged, "movie_id").agg(
        F.sum((F.col("guess") == F.col("label")).cast("int") - (F.col("label") == usual).cast("int"))).first()[0]
    if not gain or gain < 0:
        return m.select("movie_id", usual.alias("predicted_genre"))
    return _genres_by_words(texts, train, m).withColumnRenamed("guess", "predicted_genre")


def predict_rating(t) -> DataFrame:
    """movie_id, predicted_rating for every stored movie.

    Gradient-boosted trees on genre, year, length, award links and wins move
    away from the training median. A quarter of the training half is held back
    to judge them: where the trees do no better there than the median, the
    median is the prediction.
    """
    counts = award_counts_per_movie(t).select("movie_id", "links", "wins")
    numbers = ["year", "length", "links", "wins"]
    m = (t.table("movie_data").join(counts, "movie_id", "left")
         .select("movie_id", F.col("rating").cast("double").alias("label"),
                 F.coalesce(fold("genre"), F.lit(UNKNOWN)).alias("genre_f"),
                 *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numbers]))
    train = m.where(training_half("movie_id") & F.col("label").isNotNull())
    median = train.agg(F.percentile_approx("label", 0.5, 10_000)).first()[0]
    if median is None:
        return m.select("movie_id", F.lit(0.0).alias("predicted_rating"))
    train = train.withColumn("residual", F.col("label") - F.lit(median))
    held_back = F.pmod(F.xxhash64("movie_id", F.lit("judge")), F.lit(4)) == 0
    if train.where(~held_back).isEmpty():
        return m.select("movie_id", F.lit(median).alias("predicted_rating"))
    stages = [
        StringIndexer(inputCol="genre_f", outputCol="genre_i", handleInvalid="keep"),
        OneHotEncoder(inputCol="genre_i", outputCol="genre_v", handleInvalid="keep"),
        VectorAssembler(inputCols=["genre_v", *numbers], outputCol="features"),
        GBTRegressor(labelCol="residual", maxIter=10, maxDepth=4, stepSize=0.3, minInstancesPerNode=20, seed=7),
    ]
    model = Pipeline(stages=stages).fit(train.where(~held_back))
    gain = model.transform(train.where(held_back)).agg(
        F.avg(F.abs("residual") - F.abs(F.col("residual") - F.col("prediction")))).first()[0]
    shift = F.col("prediction") if gain is not None and gain > 0 else F.lit(0.0)
    return model.transform(m).select("movie_id", (F.lit(median) + shift).alias("predicted_rating"))


def predict_award_win(t) -> DataFrame:
    """movie_id, award_id, p_win: probability that each award link is a win.

    Regularised logistic regression on the folded event and award name and
    the linked movie's genre, year and rating. Names are hashed into a fixed
    number of features, so any number of them can occur. The outcome itself
    is the label, never a feature.
    """
    awards = t.table("awards").select("award_id", fold("event_name").alias("event"),
                                      fold("award").alias("award_name"), fold("outcome").alias("outcome_f"))
    movies = t.table("movie_data").select("movie_id", fold("genre").alias("genre"), F.col("year").cast("string").alias("year"),
                                          (F.col("rating").cast("double") - 6).alias("rating"))
    names = ["event", "award_name", "genre", "year"]
    links = (t.table("movies_awards").join(awards, "award_id").join(movies, "movie_id", "left")
             .select("movie_id", "award_id",
                     F.coalesce(F.col("outcome_f") == "winner", F.lit(False)).cast("double").alias("label"),
                     *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in names],
                     F.coalesce("rating", F.lit(0.0)).alias("rating")))
    stages = [FeatureHasher(inputCols=[*names, "rating"], outputCol="features", numFeatures=HASHED_FEATURES),
              LogisticRegression(regParam=0.05, maxIter=50)]
    model = Pipeline(stages=stages).fit(links.where(training_half("movie_id")))
    return model.transform(links).select("movie_id", "award_id", vector_to_array("probability")[1].alias("p_win"))


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(HASHED_FEATURES)).cast("int")


def description_topics(t, k: int = 8, top_words: int = 8) -> DataFrame:
    """movie_id, topic, topic_weight, topic_words: LDA topics of stored descriptions.

    Every searchable word counts. Words are hashed into a fixed number of
    features, which bounds the model; the most frequent word of a feature
    names it.
    """
    d = (t.table("movie_description").where(F.col("description").isNotNull())
         .select("movie_id", _word_list("description").alias("words")))
    d = d.withColumn("slots", F.transform("words", lambda w: _slot(w).cast("string")))
    slots = [str(n) for n in range(HASHED_FEATURES)]
    counted = CountVectorizerModel.from_vocabulary(slots, inputCol="slots", outputCol="features").transform(d)
    lda = LDA(k=k, maxIter=20, optimizer="online", seed=11).fit(counted)
    # At most k x top_words rows.
    terms = lda.describeTopics(top_words).select("topic", F.posexplode("termIndices").alias("rank", "term"))
    named = (d.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
             .withColumn("term", _slot(F.col("word")))
             .groupBy("term").agg(F.max_by("word", F.struct("uses", "word")).alias("word")))
    topics = (terms.join(named, "term").groupBy("topic")
              .agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("w"))
              .select("topic", F.transform("w", lambda x: x["word"]).alias("topic_words")))
    dist = lda.transform(counted).select("movie_id", vector_to_array("topicDistribution").alias("p"))
    best = dist.select("movie_id", F.array_max("p").alias("topic_weight"), "p")
    best = best.select("movie_id", "topic_weight",
                       (F.array_position("p", F.col("topic_weight")) - 1).cast("int").alias("topic"))
    return best.join(F.broadcast(topics), "topic", "left").select("movie_id", "topic", "topic_weight", "topic_words")


# --------------------------------------------------------------------------
# Near-copy descriptions
# --------------------------------------------------------------------------

SHINGLE = 3
NEAR_COPY = 0.8


def near_duplicate_descriptions(t, threshold: float = NEAR_COPY) -> DataFrame:
    """movie_id, copy_of, similarity: pairs of stored movies whose descriptions
    are near copies, with the Jaccard similarity of their sets of word triples.

    Movies with equal sets each give one row that names the smallest of them,
    which then stands for all in the pairs of different texts. Two sets as
    similar as ``threshold`` must share one of their rarest triples, so only
    texts that meet there are compared, and wording that many texts have in
    common brings none together. Descriptions without a searchable word are
    nobody's copy.
    """
    work_dir(t.table("movie_description").sparkSession)
    d = (t.table("movie_description").where(F.col("description").isNotNull())
         .select("movie_id", _word_list("description").alias("w")).where(F.size("w") > 0))
    triples = F.when(F.size("w") >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size("w") - SHINGLE), lambda i: F.xxhash64(F.concat_ws(" ", F.slice("w", i + 1, SHINGLE)))
    )).otherwise(F.array(F.xxhash64(F.concat_ws(" ", "w"))))
    sets = d.select("movie_id", F.array_sort(F.array_distinct(triples)).alias("g"))
    texts = sets.groupBy("g").agg(F.min("movie_id").alias("rep")).checkpoint()
    copies = (sets.join(texts, "g").where(F.col("movie_id") != F.col("rep"))
              .select("movie_id", F.col("rep").alias("copy_of"), F.lit(1.0).alias("similarity")))

    grams = texts.select("rep", F.explode("g").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"))
    rarest_first = grams.join(counts, "gram").groupBy("rep").agg(
        F.array_sort(F.collect_list(F.struct("texts", "gram"))).alias("o"))
    n = F.size("o")
    needed = F.ceil(n * F.lit(threshold) - F.lit(1e-9)).cast("int")
    rare = (rarest_first.select("rep", n.alias("n"), F.explode(F.slice("o", F.lit(1), n - needed + 1)).alias("r"))
            .where("r.texts > 1").select("rep", "n", "r.gram"))
    a, b = rare.alias("a"), rare.alias("b")
    near_size = F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * F.lit(threshold)
    met = (a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.rep") < F.col("b.rep")) & near_size)
           .select(F.col("a.rep").alias("copy_of"), F.col("b.rep").alias("movie_id")).distinct())
    shared = F.size(F.array_intersect("ga", "gb"))
    pairs = (met.join(texts.select(F.col("rep").alias("copy_of"), F.col("g").alias("ga")), "copy_of")
             .join(texts.select(F.col("rep").alias("movie_id"), F.col("g").alias("gb")), "movie_id")
             .select("movie_id", "copy_of", (shared / (F.size("ga") + F.size("gb") - shared)).alias("similarity"))
             .where(F.col("similarity") >= threshold))
    return copies.unionByName(pairs)
