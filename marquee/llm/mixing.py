"""Mix documents of several sources to target weights.

Weighted fair queueing: the documents of a source form a queue in shuffled
order. A document's finish time is the number of words its source has sent
by then, divided by the source's weight. Sorting all queues by finish time
interleaves the sources in proportion to their weights, and cutting the
order where the budget is spent gives the mix. A queue may be sent several
times over; a source whose passes are used up leaves its share to the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
# Documents that one window sorts; queues are cut into about this many.
QUEUE_PIECE = 5_000


def _weight(rank: Column, weights: Sequence[float]) -> Column:
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """One row per source of ``sizes`` (source, size): its weight, its target
    and the finish time at which the budget is spent.

    Sources that reach ``passes`` times their size stop there. Sorted by the
    time at which that happens, the budget runs out before the first source
    that is not used up by then.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_end = Window.orderBy("used_up", F.col("source").isNull(), "source")
    before = by_end.rowsBetween(Window.unboundedPreceding, -1)
    most = F.lit(passes) * F.col("source_size")
    sources = (sizes.groupBy("source")
               .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
               .withColumn("weight", _weight(F.row_number().over(by_name) - 1, weights))
               .withColumn("used_up", most / F.col("weight"))
               .withColumn("budget", F.sum("source_size").over(every) * F.lit(share)))
    left = F.col("budget") - F.coalesce(F.sum(most).over(before), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sources.withColumn("level", left / open_weight)
            .withColumn("level", F.coalesce(F.min(F.when(F.col("level") <= F.col("used_up"), F.struct("used_up", "level")))
                                            .over(every)["level"], F.max("used_up").over(every)))
            .withColumn("target", F.least(F.col("weight") * F.col("level"), most.cast("double")))
            .select("source", "source_size", "documents", "weight", "level", "target"))


def fair_queue(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
               weights: Sequence[float] = (5, 2, 1), share: float = 1.5, passes: int = 2) -> DataFrame:
    """Schedule every document.

    ``weights`` go to the sources in code-point order, null last, and repeat.
    The budget is ``share`` times all words. Returns doc_id, size (words),
    source_size, target (words the source should send), finish_times (one per
    pass in which the document is taken) and taken (words taken over all
    passes). A document is taken when more than half of it fits before the
    cut. Null texts have size 0; a null source is a source of its own. An
    empty table gives an empty result. Rows that share an id are separate
    documents. The shuffle depends on the ids alone, so reruns agree.
    """
    work_dir(docs.sparkSession)
    sizes = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(doc_id), F.lit("queue order")).alias("place")).checkpoint()
    targets = source_targets(sizes, weights, share, passes).checkpoint()

    # A queue is cut into pieces by place, so that a source holding most of
    # the rows is summed by many tasks: first whole pieces, then inside each.
    pieces = F.ceil(F.col("documents") / QUEUE_PIECE)
    share_of_range = (F.col("place") / F.lit(2.0 ** 64) + F.lit(0.5))
    queued = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
              .select("doc_id", "d.source", "size", "place", "source_size", "weight", "level", "target",
                      F.floor(share_of_range * pieces).alias("piece")))
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (queued.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
               .select(F.col("source").alias("of"), F.col("piece").alias("at"),
                       F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)).alias("sent_before")))
    inside = Window.partitionBy("source", "piece").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    sent = F.col("sent_before") + F.col("sent_in_piece")
    finish_times = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(passes - 1)),
                    lambda n: (n * F.col("source_size") + sent) / F.col("weight")),
        lambda time: time - F.col("size") / F.col("weight") / 2 <= F.col("level"))
    return (queued.withColumn("sent_in_piece", F.sum("size").over(inside))
            .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at")))
            .withColumn("finish_times", F.when(F.col("size") > 0, finish_times).otherwise(F.array().cast("array<double>")))
            .select("doc_id", "size", "source_size", "target", "finish_times",
                    (F.size("finish_times") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` that fair_queue takes, in order of
    finish time, repeated rows included, with the columns of ``docs``.

    Documents without words are never taken.
    """
    times = (fair_queue(docs, doc_id=doc_id, **options).filter("taken > 0").distinct()
             .select(F.col("doc_id").alias("id"), F.explode("finish_times").alias("time")))
    row = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("key"))
    return row.join(times, F.col("key") == F.col("id")).orderBy("time", "id").select("row.*")
