"""Find secrets in texts, and tell live-looking ones from copied examples.

Candidates are matched by pattern. Their fingerprints are then counted over
the whole corpus: a value that several owners carry is a widely copied
example, and a value that one owner alone carries looks live. Opaque strings
without a telling keyword count as secrets unless they are widely copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import work_dir

# kind: (pattern, group that holds the value, least length of the value).
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Strings of random look: long, with capitals, small letters and digits.
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}"
KINDS = [*PATTERNS, "opaque"]


def _spans(text: Column, kind: str) -> Column:
    """Array of (start, rank, end, value) of the kind's matches, in code points.

    Splitting at the pattern gives the lengths of what lies between matches,
    and so their positions.
    """
    pattern, group, least = PATTERNS.get(kind, (OPAQUE, 0, 32))
    rank = F.lit(KINDS.index(kind))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    pieces = F.arrays_zip(between.alias("gap"), matches.alias("match"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(pattern), F.filter(found, lambda s: F.length(s["value"]) >= least)).otherwise(none)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _spread(carriers: DataFrame, owners: str, repositories: str) -> DataFrame:
    """Per value, how many owners and repositories carry it."""
    return (carriers.select("value", "owner", "repository").distinct()
            .groupBy("value", "owner").agg(F.count("*").alias("held"))
            .groupBy("value").agg(F.sum("held").alias(repositories), F.count("*").alias(owners)))


def find_secrets(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 repository: str = "doc_id", owner: str = "source", widely: int = 5) -> DataFrame:
    """One row per document with its secrets.

    ``spans`` is an array of (start, rank, end, owners, repositories), sorted;
    rank is the position in KINDS, and positions count code points with the
    end exclusive. owners and repositories tell how many distinct ones carry
    the same value anywhere in the corpus; a null owner is one owner. Opaque
    strings are left out where another secret overlaps them, and when at least
    ``widely`` owners and as many repositories have them in different texts;
    copies of one text count once there. Documents with null, empty or clean texts have an empty
    array. Rows that share an id each get the secrets of all of them.
    """
    work_dir(docs.sparkSession)
    body = F.col("text")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"))
    suspect = [body.rlike(p) for p in [*(x[0] for x in PATTERNS.values()), OPAQUE]]
    base = F.concat(*[_spans(body, kind) for kind in PATTERNS])
    opaque = F.filter(_spans(body, "opaque"), lambda o: ~F.exists(
        F.col("base"), lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    found = (rows.filter(suspect[0] | suspect[1] | suspect[2] | suspect[3])
             .withColumn("base", base)
             .select("doc_id", "repository", F.coalesce("owner", F.lit("")).alias("owner"), F.xxhash64("text").alias("body"),
                     F.explode(F.concat("base", opaque)).alias("span"))
             .select("doc_id", "repository", "owner", "body", "span.start", "span.rank", "span.end",
                     F.sha2("span.value", 256).alias("value"))
             .checkpoint())
    texts = (found.groupBy("value", "body").agg(F.min(F.struct("owner", "repository")).alias("one"))
             .select("value", "one.owner", "one.repository"))
    spread = _spread(found, "owners", "repositories").join(_spread(texts, "text_owners", "text_repositories"), "value")
    secrets = (found.join(spread, "value")
               .filter((F.col("rank") < len(PATTERNS)) | (F.least("text_owners", "text_repositories") < widely))
               .groupBy(F.col("doc_id").alias("of"))
               .agg(F.array_sort(F.collect_set(F.struct("start", "rank", "end", "owners", "repositories"))).alias("spans")))
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,owners:bigint,repositories:bigint>>")
    return (docs.select(F.col(doc_id).alias("doc_id")).join(secrets, F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", F.coalesce("spans", nothing).alias("spans")))


def _count(rank: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")


def secret_report(found: DataFrame) -> DataFrame:
    """Counts and listings of find_secrets: n_<kind> per pattern kind, the
    digest of the pattern matches as kind:start:end, and all spans."""
    base = F.filter("spans", lambda s: s["rank"] < len(PATTERNS))
    counts = [_count(rank).alias(f"n_{kind}") for rank, kind in enumerate(PATTERNS)]
    live = F.size(F.filter("spans", lambda s: s["owners"] == 1)).cast("long")
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"), live.alias("n_single_owner"))
