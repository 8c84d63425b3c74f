"""Decode the JSON texts that the movie service sends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions import age_from_birth_date
from marquee.sources.raw import RAW_SCHEMAS

# The column that holds the decoded results of each raw table.
RESULT_COLUMNS = {
    "listing_pages": "listing",
    "movie_details": "movie",
    "credit_lists": "credits",
    "award_pages": "awards",
    "person_details": "person",
}


def decode_responses(responses: DataFrame, unreadable_folder: str) -> DataFrame:
    """Typed responses from table_name, response_key, fetched_at, landed_at and body.

    Each row keeps its first four columns. Its results stand in the column of
    its kind (listing, movie, credits, awards, person); award pages also have
    award_count and next. ``unreadable`` marks bodies that are null or not
    complete JSON: their decoded columns are null, and the rows are added to
    ``unreadable_folder`` as received. Results of another shape than expected,
    like the empty list sent for a movie without credits, are null. Unknown
    fields and the order of fields do not matter.
    """
    json = F.try_parse_json("body")
    responses.where(json.isNull()).write.mode("append").parquet(unreadable_folder)

    def of(table: str, path: str, kind: str) -> Column:
        return F.when(F.col("table_name") == table, F.try_variant_get("json", path, kind))

    results = {name: of(table, "$.results", StructType.fromDDL(RAW_SCHEMAS[table])["results"].dataType.simpleString())
               .alias(name) for table, name in RESULT_COLUMNS.items()}
    return responses.withColumn("json", json).select(
        "table_name", "response_key", "fetched_at", "landed_at",
        results["listing"], results["movie"], results["credits"], results["awards"],
        of("award_pages", "$.count", "int").alias("award_count"), of("award_pages", "$.next", "string").alias("next"),
        results["person"], F.col("json").isNull().alias("unreadable"))


# Fields whose values can get lost, with the type of their column.
LOSABLE = {
    "movie_details": {"year": "int", "movie_length": "int", "rating": "double", "gen": "array<struct<genre:string>>"},
    "person_details": {"birth_date": "string"},
}
KINDS = {"movie_details": "movie", "person_details": "person"}


def lost_values(responses: DataFrame) -> DataFrame:
    """Values that the service sent but that decoding turns into nulls.

    From the same rows as ``decode_responses``: kind (movie or person), id,
    fetched_at, field and sent, one row per lost value of a fetch. A value is
    lost if its column's type can't hold it; a number sent as text isn't. A
    birth date is lost if it is longer than one character and gives no age.
    """
    json = F.try_parse_json("body")
    checks = []
    for table, fields in LOSABLE.items():
        for field, kind in fields.items():
            path = f"$.results.{field}"
            sent, kept = F.try_variant_get("json", path, "string"), F.try_variant_get("json", path, kind)
            lost = kept.isNull()
            if field == "birth_date":
                lost = (F.char_length(sent) > 1) & age_from_birth_date(sent).isNull()
            checks.append(F.when((F.col("table_name") == table) & sent.isNotNull() & lost,
                                 F.struct(F.lit(KINDS[table]).alias("kind"), F.lit(field).alias("field"), sent.alias("sent"))))
    found = responses.where(F.col("table_name").isin(*LOSABLE)).withColumn("json", json).select(
        "response_key", "fetched_at", F.explode(F.array_compact(F.array(*checks))).alias("lost"))
    return found.select("lost.kind", F.col("response_key").alias("id"), "fetched_at", "lost.field", "lost.sent").distinct()
