"""Export of the catalog and the neighbour lists as documents of the web service's store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from coursefold.operators.lookup import WELL_FORMED_ID
from coursefold.schemas import CATALOG_COLUMNS
from coursefold.session import scratch_location
from coursefold.sources.tables import TableSet, append_table

COURSES, SIMILAR = "courses", "similarCourses"


def _finite(number: Column) -> Column:
    return F.when(~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)


def _utc_date(time: Column, spark: SparkSession) -> Column:
    """``{"$date": ...}`` in UTC with three decimals, whatever the session's time zone."""
    utc = F.to_utc_timestamp(time, spark.conf.get("spark.sql.session.timeZone"))
    return F.when(time.isNotNull(), F.struct(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("$date")))


def course_documents(catalog: DataFrame) -> DataFrame:
    """``(_id, document)``: every record as JSON, its id an object id where it can be one."""
    def document(key: Column) -> Column:
        special = {"_id": key, "rate": _finite(F.col("rate")),
                   "last_updated": _utc_date(F.col("last_updated"), catalog.sparkSession)}
        return F.to_json(F.struct(*(special.get(c, F.col(c)).alias(c) for c in CATALOG_COLUMNS)))

    is_object_id = F.regexp_like("_id", F.lit(WELL_FORMED_ID))
    return catalog.select("_id", F.when(is_object_id, document(F.struct(F.col("_id").alias("$oid"))))
                          .otherwise(document(F.col("_id"))).alias("document"))


def neighbour_documents(neighbours: DataFrame) -> DataFrame:
    """``(_id, document)``: every stored list as JSON under its item's id, a string; null is ``[]``."""
    kind = neighbours.schema["similar_courses"].dataType
    entries = F.transform("similar_courses", lambda n: F.when(n.isNotNull(), F.struct(
        n["title"].alias("title"), n["link"].alias("link"), _finite(n["score"]).alias("score"))))
    lists = F.coalesce(entries, F.array().cast(kind)).alias("similar_courses")
    return neighbours.select("_id", F.to_json(F.struct("_id", lists)).alias("document"))


def export_store_documents(spark: SparkSession, tables: str, courses_location: str | None = None,
                           similar_location: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Write both collections, each to its own location, and return their documents.

    ``fmt`` and ``options`` go to Spark's writer as they are, so any installed store connector
    can take the documents. A write error fails the job.
    """
    t = TableSet(spark, tables)
    made = []
    for name, documents, location in ((COURSES, course_documents(t.catalog), courses_location),
                                      (SIMILAR, neighbour_documents(t.neighbours_current), similar_location)):
        append_table(documents, location or scratch_location(spark, name), fmt, **options)
        made.append(documents.select(F.lit(name).alias("collection"), "_id", "document"))
    return made[0].unionByName(made[1])
