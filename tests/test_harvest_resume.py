"""A harvest that stopped between two writes ends as if it had run once."""

from pyspark.sql import functions as F

from coursefold.plans import harvest_resume as H
from coursefold.plans.harvest import harvest_catalog
from coursefold.schemas import CATALOG_COLUMNS
from coursefold.session import scratch_location
from coursefold.sources.tables import TableSet, append_table
from tests.compare import spark_rows
from tests.conftest import tables


def test_restart_after_stop(spark):
    folder = tables("sf0.001")
    t = TableSet(spark, folder)
    run = t.harvest_runs.agg(F.max("run_id")).first()[0]
    places = [scratch_location(spark, name) for name in ("catalog", "commit_log", "run_status")]
    append_table(t.catalog, places[0])
    kept = H.run_pages(t, run)
    # a third of the pages was committed; the next third has records, but no entry in the log
    third = F.pmod(F.xxhash64("feed", "page_id"), F.lit(3))
    H.commit_pages(spark, kept.filter(third == 0), t.harvest_runs, places[0], places[1])
    append_table(H.records_of(kept.filter(third == 1), t.harvest_runs)
                 .withColumn("rate", F.lit(None).cast("double")).select(*CATALOG_COLUMNS), places[0])
    clean = harvest_catalog(spark, folder, run)
    expected = spark_rows(clean, clean.columns)
    for _ in range(2):
        got = H.harvest_restart_after_stop(spark, folder, run, *places)
        assert spark_rows(got, clean.columns) == expected
    stored = spark.read.parquet(places[0])
    assert stored.count() == t.catalog.count() + sum(expected.values())


def test_resume_without_a_log(spark):
    got = H.harvest_restart_after_stop(spark, tables("odd"))
    assert got.count() == got.select("_id").distinct().count() > 0
