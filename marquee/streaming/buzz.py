"""Daily article views and search interest of films in their run-up to release.

Two file streams feed one table.  Each has its own progress; both keep the
arrived rows that lie in some film's run-up, and recompute the days a batch
touches from everything that has arrived in either.  So the table never depends
on which stream runs ahead, on batching, or on rows that arrive twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import tables
from marquee.sources.versions import VersionedTable

BUZZ_SCHEMA = "listing_id bigint, day date, days_to_release int, views bigint, interest double"


def run_up_rows(points: DataFrame, films: DataFrame, days: int) -> DataFrame:
    """Rows of ``points`` whose film and day lie in the run-up of some film."""
    windows = films.select(F.col("tconst").alias("film"), "release_date").distinct()
    inside = (F.col("tconst") == F.col("film")) & F.col("day").between(F.date_sub("release_date", days), F.col("release_date"))
    return points.join(windows, inside, "left_semi")


def daily_buzz(touched: DataFrame, films: DataFrame, views: DataFrame, interest: DataFrame, days: int) -> DataFrame:
    """Buzz of the films and days in ``touched`` (``tconst``, ``day``) from all distinct rows of both kinds."""
    first, last = touched.agg(F.min("day"), F.max("day")).first()
    near = lambda rows: rows.where(F.col("day").between(F.lit(first), F.lit(last))).join(touched, ["tconst", "day"], "left_semi")
    of_views = near(views).groupBy("tconst", "day").agg(F.max("views").alias("views"))
    of_interest = near(interest).groupBy("tconst", "day").agg(F.avg("interest").alias("interest"))
    ahead = F.date_diff("release_date", "day")
    return (touched.join(films, "tconst").withColumn("days_to_release", ahead).where(F.col("days_to_release").between(0, days))
            .join(of_views, ["tconst", "day"], "left").join(of_interest, ["tconst", "day"], "left")
            .where("views is not null or interest is not null")
            .select("listing_id", "day", "days_to_release", "views", "interest"))


def run_release_buzz(spark: SparkSession, sources: Mapping[str, str], films: DataFrame, root: str,
                     max_files: int | None = None, days: int = 30) -> DataFrame:
    """Take in all that is new in ``sources`` and return the buzz table.

    ``sources`` maps ``pageviews`` and ``search_interest``, or one of them, to
    the paths of their streams; ``films`` has ``listing_id``, ``tconst`` and
    ``release_date``.  Progress, arrived rows and the table are kept under
    ``root``.  A film listed later has no days that arrived before.
    """
    films = films.where("tconst is not null and release_date is not null").select("listing_id", "tconst", "release_date")
    arrived = {}
    for name in ("pageviews", "search_interest"):
        schema = tables.schema_of(name)
        arrived[name] = VersionedTable(spark, f"{root}/{name}", schema, schema.names)
    buzz = VersionedTable(spark, f"{root}/buzz", BUZZ_SCHEMA, ["listing_id", "day"])
    turn = Lock()

    def start(name: str, path: str):
        def step(batch: DataFrame, epoch: int) -> None:
            rows = run_up_rows(batch, films, days)
            with turn:
                arrived[name].append(rows.distinct(), name, epoch)
                if buzz.manifest()["progress"].get(name, -1) < epoch:
                    touched = rows.select("tconst", "day").distinct()
                    buzz.append(daily_buzz(touched, films, arrived["pageviews"].read(), arrived["search_interest"].read(), days),
                                name, epoch)

        reader = spark.readStream.schema(arrived[name].schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return (reader.parquet(path).writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/_checkpoint/{name}")
                .trigger(availableNow=True).start())

    for query in [start(name, path) for name, path in sources.items()]:
        query.awaitTermination()
    return buzz.read()
