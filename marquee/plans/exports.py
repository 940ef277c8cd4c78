"""Loading of budget listing exports whose layouts differ and whose records may be damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import output_dir
from marquee.sources import io, tables
from marquee.sources.exports import read_exports

# Names that some exports give to columns of the listing.
LISTING_NAMES = {"movie_title": "title", "budget": "production_budget"}


def load_listing_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All records of the export files in ``folder``, typed, with damaged ones set aside.

    With an output folder, writes ``loaded_listings``, ``quarantined_listings``
    (source file, raw text and reason) and ``listing_exports_report``, which
    counts the records of every file.
    """
    schema = tables.schema_of("film_listings")
    records = io.cut_lineage(read_exports(spark, folder, schema, "listing_id", LISTING_NAMES))
    out = output_dir(spark, out_dir)
    if out:
        loaded = F.col("status") == "loaded"
        io.write_table(records.where(loaded).select(*schema.names), f"{out}/loaded_listings")
        io.write_table(records.where(~loaded).select("listing_id", "source_file", "raw_record", "reason"), f"{out}/quarantined_listings")
        io.write_table(records.groupBy("source_file").agg(
            F.count("*").alias("records"), F.count_if(loaded).alias("loaded"), F.count_if(~loaded).alias("quarantined")),
            f"{out}/listing_exports_report")
    return records.select(*schema.names, "status", "reason")
