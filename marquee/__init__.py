"""marquee: film box-office analytics as Spark DataFrame jobs.

The package turns raw film tables (budget listings, stored detail pages, title
catalog dumps, credits, reviews, search interest and article edits) into typed,
linked and scored tables.  Every operator takes and returns DataFrames; the
``plans`` package composes them into the named jobs a data team runs.
"""

__version__ = "0.1.0"
