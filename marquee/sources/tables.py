"""Raw input tables of the film workload and their explicit schemas.

Each raw table is one Parquet dataset ``<name>.parquet`` under a data folder.
``load`` checks the stored schema against the expected one before any job uses
the table, then reads with the explicit schema so no inference happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, str] = {
    "film_listings": (
        "listing_id BIGINT, page_start INT, rank STRING, release_date STRING, title STRING, "
        "production_budget STRING, domestic_gross STRING, worldwide_gross STRING, "
        "scraped_at TIMESTAMP_NTZ"
    ),
    "detail_pages": "fetch_id BIGINT, url STRING, status INT, fetched_at TIMESTAMP_NTZ, body STRING",
    "titles": (
        "tconst STRING, title_type STRING, primary_title STRING, original_title STRING, "
        "is_adult STRING, start_year STRING, runtime_minutes STRING, genres STRING"
    ),
    "title_ratings": "tconst STRING, average_rating DOUBLE, num_votes BIGINT",
    "title_crew": "tconst STRING, directors STRING, writers STRING",
    "title_principals": (
        "tconst STRING, ordering INT, nconst STRING, category STRING, job STRING, characters STRING"
    ),
    "people": "nconst STRING, primary_name STRING, birth_year STRING, primary_profession STRING",
    "film_history": (
        "id STRING, imdb_id STRING, title STRING, release_date STRING, budget STRING, "
        "revenue STRING, vote_average STRING, vote_count STRING"
    ),
    "film_credits": "id BIGINT, cast STRING, crew STRING",
    "reviews": (
        "tconst STRING, position INT, review_date STRING, title STRING, body STRING, "
        "rating INT, fetched_at TIMESTAMP_NTZ"
    ),
    "search_interest": "tconst STRING, keyword STRING, day DATE, interest INT, is_partial BOOLEAN",
    "page_edits": (
        "rev_id BIGINT, article STRING, ts TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ, user STRING, "
        "size INT, minor BOOLEAN, client STRING"
    ),
    "pageviews": "tconst STRING, article STRING, day DATE, views BIGINT",
}

# Catalog dumps mark a missing value with this text instead of a null.
DUMP_NULL = "\\N"


class SchemaMismatch(ValueError):
    """A stored table lacks a column or stores it with another type."""


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(RAW_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def validate(stored: T.StructType, expected: T.StructType, name: str = "table") -> None:
    """Raise ``SchemaMismatch`` unless every expected column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def load(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its explicit schema."""
    path = table_path(data_dir, name)
    expected = schema_of(name)
    if check:
        validate(spark.read.parquet(path).schema, expected, name)
    return spark.read.schema(expected).parquet(path)
