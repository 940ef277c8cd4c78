"""Catalog labelling: rating tiers and the labelled movie table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rating_tier(votes: str = "num_votes", rating: str = "average_rating") -> Column:
    """``Hit`` with over 10,000 votes and rating at least 7; ``Flop`` under 1,000 votes or
    rating below 5; otherwise ``Average``."""
    v, r = F.col(votes), F.col(rating)
    return (F.when((v > 10000) & (r >= 7.0), F.lit("Hit"))
            .when((v < 1000) | (r < 5.0), F.lit("Flop"))
            .otherwise(F.lit("Average")))


def with_ratings(titles: DataFrame, ratings: DataFrame, key: str = "tconst") -> DataFrame:
    """Inner join to ratings; unrated titles drop."""
    return titles.join(ratings, key, "inner")
