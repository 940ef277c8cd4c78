"""Feature engineering: labels, logs, calendar, flags, counts, encodings,
imputation, scaling, outlier capping, text vectors and the train/test split.

Anything fitted (medians, fences, vocabularies, scales) is computed on
training rows only and then applied to every row.  Fitted numbers reach the
executors as literals or scalar subqueries, without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import comma_items, is_blank, strip_space
from marquee.operators.quantiles import distributions


def label_success(films: DataFrame, multiple: float = 2.0, budget: str = "budget",
                  gross: str = "worldwide_gross") -> DataFrame:
    """Hit (1) when gross reaches ``multiple`` times the budget, else Flop (0), plus ROI in percent.

    Both are null when budget or gross is missing or budget is not positive.
    """
    ok = F.col(budget).isNotNull() & F.col(gross).isNotNull() & (F.col(budget) > 0)
    return films.withColumns({
        "success_class": F.when(ok, (F.col(gross) >= multiple * F.col(budget)).cast("int")),
        "roi": F.when(ok, 100.0 * (F.col(gross) - F.col(budget)) / F.col(budget)),
    })


def hash_split(key: str | Column, test_percent: int = 20) -> Column:
    """``test`` or ``train`` from the MD5 of the key's decimal text.

    The first 8 hex digits read as an unsigned integer, modulo 100, below
    ``test_percent`` means test.  A row's split never depends on other rows.
    """
    k = F.col(key) if isinstance(key, str) else key
    bucket = F.conv(F.substring(F.md5(k.cast("string")), 1, 8), 16, 10).cast("bigint") % 100
    return F.when(bucket < test_percent, F.lit("test")).otherwise(F.lit("train"))


def split_train_test(df: DataFrame, key: str = "listing_id", test_percent: int = 20) -> DataFrame:
    """Add a reproducible ``split`` column (about 80/20 by default)."""
    return df.withColumn("split", hash_split(key, test_percent))


def log_features(films: DataFrame) -> DataFrame:
    """ln(budget) for positive budgets; ln(1 + x) for gross, interest and crew averages."""
    return films.withColumns({
        "log_budget": F.when(F.col("budget") > 0, F.log(F.col("budget").cast("double"))),
        "log_worldwide_gross": F.log1p(F.col("worldwide_gross").cast("double")),
        "log_interest": F.log1p("interest_avg"),
        "log_director_avg_gross": F.log1p("director_avg_gross"),
        "log_writer_avg_gross": F.log1p("writer_avg_gross"),
    })


def calendar_features(films: DataFrame, date: str = "release_date") -> DataFrame:
    """Year, month, summer (May to August) and holiday (November, December) flags."""
    month = F.month(date)
    return films.withColumns({
        "release_year": F.year(date),
        "release_month": month,
        "is_summer": month.between(5, 8).cast("int"),
        "is_holiday": month.isin(11, 12).cast("int"),
    })


def flag_features(films: DataFrame) -> DataFrame:
    """``is_franchise``: franchise present and not blank.  ``is_english``: English among languages."""
    return films.withColumns({
        "is_franchise": (~is_blank("franchise")).cast("int"),
        "is_english": F.array_contains(comma_items("languages"), "English").cast("int"),
    })


def count_features(films: DataFrame) -> DataFrame:
    """Number of non-blank comma items of genres, companies, countries and languages."""
    return films.withColumns({
        "genre_count": F.size(comma_items("genre")),
        "company_count": F.size(comma_items("production_companies")),
        "country_count": F.size(comma_items("production_countries")),
        "language_count": F.size(comma_items("languages")),
    })


def primary_genre(genre: str | Column = "genre") -> Column:
    """First comma item of the genre text, trimmed; ``Unknown`` when null or blank."""
    g = F.col(genre) if isinstance(genre, str) else genre
    return F.when(is_blank(g), F.lit("Unknown")).otherwise(strip_space(F.split(g, ",")[0]))


def has_genre(genre: str | Column, value: str) -> Column:
    g = F.col(genre) if isinstance(genre, str) else genre
    return F.array_contains(comma_items(g), value).cast("int")


def fit_label_codes(train: DataFrame, col: str) -> DataFrame:
    """Alphabetical codes (by code point, from 0) of the distinct values of ``col``.

    The result has one row per distinct training value, so its size is the
    category count, not the row count.
    """
    values = train.select(F.col(col).alias("value")).distinct()
    w = F.row_number().over(_code_order())
    return values.withColumn("code", (w - 1).cast("int"))


def _code_order():
    from pyspark.sql import Window
    # Binary collation orders strings by UTF-8 bytes, which is code point order.
    return Window.orderBy(F.col("value").cast("binary"))


def apply_label_codes(df: DataFrame, col: str, codes: DataFrame, out: str) -> DataFrame:
    """Map ``col`` to its fitted code; a value unseen in training gets the number of codes."""
    unseen = codes.select(F.count("*").cast("int")).scalar()
    joined = df.join(codes.withColumnRenamed("value", col).withColumnRenamed("code", out), col, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), unseen))


def quantiles_of(df: DataFrame, col: str, shares: Sequence[float]) -> list[Column]:
    """Exact quantiles of ``col`` over the stored ``df`` as literals, null without values."""
    found = distributions(df.select(F.lit(0).alias("all"), col), "all", col, shares)
    return [F.lit(q).cast("double") for q in (found[0].quantiles if found else [None] * len(shares))]


def impute_median(df: DataFrame, cols: Sequence[str], zero_is_missing: bool = True,
                  train_filter: Column | None = None) -> DataFrame:
    """Fill missing values (null, and 0 when ``zero_is_missing``) with the training median."""
    train = df.filter(train_filter) if train_filter is not None else df
    out = {}
    for c in cols:
        value = F.col(c).cast("double")
        missing = value.isNull() | (value == 0) if zero_is_missing else value.isNull()
        present = train.select(F.col(c).cast("double").alias(c))
        present = present.filter(F.col(c).isNotNull() & (F.col(c) != 0) if zero_is_missing
                                 else F.col(c).isNotNull())
        out[c] = F.when(missing, quantiles_of(present, c, [0.5])[0]).otherwise(value)
    return df.withColumns(out)


def standardize(df: DataFrame, cols: Sequence[str], train_filter: Column | None = None,
                suffix: str = "_z") -> DataFrame:
    """Z-scores with the training mean and population deviation (0 deviation divides by 1)."""
    train = df.filter(train_filter) if train_filter is not None else df
    out = {}
    for c in cols:
        mean = train.select(F.avg(c)).scalar()
        dev = train.select(F.stddev_pop(c)).scalar()
        safe = F.when(dev == 0, F.lit(1.0)).otherwise(dev)
        out[c + suffix] = (F.col(c) - mean) / safe
    return df.withColumns(out)


def iqr_fences(train: DataFrame, col: str, k: float = 1.5) -> tuple[Column, Column]:
    """Lower and upper interquartile fences of ``col`` fitted on ``train`` (linear quartiles)."""
    q1, q3 = quantiles_of(train, col, [0.25, 0.75])
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def cap_outliers(df: DataFrame, col: str, out: str, train_filter: Column | None = None,
                 k: float = 1.5) -> DataFrame:
    """Limit ``col`` to interquartile fences fitted on training rows; null stays null."""
    train = df.filter(train_filter) if train_filter is not None else df
    lo, hi = iqr_fences(train.filter(F.col(col).isNotNull()), col, k)
    value = F.col(col).cast("double")
    capped = F.when(value < lo, lo).when(value > hi, hi).otherwise(value)
    return df.withColumn(out, F.when(value.isNotNull(), capped))


def impute_by_group(df: DataFrame, col: str, group: str, out: str,
                    train_filter: Column | None = None, source: str = "filled_from") -> DataFrame:
    """Fill missing ``col`` with the training median of its group, else the overall training median."""
    train = df.filter(train_filter) if train_filter is not None else df
    train = train.filter(F.col(col).isNotNull())
    medians = [(g, found.quantiles[0]) for g, found in distributions(train, group, col, [0.5]).items()]
    by_group = df.sparkSession.createDataFrame(medians, f"`{group}` {df.schema[group].dataType.simpleString()}, _group_median double")
    overall = quantiles_of(train, col, [0.5])[0]
    joined = df.join(by_group, group, "left")
    return (joined.withColumns({
        out: F.coalesce(F.col(col).cast("double"), F.col("_group_median"), overall),
        source: F.when(F.col(col).isNotNull(), F.lit("value"))
                 .when(F.col("_group_median").isNotNull(), F.lit("genre"))
                 .otherwise(F.lit("overall")),
    }).drop("_group_median"))
