"""Extraction rules over page element rows (see ``marquee.sources.html``).

Each rule contributes aggregate expressions over a page's element rows; a
caller asks for several rules at once so the pages are parsed and shuffled a
single time.  Only element rows move between tasks, never page bodies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parse import first_dollar_amount, leading_int
from marquee.functions.text import label_key, strip_space

# Headings that introduce the cast table, in order of preference.
CAST_HEADINGS = ("lead ensemble members", "principal cast", "cast")
MAX_LEAD_CAST = 15


def _cell(i: int) -> Column:
    """The ``i``-th cell (1-based; negative counts from the end) or null."""
    return F.try_element_at(F.col("cells"), F.lit(i))


def _is_row() -> Column:
    return F.col("kind") == "row"


def _last(value: Column, cond: Column) -> Column:
    """Value of the last element row (document order) meeting ``cond``; null if none."""
    return F.max_by(F.when(cond, value), F.when(cond, F.col("pos")))


def _cell_value(cell: Column) -> Column:
    """Link texts joined by ``, ``, or the trimmed cell text when it has no link."""
    return F.when(F.size(cell["links"]) > 0, F.array_join(cell["links"], ", ")).otherwise(
        strip_space(cell["text"]))


def detail_fields() -> list[Column]:
    """Genre, franchise, runtime, creative type, budget, companies, countries, languages."""
    two = _is_row() & (F.size("cells") >= 2)
    label = label_key(_cell(1)["text"])
    value = _cell_value(_cell(2))
    exact = {"genre": "genre", "franchise": "franchise",
             "production_countries": "production countries", "languages": "languages"}
    cols = {name: _last(value, two & (label == text)) for name, text in exact.items()}
    cols["runtime_minutes"] = leading_int(_last(value, two & label.contains("running time")))
    cols["creative_type"] = _last(value, two & label.contains("creative type"))
    cols["production_budget"] = first_dollar_amount(
        _last(value, two & label.contains("production budget")))
    cols["production_companies"] = _last(
        value, two & (label.contains("production/financing companies")
                      | label.contains("production companies")))
    order = ["genre", "franchise", "runtime_minutes", "creative_type", "production_budget",
             "production_companies", "production_countries", "languages"]
    return [cols[name].alias(name) for name in order]


def lead_cast_parts() -> list[Column]:
    """Per page: the preferred cast heading, table starts, and each row's first link."""
    heading = F.lower(strip_space(F.col("heading")))
    priority = F.when(heading == CAST_HEADINGS[0], 1).when(heading == CAST_HEADINGS[1], 2).when(
        heading == CAST_HEADINGS[2], 3)
    first_link = F.try_element_at(_cell(1)["links"], F.lit(1))
    return [
        F.min(F.when((F.col("kind") == "heading") & priority.isNotNull(),
                     F.struct(priority.alias("p"), F.col("pos").alias("pos")))).alias("_cast_heading"),
        F.collect_list(F.when(F.col("kind") == "table", F.col("table_pos"))).alias("_tables"),
        F.collect_list(F.when(_is_row() & first_link.isNotNull(), F.struct(
            F.col("table_pos").alias("t"), F.col("row_no").alias("r"), first_link.alias("name"))))
        .alias("_first_links"),
    ]


def lead_cast_value(max_names: int = MAX_LEAD_CAST) -> Column:
    """Names of the first table after the chosen heading, in row order, at most ``max_names``."""
    hpos = F.col("_cast_heading.pos")
    table = F.array_min(F.filter("_tables", lambda t: t > hpos))
    rows = F.array_sort(F.filter("_first_links", lambda r: r["t"] == table))
    names = F.slice(F.transform(rows, lambda r: r["name"]), 1, max_names)
    return F.when(hpos.isNotNull() & table.isNotNull() & (F.size(names) > 0), names)


def director_parts() -> list[Column]:
    role = F.lower(strip_space(_cell(3)["text"]))
    cond = _is_row() & (F.size("cells") >= 3) & (role == "director")
    return [F.collect_list(F.when(cond, F.struct(F.col("pos").alias("pos"),
                                                 _cell(1)["links"].alias("links"))))
            .alias("_director_rows")]


def directors_value() -> Column:
    """All link texts of the qualifying rows' first cells, document order; [] when none."""
    return F.flatten(F.transform(F.array_sort("_director_rows"), lambda r: r["links"]))


def _row_text() -> Column:
    return F.array_join(F.transform(F.col("cells"), lambda c: c["text"]), "")


def financial_fields() -> list[Column]:
    """Production budget and worldwide gross from the last money row mentioning them."""
    text = _row_text()
    amount = first_dollar_amount(_cell(-1)["text"])
    return [
        _last(amount, _is_row() & text.contains("Production Budget")).alias("production_budget"),
        _last(amount, _is_row() & text.contains("Worldwide Box Office")).alias("worldwide_gross"),
    ]


def gross_fields() -> list[Column]:
    """Domestic gross, worldwide gross and budget from labelled money rows."""
    label = strip_space(_cell(1)["text"])
    amount = first_dollar_amount(_cell(2)["text"])
    return [
        _last(amount, _is_row() & label.contains("Domestic Box Office")).alias("domestic_gross"),
        _last(amount, _is_row() & label.contains("Worldwide Box Office")).alias("worldwide_gross"),
        _last(amount, _is_row() & label.contains("Production Budget")).alias("budget"),
    ]


def summarize_pages(elements: DataFrame, keys: Sequence[str], rules: Sequence[str]) -> DataFrame:
    """One row per page with the columns of each requested rule.

    Rules: ``details``, ``lead_cast``, ``directors``, ``financial``, ``gross``.
    All rules share one aggregation, so the element rows shuffle once.
    """
    aggs: list[Column] = []
    if "details" in rules:
        aggs += detail_fields()
    if "lead_cast" in rules:
        aggs += lead_cast_parts()
    if "directors" in rules:
        aggs += director_parts()
    if "financial" in rules:
        aggs += financial_fields()
    if "gross" in rules:
        aggs += gross_fields()
    out = elements.groupBy(*keys).agg(*aggs)
    if "lead_cast" in rules:
        out = out.withColumn("lead_cast", lead_cast_value()).drop(
            "_cast_heading", "_tables", "_first_links")
    if "directors" in rules:
        out = out.withColumn("directors", directors_value()).drop("_director_rows")
    if "gross" in rules:
        out = out.withColumn("revenue", F.coalesce("worldwide_gross", "domestic_gross"))
    return out


def listing_rows(elements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of each page's first table, header row skipped, rows under six cells ignored:
    rank, release date, title and the three money columns, typed as the listing is."""
    from marquee.functions.parse import money_digits, parse_date
    first = elements.filter(F.col("kind") == "table").groupBy(*keys).agg(F.min("table_pos").alias("_first"))
    rows = (elements.filter(_is_row() & (F.col("row_no") > 1) & (F.size("cells") >= 6))
            .join(first, list(keys)).filter(F.col("table_pos") == F.col("_first")))
    text = {i: strip_space(_cell(i)["text"]) for i in range(1, 7)}
    rank = F.translate(text[1], ",", "")
    return rows.select(
        *keys, "row_no", F.when(rank.rlike("^[0-9]+$"), rank.try_cast("int")).alias("rank"),
        parse_date(text[2]).alias("release_date"), text[3].alias("title"),
        money_digits(text[4]).alias("budget"), money_digits(text[5]).alias("domestic_gross"),
        money_digits(text[6]).alias("worldwide_gross"))


# Classes that mark the parts of a review article.
REVIEW_PARTS = {"date": ("review-date",), "title": ("title",), "body": ("text", "content")}


def review_articles(elements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per review article: date and title text (trimmed) and the body's text
    nodes joined by a line break; a missing part is ''."""
    texts = elements.filter(F.col("kind") == "text")

    def part(name: str) -> Column:
        cond = F.col("cls").isin(*REVIEW_PARTS[name])
        return F.array_sort(F.collect_list(F.when(cond, F.struct("pos", F.col("heading").alias("t")))))

    arts = texts.groupBy(*keys, F.col("table_pos").alias("article_pos")).agg(
        part("date").alias("_d"), part("title").alias("_t"), part("body").alias("_b"))
    joined = {k: F.transform(k, lambda x: x["t"]) for k in ("_d", "_t", "_b")}
    return arts.select(*keys, "article_pos",
                       strip_space(F.array_join(joined["_d"], "")).alias("date"),
                       strip_space(F.array_join(joined["_t"], "")).alias("title"),
                       F.array_join(joined["_b"], "\n").alias("body"))
