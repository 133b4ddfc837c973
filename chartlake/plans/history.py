"""What the sightings of releases say over time: dated figures, and what each load brought."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.operators.cleaning import missing
from chartlake.operators.timeline import max_before, min_after
from chartlake.plans.analyses import SIGHTING_ORDER, chart_rows
from chartlake.plans.chart import clean_sales, drop_reason
from chartlake.schema import CHART_FIELDS, MEASURES, REGION_COLUMNS
from chartlake.session import scratch_path
from chartlake.sources.tables import write_table


def figures_history(raw: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """The reported figures of every release with the time for which they held.

    A sighting becomes current when it lands, unless one that ranks higher has
    landed by then: a later ``last_update`` wins, then the later landing, file
    name and figures. ``valid_to`` is when the next one became current, null for
    the figures that still hold. Periods of a release neither overlap nor leave
    gaps, and the result doesn't depend on how rows were batched.

    First the best sighting of each release and landing time is kept, which drops
    repeats before the shuffle. ``more`` columns are kept too; among sightings
    that rank equally, the one with the greatest of these stays.
    """
    figures = F.struct(*SIGHTING_ORDER, *MEASURES, *more)
    best = raw.groupBy("img", "landed_at").agg(F.max(figures).alias("seen"))
    current = max_before(best, ["img"], "landed_at", F.col("seen"), "earlier").where("earlier is null or seen > earlier")
    dated = min_after(current.select("img", "landed_at", "seen"), ["img"], "landed_at", F.col("landed_at"), "valid_to")
    return dated.select("img", F.col("landed_at").alias("valid_from"), "valid_to", "seen.last_update", "seen.source_file", *(f"seen.{m}" for m in (*MEASURES, *more)))


RELEASE_FIGURES_HISTORY_SQL = """
WITH ranked AS (
    SELECT img, landed_at, last_update, source_file, total_sales, na_sales, jp_sales, pal_sales, other_sales,
           row_number() OVER (PARTITION BY img ORDER BY last_update NULLS FIRST, landed_at, source_file,
               total_sales NULLS FIRST, na_sales NULLS FIRST, jp_sales NULLS FIRST, pal_sales NULLS FIRST, other_sales NULLS FIRST) AS place
    FROM chart_rows
), landed AS (
    SELECT *, max(place) OVER (PARTITION BY img ORDER BY landed_at RANGE UNBOUNDED PRECEDING) AS highest FROM ranked
)
SELECT img, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY img ORDER BY landed_at) AS valid_to,
       last_update, source_file, total_sales, na_sales, jp_sales, pal_sales, other_sales
FROM landed WHERE place = highest
"""


def release_figures_history_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return figures_history(chart_rows(spark, tables_dir))


def load_audit(raw: DataFrame) -> DataFrame:
    """What every landed file brought: one row per ``source_file``.

    - ``rows``; ``repeats`` of the file's own rows; ``incomplete`` ones that
      cleaning would drop.
    - ``new_releases`` that no earlier landing had, and ``refreshed_releases``,
      the file's others.
    - ``late_rows``, outdated on arrival: an earlier landing of the release had
      a later ``last_update``.

    Equal rows are counted before anything else, so that each is judged once.
    Both parts are added up by file; no table is joined by file name.
    """
    rows = raw.groupBy(*raw.columns).agg(F.count("*").alias("n"))
    judged = rows.select("source_file", "img", "landed_at", "last_update", "n", drop_reason(raw).isNotNull().alias("lacking"))
    total = judged.groupBy("source_file").agg(
        F.min("landed_at").alias("first_landed"), F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeats"),
        F.sum(F.when(F.col("lacking"), F.col("n")).otherwise(0)).alias("incomplete"),
    )

    # Shuffled by release once; all that follows up to the sums by file keeps to that.
    moments = judged.repartition("img").groupBy("img", "landed_at").agg(
        F.max("last_update").alias("newest"), F.collect_list(F.struct("source_file", "last_update", "n")).alias("landed")
    )
    known = max_before(moments, ["img"], "landed_at", F.col("newest"), "known")
    dated = max_before(known, ["img"], "landed_at", F.col("landed_at"), "earlier")
    seen = dated.select("img", "known", F.col("earlier").isNull().alias("first"), F.inline("landed"))
    late = F.expr("known is not null and (last_update is null or last_update < known)")
    sighted = seen.groupBy("source_file", "img").agg(F.max("first").alias("new"), F.sum(F.when(late, F.col("n"))).alias("late"))
    releases = sighted.groupBy("source_file").agg(
        F.count_if("new").alias("new_releases"), F.count_if(~F.col("new")).alias("refreshed_releases"), F.sum("late").alias("late_rows")
    )

    counts = ["rows", "repeats", "incomplete", "new_releases", "refreshed_releases", "late_rows"]
    parts = total.unionByName(releases, allowMissingColumns=True)
    return parts.groupBy("source_file").agg(F.min("first_landed").alias("first_landed"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))


CHART_LOAD_AUDIT_SQL = """
WITH numbered AS (
    SELECT *, min(landed_at) OVER (PARTITION BY img) AS first_sighting,
           max(last_update) OVER (PARTITION BY img ORDER BY landed_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS known
    FROM chart_rows
), different AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM chart_rows) GROUP BY source_file)
SELECT source_file, min(landed_at) AS first_landed, count(*) AS rows, count(*) - any_value(different.n) AS repeats,
       count(*) FILTER (title IS NULL OR total_sales IS NULL OR isnan(total_sales) OR release_date IS NULL
                        OR console IS NULL OR genre IS NULL) AS incomplete,
       count(DISTINCT img) FILTER (landed_at = first_sighting) AS new_releases,
       count(DISTINCT img) - count(DISTINCT img) FILTER (landed_at = first_sighting) AS refreshed_releases,
       count(*) FILTER (known IS NOT NULL AND (last_update IS NULL OR last_update < known)) AS late_rows
FROM numbered JOIN different USING (source_file) GROUP BY source_file
"""


def chart_load_audit_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_audit(chart_rows(spark, tables_dir))


def sales_between_updates(raw: DataFrame) -> DataFrame:
    """Copies sold between one update of a release's figures and the next, and at what yearly rate.

    Rows without ``last_update`` or a total are left out. Where several rows
    report one update, the one that landed last counts, then the greatest file
    name and total. Corrections downwards are negative; a single update gives no row.
    """
    known = raw.where("last_update is not null and total_sales is not null and not isnan(total_sales)")
    reading = F.max(F.struct("landed_at", "source_file", "total_sales")).alias("r")
    readings = known.groupBy("img", "last_update").agg(reading).select("img", "last_update", F.col("r.total_sales").alias("figure"))
    paired = min_after(readings, ["img"], "last_update", F.struct("last_update", "figure"), "next").where("next is not null")
    sold = F.col("next.figure") - F.col("figure")
    days = F.datediff("next.last_update", "last_update")
    return paired.select(
        "img", F.col("last_update").alias("from_update"), F.col("next.last_update").alias("to_update"), sold.alias("sold"), (sold / days * 365).alias("sold_per_year")
    )


SALES_BETWEEN_UPDATES_SQL = """
WITH readings AS (
    SELECT img, last_update, arg_max(total_sales, (landed_at, source_file, total_sales)) AS figure
    FROM chart_rows WHERE last_update IS NOT NULL AND total_sales IS NOT NULL AND NOT isnan(total_sales) GROUP BY img, last_update
), paired AS (
    SELECT img, last_update AS from_update, lead(last_update) OVER later AS to_update, lead(figure) OVER later - figure AS sold
    FROM readings WINDOW later AS (PARTITION BY img ORDER BY last_update)
)
SELECT *, sold / (to_update - from_update) * 365 AS sold_per_year FROM paired WHERE to_update IS NOT NULL
"""


def sales_between_updates_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_between_updates(chart_rows(spark, tables_dir))


def monthly_best_sellers(raw: DataFrame, places: int = 10) -> DataFrame:
    """The chart at the end of every month: releases ranked ``places`` or better, and their rank a month earlier.

    A release stands at the figures that held at the month's end (see
    ``figures_history``); without a total it has no rank. Ties share a rank and all
    appear. Months run from the first landing to the last, none left out.

    Ranks come from the number of releases with each total, so no task sorts all
    releases of a month. Each release carries the total it had a month earlier, so
    only the few that made the chart are joined to the ranks.
    """
    last = raw.agg(F.trunc(F.max("landed_at"), "month")).scalar()
    figures = F.struct(*SIGHTING_ORDER, *MEASURES, "title")
    best = raw.groupBy("img", F.trunc("landed_at", "month").alias("since")).agg(F.max(figures).alias("landed"))
    months = Window.partitionBy("img").orderBy("since")
    held = best.select("img", "since", F.lead("since").over(months).alias("next"), F.max("landed").over(months).alias("now"))
    held = held.withColumn("before", F.lag("now.total_sales").over(months))
    # The last month before new figures landed.
    until = F.coalesce(F.add_months("next", -1), last)
    standing = (
        held.where("now.total_sales is not null and not isnan(now.total_sales)")
        .select("img", "now.title", "now.total_sales", "since", "before", F.explode(F.sequence("since", until, F.expr("interval 1 month"))).alias("month"))
    )
    totals = standing.groupBy("month", "total_sales").agg(F.count("*").alias("n"))
    above = Window.partitionBy("month").orderBy(F.desc("total_sales")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = totals.select("month", "total_sales", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("rank"))
    # At most ``places`` totals a month.
    chart = standing.join(F.broadcast(ranks.where(F.col("rank") <= places)), ["month", "total_sales"])
    earlier = ranks.select(F.add_months("month", 1).alias("month"), F.col("total_sales").alias("previous"), F.col("rank").alias("previous_rank"))
    previous = F.when(F.col("month") == F.col("since"), F.col("before")).otherwise(F.col("total_sales"))
    return chart.withColumn("previous", previous).join(earlier, ["month", "previous"], "left").select("month", "rank", "img", "title", "total_sales", "previous_rank")


MONTHLY_BEST_SELLERS_SQL = """
WITH months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(landed_at)), max(landed_at), INTERVAL 1 MONTH)) AS DATE) AS month FROM chart_rows
), standing AS (
    SELECT month, img, title, total_sales FROM months JOIN chart_rows ON landed_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, img ORDER BY last_update DESC NULLS LAST, landed_at DESC, source_file DESC,
        total_sales DESC NULLS LAST, na_sales DESC NULLS LAST, jp_sales DESC NULLS LAST, pal_sales DESC NULLS LAST,
        other_sales DESC NULLS LAST, title DESC NULLS LAST) = 1
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY month ORDER BY total_sales DESC) AS rank
    FROM standing WHERE total_sales IS NOT NULL AND NOT isnan(total_sales)
)
SELECT r.month, r.rank, r.img, r.title, r.total_sales, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.img = r.img AND p.month + INTERVAL 1 MONTH = r.month WHERE r.rank <= 10
"""


def monthly_best_sellers_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_best_sellers(chart_rows(spark, tables_dir))


def merged_releases(raw: DataFrame) -> DataFrame:
    """Each release once, every field with its most recent value.

    A field comes from the row with the latest ``last_update`` among those that
    have a value there, then the latest landing, file name and value. Null and NaN
    are no values, blank text is one.
    """
    latest = [
        F.max(F.when(~missing(raw, name), F.struct(*(F.col(c).alias(f"o{i}") for i, c in enumerate(SIGHTING_ORDER)), F.col(name).alias("value")))).alias(name)
        for name in CHART_FIELDS[1:]
    ]
    return raw.groupBy("img").agg(*latest).select("img", *(F.col(f"{name}.value").alias(name) for name in CHART_FIELDS[1:]))


def clean_release_table(raw: DataFrame, table: str, database_location: str | None = None) -> DataFrame:
    """Replace ``table`` by the cleaned, merged releases, partitioned by ``release_year``; returns it read back."""
    return write_table(clean_sales(merged_releases(raw)), table, ["release_year"], database_location)


def _latest_sql(name: str) -> str:
    some = f"{name} IS NOT NULL" + (f" AND NOT isnan({name})" if name.endswith(("_sales", "_score")) else "")
    return f"(list({name} ORDER BY last_update DESC NULLS LAST, landed_at DESC, source_file DESC, {name} DESC) FILTER ({some}))[1] AS {name}"


CLEAN_RELEASE_TABLE_SQL = f"""
WITH merged AS (SELECT img, {', '.join(map(_latest_sql, CHART_FIELDS[1:]))} FROM chart_rows GROUP BY img)
SELECT img, title, lower(trim(console, ' ')) AS console, lower(trim(genre, ' ')) AS genre, publisher, developer, critic_score, total_sales,
       {', '.join(f'coalesce({c}, 0) AS {c}' for c in REGION_COLUMNS)}, release_date, last_update, CAST(year(release_date) AS INTEGER) AS release_year
FROM merged WHERE title IS NOT NULL AND total_sales IS NOT NULL AND release_date IS NOT NULL AND console IS NOT NULL AND genre IS NOT NULL
"""


def clean_release_table_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = scratch_path(spark, "warehouse")
    return clean_release_table(chart_rows(spark, tables_dir), f"chartlake_{location.rsplit('-', 1)[-1]}.clean_releases", location)
