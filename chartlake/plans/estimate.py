"""Estimating missing critic scores and worldwide sales from the rows that have them.

The score model is a chain of shrunken group means: a genre's mean is pulled
towards the overall mean, a publisher's towards its row's genre estimate,
a developer's towards its row's publisher estimate, each by
``prior_weight`` pseudo-rows (2 did best on a validation split of the
chart rows, kept apart from the held-out rows that ``holdout_error``
scores). Fitting is one grouped sum and count per level; scoring is a left
join per level onto the rows (adaptive execution broadcasts the level
tables while they are small and shuffles when they are not). Everything
stays in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.sums import exact_sum
from chartlake.functions.text import key_text
from chartlake.plans.analyses import SIGHTING_ORDER, chart_rows
from chartlake.schema import MEASURES, REGION_COLUMNS

# Grouping levels from broad to narrow; each level shrinks towards the one before.
LEVELS = ["genre", "publisher", "developer"]


def _score_known(df: DataFrame) -> Column:
    return F.col("critic_score").isNotNull() & ~F.isnan("critic_score")


def _keys(df: DataFrame) -> DataFrame:
    return df.withColumns({f"_k_{lvl}": key_text(lvl) for lvl in LEVELS})


@dataclass
class ScoreModel:
    overall: Column
    levels: dict[str, DataFrame]
    prior_weight: float


def fit_scores(rows: DataFrame, prior_weight: float = 2.0) -> ScoreModel:
    """Fit on the rows whose critic_score is a number."""
    train = _keys(rows.where(_score_known(rows)))
    overall = train.agg(F.avg("critic_score")).scalar()
    levels = {
        lvl: train.where(F.col(f"_k_{lvl}").isNotNull())
        .groupBy(F.col(f"_k_{lvl}").alias("key"))
        .agg(F.sum("critic_score").alias(f"_s_{lvl}"), F.count(F.lit(1)).alias(f"_n_{lvl}"))
        for lvl in LEVELS
    }
    return ScoreModel(overall, levels, prior_weight)


def apply_scores(model: ScoreModel, rows: DataFrame, out_col: str = "critic_score_estimate") -> DataFrame:
    """Append ``out_col``: the chained shrunken mean for each row."""
    df = _keys(rows)
    estimate = model.overall
    m = F.lit(model.prior_weight)
    for lvl in LEVELS:
        stats = model.levels[lvl]
        df = df.join(stats, df[f"_k_{lvl}"] == stats["key"], "left").drop("key")
        s = F.coalesce(F.col(f"_s_{lvl}"), F.lit(0.0))
        n = F.coalesce(F.col(f"_n_{lvl}"), F.lit(0))
        estimate = (s + m * estimate) / (n + m)
        df = df.withColumn(f"_e_{lvl}", estimate)
        estimate = F.col(f"_e_{lvl}")
    helper = [c for c in df.columns if c.startswith(("_k_", "_s_", "_n_", "_e_"))]
    return df.withColumn(out_col, estimate).drop(*helper)


def estimate_missing_scores(rows: DataFrame, prior_weight: float = 2.0) -> DataFrame:
    """Rows without a critic score, with the model's estimate."""
    model = fit_scores(rows, prior_weight)
    missing = rows.where(~_score_known(rows))
    scored = apply_scores(model, missing)
    return scored.select("img", "title", "console", "genre", "publisher", "developer", "critic_score_estimate")


def holdout_error(rows: DataFrame, test_share: float = 0.2, prior_weight: float = 2.0) -> DataFrame:
    """Mean absolute error on held-out scored rows, for the model and for the
    overall mean: ``model_mae, baseline_mae, rows``. Rows are split by a
    hash of img, so all sightings of a release fall on one side."""
    known = rows.where(_score_known(rows))
    bucket = F.pmod(F.xxhash64("img"), F.lit(1000)) < F.lit(int(test_share * 1000))
    test = known.where(bucket)
    train = known.where(~bucket)
    model = fit_scores(train, prior_weight)
    scored = apply_scores(model, test)
    return scored.agg(
        F.avg(F.abs(F.col("critic_score_estimate") - F.col("critic_score"))).alias("model_mae"),
        F.avg(F.abs(model.overall - F.col("critic_score"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("rows"),
    )


def critic_score_estimate_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimate_missing_scores(chart_rows(spark, tables_dir))


def estimate_sales(raw: DataFrame, folds: int = 20) -> DataFrame:
    """The worldwide sales to expect of every release: ``img, known, estimate``.

    ``known`` is what the latest sighting reports, null if nothing. Regional
    sales are scaled up by how much worldwide sales exceed them elsewhere, among
    releases that report the same regions. A release without regional sales gets
    the mean of all others.

    Releases are dealt into ``folds`` by a hash of img, and each estimate is learned from the
    other folds only. So a release's own total never affects its estimate, nor
    which of its sightings is used for it. Without any known total all are 0.
    """
    latest = lambda columns: F.max(F.struct(*SIGHTING_ORDER, *columns))
    seen = raw.groupBy("img").agg(latest(MEASURES)["total_sales"].alias("known"), latest(REGION_COLUMNS).alias("seen"))
    sales = [F.nanvl(F.col(f"seen.{c}"), F.lit(None)) for c in REGION_COLUMNS]
    releases = seen.select(
        "img", F.nanvl("known", F.lit(None)).alias("known"), F.pmod(F.xxhash64("img"), F.lit(folds)).cast("int").alias("fold"),
        F.concat(*(F.when(s.isNull(), "-").otherwise("+") for s in sales)).alias("regions"),
        sum((F.coalesce(s, F.lit(0.0)) for s in sales), F.lit(0.0)).alias("sold"),
    )
    # Each release counts for its kind, by what its regions sold, and as one among all.
    sells = F.col("sold") > 0
    releases = releases.withColumns({
        "kind": F.when(F.col("regions").contains("+"), F.concat("regions", F.when(sells, " sold").otherwise(" none"))).otherwise("all"),
        "basis": F.when(sells, F.col("sold")).otherwise(1.0),
    })
    counted = releases.where("known is not null").select("fold", "known", F.inline(F.array_distinct(F.array(
        F.struct("kind", "basis"), F.struct(F.lit("all").alias("kind"), F.lit(1.0).alias("basis"))
    ))))
    here = counted.groupBy("fold", "kind").agg(exact_sum("known").alias("total"), exact_sum("basis").alias("basis"))
    others = F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))).alias("fold")
    learned = here.select(others, "kind", "total", "basis").groupBy("fold", "kind").agg((exact_sum("total") / exact_sum("basis")).alias("factor"))

    # At most folds x 32 rows.
    means = learned.where("kind = 'all'").select("fold", F.col("factor").alias("mean"))
    estimate = F.coalesce(F.col("basis") * F.col("factor"), F.col("mean"), F.lit(0.0))
    return (
        releases.join(F.broadcast(learned), ["fold", "kind"], "left").join(F.broadcast(means), "fold", "left")
        .select("img", "known", F.greatest(estimate, F.lit(0.0)).alias("estimate"))
    )


def missing_sales_estimate_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimate_sales(chart_rows(spark, tables_dir))
