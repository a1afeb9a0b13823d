"""Reports over scoped records, unique burns and enriched burns.

Each report returns the table behind a chart or a published figure.  Region
rows come from the same aggregation as the state rows (grouping sets), so a
report reads its input once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.text import concat_fields
from emberline.operators.aggregates import (
    REGION, box_stats, histogram, kernel_density, summary_stats, totals_with_region)
from emberline.operators.relational import align_summaries, unpivot_measures
from emberline.operators.windows import assign_ids
from emberline.plans.database import BURN_KEY
from emberline.plans.enrich import footprint_acres
from emberline.functions.geo import radius_from_acres

BROADCAST = "Broadcast"
# Day-of-year ranges of the meteorological seasons, leap days ignored.
SEASONS = [(1, 59, "Winter"), (60, 151, "Spring"), (152, 243, "Summer"), (244, 334, "Fall"), (335, 366, "Winter")]
# Weights of the co-location audit: burn status, then burn class.
STATUS_WEIGHTS = {"Complete": 1000, "Incomplete": 100, "Unknown": 1}
TYPE_WEIGHTS = {"Broadcast": 1000, "Unknown": 100, "Pile": 1}


def _count() -> Column:
    return F.count(F.lit(1))


def completed_broadcast_sizes(burns: DataFrame) -> DataFrame:
    """``state`` and ``size`` of burns of class Broadcast with completed acres above 0."""
    return burns.filter((F.col("burntype_classified") == BROADCAST) & (F.col("sum_complete") > 0)).select(
        "state", F.col("sum_complete").alias("size"))


def planned_vs_completed(burns: DataFrame) -> DataFrame:
    """Broadcast planned and completed acres per state, long form, with region shares.

    Planned is the permitted sum, else the largest request, else 0.  States
    need both above 0.  Region rows carry share = acres / (planned +
    completed) of the region; state rows have NULL share.
    """
    b = burns.filter(F.col("burntype_classified") == BROADCAST)
    planned = (F.when(F.col("sum_permit") > 0, F.col("sum_permit"))
                .when(F.col("max_request") > 0, F.col("max_request")).otherwise(F.lit(0.0)))
    per_state = b.groupBy("state").agg(F.sum(planned).alias("Planned"), F.sum("sum_complete").alias("Completed"))
    kept = per_state.filter((F.col("Planned") > 0) & (F.col("Completed") > 0))
    both = kept.rollup("state").agg(F.sum("Planned").alias("Planned"), F.sum("Completed").alias("Completed"),
                                    F.grouping("state").alias("__g"))
    both = both.withColumn("state", F.when(F.col("__g") == 1, F.lit(REGION)).otherwise(F.col("state")))
    total = F.col("Planned") + F.col("Completed")
    long = unpivot_measures(both.withColumn("__total", total), ["state", "__g", "__total"],
                            {"Planned": "Planned", "Completed": "Completed"}, "status", "acres")
    share = F.when(F.col("__g") == 1, F.try_divide(F.col("acres"), F.col("__total")))
    return long.select("state", "status", F.col("acres").cast("double").alias("acres"),
                       share.cast("double").alias("share"))


def burn_counts(burns: DataFrame, by_year: bool = False) -> DataFrame:
    keys = ["state", "year", "burntype_classified"] if by_year else ["state", "burntype_classified"]
    return totals_with_region(burns, keys, {"burns": _count()})


def completion_gap_by_year(burns: DataFrame) -> DataFrame:
    b = burns.filter(F.col("burntype_classified") == BROADCAST)
    out = totals_with_region(b, ["state", "year"], {"planned": F.sum("acre_planned"),
                                                    "completed": F.sum("sum_complete")})
    return out.withColumn("gap", F.col("planned") - F.col("completed"))


def annual_acres(records: DataFrame) -> DataFrame:
    return records.groupBy("state", "year").agg(
        F.sum("acres_permitted").alias("permitted"), F.sum("acres_requested").alias("requested"),
        F.sum("acres_completed").alias("completed"), _count().alias("records"))


def season_of(doy: Column) -> Column:
    expr = None
    for lo, hi, name in SEASONS:
        cond = doy.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def seasonal_activity(records: DataFrame) -> DataFrame:
    """Complete records by state, day of year and class; CO placeholder dates left out."""
    placeholder = (F.col("state") == "CO") & (F.year("burn_date") < 2022)
    rows = records.filter((F.col("burn_status") == "Complete") & ~F.coalesce(placeholder, F.lit(False)))
    rows = rows.filter(F.col("burn_date").isNotNull())
    doy = F.dayofyear("burn_date")
    out = rows.groupBy("state", doy.alias("doy"), "burntype_classified").agg(_count().alias("records"))
    return out.select("state", "doy", "burntype_classified", season_of(F.col("doy")).alias("season"), "records")


def reporting_completeness(records: DataFrame) -> DataFrame:
    """Per state, pile records reporting each measure above 0, as counts and percents.

    A count of 0 is reported as NULL, and so is its percent.
    """
    piles = records.filter(F.col("burntype_classified") == "Pile")
    counts = {"permit": ("count_permits", "acres_permitted"), "request": ("count_requests", "acres_requested"),
              "complete": ("count_complete", "acres_completed"), "volume": ("count_volume", "pile_volume")}
    out = piles.groupBy("state").agg(
        _count().alias("count_piles"),
        *[F.nullif(F.count_if(F.col(c) > 0), F.lit(0)).alias(n) for n, c in counts.values()])
    return out.select("state", "count_piles", *[n for n, _ in counts.values()], *[
        (F.lit(100.0) * F.col(n) / F.col("count_piles")).alias(f"per_{k}") for k, (n, _) in counts.items()])


def grain_comparison(records: DataFrame, burns: DataFrame) -> DataFrame:
    locations = (records.select("state", "year", "lat_permit", "lon_permit").distinct()
                 .groupBy("state", "year").agg(_count().alias("locations")))
    per_burn = burns.groupBy("state", "year").agg(_count().alias("burns"))
    out = per_burn.join(locations, ["state", "year"], "left")
    return out.select("state", "year", F.coalesce("locations", F.lit(0)).alias("locations"), "burns",
                      (F.coalesce("locations", F.lit(0)) - F.col("burns")).alias("difference"))


def burn_size_profile(burns: DataFrame) -> DataFrame:
    sizes = completed_broadcast_sizes(burns).withColumn("state", F.explode(F.array("state", F.lit(REGION))))
    return summary_stats(sizes, "size", ["state"]).withColumnRenamed("n", "burns")


def burn_size_box_stats(burns: DataFrame, limits: tuple[float, float] = (0.0, 1300.0)) -> DataFrame:
    return box_stats(completed_broadcast_sizes(burns), "size", ["state"], limits)


def burn_size_histogram(burns: DataFrame, bins: int = 10) -> DataFrame:
    return histogram(completed_broadcast_sizes(burns), "size", bins)


def burn_size_density(burns: DataFrame, limits: tuple[float, float] = (-1.0, 1500.0), n: int = 512) -> DataFrame:
    return kernel_density(completed_broadcast_sizes(burns), "size", "state", limits, n_grid=n)


def _weight(col: Column, weights: dict[str, int]) -> Column:
    expr = None
    for k, v in weights.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    return expr.otherwise(F.lit(0))


def colocation_audit(records: DataFrame) -> DataFrame:
    return records.groupBy("state", "year", "lat_permit", "lon_permit").agg(
        _count().alias("records"),
        F.sum(_weight(F.col("burn_status"), STATUS_WEIGHTS)).cast("long").alias("status_weight"),
        F.sum(_weight(F.col("burntype_classified"), TYPE_WEIGHTS)).cast("long").alias("type_weight"))


def number_burns(burns: DataFrame) -> DataFrame:
    """Dense ids 1..n in burn-key order (NULLs first, binary text order)."""
    return assign_ids(burns.select(*BURN_KEY), BURN_KEY).select("id", *BURN_KEY)


def burn_footprints(numbered: DataFrame, burns: DataFrame) -> DataFrame:
    """Footprint area and disc radius of each numbered burn."""
    ids = numbered.select("id", *[F.col(k).alias(f"__k_{k}") for k in BURN_KEY])
    cond = [ids[f"__k_{k}"].eqNullSafe(burns[k]) for k in BURN_KEY]
    joined = ids.join(burns, cond).select("id", "burntype_classified", "sum_complete", "sum_permit", "max_request")
    area = footprint_acres(F.col("sum_complete"), F.col("sum_permit"), F.col("max_request"),
                           burn_class=F.col("burntype_classified"))
    return joined.select("id", "burntype_classified", area.alias("area_acres"),
                         radius_from_acres(area).alias("radius_m"))


# ---- reports over enriched burns -------------------------------------------------

def published_burn_totals(enriched: DataFrame) -> DataFrame:
    """Burns and their acres per state, year and burn class, with totals over years, states and both.

    A total over years has a NULL year, one over states the state ``Region``.
    """
    keys = ["state", "year", "burntype_classified"]
    levels = [keys, keys[1:], ["state", "burntype_classified"], keys[2:]]
    found = enriched.groupingSets(levels, *keys).agg(
        _count().alias("burns"), F.sum("sum_permit").alias("permitted"), F.sum("max_request").alias("requested"),
        F.sum("acre_planned").alias("planned"), F.sum("sum_complete").alias("completed"), F.grouping("state").alias("__all"))
    return found.withColumn("state", F.when(F.col("__all") == 1, REGION).otherwise(F.col("state"))).drop("__all")


# Largest burns, in acres, that the charts of completed and of planned burns show.
CHART_LIMITS = {"completed": ("sum_complete", 1300.0), "planned": ("acre_planned", 6500.0)}


def published_burn_sizes(enriched: DataFrame) -> DataFrame:
    """Mean, median and box-plot figures of completed and planned broadcast burns per state and region-wide.

    The mean and the median cover all burns, the box-plot figures those
    within the chart's limit.
    """
    by = ["state", "measure"]
    sizes = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(c).cast("double").alias("size"), F.lit(limit).alias("limit"))
                                for name, (c, limit) in CHART_LIMITS.items()]))
    values = (enriched.filter(F.col("burntype_classified") == BROADCAST)
              .select(F.explode(F.array("state", F.lit(REGION))).alias("state"), sizes.alias("s"))
              .select("state", "s.*").filter("size > 0"))
    every = summary_stats(values, "size", by).select(*by, F.col("n").alias("burns"), "mean", "median")
    box = box_stats(values.filter("size <= limit"), "size", by).withColumnRenamed("median", "q2")
    return every.join(box, by, "left").select(
        *by, "burns", "mean", "median", F.coalesce("n", F.lit(0)).alias("n"), "q1", "q2", "q3", "lower", "upper",
        F.coalesce("outliers", F.lit(0)).alias("outliers"))


def ownership_share(enriched: DataFrame) -> DataFrame:
    """Completed broadcast acres by manager type: percent of each state, fraction of the region.

    Region rows (state ``Region``) give each manager type's acres over all
    states; their percent is of the region total.
    """
    b = enriched.filter((F.col("burntype_classified") == BROADCAST) & (F.col("sum_complete") > 0))
    per = totals_with_region(b, ["state", "manager_type"], {"acres": F.sum("sum_complete")})
    state_total = F.sum("acres").over(Window.partitionBy("state"))
    region_total = F.sum(F.when(F.col("state") == REGION, F.col("acres"))).over(Window.partitionBy(F.lit(0)))
    return per.select("state", "manager_type", "acres",
                      (F.lit(100.0) * F.try_divide(F.col("acres"), state_total)).alias("percent_of_state"),
                      F.try_divide(F.col("acres"), region_total).alias("fraction_of_region"))


def manager_breakdown(enriched: DataFrame) -> DataFrame:
    """Burns, completed and planned acres per state and manager type, manager name or federal agency."""
    levels = {"manager_type": "manager_type", "manager_name": "manager_name", "manager_fed": "manager_fed"}
    rows = enriched.select("state", "burntype_classified", "sum_complete", "acre_planned",
                           F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.col(c).alias("value"))
                                               for k, c in levels.items()])).alias("lv"))
    return rows.groupBy("state", F.col("lv.level").alias("level"), F.col("lv.value").alias("value"),
                        "burntype_classified").agg(
        _count().alias("burns"), F.sum("sum_complete").alias("completed_acres"),
        F.sum("acre_planned").alias("planned_acres"))


def map_features(enriched: DataFrame) -> DataFrame:
    """One display row per enriched burn: point, class and a label of twelve fields."""
    fields = [("State", "state"), ("Year", "year"), ("Id", "source_id"), ("Name", "burn_name"),
              ("Type", "burntype_classified"), ("Completed acres", "sum_complete"),
              ("Permitted acres", "sum_permit"), ("Requested acres", "max_request"),
              ("Planned acres", "acre_planned"), ("Entity", "entity"), ("Manager", "manager_name"),
              ("Land cover", "lifeform")]
    label = concat_fields([F.concat(F.lit(f"{title}: "), F.coalesce(F.col(c).cast("string"), F.lit("NA")))
                           for title, c in fields], sep="; ")
    return enriched.select("id", F.col("lon_permit").alias("lon"), F.col("lat_permit").alias("lat"),
                           "burntype_classified", label.alias("label"))


# The states whose agencies report burns.
REPORTING_STATES = ("AZ", "CA", "CO", "ID", "MT", "NM", "NV", "OR", "UT", "WA", "WY")
# Measures of a permit record and the columns that count the records having them.
REPORTED_MEASURES = {"acres_permitted": "permit_records", "acres_requested": "request_records", "acres_completed": "complete_records",
                     "pile_volume": "volume_records"}


def state_reporting_overview(permits: DataFrame, enriched: DataFrame) -> DataFrame:
    """Which measures each state's agencies report, beside its planned and completed broadcast acres.

    Planned acres are those permitted, or else requested; a burn with neither
    has none.  States are comparable if they have both planned and completed acres.
    """
    states = permits.sparkSession.createDataFrame([(s,) for s in REPORTING_STATES], "state string")
    reported = permits.groupBy("state").agg(_count().alias("records"), *[
        F.count_if(F.col(c) > 0).alias(name) for c, name in REPORTED_MEASURES.items()])
    planned = F.when(F.col("sum_permit") > 0, F.col("sum_permit")).when(F.col("max_request") > 0, F.col("max_request")).otherwise(0.0)
    burned = enriched.filter(F.col("burntype_classified") == BROADCAST).groupBy("state").agg(
        _count().alias("burns"), F.sum(planned).alias("planned"), F.sum("sum_complete").alias("completed"))
    both = align_summaries([states, reported, burned], ["state"], "left").fillna(0)
    comparable = (F.col("planned") > 0) & (F.col("completed") > 0)
    return both.withColumn("comparable", comparable).withColumn(
        "completed_percent", F.when(comparable, 100 * F.col("completed") / F.col("planned")))
