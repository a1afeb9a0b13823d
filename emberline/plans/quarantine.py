"""Export values that can't be read as what their field should hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.text import parse_number
from emberline.plans.adapters import CO_LAYOUTS
from emberline.plans.lines import MDY_LAYOUTS, TYPED_FROM, current_lines, line_coordinates, line_date

NUMBER_FIELDS = ("acres_requested", "acres_permitted", "acres_burned", "pile_volume", "tons")
# Layouts whose position is a text in the column ``location``.
LOCATION_LAYOUTS = ("AZ", "OR_SHEET")
# Layouts whose lines are dated by the year of the report.
YEAR_LAYOUTS = tuple(x for x in CO_LAYOUTS if x not in MDY_LAYOUTS)
# What exports write where a value is missing.
MISSING_MARKS = ("NA", "UNK", "N/A", "NULL")


def rejected_report_values(reports: DataFrame) -> DataFrame:
    """One row per current export line and field whose text is there but can't be read.

    The rules are those that type the lines.  Empty text and marks for
    missing values are not rejected.
    """
    layout, (position, _) = F.col("layout"), line_coordinates()
    by_text = layout.isin(*LOCATION_LAYOUTS)

    def rejected(field: str, value: Column, applies: Column | None = None, missing: tuple[str, ...] = MISSING_MARKS) -> Column:
        text = F.trim(field)
        wrong = (text != "") & ~text.isin(*missing) & value.isNull()
        return F.when(wrong if applies is None else applies & wrong, F.struct(F.lit(field).alias("field"), F.col(field).alias("value")))

    found = [rejected("burn_date", line_date(), ~layout.isin(*YEAR_LAYOUTS)),
             *[rejected(c, parse_number(c, none_as_zero=True)) for c in NUMBER_FIELDS],
             *[rejected(c, parse_number(c), ~by_text, (*MISSING_MARKS, "None")) for c in ("latitude", "longitude")],
             rejected("location", position, by_text)]
    return current_lines(reports, *TYPED_FROM).select(
        "source_file", "line_no", "state", "layout", F.explode(F.array_compact(F.array(*found))).alias("found")).select(
        "source_file", "line_no", "state", "layout", "found.field", "found.value")
