"""The harmonised permit table: every agency source in the common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.plans.adapters import HARMONIZED_COLUMNS, harmonize_reports
from emberline.plans.requests import merge_wa_permits_requests
from emberline.session import folders_at_once


def harmonize_agency_reports(reports: DataFrame, legal: DataFrame, groups: DataFrame, permits: DataFrame,
                             requests: DataFrame) -> DataFrame:
    """Union of all state adapters and the Washington permit-request merge.

    Each adapter de-duplicates its own rows; rows are not de-duplicated
    across adapters.  An export row of an unknown layout fails the job.
    """
    exports = harmonize_reports(reports, legal, groups)
    wa = merge_wa_permits_requests(permits, requests).withColumn("state", F.lit("WA"))
    return exports.select(*HARMONIZED_COLUMNS).unionByName(wa, allowMissingColumns=True)


def store_by_layout(reports: DataFrame, path: str) -> DataFrame:
    """The export table with one folder per layout, so that each adapter reads its own rows only.

    One pass writes it; the adapters together then read every row once.  Loads
    hold few layouts each, so a task writes few files and nothing is shuffled.
    The folder must not exist yet: an existing path is never replaced.
    """
    with folders_at_once(reports.sparkSession):
        reports.write.mode("errorifexists").partitionBy("layout").parquet(path)
    return reports.sparkSession.read.schema(reports.schema).parquet(path).select(*reports.columns)


def write_by_state(df: DataFrame, path: str) -> DataFrame:
    """Write a table partitioned by state (one folder per state) and read it back.

    Every task writes its own rows of each state, so a state holding most
    of the rows is still written by all tasks, not funnelled into one.
    Reading back cuts the lineage, so later jobs start from the files; a
    filter on state then prunes whole folders.  The folder must not exist
    yet: an existing path is never replaced.
    """
    with folders_at_once(df.sparkSession):
        df.write.mode("errorifexists").partitionBy("state").parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)
