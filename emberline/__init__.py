"""emberline: prescribed-fire permit analytics on Spark.

The package turns raw agency exports of prescribed-burn permits into one
harmonised permit table, collapses it into unique burns, enriches the burns
with land cover and land management from rasters and polygons, and builds
activity reports and data-quality audits.  Every job is a DataFrame function
built from native Spark expressions, so Catalyst plans and distributes it.

Layout:
  sources/    table schemas, readers and writers
  functions/  column expressions (text cleaning, dates, projection)
  operators/  reusable DataFrame operators (joins, aggregates, windows, spatial)
  plans/      the jobs: adapters, database build, reports, audits, enrichment
  streaming/  Structured Streaming jobs over the request feed and export loads
"""

__version__ = "0.1.0"
