"""airshed: weather and air-quality analytics on Spark.

The package turns polled weather and air-quality readings into cleaned,
deduplicated tables, publishes a fact table and KPI marts with data checks,
builds an hourly history from stored backfill responses, and computes the
pollution analytics a dashboard shows (rankings, daily and seasonal profiles,
AQI band mix, WHO guideline exceedance, population exposure and the
wind/particulate relationship).

Layout:

* ``functions``  column expressions (time parsing, bands, ids, rounding, positions)
* ``sources``    scans and sinks: landing JSON, seeds, stored API responses, tables
* ``operators``  DataFrame -> DataFrame transforms (cleaning, marts, history,
                 analytics, data checks, upserts)
* ``streaming``  Structured Streaming ingest and upsert jobs
* ``plans``      end-to-end jobs that read a folder of tables and return a result
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
