"""airshed: county air monitoring and wildfire analytics on Apache Spark.

The package lands zipped monitor archives, reduces hourly and daily monitor
readings to county-day summaries, cleans wildfire reports and places them in
counties, and combines the two to find smoke days and the people exposed.

Layout:
    functions/  Column -> Column expressions (codes, casts, dates, JSON).
    sources/    readers for tables, CSV, listings and ZIP archives; sinks.
    operators/  DataFrame -> DataFrame building blocks (roll-ups, geocoding,
                deduplication, graph components, top-k).
    plans/      end-to-end jobs that read tables from a folder and return the
                result DataFrame (one function per job).
    streaming/  Structured Streaming and incremental versions of the jobs.
"""

__all__ = ["session"]
