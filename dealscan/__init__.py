"""dealscan: find under-priced used cars in classified listings, as Spark jobs.

The library works on tables of captured pages and payloads:

* ``sources``   read the raw tables and extract fields from HTML and JSON;
* ``functions`` column expressions that clean one attribute each;
* ``operators`` reusable DataFrame operators (latest row per key, fuzzy name
  join, price lookups, distributed ranking);
* ``plans``     the jobs: price catalog, search cards, stored-ad maintenance,
  leads and market reports;
* ``storage``   sinks and versioned tables that are published atomically;
* ``streaming`` incremental ingestion with Structured Streaming.

Every function takes and returns DataFrames; paths and parameters are
arguments. Nothing reads the clock or the network, and no table data is
collected to the driver: a few jobs read single values there (the last run
day, the highest load order, size checks of at most a bounded number of
rows).
"""

__all__ = ["functions", "operators", "plans", "sources", "storage", "streaming"]
