"""clicktrail: search-keyword revenue attribution over clickstream hits, on Spark.

The package reads landed hit tables or raw delivered tab-separated hit files, sets
malformed lines aside, derives product fields, referrer domains and search keywords
with native Spark expressions, credits each purchase to the visitor's first referrer
and keyword, and writes dated reports.  Everything is a lazy ``DataFrame -> DataFrame``
function except the sinks and the batch job, which trigger actions.
"""

__version__ = "0.1.0"
