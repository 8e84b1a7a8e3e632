"""Service-request analytics on Spark.

Lands daily upstream extracts and streamed JSON messages, types them
tolerantly, keeps the newest version of each request, upserts both feeds into
one fact table partitioned by created day, checks the result with
data-quality gates, and reports which complaints are most common and how fast
each agency resolves them.
"""

__version__ = "0.1.0"
