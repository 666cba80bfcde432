"""jobmart: a Spark-native warehouse and analytics library for job-board postings.

Page files of postings land as JSON; jobmart ingests them into a raw layer,
flattens, cleans and classifies them, and loads an insert-only star schema
(company, location, job title and calendar dimensions around a postings fact),
with data-quality reports and listing analytics along the way.  Everything is
expressed as DataFrame transformations so Catalyst plans it and the work is
partitioned across the cluster.
"""

__all__ = ["session", "schemas", "functions", "sources", "operators", "plans", "streaming"]
