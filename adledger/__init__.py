"""adledger: incremental, multi-tenant loading of search-advertising report exports on Spark.

Landed export files (CSV, XLSX, ZIP) of many client accounts are decoded, routed to each
client's destination tab, matched to that tab's own column names, keyed, checked against the
stored history, and appended only where they are new, first seen and not older than what is
stored. Account control sheets, report definitions, run outcomes and logs are handled as
DataFrames in the same plans, so one Spark job serves every tenant at once.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
