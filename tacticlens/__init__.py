"""tacticlens: endpoint-alert analytics on Spark.

Alerts exported by an alert search service are deduplicated to their current
versions, unnested into threat indicators and TTP tags, mapped onto the MITRE
ATT&CK technique catalog, and summarised as count series, triage rankings and
ATT&CK Navigator layer documents.  Watchlist alerts are joined to the reports
that fired them.  Every step is a DataFrame transformation, so the same code
runs on a laptop session and on a cluster.
"""

__version__ = "0.1.0"
