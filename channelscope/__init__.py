"""Video-channel analytics on Spark.

Loads the exports of one video channel (per-video totals, audience splits by
country and subscriber status, daily performance and comments), cleans them
into typed tables and builds the channel's dashboard reports as lazy Spark
DataFrames: KPI medians over trailing windows, per-video deviation from the
median, the impression-to-engagement funnel, audience breakdowns and
first-month growth curves against the channel's percentile bands.
"""

__version__ = "0.1.0"
