"""claimflow: a Spark engine for medical insurance claims.

It turns landed claim files into a cleaned, enriched and partitioned claims
detail with rollups; validates files against schema, format and business
rules; turns storage notifications into job runs; and turns service logs and
metrics into time series and alarm states. Every job is a DataFrame or
Structured Streaming plan built from Spark's public API.
"""

__version__ = "0.1.0"
