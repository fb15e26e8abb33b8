"""stayledger: hotel front-desk analytics on Spark.

Reports (reservations, bills, room lists, revenue), batch and streaming
application of desk and profile requests, and data-quality audits, all
written with the DataFrame, Spark SQL and Structured Streaming APIs.
"""

from stayledger.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
