"""trackwash: cleansing and enrichment of JSON tracking events on Spark.

The library decodes raw broker messages against a declared schema (or keeps
them schemaless), validates and reshapes them with SQL or with rules stored in
catalog tables, adds IP geolocation, calendar parts and A/B assignments,
flattens nested objects, routes the rows to output topics and keeps daily
in/out record counts.  Every operator is a DataFrame -> DataFrame (or
Column -> Column) function, so the same code serves batch tables and
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
