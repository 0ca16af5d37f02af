"""Completeness audits of knowledge-graph items, written as Spark DataFrame jobs.

The library reads a term table (labels, descriptions and aliases per entity and
language), a statement table (subject, property, value) with its qualifiers, and
name feeds exported from the graph. It folds them into one nested profile per
entity, flags which fields each entity has and reports per-field rates and
field combinations, for any class of items and any language.

Layout:

- ``tables``: declared schemas and readers of the input tables.
- ``functions``: Column expressions (id extraction, formatting, HTML cells).
- ``operators``: DataFrame-to-DataFrame building blocks (graph patterns,
  joins, aggregations, reshaping, presence flags and metrics).
- ``sources``: readers and writers (name feeds, delimited text, snapshots,
  catalog tables, JDBC import).
- ``plans``: the audits themselves, each with a ``*_job(spark, tables_dir)``
  entry point that reads the tables from a directory.
- ``streaming``: the search-log summary as an incremental query.
"""

__all__ = ["tables", "functions", "operators", "sources", "plans", "streaming"]
