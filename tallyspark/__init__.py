"""tallyspark: distributor sales analytics on Spark DataFrames.

Raw invoice lines are cleaned into a prepared sales table (``operators.prepare``),
restricted to a viewer's sales territory (``operators.filters``,
``operators.access``), and summarised into headline KPIs, grouped performance
reports and period pivots (``operators.aggregates``).  Reports can be rendered
as display text and chat digests (``functions.formatting``,
``operators.render``) or exported as CSV (``sources.sinks``).  Ready-made jobs
that read a folder of Parquet tables live in ``plans``; incremental variants
built on Structured Streaming live in ``streaming``.
"""

__version__ = "0.1.0"
