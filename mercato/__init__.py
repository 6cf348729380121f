"""mercato: marketplace and seller-acquisition funnel analytics on Apache Spark.

The package loads marketplace exports into typed, constraint-checked tables,
profiles them and flags data-quality problems, builds an item-grain star
schema and a lead-grain funnel model, and answers business questions about
buyers, revenue, delivery, categories, payments, reviews and conversion.

Every query is a function from DataFrames to a DataFrame, so Catalyst sees one
logical plan per question and picks join strategies, prunes columns and
pushes filters into the Parquet scan. ``mercato.jobs`` binds each query to a
folder of tables.
"""

__version__ = "0.1.0"
