"""tillroll: retail sales analytics on Spark.

The library answers three questions about an e-commerce order table:

* day type: are average daily sales higher on weekends than on weekdays
  over a period (by default October to December 2021)?
* decline: which product names lost the most units from one year to the
  next?
* forecast: what does a least-squares line through a year's monthly units
  predict for the next quarter?

Everything is a lazy DataFrame transformation built from Spark's own
expressions, so the same code runs on a laptop or on a cluster.

Layout:

* ``functions``: column expressions (date parsing, labels, CSV and SQL
  literal text handling).
* ``operators``: DataFrame to DataFrame steps of the three analyses.
* ``sources``: reading and writing tables, CSV folders and SQL dumps.
* ``plans``: the named queries over a folder of tables, and the whole jobs.
* ``streaming``: the same aggregates kept current while order lines arrive.
"""

__all__ = ["schemas", "session"]
