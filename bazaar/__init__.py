"""Marketplace order analytics on Spark.

The package turns six raw marketplace tables (customer accounts, orders, order lines,
payments, a product catalogue and sellers) into parameterised DataFrame analyses:
payment behaviour, pricing and category performance, customer segmentation and ranking,
seasonal and monthly revenue, cumulative sales, growth, data-quality audits, approximate
sketches, streaming totals and a few learned models.

Layout:

- ``bazaar.sources``: declared schemas, the :class:`~bazaar.sources.tables.Tables` bundle,
  catalog creation, idempotent batch loads and the quarantine load.
- ``bazaar.functions``: shared column expressions (live orders, gross value, exact
  rounding, month arithmetic) and the session work folder.
- ``bazaar.operators``: the analyses, each a function from ``Tables`` to a DataFrame.
- ``bazaar.plans``: jobs that read a folder of table files and run one analysis, plus the
  end-to-end report job.
- ``bazaar.streaming``: Structured Streaming versions of the running totals.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
