"""vitrine: an e-commerce warehouse built on Spark.

Operational shop tables are copied into a Bronze layer (without credential
columns), conformed into UTC-normalised Silver views, and modelled into a Gold
star schema of customers, dates, products, orders and order lines.  Declarative
data-quality checks, financial reconciliations and a personal-data audit gate
each layer.  Every step is a Spark DataFrame plan; nothing passes whole
through the driver.

Packages:

* ``vitrine.functions`` - column expressions (UTC instants, periods, money, text).
* ``vitrine.sources``   - reading source tables, Bronze load, landing snapshots,
  JDBC extraction and contract-checked publication.
* ``vitrine.operators`` - Silver models, Gold models, metrics, checks,
  reconciliations, audits and the category tree.
* ``vitrine.plans``     - layer builds, the gated daily refresh, the check suite
  and one job per published query.
* ``vitrine.streaming`` - the order-status log read as a stream.
"""

__all__ = ["schemas"]
