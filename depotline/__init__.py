"""depotline: inventory, procurement, delivery and freight analytics on Spark.

The library reads four text-typed source tables (product catalog, stock lines,
supplier orders, shipment manifests) plus a small hub dimension, interprets
their text with fixed rules, builds two shared facts and derives stock,
delivery, supplier, freight and profit reports from them.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst can push filters and prune columns down
to the scans.  Runnable jobs that read a data folder live in
:mod:`depotline.reports`; multi-output page jobs in :mod:`depotline.plans.pages`
and continuously updated results in :mod:`depotline.streaming`.
"""

from depotline.config import Settings

__all__ = ["Settings"]
