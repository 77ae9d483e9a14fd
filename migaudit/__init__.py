"""Warehouse-migration audit on Spark.

Three families of jobs, all DataFrame in, DataFrame out:

* catalog and data reconciliation between a source and a target warehouse
  (``migaudit.plans.catalog``, ``migaudit.plans.reconcile``,
  ``migaudit.plans.postings``);
* shredding tables of pipeline-factory template documents into an inventory of
  resources, activities, triggers and lineage (``migaudit.plans.inventory``,
  ``migaudit.plans.activities``, ``migaudit.plans.lineage``);
* importing templates into a snapshot store and diffing any two snapshots
  (``migaudit.plans.imports``).
"""

__version__ = "0.1.0"
