"""tablesmith: build analytics tables from queries and keep them up to date on Spark.

A model is a lazy DataFrame. The operators in :mod:`tablesmith.operators` turn a stored table
and a new batch into the next version of the table (merge, delete-insert, insert-overwrite,
type-2 history) using only DataFrame joins, unions and aggregates, so Catalyst plans them and
Spark runs them at cluster scale. :class:`tablesmith.warehouse.Warehouse` is the only part that
writes: it publishes a result under a staging name and swaps it in, so a failed build leaves
the previous table readable.
"""

from tablesmith.warehouse import Warehouse

__all__ = ["Warehouse"]
__version__ = "0.1.0"
