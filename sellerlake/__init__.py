"""sellerlake: Spark jobs for a seller who trades on several online marketplaces.

The library keeps a transaction ledger with marketplace-local days, a product
catalogue with inherited costs, marketplace listings and a denormalised SKU
master, shipping rate cards, period expenses and exchange rates.  Every table
is a DataFrame with a declared schema; every change is a set-based merge that
returns the next table, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
