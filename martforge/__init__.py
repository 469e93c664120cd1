"""martforge: a Spark-native retail sales and inventory warehouse.

Five raw feeds (customers, products, orders, payments, inventory) are
quarantined, deduplicated and typed, turned into a Type 2 customer
dimension, a Type 1 product dimension and two fact tables, reconciled and
audited, and queried by a catalogue of business reports.  Everything runs
as DataFrame / SQL plans so Catalyst and AQE choose the physical strategy.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
