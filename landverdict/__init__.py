"""Land-compliance analytics on Spark.

Cleans public land and environmental registers, overlays parcel outlines with
protected areas, embargoes and deforestation alerts, and folds all evidence
into one credit-eligibility verdict per rural parcel.
"""

__version__ = "0.1.0"
