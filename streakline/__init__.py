"""Customer-activity and churn analytics on Spark.

A loyalty-points ledger goes in; point-in-time customer features, a
date-partitioned feature store, labelled training tables, tree models and
churn scores come out.  Every stage is a Spark DataFrame job.
"""

from streakline.config import FeatureConfig

__all__ = ["FeatureConfig"]
