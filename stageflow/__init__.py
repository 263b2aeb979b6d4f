"""stageflow: auditing how records are relabelled through a multi-stage pipeline, on Spark.

The first application is TV viewing sessions credited to services in five
stages: the flow report totals viewing minutes along each path of labels,
explains each final label by its evidence phase, and turns the largest paths
into the nodes and links of a flow diagram.
"""

from stageflow.operators.lineage import FlowRequest
from stageflow.sources.dataset import Dataset, SchemaError, load_dataset, open_dataset

__all__ = ["Dataset", "FlowRequest", "SchemaError", "load_dataset", "open_dataset"]
