"""Read shuffle metrics from a query's executed plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sum_shuffle_metric(
    df: DataFrame, metric_name: str = "shuffleRecordsWritten"
) -> int:
    """Execute the query and sum a metric across all shuffles since its most recent checkpoints."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric_name).value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())
