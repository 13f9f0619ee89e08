"""Helpers for inspecting Spark query plans."""

import re

# Simulate planning for large tables: disable automatic broadcast joins and partition coalescing.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_physical_plan(df):
    """Return the formatted physical plan. ``explain`` only prints it, which threads cannot capture."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_shuffle_row_counts(executed_df):
    """Return each shuffle's row count, to three significant digits, for an executed DataFrame."""
    row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_physical_plan(executed_df)
    )
    return [float(count) for count in row_counts]
