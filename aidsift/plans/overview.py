"""Refresh the data for the overview charts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from aidsift.operators.label_statistics import count_label_sets, overview_series
from aidsift.operators.labels import label_table


def refresh_charts(
    messages: DataFrame, categories: DataFrame, folder: str
) -> DataFrame:
    """Overwrite each chart's JSON series under ``folder`` and return their union, read back from it.

    A series is JSON Lines of ``bucket`` and ``amount``, in display order across its sorted files.
    """
    label_set_counts = count_label_sets(messages, categories, "genre")
    chart_dfs = []
    for chart, series in overview_series(
        label_set_counts, label_table(categories)
    ).items():
        series.write.mode("overwrite").json(f"{folder}/{chart}")
        chart_df = messages.sparkSession.read.schema(series.schema).json(
            f"{folder}/{chart}"
        )
        chart_dfs.append(chart_df.select(lit(chart).alias("chart"), "*"))
    return reduce(DataFrame.union, chart_dfs)
