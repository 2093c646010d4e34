"""Stream deduplication that handles arbitrarily late or repeated deliveries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each value of the integer ``key`` column.

    Spark's streaming ``dropDuplicates`` shuffles every duplicate to the task that owns the key. A
    queue that keeps redelivering one message would cause severe skew, so each Arrow batch is
    deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key], return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
