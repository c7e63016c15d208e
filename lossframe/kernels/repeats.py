"""Map-side deduplication of messages within each batch, before the shuffle."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def first_of_each_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(
            batch.select(key).append_column("row", pa.array(np.arange(len(batch))))
        )
        first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
            [("row", "min")]
        )["row_min"]
        yield batch.take(first_indices.to_numpy())
