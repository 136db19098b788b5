"""Walking groups of a partition that is sorted by its keys, one group at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of rows with equal ``keys``, from batches in which such rows follow each other.

    Far cheaper than a grouped map when most groups have a few rows. Only one group and one batch
    are held at a time; callers bound the size of a group. Nulls in a key equal each other.
    """
    open_: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for key in keys:
            column = batch.column(key)
            differ = pc.fill_null(pc.not_equal(column[1:], column[:-1]), False)
            nulls = np.asarray(column.is_null())
            change[1:] |= np.asarray(differ) | (nulls[1:] != nulls[:-1])
        if open_ and any(batch.column(k)[0] != open_[-1].column(k)[-1] for k in keys
                         if batch.column(k)[0].is_valid or open_[-1].column(k)[-1].is_valid):
            yield pa.Table.from_batches(open_)
            open_ = []
        edges = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a:
                yield pa.Table.from_batches(open_)
                open_ = []
            open_.append(batch.slice(a, b - a))
    if open_:
        yield pa.Table.from_batches(open_)
