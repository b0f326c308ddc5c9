"""Small landed topics for tests."""

import datetime as dt

from tributary.sources.topics import RECORD_SCHEMA


def topic_rows(spark, values, partition=0, start=0, keys=None, ts0=1772409600):
    """A landed topic made of the given value texts (bytes or str or None), one per offset."""
    rows = []
    for i, v in enumerate(values):
        b = v.encode("utf-8") if isinstance(v, str) else v
        k = keys[i].encode("utf-8") if keys and keys[i] is not None else None
        rows.append((k, b, "t", partition, start + i, dt.datetime.fromtimestamp(ts0 + i, dt.timezone.utc)))
    return spark.createDataFrame(rows, RECORD_SCHEMA)
