"""Consecutive row numbers in a global order, computed without a global window.

A window over the whole table would pull every row into one task. Instead the
rows are range-partitioned and sorted, the sorted partitions are checkpointed
so their order and contents are fixed, and each row's number is its
partition's offset plus its position within the partition. The offsets come
from one count per partition, so what reaches the driver is bounded by the
number of partitions, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column], checkpointed, name: str = "seq") -> DataFrame:
    """``df`` with ``name`` numbering its rows 1..n in ``order``.

    ``checkpointed`` materialises a DataFrame and cuts its lineage (for
    example :func:`pitchlab.plans.workspace.checkpoint`). Rows tied on every
    order column take their numbers in an arbitrary order.
    """
    sorted_rows = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order))
    counts = sorted_rows.groupBy(F.spark_partition_id().alias("_part")).count().collect()
    offsets, total = {}, 0
    for r in sorted(counts, key=lambda r: r["_part"]):
        offsets[r["_part"]] = total
        total += r["count"]
    if offsets:
        start = F.element_at(
            F.create_map(*[F.lit(v) for kv in offsets.items() for v in kv]), F.spark_partition_id()
        )
    else:
        start = F.lit(0)
    # monotonically_increasing_id is (partition << 33) + position in partition.
    within = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    return sorted_rows.select((start + within + F.lit(1)).cast("bigint").alias(name), *df.columns)
