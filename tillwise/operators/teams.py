"""Fan out large rows to multiple tasks without writing a shuffle copy for each task.

Consecutive tasks form a *task group* that shares one shuffle partition. A row is written to it once, however many of
those tasks need it. Each task reads the partition and filters to its own rows, so read amplification is bounded by
the group size.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, shuffle

from tillwise.operators.reshaping import union_all

TASK_GROUP_SIZE = 4


def apply_in_task_groups(
    df: DataFrame,
    task_col: str,
    n_tasks: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to partitions that each hold the rows for one of ``n_tasks`` tasks.

    ``task_col`` is an array of the task IDs that need the row, all of which must share the same
    ``task_id // TASK_GROUP_SIZE``. In the input to ``transform``, the column holds only the current task's ID.
    """
    partitioned = df.repartitionById(
        math.ceil(n_tasks / TASK_GROUP_SIZE),
        (get(task_col, 0) / TASK_GROUP_SIZE).cast("int"),
    )

    def select_task_rows(offset: int) -> DataFrame:
        # F.shuffle is nondeterministic, which blocks filter pushdown and lets all offsets reuse the same exchange.
        matching_ids = F.filter(
            shuffle(task_col), lambda task_id: task_id % TASK_GROUP_SIZE == offset
        )
        return partitioned.withColumn(task_col, get(matching_ids, 0)).filter(
            col(task_col).isNotNull()
        )

    return union_all(
        transform(select_task_rows(offset))
        for offset in range(min(TASK_GROUP_SIZE, n_tasks))
    )
