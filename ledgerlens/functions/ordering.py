"""Select one row per group using an aggregate.

Unlike ``row_number``, an aggregate is combined on the map side, so each group shuffles only one
row per input partition, regardless of its size.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def nulls_last_key(columns: Sequence[str]) -> Column:
    """Build a struct sort key that orders by ``columns``, with nulls last."""
    fields = []
    for name in columns:
        fields += [col(name).isNull().alias(f"_no_{name}"), col(name)]
    return struct(*fields)


def first_by(columns: Sequence[str], where: Column | None = None) -> Column:
    """Aggregate to the minimum :func:`nulls_last_key` struct among rows matching ``where``."""
    sort_key = nulls_last_key(columns)
    return F.min(sort_key if where is None else when(where, sort_key))
