"""Array expressions for unpivoting columns into rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_tagged_structs(
    tag_field: str, value_field: str, values: Mapping[int | str, Column]
) -> Column:
    """Convert `values` to an array of (`tag_field`, `value_field`) structs for use with `inline`."""
    return F.array(
        *(
            F.struct(F.lit(k).alias(tag_field), v.alias(value_field))
            for k, v in values.items()
        )
    )
