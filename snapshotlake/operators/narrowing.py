"""Push down key filters to reduce a large table's scan and shuffle when few keys are needed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# More keys than this would slow down query planning and match most row groups anyway.
MAX_PUSHED_KEYS = 2_000


@dataclass(frozen=True)
class WantedKeys:
    """The distinct ids or names a job needs, or ``None`` if there are too many to push down."""

    values: list[int] | list[str] | None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "WantedKeys":
        """Collect a column's distinct non-null values, unless they exceed ``MAX_PUSHED_KEYS``."""
        rows = df.select(key).dropna().distinct().limit(MAX_PUSHED_KEYS + 1).collect()
        return cls(
            sorted(value for (value,) in rows) if len(rows) <= MAX_PUSHED_KEYS else None
        )

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Pre-filter ``df`` to the requested keys, using a predicate that can be pushed down.

        With too many keys, all rows are returned and the downstream join must do the filtering.
        """
        if self.values is None:
            return df
        if self.values and isinstance(self.values[0], int):
            return df.where(
                f"{key} IN ({', '.join(f'{value}L' for value in self.values)})"
            )
        return df.where(col(key).isin(self.values))


ALL_KEYS = WantedKeys(None)
