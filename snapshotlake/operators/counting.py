"""Count rows with an Observation during a write to avoid a second scan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class ObservedCount:
    """A DataFrame whose rows are counted during its first action, without a separate job."""

    rows: DataFrame
    _seen: Observation

    @property
    def count(self) -> int:
        """The observed row count, available once an action has run."""
        return self._seen.get["rows"]


def observe_count(df: DataFrame, condition: str = "true") -> ObservedCount:
    """Attach an Observation that counts the rows matching ``condition``."""
    obs = Observation()
    return ObservedCount(df.observe(obs, expr(f"count_if({condition}) AS rows")), obs)
