"""Library-specific session settings for tuning broadcast and skew thresholds per cluster."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A table is broadcast only if its measured size is below this threshold.
BROADCAST_BYTES = Setting("spark.termloom.broadcastBytes", 48 * 2**20)

# A join key or ranking group with more rows than this is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.termloom.hotKeyRows", 50_000)
