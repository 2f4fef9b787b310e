"""A table of a consumer group's committed offsets, for use by lag reports and other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.sinks.batch_table import BatchTable
from botsieve.sources.tables import SCHEMAS
from botsieve.sources.topics import get_group_offsets


class OffsetLog(BatchTable):
    """A log with the ``offset_commits`` schema, plus ``records_read`` for this job's commits.

    Batch 0 contains the inherited commits, unchanged, and the job's starting offsets.
    Each subsequent batch contains the end offsets of one micro-batch.
    """

    def __init__(self, spark: SparkSession, path: str, group_id: str) -> None:
        schema = f"{SCHEMAS['offset_commits']}, records_read bigint"
        super().__init__(spark, path, schema, time="commit_id")
        self.group_id = group_id

    def begin(self, prior_commits_df: DataFrame, offsets_df: DataFrame) -> None:
        last_commit_id = prior_commits_df.selectExpr("max(commit_id)").first()[0]
        valid_df = offsets_df.filter("next_offset IS NOT NULL").withColumn(
            "records_read", F.lit(0)
        )
        new_commits_df = self._numbered(valid_df, last_commit_id)
        self.commit(
            0, prior_commits_df.unionByName(new_commits_df, allowMissingColumns=True)
        )

    def advance(self, batch_id: int, records_df: DataFrame) -> None:
        """Commit the end offsets of a micro-batch."""
        offsets_df = records_df.groupBy("partition_id").agg(
            F.expr("max(msg_offset) + 1 AS next_offset"),
            F.count("*").alias("records_read"),
        )
        self.commit(
            batch_id + 1, self._numbered(offsets_df, self.note(batch_id).get("reach"))
        )

    def positions(self) -> DataFrame:
        """Return the first offset in each partition whose results have not been written yet."""
        return get_group_offsets(self.read(), self.group_id)

    def _numbered(self, offsets_df: DataFrame, last_commit_id: int | None) -> DataFrame:
        row_number = F.row_number().over(Window.orderBy("partition_id")).cast("bigint")
        return offsets_df.withColumns(
            {
                "commit_id": row_number + (last_commit_id or 0),
                "group_id": F.lit(self.group_id),
                "committed_at": F.current_timestamp(),
            }
        )
