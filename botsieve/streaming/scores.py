"""Score the topic's windows with a trained model as they close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.learning.scoring import WindowModel
from botsieve.settings import DEFAULTS, Settings
from botsieve.sinks.batch_table import BatchTable
from botsieve.streaming.intake import TopicIngestor
from botsieve.streaming.runner import ZERO_INTERVAL_TRIGGER, Job, Trigger

_SCHEMA = """ip string, window_start bigint, event_count bigint, click_count bigint,
    category_count bigint, bot_score double"""


class WindowScorer:
    """Appends each closed window with its ``bot_score`` to ``scores``.

    The model isn't part of the streaming state, so the job can restart with a newer one.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.intake = TopicIngestor(spark, job_dir)
        self.scores = BatchTable(spark, f"{job_dir}/scores", _SCHEMA)
        self._settings = settings

    def start(
        self,
        records: DataFrame,
        model_path: str,
        trigger: Trigger = ZERO_INTERVAL_TRIGGER,
    ) -> Job:
        model = WindowModel.load(model_path)

        def write_scores(
            closed_windows: DataFrame, batch_id: int, max_event_time: int | None
        ) -> None:
            self.scores.commit(batch_id, model.score(closed_windows))

        return self.intake.start_with_windows(
            records, self._settings, write_scores, trigger
        )
