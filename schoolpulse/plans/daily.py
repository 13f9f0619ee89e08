"""The restartable daily pipeline, from source extraction to published files."""

import logging
from collections.abc import Callable
from datetime import datetime

from schoolpulse.functions.timestamps import format_path_timestamp
from schoolpulse.plans import publish
from schoolpulse.plans.extract import Source, extract
from schoolpulse.plans.stores import Lake, Outputs
from schoolpulse.rules import DEFAULT_RULES, Rules
from schoolpulse.session import describe_failure
from schoolpulse.sources.folders import Folder

logger = logging.getLogger(__name__)

STAGES = ("extract", "mart", "alerts", "digest", "report", "message")


class StageFailed(RuntimeError):
    """Raised when a stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, reason: str):
        super().__init__(f"Stage {stage} failed. {reason}")
        self.stage = stage


class _StageCheckpoints:
    """Tracks completed stages with numbered markers in the output folder."""

    def __init__(self, outputs: Outputs, as_of: datetime):
        self.folder = Folder(outputs.spark, f"{outputs.folder}/progress")
        self.clock = format_path_timestamp(as_of)

    def _last_marker(self) -> tuple[int, str | None, str | None]:
        if not (markers := self.folder.names()):
            return 0, None, None
        sequence_number, as_of, stage = markers[-1].split("-")
        return int(sequence_number), as_of, stage

    def first_stage_to_run(self) -> int:
        """Return the next stage index if the last run is incomplete with this ``as_of``, else 0."""
        _, as_of, stage = self._last_marker()
        return (
            STAGES.index(stage) + 1
            if as_of == self.clock and stage != STAGES[-1]
            else 0
        )

    def mark(self, stage: str) -> None:
        """Record that a stage has completed."""
        self.folder.make(f"{self._last_marker()[0] + 1:08d}-{self.clock}-{stage}")


def run_daily(
    source: Source,
    lake: Lake,
    outputs: Outputs,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
    until: str = STAGES[-1],
    allow_stale: bool = False,
) -> list[str]:
    """Run the stages up to and including ``until``, and return those that ran.

    Rerunning an incomplete run with the same ``as_of`` resumes after the last completed stage. A
    failure raises ``StageFailed``. This includes a failed snapshot extraction, unless
    ``allow_stale`` permits falling back to the last good version.
    """

    def extract_all() -> None:
        extraction = extract(source, lake, outputs)
        if not allow_stale:
            extraction.raise_for_failures()

    stage_runners: dict[str, Callable[[], None]] = {
        "extract": extract_all,
        "mart": lambda: publish.publish_mart(lake.snapshots(), outputs, as_of, rules),
        "alerts": lambda: publish.publish_alerts(outputs, as_of, rules),
        "digest": lambda: publish.publish_digest(outputs, as_of, rules),
        "report": lambda: publish.publish_report(
            lake.snapshots(), outputs, as_of, rules
        ),
        "message": lambda: publish.publish_message(outputs, rules),
    }
    checkpoints = _StageCheckpoints(outputs, as_of)
    stages = list(STAGES[checkpoints.first_stage_to_run() : STAGES.index(until) + 1])
    for stage in stages:
        logger.info("Running stage %s", stage)
        try:
            stage_runners[stage]()
        except Exception as error:
            raise StageFailed(stage, describe_failure(error)) from error
        checkpoints.mark(stage)
    return stages
