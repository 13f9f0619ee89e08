"""Structured Streaming jobs that incrementally update stored tables.

These jobs do not use watermarks. Offline devices sync months late, so a watermark would drop
their records. Clock skew also produces timestamps years in the future, which would advance the
watermark past all other events. Instead, each micro-batch is merged into the stored tables,
correcting earlier results where needed.
"""

from schoolpulse.streaming.conversion import LoginConversionStream
from schoolpulse.streaming.job import StreamJob, read_stream
from schoolpulse.streaming.logins import LoginRollupStream, SilenceStream
from schoolpulse.streaming.renewals import RenewalAlertStream
from schoolpulse.streaming.study import DailyStudyStream, StudyIngestStream

__all__ = [
    "DailyStudyStream",
    "LoginConversionStream",
    "LoginRollupStream",
    "RenewalAlertStream",
    "SilenceStream",
    "StreamJob",
    "StudyIngestStream",
    "read_stream",
]
