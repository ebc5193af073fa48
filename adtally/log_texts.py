"""Run-log message templates. Operators and their tools search the logs for these strings.

They use ``%`` placeholders, which work in both Python and Spark's ``format_string``.
"""

from adtally.schemas import DAILY, HOURLY

DONE = {
    HOURLY: "Hourly report for %s: DONE",
    DAILY: "Daily report for %s: DONE",
}
FAILED_WITH_TRACEBACK = {
    HOURLY: "Hourly report for %s: failed with traceback:\n%s",
    DAILY: "Daily report for %s: failed with traceback:\n%s",
}
EMPTY = {
    HOURLY: "Hourly report for %s: no events",
    DAILY: "Daily report for %s: no events",
}
INCOMPLETE_DAY = "%d/24 batch files found"
FILE_NOT_FOUND = "Batch file %s not found"
FOLDER_NOT_FOUND = "Batch folder %s not found"
INVALID_BATCH_NAME = "Batch file %s rejected: not a batch name"
INVALID_HEADER = "Batch file %s rejected: not the standard header"
UNKNOWN_FIELD_MSG = "Unknown grouping field '%s'"
UNKNOWN_LOG_DAY_MSG = "Unknown log day '%s'"
SURVIVAL_RATE_MSG = "Event survival rate %s: %d of %d events kept"
