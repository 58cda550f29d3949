"""Default parameters of the ready-made jobs."""

ENV = "prod"
# A refresh run after every landing file of the sample feed.
RUN_AS_OF = "2024-09-01 07:00:00"
# The last run recorded in the stored history.
HISTORY_AS_OF = "2024-04-01 07:00:00"
# A past instant for point-in-time views.
POINT_IN_TIME = "2024-03-01 00:00:00"
# Days without update before an open ticket counts as stale.
STALE_DAYS = 14
# Run times of the two-step resume scenario: the first run sees files landed until CUT.
RESUME_CUT = "2024-04-01 07:00:00"
RESUME_AS_OF_1 = "2024-04-01 07:00:00"
RESUME_AS_OF_2 = RUN_AS_OF
# Run times of the two refreshes that keep the history in two parts.
COMPACTION_AS_OF_1 = "2024-05-01 07:00:00"
COMPACTION_AS_OF_2 = "2024-08-28 07:00:00"
# Days that a finished ticket is kept.
RETENTION_DAYS = 90
