"""Default business rules and sizing parameters. Callers can override them through function arguments."""

from datetime import datetime, timedelta

# Supported country codes.
ALLOWED_COUNTRIES = ("SG", "MY", "TH", "PH", "ID", "VN", "MM", "KH", "LA", "BN")

# Ratios above which a batch is blocked (rejects) or raises an alert (unknown countries, missing names).
MAX_REJECT_RATIO = 0.05
MAX_UNKNOWN_COUNTRY_RATIO = 0.01
MAX_MISSING_NAME_RATIO = 0.10

# The source system has no valid updates before this timestamp.
MIN_UPDATE_TIMESTAMP = datetime(2000, 1, 1)

# A batch is processed at 06:00 on the following day, and the run waits up to an hour for its files.
RUN_DELAY = timedelta(days=1, hours=6)
FILE_WAIT_TIMEOUT = timedelta(hours=1)

# Data files in a batch folder match part-*.csv.
DATA_FILE_PREFIX = "part-"
DATA_FILE_SUFFIX = ".csv"

# Sizing of files, shuffles and joins.
MAX_ROWS_PER_FILE = 500_000
COMPACTION_PARTITIONS = 120
BYTES_PER_SHUFFLE_PARTITION = 256 * 1024 * 1024
MIN_SHUFFLE_PARTITIONS = 200
ROWS_PER_SORTING_TASK = 1_000_000
MAX_BROADCAST_BYTES = 10 * 1024 * 1024
MIN_SALTS = 20

# Key sets get a higher broadcast threshold, because broadcasting them avoids shuffling a whole batch or table.
MAX_BROADCAST_KEY_BYTES = 64 * 1024 * 1024

# Maximum files per streaming micro-batch. Remaining files are deferred to the next one.
MAX_FILES_PER_INCREMENT = 1000
