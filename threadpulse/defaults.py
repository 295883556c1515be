"""Default settings for the three reports. Durations are in seconds."""

HOUR = 3600

# Event time advances in ticks. MAX_DELAY is the allowed lateness between a row's creation and its arrival.
TICK_SECONDS = 300
MAX_DELAY = 300

# Post statistics: how long a post stays active, and how often each report runs.
STATS_WINDOW = 12 * HOUR
COUNTS_PERIOD = HOUR // 2
ENGAGED_PERIOD = HOUR

# Follow suggestions: activity window, report interval, suggestions per person and the default watchlist.
FOLLOW_WINDOW = 4 * HOUR
FOLLOW_PERIOD = HOUR
NUM_SUGGESTIONS = 5
TRACKED_PERSON_IDS = (129, 986, 618, 296, 814, 379, 441, 655, 836, 929)

# Unusual activity: model refit interval, cap on distinct bigrams per text, and clustering parameters.
MODEL_PERIOD = 12 * HOUR
MAX_DISTINCT_BIGRAMS = 64
NUM_CLUSTERS = 10
MIN_CLUSTER_POINTS = 30
MIN_MODEL_POINTS = 2000
CONVERGENCE_TOLERANCE = 0.00001
OUTLIER_PERCENTILE = 0.99
OUTLIER_GAP_FACTOR = 2.0

TOPIC_SHARDS = 4

# Micro-batch size limits when loading a backlog: file bytes per input, or messages from a broker.
BATCH_BYTES = 64 << 30
BATCH_MESSAGES = 200_000_000

# Number of records a producer sends to a broker before checkpointing its progress.
SEND_RECORDS = 10_000_000
