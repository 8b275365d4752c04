"""Domain defaults for Windows security event analytics.

Every value here is a default argument, never a hard limit: each operator
takes its vocabulary, window and host list as parameters.
"""

# Event ids watched per host (Sysmon ids below 100, Security-log ids above),
# in the order the feature columns appear.
HOST_EVENT_IDS = (1, 3, 8, 10, 11, 12, 4624, 4625, 4648, 4658, 4661, 4663,
                  4672, 4698, 4768, 5140, 5145, 5156, 5158)

# Event ids watched per user account, in feature-column order.
USER_EVENT_IDS = (4624, 4625, 4627, 4648, 4658, 4661, 4672, 4697, 4698,
                  4768, 4779, 5140, 5145, 5158)

# Trailing window widths in seconds.
HOST_WINDOW_SECONDS = 1800
USER_WINDOW_SECONDS = 3600

# Benign hosts that attack-lab records are overlaid on, in round-robin order.
TARGET_HOSTS = ("DC-CORE-01", "DC-CORE-02", "FS-SHARE-01", "MX-RELAY-01")

# Attack indicators: name -> event ids whose counts are summed.
INDICATORS = (
    ("total_authN_events", (4624, 4625)),
    ("hash_attack", (4648, 4624, 4672, 10)),
    ("phishing", (1, 11)),
)

# Calendar offsets (years, months, days) that move captures near 1970-01-01.
PLAYBOOK_SHIFT = (50, 9, 22)
APT_SHIFT = (51, 5, 10)

# Threshold on the first principal component for one-sided outliers.
PC1_THRESHOLD = 2.4

# Layout of one feature message: time, host, total, label, then the event
# counts in HOST_EVENT_IDS order, then the indicator sums.
MESSAGE_FIELDS = 4 + len(HOST_EVENT_IDS) + len(INDICATORS)


def event_columns(ids=HOST_EVENT_IDS):
    """Feature column names for an event vocabulary, in vocabulary order."""
    return [f"event_{i}" for i in ids]


def indicator_columns():
    return [name for name, _ in INDICATORS]


def ratio_columns(ids=HOST_EVENT_IDS):
    """The 22 model features: event ratios then indicator ratios."""
    return event_columns(ids) + indicator_columns()
