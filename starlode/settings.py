"""Default settings shared by queries and jobs."""

# Minimum number of baskets that must contain an itemset for it to be frequent.
MIN_SUPPORT = 8

# Users with more than this many businesses are considered active.
ACTIVE_USER_THRESHOLD = 8

# Reviews received before this timestamp belong to the first of two deliveries.
DELIVERY_CUTOFF = "2024-10-01 00:00:00+00:00"

# Number of members per row in paginated exports.
PAGE_SIZE = 100
