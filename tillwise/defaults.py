"""Business settings used as defaults for job keyword arguments."""

from datetime import date

# Number of articles recommended to each customer.
LIST_LENGTH = 12

# Length of the history lookback window in days, ending on each customer's last purchase date.
HISTORY_DAYS = 7

# First day of the latest trading week. Starts both the best-seller window and the evaluation holdout.
LAST_WEEK_START = date(2020, 9, 16)
