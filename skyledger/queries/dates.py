"""Run dates and train/test split dates used by the queries."""

from datetime import date

FIRST_RUN = date(2024, 4, 14)
NEXT_RUN = date(2024, 4, 15)
# First day of the test set for the hourly models.
HELD_OUT_FROM = date(2024, 4, 4)
# Start of the test set for the PM2.5 model: 2024-04-10 00:00 UTC.
HELD_OUT_FROM_EPOCH = 1_712_707_200
