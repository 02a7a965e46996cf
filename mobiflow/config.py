"""Defaults shared by the jobs.

Every value here is also an argument of the functions that use it; these are
the settings the jobs use by default.
"""

from datetime import date, datetime, timedelta

# Wall clock used for every "local" column.
LOCAL_TZ = "Europe/Paris"

# The moment the data set describes as "now" (UTC wall clock); flags such as
# "active" or "planned" and the calendar's end are judged against it.
DATA_NOW = datetime(2025, 11, 2, 12, 0, 0)

# First local day kept by the hourly facts and the daily disruption fact.
FACT_START = date(2025, 9, 29)

# First day of the calendar dimension.
CALENDAR_START = date(2024, 1, 1)

# Late-data window of the incremental station models.
LOOKBACK = timedelta(hours=2)

# First year kept by the holiday load.
HOLIDAY_MIN_YEAR = 2024

# City bounding box for air-quality locations: longitude and latitude bounds.
CITY_BOX = {"lon_min": 2.2241, "lon_max": 2.4699, "lat_min": 48.8156, "lat_max": 48.9021}

# A location whose last update is older than this is not fetched.
SENSOR_ACTIVE_DAYS = 7

# Mean Earth radius in metres for great-circle distances.
EARTH_RADIUS_M = 6371008.8
