"""Domain constants shared by all layers."""

from datetime import date

# The eight single-valued categorical attributes of an accident.
LABEL_COLUMNS = (
    "cause",
    "crash_type",
    "severity",
    "day_phase",
    "direction",
    "weather",
    "lane_type",
    "land_use",
)

# The five victim categories, and the totals derived from them.
COUNT_COLUMNS = (
    "deaths",
    "light_injured",
    "severe_injured",
    "unharmed",
    "unidentified",
)
DERIVED_TOTALS = {
    "injured": ("light_injured", "severe_injured"),
    "people": COUNT_COLUMNS,
}
MEASURES = (*COUNT_COLUMNS, *DERIVED_TOTALS)

# Natural keys for locations. City names are not unique across states, and a road point can belong to two cities.
CITY_COLUMNS = ("state", "city")
ROAD_POINT_COLUMNS = ("road", "km")
LOCATION_COLUMNS = (*CITY_COLUMNS, *ROAD_POINT_COLUMNS)
NAMED_LOCATION_COLUMNS = ("state", "state_name", "city", "road", "km")

# Placeholder for null or empty labels in the star schema.
NOT_INFORMED = "Não informado"

# Date range covered by the warehouse calendar.
CALENDAR_START_DATE = date(2000, 1, 1)
CALENDAR_END_DATE = date(2035, 12, 31)
IN_CALENDAR = f"(accident_date BETWEEN DATE '{CALENDAR_START_DATE}' AND DATE '{CALENDAR_END_DATE}')"
OUTSIDE_CALENDAR = f"(NOT coalesce({IN_CALENDAR}, false))"
