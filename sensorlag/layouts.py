"""Record layouts of the delivered files, held as data.

Positions are 0-based field numbers of comma-separated lines.  The missing-value
codes are those the weather and air-quality providers use; a literal -999 means
missing in every measure.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Weather measures in table order, and the order the regression model expects its features.
MEASURES = ["windDir", "windSpd", "cloudHigh", "visby", "temp", "dewpt"]
FEATURE_ORDER = ["temp", "dewpt", "windSpd", "windDir", "cloudHigh", "visby"]
# Column order of the joined series (the projection the correlation report is built on).
JOINED_ORDER = ["temp", "dewpt", "visby", "windSpd", "cloudHigh", "windDir"]

MISSING_ANY = -999


@dataclass(frozen=True)
class ObservationLayout:
    """Where each value sits in a weather observation line."""

    min_fields: int = 1008
    station: int = 0
    date: int = 2
    time: int = 3
    remarks: int = 1006
    positions: dict = field(default_factory=lambda: {
        "windDir": 7, "windSpd": 10, "cloudHigh": 12, "visby": 16, "temp": 20, "dewpt": 22,
    })
    # Provider missing-value codes per measure (compared after typing).
    sentinels: dict = field(default_factory=lambda: {
        "windDir": [999], "windSpd": [999], "cloudHigh": [99999],
        "visby": [9999], "temp": [9999], "dewpt": [9999],
    })

    @property
    def head_width(self) -> int:
        return max([self.station, self.date, self.time, *self.positions.values()]) + 1


@dataclass(frozen=True)
class TargetLayout:
    """Where each value sits in an air-quality export line."""

    min_fields: int = 10
    city: int = 0
    when: int = 2
    value: int = 7
    min_when_length: int = 16
    sentinels: tuple = (MISSING_ANY,)

    @property
    def head_width(self) -> int:
        return max(self.city, self.when, self.value) + 1


@dataclass(frozen=True)
class PrecipitationLayout:
    """Where each value sits in a precipitation report line."""

    min_fields: int = 7
    station: int = 0
    date: int = 2
    time: int = 3
    period: int = 4
    depth: int = 5
    longest_period: int = 98
    depth_missing: float = 9999.0


OBSERVATIONS = ObservationLayout()
TARGETS = TargetLayout()
PRECIPITATION = PrecipitationLayout()

# Comma-separated list of places: name, then latitude and longitude in decimal degrees.
PLACE_NAME, PLACE_LATITUDE, PLACE_LONGITUDE = 0, 2, 3

# Fixed-width station catalogue and report-count files: name -> (1-based start, length).
CATALOGUE_COLUMNS = {
    "usaf": (1, 6), "wban": (8, 5), "name": (14, 30), "country": (45, 50), "state": (96, 30),
    "latitude": (127, 8), "longitude": (136, 9), "elevation": (146, 9),
}
CATALOGUE_HEADER_LINES = 2
ELEVATION_MISSING = -999.9
INVENTORY_COLUMNS = {"usaf": (1, 6), "wban": (8, 5), "name": (14, 30), "year": (45, 4)}
INVENTORY_FIRST_COUNT_COLUMN = 49
INVENTORY_COUNT_WIDTH = 5
