"""Station file schema and the hourly fields available for analysis."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

# The 125 column names of a Local Climatological Data station file, in file order.
FILE_COLUMNS = tuple("""
    STATION DATE LATITUDE LONGITUDE ELEVATION NAME REPORT_TYPE SOURCE
    HourlyAltimeterSetting HourlyDewPointTemperature HourlyDryBulbTemperature HourlyPrecipitation
    HourlyPresentWeatherType HourlyPressureChange HourlyPressureTendency HourlyRelativeHumidity HourlySkyConditions
    HourlySeaLevelPressure HourlyStationPressure HourlyVisibility HourlyWetBulbTemperature HourlyWindDirection
    HourlyWindGustSpeed HourlyWindSpeed
    Sunrise Sunset
    DailyAverageDewPointTemperature DailyAverageDryBulbTemperature DailyAverageRelativeHumidity
    DailyAverageSeaLevelPressure DailyAverageStationPressure DailyAverageWetBulbTemperature DailyAverageWindSpeed
    DailyCoolingDegreeDays DailyDepartureFromNormalAverageTemperature DailyHeatingDegreeDays
    DailyMaximumDryBulbTemperature DailyMinimumDryBulbTemperature DailyPeakWindDirection DailyPeakWindSpeed
    DailyPrecipitation DailySnowDepth DailySnowfall DailySustainedWindDirection DailySustainedWindSpeed DailyWeather
    MonthlyAverageRH MonthlyDaysWithGT001Precip MonthlyDaysWithGT010Precip MonthlyDaysWithGT32Temp
    MonthlyDaysWithGT90Temp MonthlyDaysWithLT0Temp MonthlyDaysWithLT32Temp
    MonthlyDepartureFromNormalAverageTemperature MonthlyDepartureFromNormalCoolingDegreeDays
    MonthlyDepartureFromNormalHeatingDegreeDays MonthlyDepartureFromNormalMaximumTemperature
    MonthlyDepartureFromNormalMinimumTemperature MonthlyDepartureFromNormalPrecipitation MonthlyDewpointTemperature
    MonthlyGreatestPrecip MonthlyGreatestPrecipDate MonthlyGreatestSnowDepth MonthlyGreatestSnowDepthDate
    MonthlyGreatestSnowfall MonthlyGreatestSnowfallDate MonthlyMaxSeaLevelPressureValue
    MonthlyMaxSeaLevelPressureValueDate MonthlyMaxSeaLevelPressureValueTime MonthlyMaximumTemperature
    MonthlyMeanTemperature MonthlyMinSeaLevelPressureValue MonthlyMinSeaLevelPressureValueDate
    MonthlyMinSeaLevelPressureValueTime MonthlyMinimumTemperature MonthlySeaLevelPressure MonthlyStationPressure
    MonthlyTotalLiquidPrecipitation MonthlyTotalSnowfall MonthlyWetBulb
    AWND CDSD CLDD DSNW HDSD HTDD DYTS DYHF NormalsCoolingDegreeDay NormalsHeatingDegreeDay
    ShortDurationEndDate005 ShortDurationEndDate010 ShortDurationEndDate015 ShortDurationEndDate020
    ShortDurationEndDate030 ShortDurationEndDate045 ShortDurationEndDate060 ShortDurationEndDate080
    ShortDurationEndDate100 ShortDurationEndDate120 ShortDurationEndDate150 ShortDurationEndDate180
    ShortDurationPrecipitationValue005 ShortDurationPrecipitationValue010 ShortDurationPrecipitationValue015
    ShortDurationPrecipitationValue020 ShortDurationPrecipitationValue030 ShortDurationPrecipitationValue045
    ShortDurationPrecipitationValue060 ShortDurationPrecipitationValue080 ShortDurationPrecipitationValue100
    ShortDurationPrecipitationValue120 ShortDurationPrecipitationValue150 ShortDurationPrecipitationValue180
    REM BackupDirection BackupDistance BackupDistanceUnit BackupElements BackupElevation BackupEquipment
    BackupLatitude BackupLongitude BackupName WindEquipmentChangeDate
    """.split())

# Locations are keyed by their raw coordinate strings, so 10.5 and 10.50 are different locations.
LOCATION = ("lat", "lon")
STATION = ("station",)


def raw_schema(columns: Sequence[str] = FILE_COLUMNS) -> str:
    """Return the DDL schema for raw data, with a nullable string for each column."""
    return ", ".join(f"`{name}` string" for name in columns)


class Field(NamedTuple):
    """An hourly measurement. ``label`` is used on maps and in long-format tables; ``name`` is its typed column."""

    label: str
    name: str

    @property
    def column(self) -> str:
        """The name of the source column that holds the field's raw values."""
        return f"Hourly{self.label}"


ALTIMETER = Field("AltimeterSetting", "altimeter")
DEW = Field("DewPointTemperature", "dew")
DRY = Field("DryBulbTemperature", "dry")
PRECIPITATION = Field("Precipitation", "precipitation")
WEATHER = Field("PresentWeatherType", "weather")
PRESSURE_CHANGE = Field("PressureChange", "pressure_change")
PRESSURE_TENDENCY = Field("PressureTendency", "pressure_tendency")
HUMIDITY = Field("RelativeHumidity", "humidity")
SKY = Field("SkyConditions", "sky")
SEA_LEVEL_PRESSURE = Field("SeaLevelPressure", "sea_level_pressure")
STATION_PRESSURE = Field("StationPressure", "station_pressure")
VISIBILITY = Field("Visibility", "visibility")
WET = Field("WetBulbTemperature", "wet")
DIRECTION = Field("WindDirection", "direction")
GUST = Field("WindGustSpeed", "gust")
WIND = Field("WindSpeed", "wind")

HOURLY_FIELDS = (
    ALTIMETER,
    DEW,
    DRY,
    PRECIPITATION,
    WEATHER,
    PRESSURE_CHANGE,
    PRESSURE_TENDENCY,
    HUMIDITY,
    SKY,
    SEA_LEVEL_PRESSURE,
    STATION_PRESSURE,
    VISIBILITY,
    WET,
    DIRECTION,
    GUST,
    WIND,
)

DEFAULT_KEYWORDS = "WindSpeed, BulbTemperature"


def select_fields(keywords: str = DEFAULT_KEYWORDS) -> tuple[Field, ...]:
    """Return the hourly fields whose column name contains any of the comma-separated keywords, ignoring ASCII case.

    Fields are unique and in file order, regardless of keyword order or overlap. Raises ``ValueError`` if no field
    matches, because the analysis would otherwise succeed with empty maps.
    """
    trimmed = (keyword.strip(string.whitespace) for keyword in keywords.split(","))
    normalized = {
        keyword.lower() for keyword in trimmed if keyword and keyword.isascii()
    }
    fields = tuple(
        field
        for field in HOURLY_FIELDS
        if any(keyword in field.column.lower() for keyword in normalized)
    )
    if not fields:
        raise ValueError(f"no hourly field matches the keywords {keywords!r}")
    return fields


def value_schema(fields: Sequence[Field]) -> str:
    """Return the DDL schema for typed measurements, with a nullable double for each field."""
    return ", ".join(f"{field.name} double" for field in fields)


DEFAULT_FIELDS = select_fields(DEFAULT_KEYWORDS)
