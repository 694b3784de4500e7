"""The column layout of station files, and helpers for selecting measure columns."""

from collections.abc import Iterable

# Column names of a Local Climatological Data station file, in file order.
COLUMNS = tuple("""
    STATION DATE LATITUDE LONGITUDE ELEVATION NAME REPORT_TYPE SOURCE HourlyAltimeterSetting
    HourlyDewPointTemperature HourlyDryBulbTemperature HourlyPrecipitation HourlyPresentWeatherType
    HourlyPressureChange HourlyPressureTendency HourlyRelativeHumidity HourlySkyConditions
    HourlySeaLevelPressure HourlyStationPressure HourlyVisibility HourlyWetBulbTemperature
    HourlyWindDirection HourlyWindGustSpeed HourlyWindSpeed Sunrise Sunset DailyAverageDewPointTemperature
    DailyAverageDryBulbTemperature DailyAverageRelativeHumidity DailyAverageSeaLevelPressure
    DailyAverageStationPressure DailyAverageWetBulbTemperature DailyAverageWindSpeed DailyCoolingDegreeDays
    DailyDepartureFromNormalAverageTemperature DailyHeatingDegreeDays DailyMaximumDryBulbTemperature
    DailyMinimumDryBulbTemperature DailyPeakWindDirection DailyPeakWindSpeed DailyPrecipitation
    DailySnowDepth DailySnowfall DailySustainedWindDirection DailySustainedWindSpeed DailyWeather
    MonthlyAverageRH MonthlyDaysWithGT001Precip MonthlyDaysWithGT010Precip MonthlyDaysWithGT32Temp
    MonthlyDaysWithGT90Temp MonthlyDaysWithLT0Temp MonthlyDaysWithLT32Temp
    MonthlyDepartureFromNormalAverageTemperature MonthlyDepartureFromNormalCoolingDegreeDays
    MonthlyDepartureFromNormalHeatingDegreeDays MonthlyDepartureFromNormalMaximumTemperature
    MonthlyDepartureFromNormalMinimumTemperature MonthlyDepartureFromNormalPrecipitation
    MonthlyDewpointTemperature MonthlyGreatestPrecip MonthlyGreatestPrecipDate MonthlyGreatestSnowDepth
    MonthlyGreatestSnowDepthDate MonthlyGreatestSnowfall MonthlyGreatestSnowfallDate
    MonthlyMaxSeaLevelPressureValue MonthlyMaxSeaLevelPressureValueDate MonthlyMaxSeaLevelPressureValueTime
    MonthlyMaximumTemperature MonthlyMeanTemperature MonthlyMinSeaLevelPressureValue
    MonthlyMinSeaLevelPressureValueDate MonthlyMinSeaLevelPressureValueTime MonthlyMinimumTemperature
    MonthlySeaLevelPressure MonthlyStationPressure MonthlyTotalLiquidPrecipitation MonthlyTotalSnowfall
    MonthlyWetBulb AWND CDSD CLDD DSNW HDSD HTDD DYTS DYHF NormalsCoolingDegreeDay NormalsHeatingDegreeDay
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

MEASURES = tuple(name for name in COLUMNS if name.startswith("Hourly"))
TEMPERATURE = "HourlyDryBulbTemperature"
DEW_POINT = "HourlyDewPointTemperature"
HUMIDITY = "HourlyRelativeHumidity"
PRECIPITATION = "HourlyPrecipitation"
WIND_DIRECTION = "HourlyWindDirection"
WIND_SPEED = "HourlyWindSpeed"

# Locations are keyed by the raw coordinate strings, so "40.0" and "40.00" are different locations.
LOCATION = ("lat", "lon")
YEAR_LOCATION = ("year", *LOCATION)


def label(measure: str) -> str:
    """Return the display name of a measure, used in results and on maps."""
    return measure.removeprefix("Hourly")


def match_measures(patterns: Iterable[str]) -> list[str]:
    """Return the hourly columns whose name contains any of the patterns (case-insensitive), in file order."""
    substrings = [patterns] if isinstance(patterns, str) else list(patterns)
    matched = [
        name
        for name in MEASURES
        if any(substring.casefold() in name.casefold() for substring in substrings)
    ]
    if not matched:
        raise ValueError(
            f"No hourly column matches {substrings}; the choices are {', '.join(MEASURES)}"
        )
    return matched


def build_string_schema(column_names: Iterable[str]) -> str:
    """Build a DDL schema with one string column per name."""
    return ", ".join(f"{name} string" for name in column_names)
