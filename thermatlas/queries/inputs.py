"""Input readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from thermatlas.operators.heatmap import filter_mappable
from thermatlas.operators.means import monthly_temperatures, yearly_temperatures
from thermatlas.operators.reports import to_reports
from thermatlas.sources.archives import archives_from_table
from thermatlas.sources.servers import RecordedServer
from thermatlas.sources.tables import read_table


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports from the observations table."""
    return to_reports(read_table(spark, data_dir, "observations"))


def read_mappable_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean temperatures for locations with valid coordinates."""
    return filter_mappable(monthly_temperatures(read_reports(spark, data_dir)))


def read_mappable_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly averages of the monthly mean temperatures for locations with valid coordinates."""
    return filter_mappable(yearly_temperatures(read_reports(spark, data_dir)))


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of files that arrived in the download folder as an archive DataFrame."""
    return archives_from_table(read_table(spark, data_dir, "zip_archives"))


def load_recorded_server(spark: SparkSession, data_dir: str) -> RecordedServer:
    """Return a file server that replays the recorded responses."""
    return RecordedServer(
        *(
            read_table(spark, data_dir, name)
            for name in ("listing_responses", "file_responses")
        )
    )
