"""Access to a data folder, where each source table is stored as `<name>.parquet` with its declared schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.sources import schemas
from blotter.sources.delivery import Delivery

CRIME_TABLES = ("crimes_past", "crimes_recent")

TABLE_SCHEMAS = {
    "crimes_past": schemas.CRIMES,
    "crimes_recent": schemas.CRIMES,
    "crime_updates": schemas.UPDATES,
    "police_stations": schemas.STATIONS,
    "geocodes": schemas.GEOCODES,
    "zip_income": schemas.INCOMES,
    "district_borders": schemas.BORDERS,
    "crime_lines": schemas.LINES,
    "lookup_lines": schemas.LINES,
}


@dataclass(frozen=True)
class DataFolder:
    """Reads the tables in a data folder with explicit schemas, avoiding a schema inference job."""

    spark: SparkSession
    path: str

    def location(self, table: str) -> str:
        """Return the path of a table's file or folder."""
        return f"{self.path}/{table}.parquet"

    def read(self, *tables: str) -> DataFrame:
        """Read tables that share a schema in a single scan."""
        return self.spark.read.schema(TABLE_SCHEMAS[tables[0]]).parquet(
            *map(self.location, tables)
        )

    def crimes(self) -> DataFrame:
        """Read both crime tables as one DataFrame."""
        return self.read(*CRIME_TABLES)

    def crime_files(self) -> dict[str, DataFrame]:
        """Read the historical and recent crime tables, keyed by table name."""
        return {table: self.read(table) for table in CRIME_TABLES}

    def crime_locations(self) -> list[str]:
        """Return the paths of both crime tables."""
        return [self.location(table) for table in CRIME_TABLES]

    def stations(self) -> DataFrame:
        """Read the police stations table."""
        return self.read("police_stations")

    def updates(self) -> DataFrame:
        """Read the raw change feed, including duplicates."""
        return self.read("crime_updates")

    def geocodes(self) -> DataFrame:
        """Read coordinates and their raw ZIP codes."""
        return self.read("geocodes")

    def incomes(self) -> DataFrame:
        """Read ZIP codes and their raw median incomes."""
        return self.read("zip_income")

    def delivery(self, *tables: str) -> Delivery:
        """Build a delivery from the given tables of raw CSV lines."""
        return Delivery.of_lines(self.read(*tables))
