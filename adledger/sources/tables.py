"""Access to the input tables of a deployment folder.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder. Readers are lazy:
Spark prunes columns and pushes filters into the scan of whichever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import ship_package, spread

ACCOUNTS = "ad_accounts"
REPORT_DEFS = "report_defs"
SHEET_TABS = "sheet_tabs"
SHEET_ROWS = "sheet_rows"
SHEET_POLICY = "sheet_policy"
LANDING_FILES = "landing_files"
RUN_OUTCOMES = "run_outcomes"
HEADER_VOCAB = "header_vocab"
ERROR_HINTS = "error_hints"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on the tables of one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}
        ship_package(spark)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    @property
    def accounts(self) -> DataFrame:
        return self[ACCOUNTS]

    @property
    def report_defs(self) -> DataFrame:
        return self[REPORT_DEFS]

    @property
    def sheet_tabs(self) -> DataFrame:
        return self[SHEET_TABS]

    @property
    def sheet_rows(self) -> DataFrame:
        """Stored rows, spread over all cores when the stored files are few."""
        if "_spread_rows" not in self._cache:
            self._cache["_spread_rows"] = spread(self[SHEET_ROWS])
        return self._cache["_spread_rows"]

    @property
    def sheet_policy(self) -> DataFrame:
        return self[SHEET_POLICY]

    @property
    def landing_files(self) -> DataFrame:
        return self[LANDING_FILES]

    @property
    def run_outcomes(self) -> DataFrame:
        return self[RUN_OUTCOMES]

    @property
    def header_vocab(self) -> DataFrame:
        return self[HEADER_VOCAB]

    @property
    def error_hints(self) -> DataFrame:
        return self[ERROR_HINTS]
