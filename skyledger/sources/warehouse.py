"""The layered warehouse: base tables, staging tables and published models.

Tables are Parquet datasets under ``<root>/<layer>/<table>``. Raw weather
is append-only; air quality is partitioned by ``date`` so an upsert rewrites
only the dates it touches; the daily fact snapshot is replaced in full.
Models are published as session views named ``<layer>_<model>``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.sources.tables import conform, read_table

# Stored base tables: name -> (layer, declared table name, partition column).
BASE_TABLES = {
    "dim_city": ("core", "dim_city", None),
    "weather_raw": ("raw", "weather_hourly", None),
    "air_quality": ("raw", "air_quality", "date"),
}

# Payloads are parsed by one task a row group, so their files get small ones. The size is
# that of compressed data, about a quarter of the text.
PAYLOAD_ROW_GROUP_BYTES = 4 * 1024 * 1024


def take_place(spark: SparkSession, new: str, current: str, earlier: str) -> None:
    """Make a finished folder the current one. What it replaces moves into the folder ``earlier``, and nothing is removed."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(current).getFileSystem(spark._jsc.hadoopConfiguration())
    moves = [(new, current)]
    if files.exists(path(current)):
        files.mkdirs(path(earlier))
        moves.insert(0, (current, f"{earlier}/until-{uuid.uuid4().hex[:12]}"))
    for source, target in moves:
        if not files.rename(path(source), path(target)):
            raise OSError(f"could not move {source} to {target}")


class Warehouse:
    """Paths and write modes of the layered tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.views: set[str] = set()
        self.attached: dict[str, str] = {}
        self.staged: list[str] = []

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def base_path(self, name: str) -> str:
        layer, table, _ = BASE_TABLES[name]
        return self.path(layer, table)

    # -- creating -----------------------------------------------------------------
    def exists(self, name: str) -> bool:
        """Whether a base table has been created (its folder can be listed)."""
        try:
            self.spark.read.schema(schemas.TABLES[name]).parquet(self.base_path(name))
            return True
        except AnalysisException:
            return False

    def init_tables(self) -> None:
        """Create the three base tables empty if they do not exist yet; safe to repeat."""
        for name in BASE_TABLES:
            if not self.exists(name):
                self._write(self.spark.createDataFrame([], schemas.TABLES[name]), name, "append")

    def import_tables(self, folder: str, names=tuple(BASE_TABLES)) -> None:
        """Load stored tables from an exported folder into the base tables."""
        for name in names:
            self._write(read_table(self.spark, folder, name), name, "append")

    def attach_tables(self, folder: str, names) -> None:
        """Read stored tables of an exported folder in place, together with what is written here.

        Nothing is copied. Rows appended here add to the attached ones. In a partitioned
        table, a partition written here stands for the attached rows of the same key.
        """
        self.attached |= dict.fromkeys(names, folder)

    # -- reading ------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """A base table with its declared schema and column order."""
        schema = schemas.TABLES[name]
        df = conform(self.spark.read.schema(schema).parquet(self.base_path(name)), schema)
        if name not in self.attached:
            return df
        given = read_table(self.spark, self.attached[name], name)
        partition = BASE_TABLES[name][2]
        if partition:
            # One key per partition folder, read from the folder names alone.
            given = given.join(df.select(partition).distinct(), partition, "left_anti")
        return given.select(df.columns).unionByName(df)

    def read_partitions(self, name: str, keys: list) -> DataFrame:
        """The rows of some partitions; the folders of all others are not even listed."""
        schema, partition = schemas.TABLES[name], BASE_TABLES[name][2]
        folders = {key: f"{self.base_path(name)}/{partition}={key}" for key in keys}
        own = [key for key, folder in folders.items() if self.has_folder(folder)]
        if own:
            reader = self.spark.read.schema(schema).option("basePath", self.base_path(name))
            rows = conform(reader.parquet(*[folders[key] for key in own]), schema)
        else:
            rows = self.spark.createDataFrame([], schema)
        if name in self.attached:
            given = read_table(self.spark, self.attached[name], name)
            rows = rows.unionByName(given.filter(F.col(partition).isin([key for key in keys if key not in own])))
        return rows

    def has_folder(self, path: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    # -- writing ------------------------------------------------------------------
    def replace(self, name: str, df: DataFrame) -> None:
        """Put other rows in place of a whole base table, which they may be computed from.

        They are written in full first. The earlier table moves to ``_earlier``, for the owner to keep or delete.
        """
        new = self.path("_staging", f"{name}-{uuid.uuid4().hex[:12]}")
        self._write(df, name, "error", path=new)
        take_place(self.spark, new, self.base_path(name), self.path("_earlier", name))
        self.attached.pop(name, None)
        self._refresh_views()

    def _refresh_views(self) -> None:
        for view in self.views:  # published views list their files anew
            self.spark.catalog.refreshTable(view)

    def _write(self, df: DataFrame, name: str, mode: str, dynamic: bool = False, path: str | None = None) -> None:
        _, _, partition = BASE_TABLES[name]
        rows = conform(df, schemas.TABLES[name])
        if partition:
            # Rows of one date go to few tasks, so each date gets a few
            # large files; AQE splits a hot date and merges small ones.
            rows = rows.hint("rebalance", partition)
        writer = rows.write.mode(mode)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        if partition:
            writer = writer.partitionBy(partition)
        if "payload" in rows.columns:
            writer = writer.option("parquet.block.size", PAYLOAD_ROW_GROUP_BYTES)
        writer.parquet(path or self.base_path(name))
        self._refresh_views()

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows without touching stored files."""
        if name in self.attached and BASE_TABLES[name][2]:
            raise ValueError(f"{name} is read in place; only whole partitions of it can be written")
        self._write(df, name, "append")

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``; others stay as they are."""
        self._write(df, name, "overwrite", dynamic=True)

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write a DataFrame once to a fresh staging folder and read it back.

        Cuts the lineage: later steps (checks, writes, retries) read the
        written files instead of recomputing, so a remote fetch is made once.
        """
        path = self.path("_staging", f"{label}-{uuid.uuid4().hex[:12]}")
        df.write.mode("error").parquet(path)
        self.staged.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_staged(self) -> None:
        """Remove the folders that :meth:`stage` wrote, once nothing reads them any more."""
        while self.staged:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.staged.pop())
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def write_table(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Replace a stored model table in full and return it read back."""
        path = self.path(layer, table)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_table(self, layer: str, table: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(layer, table))

    # -- publishing ---------------------------------------------------------------
    def publish_view(self, layer: str, model: str, df: DataFrame) -> str:
        """Expose a model as a session view named ``<layer>_<model>``."""
        name = f"{layer}_{model}"
        df.createOrReplaceTempView(name)
        self.views.add(name)
        return name
