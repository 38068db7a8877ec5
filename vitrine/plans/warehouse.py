"""Loading the warehouse: layers, full-refresh table loads and views.

A full refresh writes the new content into a folder of its own, then points
the catalog table at it in one step.  A run stopped at any point leaves a
whole table, the previous or the new one, and a rerun replaces it completely;
content is never appended.  Only a table whose columns change is dropped and
created anew.
Folders of earlier versions are left for the operator's retention policy;
this code deletes nothing.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.models import MODELS, view_sql

LAYERS = ("staging", "dimensions", "mart")
# Layer of each warehouse table; any other table goes to staging.
TABLE_LAYERS = {"stg_produits": "staging", "dim_marques": "dimensions",
                "dim_categories": "dimensions", "fait_produits": "mart",
                "dim_produits_historique": "dimensions", "fait_produits_repares": "mart"}
DEFAULT_LAYER = "staging"


class TableExistsError(RuntimeError):
    """A load without replace found the table already there."""


def layer_of(table: str) -> str:
    return TABLE_LAYERS.get(table, DEFAULT_LAYER)


@dataclass
class Warehouse:
    """A warehouse rooted at ``root``, a folder every executor can reach."""
    spark: SparkSession
    root: str

    def create_layers(self) -> list[str]:
        """Create the three namespaces if they do not exist yet."""
        for layer in LAYERS:
            location = os.path.join(self.root, f"{layer}.db")
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{location}'")
        return list(LAYERS)

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{table}")

    def full_refresh_load(self, df: DataFrame, layer: str, table: str,
                          replace: bool = True) -> int:
        """Replace ``layer.table`` with ``df`` and return the stored row count.

        With ``replace`` off the load fails, writing nothing, when the table
        already exists."""
        name = f"{layer}.{table}"
        if not replace and self.exists(layer, table):
            raise TableExistsError(f"table {name} already exists")
        version = os.path.join(self.root, layer, table, f"v-{uuid.uuid4().hex}")
        df.write.mode("errorifexists").option("compression", "zstd").parquet(version)
        stored = self.spark.read.parquet(version)
        if self.exists(layer, table) and self.spark.table(name).dtypes == stored.dtypes:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(name, path=version, source="parquet")
        return self.load_row_count(layer, table)

    def load_row_count(self, layer: str, table: str) -> int:
        """Rows stored in a table, read back from storage."""
        return self.spark.table(f"{layer}.{table}").count()

    def publish_models(self) -> DataFrame:
        """Create or replace the five views over the stored tables.  A view
        that fails does not stop the others; each gets a status row."""
        status = []
        for view, (text, inputs) in MODELS.items():
            bound = {t: f"{layer_of(t)}.{t}" for t in inputs}
            try:
                self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {view_sql(text, **bound)}")
                status.append((view, "ok"))
            except Exception:
                status.append((view, "failed"))
        return self.spark.createDataFrame(status, "model string, status string")
