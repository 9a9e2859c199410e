"""Build the three warehouse layers from a raw table and read their relations by name."""

import threading
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.functions.money import sum_money
from tallyhouse.plans.model.cleaning import deduplicate_stored_orders
from tallyhouse.plans.model.marts import MARTS, Mart
from tallyhouse.plans.model.normalized import NORMALIZED, normalize
from tallyhouse.schema import SALES, TEXT_WIDTH
from tallyhouse.session import run_in_parallel, create_literal_df
from tallyhouse.sources.datasets import read_raw
from tallyhouse.sources.journal import CommitLog
from tallyhouse.sources.warehouse import Table, View, Warehouse

RAW_TABLE_NAME = "raw_sales_data"
CLEAN_SALES = Table("raw", "raw_sales_data_clean", SALES, text_width=TEXT_WIDTH)
TABLES = (CLEAN_SALES, *NORMALIZED)
MODELS: tuple[Table | View, ...] = (*TABLES, *MARTS)

_STARTED = "started"
_SWITCHING = "switching"
_FINISHED = "finished"
_MODELS_BY_NAME = {model.name: model for model in MODELS}
# Temporary views are shared by all warehouses in a session, so resolve one statement at a time.
_VIEW_NAMING_LOCK = threading.Lock()


class Layers:
    """A raw table and the six tables and five views that a warehouse derives from it."""

    def __init__(self, warehouse: Warehouse, raw: DataFrame):
        self.warehouse = warehouse
        self._loaded = raw.select(*SALES)
        self._builds = CommitLog(warehouse, "build")
        self._attached = False

    @property
    def raw(self) -> DataFrame:
        """The raw input rows for a build."""
        return self._loaded

    def __getitem__(self, name: str) -> DataFrame:
        """Return the named relation as published to SQL readers."""
        if name == RAW_TABLE_NAME:
            return self.raw
        return self.warehouse.spark.table(self._published_name(_MODELS_BY_NAME[name]))

    def audited(self, mart: Mart) -> DataFrame:
        """Return a mart's rows with the floating-point rounding error of each amount."""
        names = {table.name: self._published_name(table) for table in mart.sources}
        return self.warehouse.spark.sql(mart.audit_query.format_map(names))

    def build(self, models: Sequence[Table | View] = MODELS) -> Self:
        """Rebuild the models and their dependencies, propagating any model's error.

        Tables are promoted only after all are written, so a failed write leaves the previous
        build intact.

        The clean table is written first, so deduplication and its shuffles run only once.
        The normalized tables are then built in parallel, each reading only the columns it needs.
        """
        warehouse = self.warehouse
        views = [model for model in models if isinstance(model, View)]
        required_models = {
            *models,
            *(table for view in views for table in view.sources),
        }
        tables = [table for table in NORMALIZED if table in required_models]
        self._record(_STARTED)
        orders = warehouse.draft(CLEAN_SALES, deduplicate_stored_orders(self.raw))
        run_in_parallel(
            warehouse.spark,
            lambda table: warehouse.draft(table, normalize(orders, table)),
            tables,
        )
        self._record(_SWITCHING)
        run_in_parallel(warehouse.spark, warehouse.promote, [CLEAN_SALES, *tables])
        run_in_parallel(warehouse.spark, warehouse.publish, views)
        self._record(_FINISHED)
        self._attached = True
        return self

    def require_built(self) -> None:
        """Raise ``RuntimeError`` unless the latest build completed."""
        if self._events()[-1:] in ([], [_STARTED], [_SWITCHING]):
            raise RuntimeError(
                f"The warehouse at {self.warehouse.root} has no finished build."
            )

    def row_counts(self) -> DataFrame:
        """Return the layer, kind and row count of every relation, including the raw table."""
        relations = [(RAW_TABLE_NAME, "raw", "table")]
        relations += [
            (m.name, m.layer, "view" if isinstance(m, View) else "table")
            for m in MODELS
        ]
        counts = [
            self[name].select(
                lit(name).alias("relation"),
                lit(layer).alias("layer"),
                lit(kind).alias("stored_as"),
                count("*").alias("row_count"),
            )
            for name, layer, kind in relations
        ]
        return reduce(DataFrame.unionByName, counts)

    def control_figures(self) -> DataFrame:
        """Return the current ``row_count`` of each model and ``total_revenue`` of each mart."""
        relations = {model: self[model.name] for model in MODELS}

        def compute_totals(model: Table | View) -> tuple:
            revenue = (
                sum_money("total_revenue") if isinstance(model, Mart) else lit(None)
            )
            return model.name, *relations[model].agg(count("*"), revenue).first()

        spark = self.warehouse.spark
        schema = {
            "relation": "string",
            "row_count": "bigint",
            "total_revenue": "double",
        }
        return create_literal_df(
            spark, run_in_parallel(spark, compute_totals, MODELS), schema
        )

    def sql(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a parameterized statement. ``:name`` values are bound, never parsed as SQL.

        Besides its catalog name, such as ``normalized.orders``, each relation can be referenced
        as ``normalized_orders``, which doesn't depend on the warehouse's prefix.
        """
        if self._last_outcome() == _SWITCHING:
            raise RuntimeError(
                "A build has switched only some tables. If it stopped, build again."
            )
        with _VIEW_NAMING_LOCK:
            self.raw.createOrReplaceTempView(f"raw_{RAW_TABLE_NAME}")
            for model in MODELS:
                self[model.name].createOrReplaceTempView(f"{model.layer}_{model.name}")
            return self.warehouse.spark.sql(statement, args=dict(parameters or {}))

    def _published_name(self, model: Table | View) -> str:
        if not self._attached:
            self._attach()
        return self.warehouse.catalog_name(model)

    def _attach(self) -> None:
        """Register all eleven tables and views in this session's catalog."""
        self._publish_tables()
        run_in_parallel(self.warehouse.spark, self.warehouse.publish, MARTS)
        self._attached = True

    def _publish_tables(self) -> None:
        run_in_parallel(self.warehouse.spark, self.warehouse.publish, TABLES)

    def _events(self) -> list[str]:
        return list(self._builds.labels().values())

    def _last_outcome(self) -> str | None:
        return next(
            (event for event in reversed(self._events()) if event != _STARTED), None
        )

    def _record(self, event: str) -> None:
        self._builds.commit(self._builds.next_number(), label=event)


def build_scratch_layers(
    spark: SparkSession, data_dir: str, models: Sequence[Table | View] = MODELS
) -> Layers:
    """Build the models in a scratch warehouse from the raw table in ``data_dir``."""
    return Layers(Warehouse.scratch(spark), read_raw(spark, data_dir)).build(models)
