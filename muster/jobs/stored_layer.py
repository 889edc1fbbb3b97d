"""Persisted interface layer definitions, which later Spark applications use to attach and validate the layer.

Each definition describes a view or function, including a view's input folder and run date. The layer stores only
metadata: the view logic is in this library, and the rows remain in the inputs and the landed tables.
"""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import astuple, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from muster.functions.sql import (
    SQL_FUNCTIONS,
    SqlFunction,
    matches_definition,
    qualify_function_name,
    register_functions,
)
from muster.jobs.landed import with_landed_tables
from muster.jobs.person_store import register_person_tables
from muster.jobs.publish import matches_published_view, publish_views
from muster.jobs.report import FAILURE, Outcome, Report
from muster.jobs.typed_tables import register_typed_tables
from muster.operators.small import collect_small, create_local_df
from muster.plans.events.matching import roster_matches
from muster.plans.roster.layer import VIEW_DESCRIPTIONS, VIEWS, InterfaceLayer
from muster.program import RUN_DATE
from muster.sources.inputs import Inputs
from muster.sources.names import create_database, register_version_view
from muster.sources.paths import qualify_path
from muster.sources.storage import Warehouse

DEFINITIONS_TABLE = "interface_definitions"
VIEW, FUNCTION = "view", "function"

_SCHEMA = "name string, kind string, description string, columns string, body string, inputs string, run_date date"


@dataclass(frozen=True)
class Definition:
    """A view with its ``columns``, ``inputs`` and ``run_date``, or a function with its SQL ``body``."""

    name: str
    kind: str
    description: str
    columns: str | None = None
    body: str | None = None
    inputs: str | None = None
    run_date: date | None = None


class StoredLayer:
    """An interface layer whose definitions are stored in a warehouse. Its views read the tables landed there."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._table = warehouse.versioned(DEFINITIONS_TABLE, _SCHEMA)

    def definitions(self) -> dict[str, Definition]:
        """Return the stored definitions, keyed by name."""
        rows = (
            collect_small(self._table.read(), "definitions")
            if self._table.standing()
            else []
        )
        return {row["name"]: Definition(**row) for row in rows}

    def publish(
        self,
        input_folder: str,
        run_date: date = RUN_DATE,
        names: Collection[str] = VIEWS,
    ) -> None:
        """Publish the functions and the named views (all by default), and upsert their definitions."""
        layer = self._layer(qualify_path(self._spark, input_folder), run_date)
        register_functions(self._spark)
        publish_views(layer, names)
        updates = [
            *map(_build_function_definition, SQL_FUNCTIONS),
            *(_build_view_definition(layer, name) for name in names),
        ]
        merged = self.definitions() | {
            definition.name: definition for definition in updates
        }
        self._table.replace(
            create_local_df(
                self._spark, map(astuple, merged.values()), _SCHEMA
            ).coalesce(1)
        )
        self._name_definitions()

    def attach(self, run_date: date | None = None) -> None:
        """Register all stored views, functions, typed tables and person tables in this application.

        Views are built for ``run_date``, which defaults to the date each view was published with.
        """
        stored = self.definitions().values()
        views_by_layer = defaultdict(list)
        if not stored:
            raise ValueError(f"no layer has been published to {self._warehouse.root}")
        register_functions(
            self._spark,
            {d.name: SqlFunction(d.description, d.body) for d in stored if d.body},
        )
        for view in (definition for definition in stored if definition.name in VIEWS):
            views_by_layer[view.inputs, run_date or view.run_date].append(view.name)
        for (input_folder, layer_date), names in views_by_layer.items():
            publish_views(self._layer(input_folder, layer_date), names)
        self._name_definitions()
        register_typed_tables(self._warehouse)
        register_person_tables(self._warehouse)

    def check(self, names: Collection[str] = VIEWS) -> Outcome:
        """Report a failure for each function or named view that is ``missing`` or ``altered``, without repairing it.

        The library's definitions, the stored definitions and the catalog visible to this application's sessions must
        all match.
        """
        report = Report(self._warehouse, "layer_check")
        stored = self.definitions()
        for name in [*SQL_FUNCTIONS, *names]:
            if name not in stored:
                report.note(FAILURE, "missing", name, "it has no stored definition")
            elif mismatch := self._fault(stored[name]):
                report.note(FAILURE, mismatch[0], name, mismatch[1])
        for name in sorted(stored.keys() - {*SQL_FUNCTIONS, *VIEWS}):
            report.note(FAILURE, "missing", name, "the library no longer defines it")
        return report.close()

    def _fault(self, stored: Definition) -> tuple[str, str] | None:
        consumer_session = self._spark.newSession()
        name = stored.name
        if stored.kind == FUNCTION:
            if not consumer_session.catalog.functionExists(qualify_function_name(name)):
                return "missing", "it is not in the catalog"
            if stored != _build_function_definition(name):
                return "altered", "the library now defines it otherwise"
            if not matches_definition(consumer_session, name, stored.body):
                return "altered", "another function has taken its name"
        else:
            if not consumer_session.catalog.tableExists(f"global_temp.{name}"):
                return "missing", "it is not in the catalog"
            view_df = consumer_session.table(f"global_temp.{name}")
            if not matches_published_view(
                name, view_df, stored.inputs, stored.run_date
            ):
                return "altered", "another view has taken its name"
            if stored != replace(
                stored,
                description=VIEW_DESCRIPTIONS[name],
                columns=_format_columns(view_df),
            ):
                return (
                    "altered",
                    "the library now gives it other columns or another description",
                )
        return None

    def _layer(self, input_folder: str, run_date: date) -> InterfaceLayer:
        return InterfaceLayer(
            with_landed_tables(Inputs(self._spark, input_folder), self._warehouse),
            run_date,
        )

    def _name_definitions(self) -> None:
        create_database(self._warehouse)
        register_version_view(
            self._warehouse,
            DEFINITIONS_TABLE,
            self._table.standing(),
            "What each published view and function is",
        )


def consumer_roster_match_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the layer, then match raw event signups to the roster in a new session using only catalog names."""
    StoredLayer(Warehouse.scratch(spark)).publish(data_dir, run_date)
    return roster_matches(
        Inputs(create_consumer_session(spark), data_dir).event_signups
    )


def create_consumer_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same time zone and shuffle partitions but separate temporary views and functions."""
    consumer_session = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        consumer_session.conf.set(key, spark.conf.get(key))
    return consumer_session


def _build_function_definition(name: str) -> Definition:
    return Definition(
        name, FUNCTION, SQL_FUNCTIONS[name].description, body=SQL_FUNCTIONS[name].body
    )


def _build_view_definition(layer: InterfaceLayer, name: str) -> Definition:
    columns = _format_columns(getattr(layer, name))
    return Definition(
        name,
        VIEW,
        VIEW_DESCRIPTIONS[name],
        columns,
        inputs=layer.inputs.folder,
        run_date=layer.run_date,
    )


def _format_columns(view_df: DataFrame) -> str:
    return ", ".join(f"{name} {column_type}" for name, column_type in view_df.dtypes)
