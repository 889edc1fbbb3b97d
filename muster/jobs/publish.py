"""Publish the interface layer as SQL views and refresh them when their source tables change.

A view is available by its unqualified name in the publishing session, and as ``global_temp.<name>`` in every session
of the application. Its query plan pins the latest dates and the file listing at publish time, which enables pruning.
Warehouse-backed views are therefore tracked, and each landing job republishes those that depend on its tables.
"""

from collections import defaultdict
from collections.abc import Callable, Collection
from contextvars import ContextVar
from datetime import date
from threading import Condition

from pyspark.sql import DataFrame, SparkSession

from muster.functions.sql import register_functions
from muster.jobs.report import FAILURE, Report, format_error
from muster.operators.joins import union_by_name
from muster.operators.small import create_local_df
from muster.parallel import MAX_CONCURRENT_JOBS, map_concurrently
from muster.plans.roster.layer import DEPENDENT_VIEWS, VIEWS, InterfaceLayer
from muster.program import RUN_DATE
from muster.session import checkpoint
from muster.sources.inputs import Inputs, StoredInputs
from muster.sources.paths import qualify_path
from muster.sources.storage import Warehouse

# Maps (view name, session) to the layer backing the view. The session is None for global temp views.
_published_layers: dict[tuple[str, SparkSession | None], InterfaceLayer] = {}

# The shared refresh that is waiting for this thread's job to finish writing.
_pending_refresh: ContextVar["_JointRefresh | None"] = ContextVar(
    "awaiting", default=None
)


def publish_views(layer: InterfaceLayer, names: Collection[str] = VIEWS) -> None:
    """Create or replace the named views, in dependency order. No rows are copied."""
    if unknown := set(names) - set(VIEWS):
        raise ValueError(
            f"not views of the interface layer: {', '.join(sorted(unknown))}"
        )
    _replace_views(
        layer,
        {(name, session) for name in names for session in (layer.inputs.spark, None)},
    )


def refresh_views(warehouse: Warehouse, report: Report, *tables: str) -> None:
    """Republish the views that read these input tables from the warehouse, preserving each view's run date."""
    shared_refresh = _pending_refresh.get()
    for error in (
        shared_refresh.refresh(tables)
        if shared_refresh and shared_refresh.warehouse == warehouse
        else _refresh(warehouse, tables)
    ):
        report.note(
            FAILURE, "views_not_refreshed", " ".join(tables), format_error(error)
        )


def run_jobs_concurrently(warehouse: Warehouse, *jobs: Callable) -> list:
    """Run jobs concurrently and return their results. The jobs must write to different warehouse tables.

    Each job's :func:`refresh_views` call blocks until the other running jobs finish writing. This ensures that no view
    is built on a table during an overwrite, and that a view reading several of the tables is built only once.
    """
    results = []
    for start in range(0, len(jobs), MAX_CONCURRENT_JOBS):
        batch = jobs[start : start + MAX_CONCURRENT_JOBS]
        results += map_concurrently(
            warehouse.spark, _JointRefresh(warehouse, len(batch)).run, batch
        )
    return results


def publish(
    inputs: Inputs, run_date: date = RUN_DATE, names: Collection[str] = VIEWS
) -> None:
    """Register the SQL normalization functions and publish the named views (default: all)."""
    register_functions(inputs.spark)
    publish_views(InterfaceLayer(inputs, run_date), names)


def matches_published_view(
    name: str, view: DataFrame, input_folder: str, run_date: date
) -> bool:
    """Return whether ``view`` matches what this application published as ``name`` for this input folder and run date."""
    layer = _published_layers.get((name, None))
    layer_matches = layer is not None and (layer.inputs.folder, layer.run_date) == (
        input_folder,
        run_date,
    )
    return layer_matches and view.sameSemantics(getattr(layer, name))


def get_view_sizes(spark: SparkSession, names: Collection[str] = VIEWS) -> DataFrame:
    """Return the column and row counts of each published view."""

    def get_size(name: str) -> tuple[str, int, int]:
        view = spark.table(name)
        return name, len(view.columns), view.count()

    sizes = map_concurrently(spark, get_size, names)
    return create_local_df(
        spark, sizes, "view_name string, column_count bigint, row_count bigint"
    )


def count_rows_by_state(
    spark: SparkSession, names: Collection[str] = VIEWS
) -> DataFrame:
    """Return current row counts per global temp view and ``state``. The state is null for ``sync_health``."""

    def count_rows(name: str) -> DataFrame:
        state_expr = "string(NULL)" if name == "sync_health" else "state"
        query = f"SELECT '{name}' AS view_name, {state_expr} AS state, count(*) AS row_count FROM global_temp.{name}"
        return checkpoint(spark.sql(f"{query} GROUP BY 2"))

    return union_by_name(
        *map_concurrently(spark, count_rows, [name for name in VIEWS if name in names])
    )


def publish_interface_layer(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the functions and views in this session, and return each view's size."""
    publish(Inputs(spark, data_dir), run_date)
    return get_view_sizes(spark)


class _JointRefresh:
    """Coordinates a single view refresh across concurrent jobs, run once they have all finished writing."""

    def __init__(self, warehouse: Warehouse, jobs: int):
        self.warehouse = warehouse
        self._writing = jobs
        self._tables: set[str] = set()
        self._errors: list[Exception] | None = None
        self._turn = Condition()

    def run(self, job: Callable):
        _pending_refresh.set(self)
        try:
            return job()
        finally:
            self._finish_writing()

    def refresh(self, tables: Collection[str]) -> list[Exception]:
        with self._turn:
            self._tables.update(tables)
            self._finish_writing()
            if not _find_dependent_views(self.warehouse, tables):
                return []
            self._turn.wait_for(lambda: not self._writing)
            if self._errors is None:
                self._errors = _refresh(self.warehouse, self._tables)
            # A view that cannot be built should fail only the jobs whose tables it reads.
            return _refresh(self.warehouse, tables) if self._errors else []

    def _finish_writing(self) -> None:
        with self._turn:
            if _pending_refresh.get() is self:
                _pending_refresh.set(None)
                self._writing -= 1
                self._turn.notify_all()


def _find_dependent_views(
    warehouse: Warehouse, tables: Collection[str]
) -> dict[InterfaceLayer, set]:
    """Return the (name, session) pairs of the views that read these input tables from the warehouse, keyed by layer."""
    spark = warehouse.spark
    root = qualify_path(warehouse.spark, str(warehouse.root))
    views_by_layer = defaultdict(set)
    for (name, session), layer in _published_layers.copy().items():
        inputs = layer.inputs
        if any(name in DEPENDENT_VIEWS[table] for table in tables) and isinstance(
            inputs, StoredInputs
        ):
            if (
                inputs.spark.sparkContext is spark.sparkContext
                and qualify_path(spark, str(inputs.root)) == root
            ):
                views_by_layer[layer].add((name, session))
    return views_by_layer


def _refresh(warehouse: Warehouse, tables: Collection[str]) -> list[Exception]:
    errors = []
    for layer, view_keys in _find_dependent_views(warehouse, tables).items():
        try:
            _replace_views(
                InterfaceLayer(layer.inputs.reopened(), layer.run_date), view_keys
            )
        except Exception as error:
            errors.append(error)
    return errors


def _replace_views(
    layer: InterfaceLayer, places: Collection[tuple[str, SparkSession | None]]
) -> None:
    spark = layer.inputs.spark
    names = [
        name for name in VIEWS if (name, spark) in places or (name, None) in places
    ]
    # Build all views before replacing any, so a build failure leaves the existing views intact.
    for name, view in zip(
        names, map_concurrently(spark, lambda name: getattr(layer, name), names)
    ):
        if (name, spark) in places:
            view.createOrReplaceTempView(name)
        if (name, None) in places:
            view.createOrReplaceGlobalTempView(name)
    _published_layers.update(dict.fromkeys(places, layer))
