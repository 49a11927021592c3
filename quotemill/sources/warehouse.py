"""Named Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Here every write goes
to a new folder under ``data/``, and a commit record under ``tables/<name>/`` points readers to it
only after the write succeeds. A failed job therefore leaves the table unchanged, and a job can
overwrite a table that it reads. A table may have several labelled partitions, so that a job
rewrites only those it changes. Each table supports one writer at a time. Nothing is ever deleted.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from threading import RLock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from quotemill.sources.files import Folder, Journal
from quotemill.sources.scratch import new_scratch_path

# Routing target for rows that ``Warehouse.distribute`` writes but does not commit to any table.
QUARANTINE = "held_back"

_PARTITION_COLUMN = "table_part"
_DEFAULT_PARTITION = "all"

# Threads share the session's temp views, so creating a view and reading it must be atomic.
SESSION_VIEWS_LOCK = RLock()


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temp view, which is re-evaluated on every read."""
    with SESSION_VIEWS_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)


@dataclass(frozen=True)
class _DependentView:
    """A temp view definition, refreshed when a warehouse in ``roots`` commits its source table."""

    table: str
    roots: Collection[str | None]
    derive: Callable[[DataFrame], DataFrame]


_DEPENDENT_VIEWS: WeakKeyDictionary[SparkSession, dict[str, _DependentView]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class TableState:
    """One version of a table: its schema, partition folders and custom metadata (``notes``)."""

    version: int = 0
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Warehouse:
    """The tables under one root folder, which defaults to a new folder on shared storage.

    ``audit`` is a write-audit-publish hook, called with the table name and its staged contents
    before each commit. If it raises, the table is left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        audit: Callable[[str, DataFrame], None] | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        self._audit = audit
        self._journals: dict[str, Journal] = {}
        self._newest_scans: dict[str, tuple[int, DataFrame]] = {}

    @property
    def root(self) -> str:
        return self._folder.path

    def journal(self, name: str) -> Journal:
        """Return the named journal, a durable log stored alongside the tables."""
        return self._journals.setdefault(name, Journal(self._folder, name))

    def state(self, name: str) -> TableState:
        """Return the table's latest committed state, or version 0 if it doesn't exist."""
        _, record = self.journal(f"tables/{name}").newest()
        return TableState(**(record or {}))

    def exists(self, name: str) -> bool:
        return self.state(name).version > 0

    def journal_names(self, kind: str) -> list[str]:
        """List the non-empty journals under ``kind``, such as ``tables``."""
        names = self._folder.children(kind) if self._folder.exists(kind) else []
        return sorted(
            name for name in names if self.journal(f"{kind}/{name}").newest()[0]
        )

    def table_names(self) -> list[str]:
        return self.journal_names("tables")

    def expose_tables(self) -> None:
        """Register every table as a temp view of the same name, kept current by ``follow``."""
        for name in self.table_names():
            publish_view(name, self.read(name))
            self.follow(name, name)

    def follow(
        self,
        table: str,
        view: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        also_in: str | None = None,
    ) -> None:
        """Refresh a temp view whenever this session commits a new version of ``table``.

        Applies to commits in this warehouse and in the one rooted at ``also_in``.
        """
        _DEPENDENT_VIEWS.setdefault(self.spark, {})[view] = _DependentView(
            table, {self.root, also_in}, transform
        )

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes don't affect it."""
        state = self.state(name)
        if not state.version:
            raise LookupError(f"There is no table {name} in {self.root}.")
        if partitions is not None:
            return self._scan(state, partitions)
        # Reuse one DataFrame per version, so file listing and skew detection run only once.
        if self._newest_scans.get(name, (0,))[0] != state.version:
            self._newest_scans[name] = (state.version, self._scan(state))
        return self._newest_scans[name][1]

    def replace(
        self,
        name: str,
        df: DataFrame,
        part: str | None = None,
        notes: Mapping | None = None,
        report: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the whole table and return it as read back from storage.

        ``part`` is an SQL expression for each row's partition label, made of letters, digits,
        ``-`` and ``_``. ``notes`` is metadata committed with the rows and kept across later writes.
        ``report`` lists diagnostic columns for this write, which are returned but not published.
        """
        previous_state = self.state(name)
        partitions = self._write(name, df, part)
        self._publish(name, previous_state, df.drop(*report).schema, partitions, notes)
        if report:
            return self._scan(
                TableState(schema=df.schema.jsonValue(), parts=partitions)
            )
        return self.read(name)

    def seed(self, name: str, df: DataFrame) -> DataFrame:
        """Return the stored table, creating it from ``df`` if it doesn't exist."""
        return self.read(name) if self.exists(name) else self.replace(name, df)

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        part: str,
        replaced_labels: Collection[str],
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite only the partitions in ``replaced_labels`` with ``df``."""
        state = self.state(name)
        retained = {
            label: folder
            for label, folder in state.parts.items()
            if label not in replaced_labels
        }
        written = self._write(name, df, part)
        if conflicts := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"Rows for parts {conflicts} of {name}, which are not being replaced."
            )
        self._publish(name, state, df.schema, retained | written, notes)

    def append(self, name: str, df: DataFrame, label: str) -> None:
        """Append ``df`` as one partition. A retry with the same label overwrites that partition."""
        state = self.state(name)
        written = {label: self._write(name, df)[_DEFAULT_PARTITION]}
        self._publish(name, state, df.schema, state.parts | written)

    def distribute(
        self,
        df: DataFrame,
        route_expr: str,
        tables: Mapping[str, Sequence[str]],
        label: str | None = None,
        then: Callable[[DataFrame], DataFrame] | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Write several tables in one pass over ``df``, committing them in the order given.

        ``route_expr`` is an SQL expression for each row's target table, and ``tables`` maps each
        table to its columns. Tables are overwritten or, given a ``label``, appended to as in
        ``append``. ``notes`` is committed with each table, as in ``replace``.

        Rows whose target depends on the whole dataset may be routed to ``QUARANTINE``. ``then``
        receives all written rows and returns additional rows to route and commit with them.
        """
        states = {name: self.state(name) for name in tables}
        folder_prefix = "-".join(tables)
        first_label = label or _DEFAULT_PARTITION
        targets = [*tables, QUARANTINE]
        passes = {
            first_label: self._write_routed(folder_prefix, df, route_expr, targets)
        }
        if then:
            staged_state = TableState(
                schema=df.schema.jsonValue(), parts=passes[first_label]
            )
            extra_df = then(self._scan(staged_state))
            passes[f"{first_label}-rest"] = self._write_routed(
                folder_prefix, extra_df, route_expr, targets
            )
        for name, state in states.items():
            partitions = {
                part: path
                for part, path in state.parts.items()
                if label and part not in passes
            }
            partitions |= {
                part: written[name]
                for part, written in passes.items()
                if name in written
            }
            schema = StructType([df.schema[column] for column in tables[name]])
            self._publish(name, state, schema, partitions, notes)

    def unused_folders(self) -> list[str]:
        """List data folders that no table references. They may be deleted while no job is running."""
        if not self._folder.exists("data"):
            return []
        states = map(self.state, self.table_names())
        used = {
            folder.split("/")[1] for state in states for folder in state.parts.values()
        }
        unused = set(self._folder.children("data")) - used
        return [f"{self.root}/data/{folder}" for folder in sorted(unused)]

    def _write(
        self, name: str, df: DataFrame, part: str | None = None
    ) -> dict[str, str]:
        folder = f"data/{name}-{uuid4().hex}"
        # Prices and their averages have too many distinct values for dictionary encoding to pay off.
        double_columns = (
            column.name for column in df.schema if column.dataType == DoubleType()
        )
        options = {
            f"parquet.enable.dictionary#{column}": "false" for column in double_columns
        }
        if part is None:
            df.write.options(**options).parquet(f"{self.root}/{folder}")
            return {_DEFAULT_PARTITION: folder}
        labelled_df = df.selectExpr("*", f"{part} AS {_PARTITION_COLUMN}")
        labelled_df.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.root}/{folder}"
        )
        prefix = f"{_PARTITION_COLUMN}="
        return {
            child.removeprefix(prefix): f"{folder}/{child}"
            for child in self._folder.children(folder)
            if child.startswith(prefix)
        }

    def _write_routed(
        self, name: str, df: DataFrame, route_expr: str, targets: Sequence[str]
    ) -> dict[str, str]:
        """Write ``df`` partitioned by target and return the folder of each non-empty target.

        Targets are encoded as integers because write tasks sort by them, and integers sort faster.
        """
        target_literals = ", ".join(f"'{target}'" for target in targets)
        written = self._write(
            name,
            df,
            f"coalesce(array_position(array({target_literals}), {route_expr}), 0)",
        )
        if "0" in written:
            unmatched_df = self._scan(
                TableState(schema=df.schema.jsonValue(), parts=written), ["0"]
            )
            unknown_targets = sorted(
                str(target)
                for (target,) in unmatched_df.selectExpr(route_expr)
                .distinct()
                .collect()
            )
            raise ValueError(
                f"Rows were routed to {unknown_targets}, which are not among the tables."
            )
        return {
            targets[int(position) - 1]: folder for position, folder in written.items()
        }

    def _publish(
        self,
        name: str,
        previous_state: TableState,
        schema: StructType,
        partitions: dict[str, str],
        notes: Mapping | None = None,
    ) -> None:
        notes = {**previous_state.notes, **(notes or {})}
        new_state = TableState(
            previous_state.version + 1, schema.jsonValue(), partitions, notes
        )
        if self._audit:
            self._audit(name, self._scan(new_state))
        self.journal(f"tables/{name}").add(new_state.version, asdict(new_state))
        with SESSION_VIEWS_LOCK:
            for view, definition in _DEPENDENT_VIEWS.get(self.spark, {}).copy().items():
                if definition.table == name and self.root in definition.roots:
                    publish_view(view, definition.derive(self.read(name)))

    def _scan(
        self, state: TableState, partitions: Collection[str] | None = None
    ) -> DataFrame:
        folders = [
            f"{self.root}/{folder}"
            for label, folder in state.parts.items()
            if partitions is None or label in partitions
        ]
        return self.spark.read.schema(StructType.fromJson(state.schema)).parquet(
            *folders
        )
