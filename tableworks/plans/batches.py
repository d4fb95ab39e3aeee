"""All-or-nothing change batches over a set of tables.

A :class:`TableStore` keeps, for each table, the folders of Parquet files that
hold its rows. A batch is a Python function that reads tables through a
:class:`Batch` and changes them there. Inserting writes the new rows to one more
folder; every other change writes the table's next state to a new folder, as an
ordinary DataFrame plan. Each change runs at once, so an error that Spark would
raise lazily (integer overflow, a lookup that finds two rows) stops the batch at
its own step, and later steps read what earlier ones wrote. Stored folders are
never changed.

A batch takes effect by one small record that names the current folders of all
tables. If a step, a check or that record fails, the store keeps its previous
state, the failure is reported in the :class:`BatchOutcome`, and the caller can go
on with the next batch. Identity keys continue after the last key ever issued,
also if its row was deleted, and a failed batch uses up none.
"""

from __future__ import annotations

import json
import uuid
import warnings
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.operators import changes
from tableworks.operators.integrity import broken_rules, orphans
from tableworks.operators.relational import first_n, not_in_split
from tableworks.sources.literal import literal_rows
from tableworks.sources.parquet import read_if_stored, write_table
from tableworks.sources.text import labelled_lines
from tableworks.spec import ColumnSpec, TableSpec, spec_from_json, spec_to_json

_HIT = "_tw_hit"  # whether an update touches the row
_BROKEN = "_tw_broken"  # declared rules that the update breaks in the row
_FILE = "_tw_file"  # file that holds the row, and its place there: tell repeated rows apart
_PLACE = "_tw_place"


class BatchRejected(RuntimeError):
    """A batch broke a rule; ``violations`` counts the rows that break declared ones."""

    def __init__(self, message: str, violations: int = 0):
        super().__init__(message)
        self.violations = violations


class CommitUnclear(RuntimeError):
    """Neither writing a commit's record nor reading it back worked, so the store's state is unknown."""


@dataclass(frozen=True)
class TableVersion:
    """A table's rows: all files under ``folders``.

    ``last_key`` is unknown (``None``) until a batch first inserts; the largest key ever issued is then
    the largest one in ``origin``, the folder the table started from.
    """

    spec: TableSpec
    origin: str
    folders: tuple[str, ...]
    last_key: int | None = None


@dataclass
class BatchOutcome:
    name: str
    committed: bool
    error: str | None = None
    counts: dict[str, dict[str, int]] = field(default_factory=dict)
    violations: int = 0


def _read(spark: SparkSession, version: TableVersion, *more: Column) -> DataFrame:
    """The version's rows, with the columns ``more`` of each file.

    Folders are read one by one, since the first may be partitioned by a column and those written here are not.
    """
    columns = version.spec.column_names
    return reduce(DataFrame.unionByName, [
        spark.read.schema(version.spec.schema).parquet(folder).select(*columns, *more) for folder in version.folders
    ])


class Batch:
    """The tables as one batch sees them, its own changes included.

    ``counts`` holds the rows inserted, updated and deleted per table. A ``dry`` batch stores nothing:
    it keeps each next state as a plan.
    """

    def __init__(self, store: "TableStore", dry: bool = False):
        self.spark = store.spark
        self.counts: dict[str, dict[str, int]] = {}
        self.versions = dict(store.versions)
        self._folder = None if dry else store.root
        self._planned: dict[str, DataFrame] = {}
        self._checks: list[tuple[str, Callable[[], DataFrame]]] = []

    # -- reading
    def table(self, name: str) -> DataFrame:
        """The table as this batch sees it, uncommitted changes included."""
        return self._planned[name] if name in self._planned else _read(self.spark, self.versions[name])

    def spec(self, name: str) -> TableSpec:
        return self.versions[name].spec

    def _last_key(self, name: str) -> int:
        version = self.versions[name]
        if version.last_key is not None:
            return version.last_key
        return self.spark.read.parquet(version.origin).agg(F.max(version.spec.identity)).first()[0] or 0

    # -- changing
    def _store(self, rows: DataFrame, what: str) -> tuple[DataFrame, str]:
        if self._folder is None:
            return rows, ""
        folder = f"{self._folder}/tables/{what}/{uuid.uuid4().hex}"
        return write_table(rows, folder), folder

    def _set(self, name: str, kind: str, count: int, state: DataFrame, folders: tuple[str, ...]) -> None:
        of_table = self.counts.setdefault(name, {})
        of_table[kind] = of_table.get(kind, 0) + count
        if self._folder is None:
            self._planned[name] = state
        elif count:
            self.versions[name] = replace(self.versions[name], folders=folders)

    def insert(self, name: str, rows: DataFrame, order: str | None = None) -> DataFrame:
        """Append rows and return them as stored; omitted identity, default and nullable columns are filled.

        New identity keys rise with the rows' column ``order``, if one is given. Rows that bring their own
        keys must not repeat one.
        """
        spec = self.spec(name)
        generated = spec.identity is not None and spec.identity not in rows.columns
        last = self._last_key(name) if spec.identity else None
        if generated:
            # Stored with their places first: evaluated again, the rows could be cut into other partitions.
            placed = (rows.orderBy(order) if order else rows).withColumn(_PLACE, F.monotonically_increasing_id())
            rows = changes.assign_identity(self._store(placed, "added")[0], spec.identity, last, place=_PLACE)
        added, folder = self._store(changes.conform(rows, spec), name)
        key = F.col(spec.identity) if spec.identity else F.lit(None).cast("bigint")
        found = added.select(key.alias("key"), broken_rules(spec, {c: F.col(c) for c in spec.column_names}).alias(_BROKEN)
                             ).agg(F.count("*").alias("n"), F.max("key").alias("top"), *_violations()).first()
        _refuse_violations(name, found)
        if spec.key and not generated:
            self._refuse_repeated_keys(name, added, list(spec.key))
        self._set(name, "inserted", found["n"], self.table(name).unionByName(added), (*self.versions[name].folders, folder))
        if spec.identity:
            self.versions[name] = replace(self.versions[name], last_key=max(last, found["top"] or 0))
        return added

    def _refuse_repeated_keys(self, name: str, added: DataFrame, key: list[str]) -> None:
        repeated = added.groupBy(*key).count().where(F.col("count") > 1).select(*key)
        if not repeated.unionByName(added.select(*key).join(self.table(name), key, "left_semi")).isEmpty():
            raise BatchRejected(f"{name} key repeated")

    def _update(self, name: str, marked: DataFrame, assignments: Mapping[str, Column]) -> None:
        """Give the rows of ``marked`` whose mark is true their new values; refuse rules that only these break."""
        spec = self.spec(name)
        ruled = [c for c in assignments if not spec.column(c).nullable or spec.column(c).max_length is not None]
        broken = F.array_except(broken_rules(spec, {c: assignments[c] for c in ruled}),
                                broken_rules(spec, {c: F.col(c) for c in ruled}))
        changed = changes.update(marked.withColumn(_BROKEN, broken), assignments, F.col(_HIT))
        state, folder = self._store(changed.select(*spec.column_names, _HIT, _BROKEN), name)
        found = state.where(_HIT).agg(F.count("*").alias("n"), *_violations()).first()
        _refuse_violations(name, found)
        self._set(name, "updated", found["n"], state.drop(_HIT, _BROKEN), (folder,))

    def update(self, name: str, assignments: Mapping[str, Column], where: Column | None = None) -> None:
        """``UPDATE name SET ... WHERE where``; every assignment reads the old row."""
        self._update(name, self.table(name).withColumn(_HIT, changes.hit(where)), assignments)

    def update_matching(self, name: str, assignments: Mapping[str, Column], keys: DataFrame, on: list[str],
                        where: Column | None = None) -> None:
        """``UPDATE name SET ... WHERE (on) IN (keys) AND where``.

        Only rows that meet ``where`` take part in the join; the others pass by it.
        """
        rows, meets = self.table(name), changes.hit(where)
        known = keys.select(*on).distinct().withColumn(_HIT, F.lit(True))
        marked = rows.where(meets).join(known, on, "left").select(*rows.columns, F.coalesce(_HIT, F.lit(False)).alias(_HIT))
        if where is not None:
            marked = marked.unionByName(rows.where(~meets).withColumn(_HIT, F.lit(False)))
        self._update(name, marked, assignments)

    def update_from(self, name: str, source: DataFrame, on: list[str], assignments: Mapping[str, str]) -> None:
        """``UPDATE name SET c = s.v FROM name JOIN source s ON ...``; unmatched rows keep their values.

        A ``source`` that repeats a key fails the batch.
        """
        rows, values = self.table(name), {f"_tw_src_{c}": v for c, v in assignments.items()}
        marked = rows.join(changes.keyed_source(source, on, values, _HIT), on, "left").select(
            *rows.columns, *values, F.coalesce(_HIT, F.lit(False)).alias(_HIT))
        self._update(name, marked, {c: F.col(f"_tw_src_{c}") for c in assignments})

    def keep_only(self, name: str, kept: DataFrame) -> None:
        """Delete every row but ``kept``, some of the table's rows. Stored rows are counted from the files' footers."""
        before = self.table(name).count()
        state, folder = self._store(kept.select(*self.spec(name).column_names), name)
        self._set(name, "deleted", before - state.count(), state, (folder,))

    def delete(self, name: str, where: Column) -> None:
        """``DELETE FROM name WHERE where``; rows where it is NULL stay."""
        self.keep_only(name, changes.delete(self.table(name), where))

    def delete_matching(self, name: str, keys: DataFrame, on: list[str]) -> None:
        """Delete rows whose ``on`` columns match a row of ``keys`` (an anti join)."""
        self.keep_only(name, changes.delete_matching(self.table(name), keys, on))

    def delete_not_in(self, name: str, column: str, keys: DataFrame, key_column: str) -> None:
        """``DELETE FROM name WHERE column NOT IN (SELECT key_column FROM keys)``, NULLs as SQL has them."""
        self.keep_only(name, not_in_split(self.table(name), column, keys, key_column)[1])

    def delete_first_n(self, name: str, n: int, where: Column, order: list[Column | str]) -> None:
        """``DELETE TOP (n) FROM name WHERE where``: the first ``n`` matches in ``order`` go.

        Rows are told apart by their file and place in it, so repeated rows count one by one and exactly
        ``min(n, matches)`` rows go. A dry batch can do this only before other changes to the table.
        """
        if name in self._planned:
            raise ValueError(f"a dry batch must delete the first rows of {name} before it changes them")
        rows = _read(self.spark, self.versions[name], F.col("_metadata.file_path").alias(_FILE),
                     F.col("_metadata.row_index").alias(_PLACE))
        by = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
        gone = first_n(rows.where(changes.hit(where)), n, [*by, F.col(_FILE), F.col(_PLACE)])
        self.keep_only(name, changes.delete_matching(rows, gone, [_FILE, _PLACE]))

    def delete_one_max(self, name: str, column: str, key: str) -> None:
        """Delete one row with the largest non-null ``column``, the lowest ``key`` among ties."""
        self.delete_first_n(name, 1, F.col(column).isNotNull(), [F.col(column).desc(), key])

    def rewrite(self, name: str, rows: DataFrame) -> None:
        """Store the table anew as ``rows``, which say the same in another form; no row counts as changed."""
        state, folder = self._store(rows.select(*self.spec(name).column_names), name)
        self.counts.setdefault(name, {})
        if self._folder is None:
            self._planned[name] = state
        else:
            self.versions[name] = replace(self.versions[name], folders=(folder,))

    # -- rules checked at the end of the batch
    def require_empty(self, description: str, violations: Callable[[], DataFrame]) -> None:
        """Reject the batch if ``violations()``, read after its last step, has any row."""
        self._checks.append((description, violations))

    def require_parents(self, rows: DataFrame, columns: list[str], parent: str, parent_columns: list[str]) -> None:
        """Reject the batch if one of ``rows`` names no row of ``parent`` at its end."""
        self.require_empty(f"new rows name no {parent}({','.join(parent_columns)})",
                           lambda: orphans(rows, columns, self.table(parent), parent_columns))

    def delete_restricted(self, name: str, where: Column, key: list[str],
                          children: list[tuple[str, list[str]]]) -> None:
        """Delete rows of ``name``; reject the batch if a child row still names a deleted key.

        ``children`` lists ``(child table, referencing columns)`` -- a foreign
        key with ``ON DELETE RESTRICT``. Only the deleted keys are checked, by a
        semi join, so orphans that were already there do not block the batch.
        """
        gone = self.table(name).where(changes.hit(where)).select(*key)
        self.delete(name, where)
        for child, columns in children:
            named = gone.select(*[F.col(k).alias(c) for k, c in zip(key, columns)])
            self.require_empty(f"{child} still names a deleted {name} row",
                               lambda child=child, columns=columns, named=named:
                               changes.keep_matching(self.table(child), named, columns))

    def check(self) -> None:
        for description, violations in self._checks:
            if not violations().isEmpty():
                raise BatchRejected(description)


def _violations() -> list[Column]:
    """Aggregates: rows with a broken rule, and the distinct combinations of rules they break."""
    some = F.size(_BROKEN) > 0
    return [F.count_if(some).alias("violations"),
            F.collect_set(F.when(some, F.concat_ws(", ", _BROKEN))).alias("rules")]


def _refuse_violations(name: str, found: Row) -> None:
    if found["violations"]:
        raise BatchRejected(f"{name}: {found['violations']} rows break {' / '.join(sorted(found['rules']))}",
                            found["violations"])


class TableStore:
    """Tables under ``root``, changed only by whole batches."""

    def __init__(self, spark: SparkSession, root: str, versions: dict[str, TableVersion], serial: int = 0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = dict(versions)
        self.serial = serial
        self.history: list[BatchOutcome] = []

    # -- opening
    @classmethod
    def adopt(cls, spark: SparkSession, root: str, tables: Mapping[str, tuple[str, TableSpec]]) -> "TableStore":
        """Start a store from existing tables ``{name: (path, spec)}`` without copying them; they are only read."""
        store = cls(spark, root, cls.versions_of(spark, tables))
        store._write_record(store._new_record())
        return store

    @staticmethod
    def versions_of(spark: SparkSession, tables: Mapping[str, tuple[str, TableSpec]]) -> dict[str, TableVersion]:
        """First versions of stored tables, checked against their specs."""
        for path, spec in tables.values():
            spec.check_schema(spark.read.parquet(path).schema)
        return {name: TableVersion(spec, path, (path,)) for name, (path, spec) in tables.items()}

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "TableStore":
        """Open a store as its last committed batch left it."""
        records = spark.read.option("recursiveFileLookup", "true").parquet(f"{root.rstrip('/')}/commits")
        latest = records.orderBy(F.col("serial").desc()).first()
        versions = {
            n: TableVersion(spec_from_json(v["spec"]), v["origin"], tuple(v["folders"]), v["last_key"])
            for n, v in json.loads(latest["tables"]).items()
        }
        return cls(spark, root, versions, latest["serial"])

    # -- committing
    def _new_record(self) -> str:
        return f"{self.root}/commits/{self.serial:08d}-{uuid.uuid4().hex[:8]}"

    def _write_record(self, path: str) -> None:
        tables = {n: {"spec": spec_to_json(v.spec), "origin": v.origin, "folders": v.folders, "last_key": v.last_key}
                  for n, v in self.versions.items()}
        # A one-row JVM-side frame: no Python worker is started for the write.
        record = self.spark.range(0, 1, numPartitions=1).select(
            F.lit(self.serial).alias("serial"), F.lit(json.dumps(tables)).alias("tables"))
        record.write.parquet(path)

    def _commit(self, changed: Mapping[str, TableVersion]) -> None:
        """Record the changed versions, or leave the store as it was.

        A record can be stored although writing it reports an error, so it is then looked for. Every
        attempt has its own number: a record taken for lost never counts once a later batch commits.
        """
        before = self.versions
        self.versions, self.serial = {**before, **changed}, self.serial + 1
        path = self._new_record()
        try:
            self._write_record(path)
        except Exception as error:
            try:
                stored = read_if_stored(self.spark, path) is not None
            except Exception as unread:
                raise CommitUnclear(f"{path}: {_cause(error)}") from unread
            if not stored:
                self.versions = before
                raise

    # -- reading
    def table(self, name: str) -> DataFrame:
        return _read(self.spark, self.versions[name])

    # -- changing
    def run(self, name: str, steps: Callable[[Batch], object], export: bool = False) -> BatchOutcome:
        """Apply one batch all-or-nothing; a failure is returned, not raised.

        With ``export`` the changed tables are then written as text. If that fails, the batch stays
        committed and its outcome names the error.
        """
        batch = Batch(self)
        outcome = BatchOutcome(name, True)
        self.history.append(outcome)
        try:
            steps(batch)
            batch.check()
            self._commit({t: batch.versions[t] for t in batch.counts})
            outcome.counts = batch.counts
        except CommitUnclear:
            self.history.remove(outcome)
            raise
        except Exception as exc:  # the batch is rolled back and reported
            outcome.committed, outcome.violations = False, getattr(exc, "violations", 0)
            outcome.error = f"{type(exc).__name__}: {_cause(exc)}"
            return outcome
        if export:
            try:
                for table in batch.counts:
                    labelled_lines(self.table(table)).write.text(f"{self.root}/exports/{self.serial:06d}-{name}/{table}")
            except Exception as exc:
                outcome.error = f"export failed: {type(exc).__name__}: {_cause(exc)}"
        return outcome

    def dry_run(self, steps: Callable[[Batch], object]) -> dict[str, dict[str, int]]:
        """Evaluate a batch and return its row counts per table and change kind; write nothing."""
        batch = Batch(self, dry=True)
        steps(batch)
        return batch.counts

    def create_all(self, tables: list[tuple[TableSpec, DataFrame]]) -> None:
        """``CREATE TABLE`` for each spec with its rows, all tables or none; later batches can change them.

        The rows must have the declared columns.
        """
        created = {}
        for spec, rows in tables:
            if spec.name in self.versions:
                raise ValueError(f"{spec.name} already exists")
            folder = self._write_state(spec.name, rows.select(*spec.column_names))
            created[spec.name] = TableVersion(spec, folder, (folder,))
        self._commit(created)

    def _write_state(self, name: str, rows: DataFrame) -> str:
        folder = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return folder

    def add_column(self, name: str, column: ColumnSpec) -> None:
        """``ALTER TABLE name ADD column``: a nullable column, NULL on every existing row.

        Only the spec changes: reading the stored files with the new schema
        gives NULL for the column they lack. Rows inserted later without the
        column get its default.
        """
        if not column.nullable:
            raise ValueError("an added column must be nullable: existing rows hold NULL")
        version = self.versions[name]
        if column.name in version.spec.column_names:
            raise ValueError(f"{name} already has a column {column.name}")
        self._commit({name: replace(version, spec=version.spec.with_column(column))})

    def tighten_column(self, name: str, column: ColumnSpec) -> None:
        """Record a stricter declaration (NOT NULL, a shorter text limit) for an existing column.

        Only the spec changes; the caller checks first that every row fits
        (see :func:`~tableworks.plans.maintenance.company_name_violations`).
        The type must stay the same, see :meth:`change_type`.
        """
        version = self.versions[name]
        current = version.spec.column(column.name)
        if current.dtype != column.dtype:
            raise ValueError(f"{name}.{column.name} is stored as {current.dtype.simpleString()}")
        self._commit({name: replace(version, spec=version.spec.with_column(column))})

    def change_type(self, name: str, column: str, dtype: T.DataType) -> int:
        """``ALTER COLUMN`` to another type if every value fits it unchanged; returns how many do not.

        A value fits if it comes back the same from the new type, so no digit and no time of day is lost.
        The table is written anew with the new type; if a value does not fit, nothing changes.
        """
        version = self.versions[name]
        declared = version.spec.column(column)
        value = F.col(column)
        same = value.try_cast(dtype).try_cast(declared.dtype).eqNullSafe(value)
        misfits = self.table(name).where(~same).count()
        if misfits == 0:
            folder = self._write_state(name, self.table(name).withColumn(column, value.cast(dtype)))
            self._commit({name: replace(version, spec=version.spec.with_column(declared.with_(dtype=dtype)), folders=(folder,))})
        return misfits


def _cause(exc: BaseException) -> str:
    """What went wrong, whole: Spark's own message where there is one, without the JVM's stack."""
    lines = str(exc).strip().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith(("at ", "...")))


def write_report(store: TableStore) -> DataFrame:
    """Write what became of each of the store's batches under ``<root>/reports`` and return it.

    Failed batches and exports are also warned about, with their cause.
    """
    for outcome in store.history:
        if outcome.error:
            state = "committed" if outcome.committed else "rolled back"
            warnings.warn(f"batch {outcome.name} was {state}: {outcome.error}", stacklevel=2)
    return write_table(outcomes_frame(store.spark, store.history), f"{store.root}/reports/{store.serial:06d}-{uuid.uuid4().hex[:8]}")


def outcomes_frame(spark: SparkSession, outcomes: list[BatchOutcome]) -> DataFrame:
    """One row per batch: name, whether it committed, the error, and its row counts."""
    rows = [
        (i, o.name, o.committed, o.error, json.dumps(o.counts, sort_keys=True))
        for i, o in enumerate(outcomes, start=1)
    ]
    return literal_rows(
        spark, rows, "position int, batch_name string, committed boolean, error string, row_counts string"
    )
