"""Delete records together with everything that refers to them, along the declared references.

The keys of all rows that must go are found first, from referred-to tables towards referring ones; a table that
refers to itself (employees to their managers) is followed level by level. Then each table is written once
without those rows, referring tables first, all in one batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.operators.changes import delete_matching, keep_matching
from tableworks.plans.batches import Batch, TableStore
from tableworks.sources.literal import literal_rows
from tableworks.sources.parquet import write_table
from tableworks.spec import ForeignKey, TableSpec


def parents_first(specs: Mapping[str, TableSpec]) -> list[str]:
    """The tables in an order where each follows those it refers to; references to itself don't count."""
    order: list[str] = []
    waiting = dict(specs)
    while waiting:
        free = [t for t, s in waiting.items() if not any(f.parent in waiting and f.parent != t for f in s.foreign_keys)]
        if not free:
            raise ValueError(f"tables refer to each other in a circle: {', '.join(sorted(waiting))}")
        order += free
        for t in free:
            del waiting[t]
    return order


def _refers(reference: ForeignKey, parents: DataFrame) -> tuple[DataFrame, list[str]]:
    """``parents``' keys under the names of the columns that refer to them, and these names."""
    columns = list(reference.columns)
    return parents.select(*[F.col(p).alias(c) for c, p in zip(columns, reference.parent_columns)]), columns


class _Doomed:
    """Keys of the rows that go, per table; each table's keys are stored once they are complete."""

    def __init__(self, batch: Batch, root: str, specs: Mapping[str, TableSpec], chosen: Mapping[str, DataFrame]):
        self.batch, self.root, self.specs, self.chosen = batch, root, specs, chosen
        self.keys: dict[str, DataFrame] = {}
        for name in parents_first(specs):
            if name in chosen or any(name == f.parent for s in specs.values() for f in s.foreign_keys):
                self.keys[name] = self._find(name)

    def _hits(self, name: str, reference: ForeignKey, parents: DataFrame) -> DataFrame:
        return keep_matching(self.batch.table(name), *_refers(reference, parents)).select(*self.specs[name].key)

    def _find(self, name: str) -> DataFrame:
        spec, key = self.specs[name], list(self.specs[name].key)
        rows = self.batch.table(name)
        found = [keep_matching(rows, self.chosen[name], key).select(*key)] if name in self.chosen else []
        found += [self._hits(name, f, self.keys[f.parent]) for f in spec.foreign_keys if f.parent in self.keys]
        if not found:
            return rows.select(*key).limit(0)
        level = write_table(reduce(DataFrame.unionByName, found).distinct(), f"{self.root}/{name}/0")
        own = [f for f in spec.foreign_keys if f.parent == name]
        levels = [level]
        while own and not level.isEmpty():
            known = reduce(DataFrame.unionByName, levels)
            next_ones = reduce(DataFrame.unionByName, [self._hits(name, f, level) for f in own]).distinct()
            level = write_table(delete_matching(next_ones, known, key), f"{self.root}/{name}/{len(levels)}")
            levels.append(level)
        return reduce(DataFrame.unionByName, levels)


def delete_with_references(batch: Batch, chosen: Mapping[str, DataFrame], root: str) -> None:
    """Delete the rows whose keys ``chosen`` holds per table, and every row that refers to a deleted one, to any depth.

    References are those that the tables' specs declare, and must name the other table's key; NULL refers to nothing.
    A row whose key repeats goes only if it is chosen or refers to a deleted row itself. Keys of the rows to go
    are kept under ``root`` meanwhile.
    """
    specs = {name: batch.spec(name) for name in batch.versions}
    doomed = _Doomed(batch, root, specs, chosen)
    for name in reversed(parents_first(specs)):
        rows = kept = batch.table(name)
        if name in chosen:
            kept = delete_matching(kept, chosen[name], list(specs[name].key))
        for reference in specs[name].foreign_keys:
            if reference.parent in doomed.keys:
                kept = delete_matching(kept, *_refers(reference, doomed.keys[reference.parent]))
        if kept is not rows:
            batch.keep_only(name, kept)


def delete_from_store(store: TableStore, chosen: Mapping[str, Sequence[Any]]) -> DataFrame:
    """Run :func:`delete_with_references` for single-column keys as one batch; rows deleted and left per table."""
    spark = store.spark
    keys = {}
    for name, values in chosen.items():
        column = store.versions[name].spec.column(store.versions[name].spec.key[0])
        keys[name] = literal_rows(spark, [(v,) for v in values], f"{column.name} {column.dtype.simpleString()}")
    outcome = store.run("delete_with_references", lambda b: delete_with_references(b, keys, f"{store.root}/doomed/{uuid.uuid4().hex}"))
    if not outcome.committed:
        raise RuntimeError(f"nothing was deleted: {outcome.error}")
    rows = [(name, outcome.counts.get(name, {}).get("deleted", 0), store.table(name).count()) for name in store.versions]
    return literal_rows(spark, rows, "table_name string, deleted bigint, remaining bigint")
