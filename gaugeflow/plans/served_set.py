"""A set of stored tables that are replaced together.

Readers find the set through numbered *manifests*, small files that say where
each table lies. They follow the newest one. A run writes new tables beside
the old ones and then adds a manifest, which appears at once and whole: before
that moment every reader sees the complete old set, after it the complete new
one. A run that stops earlier leaves the old set in place, and the next run
overwrites what it had begun.

Each table has two places, and a new copy always goes to the one that the
newest manifest does not name. So storage holds the served tables and at most
their predecessors, whose readers can finish; it does not grow with the number
of runs. A table whose sources did not change keeps its place and is not
written again. One run at a time may refresh a set;
a run that was overtaken by another one fails.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gaugeflow.plans import files

PLACES = ("a", "b")


def _overwrite(table: DataFrame, path: str) -> None:
    table.write.mode("overwrite").parquet(path)


@dataclass(frozen=True)
class Member:
    """One table of a set.

    ``state`` describes all that the table is made from; the table is rebuilt
    when it changes. ``build`` gets the members before it by name, and ``write``
    puts the result at a path, replacing what is there.
    """

    name: str
    state: str
    build: Callable[[Mapping[str, DataFrame]], DataFrame]
    write: Callable[[DataFrame, str], object] = _overwrite


def _newest(spark: SparkSession, root: str) -> tuple[int, dict[str, dict]]:
    """Number and content of the newest manifest; 0 when there is none."""
    found = [name for name in files.names(spark, f"{root}/manifests") if name.isdigit()]
    return (int(found[-1]), json.loads(files.text_of(spark, f"{root}/manifests/{found[-1]}"))) if found else (0, {})


def _open(spark: SparkSession, root: str, name: str, entry: dict) -> DataFrame:
    # With its schema from the manifest, an empty table can be read too.
    schema = T.StructType.fromJson(entry["schema"])
    return spark.read.schema(schema).parquet(f"{root}/{name}/{entry['place']}")


def read_set(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest complete set; none before the first run is complete."""
    return {name: _open(spark, root, name, entry) for name, entry in _newest(spark, root)[1].items()}


def refresh_set(spark: SparkSession, root: str, members: Sequence[Member]) -> dict[str, DataFrame]:
    """Bring the set at ``root`` up to date and return its tables.

    Nothing is written when every member's state is that of the newest set.
    """
    number, old = _newest(spark, root)
    new, tables = {}, {}
    for member in members:
        entry = old.get(member.name)
        if entry is None or entry["state"] != member.state:
            place = next(p for p in PLACES if entry is None or p != entry["place"])
            table = member.build(tables)
            member.write(table, f"{root}/{member.name}/{place}")
            entry = {"place": place, "state": member.state, "schema": table.schema.jsonValue()}
        new[member.name] = entry
        tables[member.name] = _open(spark, root, member.name, entry)
    if new != old:
        files.publish(spark, f"{root}/manifests/{number + 1:012d}", json.dumps(new))
    return tables
