"""Tables with one row for each key that are changed by appending.

A batch of changes is one appended version that holds only the keys it changes, so what
a batch writes follows its own size and not that of the table. Readers merge: rows
of the last whole version whose key was not touched since pass through as they
are, and for the others the newest row counts. fold() writes the merged content as the
next whole version; run it from time to time, in a job of its own, to keep reads
cheap. Readers get the same rows before, between and after folds.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.latest import latest_per_key
from paylake.sources.shared import sent_if_few, stored
from paylake.sources.warehouse import Warehouse

#: When a row was appended, where the rows themselves don't tell which one is newer.
CHANGED = "__changed_ns"


class ChangeLog:
    """The changes of one warehouse table.

    newest picks one row for each key from any set of rows, by the rows' own values. It
    must not depend on how the rows are cut into batches. Without it, the row
    appended last counts. A NULL key is a key of its own.
    """

    def __init__(self, wh: Warehouse, table: str, key: str, newest: Callable[[DataFrame], DataFrame] | None = None):
        self.wh, self.table, self.key, self._newest = wh, table, key, newest

    def append(self, rows: DataFrame) -> DataFrame:
        """Add new versions of some keys; returns the rows that were written."""
        if self._newest is None:
            rows = rows.withColumn(CHANGED, F.lit(time.time_ns()))
        else:
            rows = self._newest(rows)
        self.wh.append(self.table, rows)
        return self.wh.last_written(self.table).drop(CHANGED)

    def _newest_rows(self, rows: DataFrame) -> DataFrame:
        return self._newest(rows) if self._newest else latest_per_key(rows, self.key, [CHANGED], null_is_newest=False)

    def _of_keys(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        touched = keys.select(F.col(self.key).alias("__touched")).distinct()
        return rows.join(touched, F.col(self.key).eqNullSafe(F.col("__touched")), how)

    def _merged(self) -> DataFrame:
        whole, changes = self.wh.whole_and_changes(self.table)
        if changes is None:
            return whole
        if whole is None:
            return self._newest_rows(changes)
        touched = self._of_keys(whole, changes, "left_semi").unionByName(changes)
        return self._of_keys(whole, changes, "left_anti").unionByName(self._newest_rows(touched))

    def read(self) -> DataFrame:
        """The newest row of every key."""
        return self._merged().drop(CHANGED)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The newest rows of the keys that a frame holds, stored; later changes don't show in it.

        The keys alone are compared first, so that whole rows move only where their key was found.
        """
        parts = [part for part in self.wh.whole_and_changes(self.table) if part is not None]
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        found = stored(self._of_keys(rows.select(self.key), keys, "left_semi").distinct().withColumnRenamed(self.key, "__found"), "known-keys")
        rows = rows.join(sent_if_few(found), F.col(self.key).eqNullSafe(F.col("__found")), "left_semi")
        return stored(self._newest_rows(rows).drop(CHANGED), "known-rows")

    def fold(self) -> None:
        """Write the merged content as one whole version, if there are changes since the last one."""
        if self.wh.whole_and_changes(self.table)[1] is not None:
            self.wh.replace(self.table, self._merged())
