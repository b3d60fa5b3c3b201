"""Bronze loads from numbered or dated deliveries, each of which counts once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from paylake.sources.bronze import read_raw
from paylake.sources.warehouse import Warehouse


def load_deliveries(
    wh: Warehouse, entity: str, deliveries: Mapping[str, str], load_ts: dt.datetime | None = None
) -> list[str]:
    """Append the deliveries (name to path) that are new to the entity's bronze table; return their names.

    Columns are matched by name in each file, and files without load_timestamp
    get load_ts. The rows and the names of their deliveries are committed
    together: a load that was stopped can be run again from the start.
    """
    seen = f"_deliveries/{entity}"
    known = {c.version for c in wh.commits(seen)}
    new = sorted(set(deliveries) - known)
    if new:
        with wh.atomic():
            wh.append(f"bronze/{entity}", read_raw(wh.spark, [deliveries[name] for name in new], entity, load_ts))
            for name in new:
                wh.mark(seen, name)
    return new
