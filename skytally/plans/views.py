"""SQL access: the raw zone and the indicator tables as temporary views."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import raw_zone

log = logging.getLogger(__name__)

RAW_VIEW = "raw_flight"


def register(spark: SparkSession, raw: DataFrame, store=None) -> list[str]:
    """Registers `raw` (sentinels as NULL) as `raw_flight`, and every readable
    indicator table of `store` under its own name. Returns the view names."""
    raw_zone.prepare(raw).createOrReplaceTempView(RAW_VIEW)
    names = [RAW_VIEW]
    if store is not None:
        for name in store.names:
            try:
                store.table(name).read(spark).createOrReplaceTempView(name)
                names.append(name)
            except Exception as exc:  # an absent table leaves the other views usable
                log.warning("indicator table %s not registered: %s", name, exc)
    return names
