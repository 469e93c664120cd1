"""Keep the warehouse current as feed files arrive.

Each refresh lands the files not seen before (checkpointed streams, one per
feed) and, when anything new landed or an earlier refresh landed files but
stopped before publishing, reruns the load over everything landed so far
with the newest landing time as its clock.  A feed that has not arrived yet
is empty.  The files that the published tables reflect are recorded, feed by
feed, only after the tables and logs are written, so a stop at any point is repaired by the next
call and a call with no new files writes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.pipeline import DEFAULT_JOB_NAME, run_warehouse
from martforge.plans.warehouse import Warehouse
from martforge.sources import sinks
from martforge.sources.feeds import FEEDS
from martforge.streaming.landing import land_feeds, read_landed


def _paths(root: str) -> dict[str, str]:
    r = root.rstrip("/")
    return {"landing": f"{r}/landing", "checkpoints": f"{r}/_checkpoints/landing",
            "curated": f"{r}/curated", "position": f"{r}/_published_files"}


PUBLISHED = "feed string, source_file string, file_time timestamp"


def refresh_on_arrival(spark: SparkSession, raw_root: str, root: str,
                       job_name: str = DEFAULT_JOB_NAME) -> DataFrame | None:
    """One refresh: land new files, republish if needed.

    Returns this refresh's reconciliation rows, or None when there was
    nothing new to publish.
    """
    p = _paths(root)
    land_feeds(spark, raw_root, p["landing"], p["checkpoints"])
    landed = {f: read_landed(spark, p["landing"], f) for f in FEEDS}
    landed = {f: spark.createDataFrame([], spec.landed_schema()) if landed[f] is None else landed[f]
              for f, spec in FEEDS.items()}
    files = reduce(DataFrame.unionByName, [
        df.select(F.lit(f).alias("feed"), "source_file", "file_time").distinct()
        for f, df in landed.items()])
    new = files.join(sinks.read_log(spark, p["position"], PUBLISHED), files.columns,
                     "left_anti").checkpoint()
    if new.isEmpty():
        return None
    newest = files.agg(F.max("file_time")).first()[0]
    recon = run_warehouse(spark, Warehouse(spark, raw=landed, run_ts=newest), p["curated"], job_name)
    sinks.append_log(new, p["position"])
    return recon
