"""Every version of each entity with the time it held, for analyses as of a past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pryframe.plans.entities import ENTITY_COLUMNS, fetched_documents, flat_rows, latest_documents
from pryframe.sources.parquet import load_table
from pryframe.sources.workspace import materialize, publish, shared_dir

#: An entity's moments are compared in spans of so many seconds, each on its own.
SPAN_SECONDS = 86_400


def versions(fetches: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """The entity table's rows over time: its columns, ``valid_from`` and ``valid_to``.

    At any moment the table holds what the attempts up to then give, so a version begins
    where a fetch changes an entity's row and ends where a later one changes or removes it
    (``valid_to`` NULL: it still holds).  Attempts of the same moment take effect together;
    repeated deliveries change nothing, and a state that returns is a new version.

    An entity may be polled without end, so no task reads its whole history.  Time is cut
    into spans: a small table with one row per entity and span hands each span the
    documents that held before it, and later the moment of the next change after it.
    """
    span = ["entity_id", "span"]
    in_span = Window.partitionBy(*span).orderBy("moment", "fetched")
    spans = Window.partitionBy("entity_id").orderBy("span")
    documents = fetched_documents(fetches).where("detail IS NOT NULL OR species IS NOT NULL")
    moments = materialize(
        documents.groupBy("entity_id", F.col("at.fetched_at").alias("moment"))
        .agg(*latest_documents())
        .withColumn("span", F.floor(F.unix_micros("moment") / (span_seconds * 1_000_000))),
        "entity-moments",
    )

    # A row that was not fetched opens each span with the documents that held before it.
    last = moments.groupBy(*span).agg(F.min("moment").alias("moment"), *[F.max_by(r, F.when(F.col(r).isNotNull(), F.col("moment"))).alias(r) for r in ("detail", "species")])
    earlier = spans.rowsBetween(Window.unboundedPreceding, -1)
    held = last.select(*span, "moment", *[F.last(r, ignorenulls=True).over(earlier).alias(r) for r in ("detail", "species")])
    rows = moments.withColumn("fetched", F.lit(True)).unionByName(held.withColumn("fetched", F.lit(False)))
    known = rows.select(*span, "moment", "fetched", *[F.last(r, ignorenulls=True).over(in_span).alias(r) for r in ("detail", "species")])
    states = flat_rows(known, *span, "moment", "fetched").select(
        *span, "moment", "fetched", F.when(F.col("reason").isNull(), F.struct(*ENTITY_COLUMNS)).alias("state")
    )
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(in_span))
    changes = materialize(states.withColumn("changed", changed).where("fetched AND changed").select(*span, "moment", "state"), "entity-changes")

    # A row that is no change closes each span with the moment of the next change after it.
    first = changes.groupBy(*span).agg(F.min("moment").alias("moment"))
    following = first.select(*span, F.lead("moment").over(spans).alias("moment")).where("moment IS NOT NULL")
    ends = changes.unionByName(following, allowMissingColumns=True)
    until = F.lead("moment").over(Window.partitionBy(*span).orderBy("moment"))
    return ends.withColumn("until", until).where("state IS NOT NULL").select("state.*", F.col("moment").alias("valid_from"), F.col("until").alias("valid_to"))


def entity_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the version table under ``folder`` (default: ``entity-history`` in the shared folder) and return it."""
    return publish(versions(load_table(spark, data_dir, "api_fetches")), folder or f"{shared_dir(spark)}/entity-history")
