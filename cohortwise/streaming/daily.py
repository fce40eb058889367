"""Daily usage per activity type, updated incrementally from the click log.

An exact distinct count of students per day requires tracking which students were seen. Keying streaming
state by day would put all students of a large course in one row, so the ``visits`` table instead
stores a small set of days per student and activity. A batch increments a day's student count only
for students not yet seen on that day. Both tables are partitioned by presentation, and a batch reads
only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwise.functions import day_sets
from cohortwise.operators.engagement import add_activity_type
from cohortwise.runtime import materialise
from cohortwise.schemas import ENROLMENT_KEY, PRESENTATION_KEY
from cohortwise.sources.catalog import Catalog
from cohortwise.sources.outputs import Outputs
from cohortwise.sources.store import TableStore
from cohortwise.streaming import feeds
from cohortwise.streaming.feeds import AVAILABLE_NOW, Trigger

ACTIVITY_KEY = [*PRESENTATION_KEY, "activity_type"]
DAY_KEY = [*ACTIVITY_KEY, "date"]
COUNT_COLUMNS = ["n_records", "n_clicks", "n_students"]
VISITOR_KEY = [*ENROLMENT_KEY, "activity_type"]


def start_daily_activity_stream(
    clicks: DataFrame,
    sites: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``daily_activity``. Late records update the counts for their event date, however old."""
    return feeds.start(
        clicks,
        store,
        lambda batch_df, batch_id: merge_batch(store, batch_df, sites, batch_id),
        trigger,
    )


def merge_batch(
    store: TableStore, clicks: DataFrame, sites: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch into the daily counts, skipping it if ``batch_id`` is already committed."""
    if batch_id <= store.last_batch:
        return
    records = add_activity_type(clicks, sites).filter(
        "date IS NOT NULL AND activity_type IS NOT NULL"
    )
    student_records = records.filter("id_student IS NOT NULL")
    visits = student_records.groupBy(
        *VISITOR_KEY, day_sets.day_block_index("date")
    ).agg(*day_sets.collect_day_bitmaps("date"))
    with store.change(batch_id) as change:
        if "visits" not in store:
            visits = change.append("visits", visits, split_by=PRESENTATION_KEY)
            change.upsert(
                "daily_activity",
                _aggregate_daily_counts(records, visits),
                DAY_KEY,
                split_by=PRESENTATION_KEY,
            )
            return
        visits = materialise(visits)
        stored_visits = store.read("visits", matching=visits.select(ENROLMENT_KEY))
        increments = materialise(
            _aggregate_daily_counts(
                records,
                change.append("visits", _find_first_visits(visits, stored_visits)),
            )
        )
        stored_counts = store.read(
            "daily_activity", matching=increments.select(DAY_KEY)
        )
        stored_counts = stored_counts.toDF(
            *DAY_KEY, *[f"stored_{name}" for name in COUNT_COLUMNS]
        )
        total_exprs = [
            f"{name} + coalesce(stored_{name}, 0) AS {name}" for name in COUNT_COLUMNS
        ]
        change.upsert(
            "daily_activity",
            increments.join(stored_counts, DAY_KEY, "left").selectExpr(
                *DAY_KEY, *total_exprs
            ),
            DAY_KEY,
        )


def _find_first_visits(visits: DataFrame, stored_visits: DataFrame) -> DataFrame:
    return (
        visits.withColumn("is_new", F.lit(True))
        .unionByName(stored_visits.withColumn("is_new", F.lit(False)))
        .groupBy(*VISITOR_KEY, day_sets.BLOCK_COLUMN)
        .agg(*day_sets.union_new_days("is_new"))
        .filter(day_sets.count_days() > 0)
    )


def _aggregate_daily_counts(records: DataFrame, first_visits: DataFrame) -> DataFrame:
    record_counts = records.selectExpr(*DAY_KEY, "1", "coalesce(sum_click, 0)", "0")
    student_counts = day_sets.explode_days(
        first_visits, ACTIVITY_KEY, "date"
    ).selectExpr(*DAY_KEY, "0", "0", "1")
    counts = record_counts.union(student_counts).toDF(*DAY_KEY, *COUNT_COLUMNS)
    return counts.groupBy(DAY_KEY).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in COUNT_COLUMNS]
    )


def stream_daily_activity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily record, click and student counts per presentation and activity type."""
    catalog = Catalog(spark, source)
    store = Outputs(spark, output).store("live_days")
    clicks = feeds.read_feed(catalog, "student_vle", store)
    sites = catalog.table("vle")
    start_daily_activity_stream(clicks, sites, store).awaitTermination()
    count_exprs = [f"0L AS {name}" for name in COUNT_COLUMNS]
    return feeds.read_table_or_empty(
        store,
        "daily_activity",
        like=lambda: add_activity_type(clicks, sites).selectExpr(
            *DAY_KEY, *count_exprs
        ),
    )
