"""Streaming tables that are updated incrementally from the click log.

Each query is a single stateful aggregation keyed by enrolment. Spark partially aggregates each batch
before the shuffle, so a hot key costs one row per task, and only changed enrolments are written. The
state per enrolment is its sums and distinct active days, which are bounded by the course length.
There is no watermark, because late records must always be counted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwise.functions.derived import overall_total_clicks
from cohortwise.functions.vectors import input_columns
from cohortwise.models.leaves import StoredForest
from cohortwise.operators import engagement, joins
from cohortwise.operators.copies import COPY_COUNT_COLUMN
from cohortwise.plans.cohort import OUTCOME_SOURCE_COLUMNS, Cohort, enrolment_cohort
from cohortwise.plans.risk_model import load_model
from cohortwise.runtime import (
    freeing_intermediates,
    session_settings,
    create_local_df,
    staged,
)
from cohortwise.schemas import (
    ACTIVITY_TYPES,
    CLICK_FEATURES,
    ENROLMENT_KEY,
    OUTCOME_FEATURES,
    PRESENTATION_KEY,
    TOTAL_COLUMNS,
    activity_columns,
)
from cohortwise.sources.catalog import Catalog
from cohortwise.sources.files import ScratchFolder
from cohortwise.sources.outputs import Outputs
from cohortwise.sources.store import TableStore
from cohortwise.streaming import feeds
from cohortwise.streaming.feeds import AVAILABLE_NOW, Trigger

# By default, Spark falls back from hash-based to sort-based aggregation beyond 128 groups per task.
# The collected sets are small, so far more of them fit in memory.
HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 10_000
}

_TOTALS_AGG_EXPRS = [
    "bigint(size(collect_set(date))) AS total_n_days",
    "avg(sum_click) AS avg_total_sum_clicks",
]


def start_totals_stream(
    clicks: DataFrame,
    sites: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``engagement_totals``: the record count, active days and mean clicks per enrolment."""
    return _start_upsert_stream(
        _running_totals(clicks, sites), store, "engagement_totals", None, trigger
    )


def start_master_stream(
    clicks: DataFrame,
    sites: DataFrame,
    enrolments: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``master``: the distinct ``enrolments`` that have at least one click record with an activity type."""
    features = _running_features(clicks, sites, ACTIVITY_TYPES)
    return _start_upsert_stream(
        features, store, "master", _make_enrolment_joiner(enrolments), trigger
    )


def start_risk_scores_stream(
    clicks: DataFrame,
    sites: DataFrame,
    monitored: DataFrame,
    forest: StoredForest,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``risk_scores`` for the ``monitored`` enrolments, which supply the non-click features.

    If the stored scores came from a different forest, all enrolments are first rescored from their stored totals.
    """

    def rescore(enrolments: DataFrame) -> DataFrame:
        inputs = dict(zip(input_columns(CLICK_FEATURES), map(F.col, CLICK_FEATURES)))
        enrolments = enrolments.withColumn(
            "overall_total_clicks", overall_total_clicks()
        )
        scored = forest.score(enrolments.fillna(0, CLICK_FEATURES).withColumns(inputs))
        return scored.select(
            *ENROLMENT_KEY, *TOTAL_COLUMNS, "probability", "prediction"
        )

    totals = _running_totals(clicks, sites)
    if "risk_scores" not in store:
        # Score every enrolment up front, because students with no clicks are the ones who need flagging.
        stale = monitored.withColumns(
            {
                name: F.lit(0).cast(totals.schema[name].dataType)
                for name in TOTAL_COLUMNS
            }
        )
    elif store.read("scored_by").first().digest != forest.digest:
        stale = monitored.join(
            store.read("risk_scores").select(*ENROLMENT_KEY, *TOTAL_COLUMNS),
            ENROLMENT_KEY,
        )
    else:
        stale = None
    if stale is not None:
        model_version = create_local_df(
            monitored.sparkSession,
            [("risk_scores", forest.digest)],
            "name string, digest string",
        )
        with store.change() as change, freeing_intermediates():
            change.upsert("risk_scores", rescore(stale), ENROLMENT_KEY)
            change.upsert("scored_by", model_version, ["name"])
    join_features = _make_enrolment_joiner(monitored)
    return _start_upsert_stream(
        totals,
        store,
        "risk_scores",
        lambda batch_df: rescore(join_features(batch_df)),
        trigger,
    )


def _make_enrolment_joiner(enrolments: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a batch to static enrolments, partitioned by presentation to allow pruning."""
    lookup = TableStore(ScratchFolder(enrolments.sparkSession, "enrolments"))
    with lookup.change() as change:
        change.append("enrolments", enrolments, split_by=PRESENTATION_KEY)
    lookup.root.discard_on_exit()
    return lambda batch_df: lookup.read(
        "enrolments", batch_df.select(PRESENTATION_KEY).distinct()
    ).join(batch_df, ENROLMENT_KEY)


def _running_totals(clicks: DataFrame, sites: DataFrame) -> DataFrame:
    records = engagement.get_student_clicks(clicks, sites)
    totals = records.groupBy(ENROLMENT_KEY).agg(
        F.count("*").alias("n_records"), *map(F.expr, _TOTALS_AGG_EXPRS)
    )
    return totals.withColumn("overall_total_clicks", overall_total_clicks())


def _running_features(
    clicks: DataFrame, sites: DataFrame, activities: Sequence[str]
) -> DataFrame:
    """Streaming version of ``engagement.build_wide_features``, which chains more aggregations than a stream supports.

    A single set of visits is much cheaper than a set of days per activity. Each visit is packed into a long,
    with the day in the upper 32 bits and the activity's slot in the lower 32 bits.
    """
    slots = range(1, len(activities) + 1)
    state = (
        engagement.index_clicks_by_activity(clicks, sites, activities)
        .withColumn("visit", F.expr("shiftleft(bigint(date), 32) | coalesce(slot, 0)"))
        .groupBy(ENROLMENT_KEY)
        .agg(
            F.expr("collect_set(visit) AS visits"),
            F.expr("collect_set(slot) AS used"),
            F.expr("avg(sum_click) AS mean"),
            *[
                F.expr(f"avg(sum_click) FILTER (WHERE slot = {slot}) AS mean_{slot}")
                for slot in slots
            ],
        )
    )
    features = (
        state.filter("size(used) > 0")
        .withColumn(
            "visited", F.expr("transform(visits, visit -> int(visit & 4294967295))")
        )
        .selectExpr(
            *ENROLMENT_KEY,
            *[
                f"if(array_contains(used, {slot}), bigint(size(visited) - size(array_remove(visited, {slot}))), NULL)"
                for slot in slots
            ],
            *[f"mean_{slot}" for slot in slots],
            "bigint(size(array_distinct(transform(visits, visit -> shiftright(visit, 32)))))",
            "mean",
        )
    )
    return features.toDF(*ENROLMENT_KEY, *activity_columns(activities), *TOTAL_COLUMNS)


def _start_upsert_stream(
    stream: DataFrame,
    store: TableStore,
    table: str,
    transform: Callable[[DataFrame], DataFrame] | None,
    trigger: Trigger,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if transform is None:
            _upsert(store, table, batch_df)
            return
        # Staging forces all state to update even if the join needs no rows, and gives the planner the batch size.
        with staged(batch_df) as staged_df:
            _upsert(store, table, transform(staged_df))

    with session_settings(stream.sparkSession, HASH_AGGREGATE_CONF):
        return feeds.start(stream, store, write_batch, trigger)


def _upsert(store: TableStore, table: str, enrolments: DataFrame) -> None:
    """Upsert rows by enrolment key. The write is idempotent, so a batch can be replayed safely."""
    with store.change() as change:
        change.upsert(table, enrolments, ENROLMENT_KEY)


def stream_engagement_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each enrolment's active days and mean clicks from the click log."""
    catalog = Catalog(spark, source)
    store = Outputs(spark, output).store("live_engagement")
    clicks = feeds.read_feed(catalog, "student_vle", store)
    sites = catalog.table("vle")
    start_totals_stream(clicks, sites, store).awaitTermination()
    return feeds.read_table_or_empty(
        store, "engagement_totals", like=lambda: _running_totals(clicks, sites)
    )


def stream_master_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the wide master table from the click log, avoiding a full rebuild."""
    catalog = Catalog(spark, source)
    store = Outputs(spark, output).store("live_master")
    students, registrations, sites = catalog.tables(
        "student_info", "student_registration", "vle"
    )
    enrolments = joins.join_registrations(students, registrations).drop(
        COPY_COUNT_COLUMN
    )
    clicks = feeds.read_feed(catalog, "student_vle", store)
    start_master_stream(clicks, sites, enrolments, store).awaitTermination()
    return feeds.read_table_or_empty(
        store,
        "master",
        like=lambda: enrolments.join(
            _running_features(clicks, sites, ACTIVITY_TYPES), ENROLMENT_KEY
        ),
    )


@freeing_intermediates()
def stream_risk_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Incrementally update the early-warning table by rescoring enrolments that have new click records.

    The monitored enrolments are persisted on the first run and are fixed after that. If the model changes
    between runs, all enrolments are rescored with the new model.
    """
    catalog = Catalog(spark, source)
    store = Outputs(spark, output).store("live_risks")
    if "watched" not in store:
        static_columns = [
            column for column in OUTCOME_SOURCE_COLUMNS if column not in CLICK_FEATURES
        ]
        _upsert(
            store, "watched", enrolment_cohort(spark, source, static_columns).filled
        )
    cohort = Cohort(
        store.read("watched").withColumns(dict.fromkeys(TOTAL_COLUMNS, F.lit(0))),
        unique=True,
    )
    risk_model = load_model(spark, model or source)
    static_features = [name for name in OUTCOME_FEATURES if name not in CLICK_FEATURES]
    monitored = risk_model.encoding_for(cohort).model_input(
        cohort.filled, static_features, ENROLMENT_KEY
    )
    clicks = feeds.read_feed(catalog, "student_vle", store)
    start_risk_scores_stream(
        clicks, catalog.table("vle"), monitored, risk_model.forest, store
    ).awaitTermination()
    return store.read("risk_scores")
