"""Jobs that ingest zipped CSV deliveries from study centres and merge them into stored tables.

Deliveries are read from the ``csv_archives`` table or from ZIP files in the input location. Each job keeps a
``TableStore`` in the output directory. Reruns on that directory are incremental and process only new archives.
Tables read during a merge are partitioned by presentation, so a delivery scans only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import engagement, records
from cohortwise.operators.reshape import latest_per_key
from cohortwise.schemas import (
    ENROLMENT_KEY,
    FILE_STEMS,
    PRESENTATION_KEY,
    SUBMISSION_KEY,
    TABLE_SCHEMAS,
)
from cohortwise.sources.archives import unpack
from cohortwise.sources.catalog import Catalog
from cohortwise.sources.deliveries import receive, same_content, same_id
from cohortwise.sources.outputs import Outputs
from cohortwise.sources.store import TableStore

# Multiple changes to an enrolment are ordered by these columns, and the latest takes precedence.
PRECEDENCE_SCHEMA = {
    "exported_at": "timestamp",
    "archive_id": "bigint",
    "member_index": "int",
    "record": "bigint",
}


def zip_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load each delivered CSV file into the table matching its file name, and return a per-file summary."""
    store = Outputs(spark, output).store("deliveries")
    with receive(
        store, Catalog(spark, source).table("csv_archives"), same_id
    ) as delivery:
        delivery.load_as_text()
    return store.read("files")


def archive_click_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load delivered click files as typed records, and quarantine invalid records with a failure reason."""
    store = Outputs(spark, output).store("delivered_clicks")
    archives = Catalog(spark, source).table("csv_archives")
    with receive(store, archives, same_id, [FILE_STEMS["student_vle"]]) as delivery:
        clicks = delivery.typed("student_vle", required=PRESENTATION_KEY)
        delivery.append(
            "clicks", clicks.select("archive_id", *TABLE_SCHEMAS["student_vle"])
        )
    return store.read("clicks")


def csv_catalog_scan(spark: SparkSession, source: str) -> DataFrame:
    """Catalogue the columns of every delivered CSV file, inferring each column's type from all its values."""
    return records.infer_column_types(
        unpack(Catalog(spark, source).table("csv_archives"))
    )


def coerce_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Parse the days, flags and scores of delivered submissions as numbers. Invalid values become null."""
    chunks = unpack(
        Catalog(spark, source).table("csv_archives"), [FILE_STEMS["student_assessment"]]
    )
    columns = list(TABLE_SCHEMAS["student_assessment"])
    raw_submissions = records.parse_records(chunks, columns).select(
        "archive_id", *columns
    )
    return records.coerce_to_numbers(
        raw_submissions, [column for column in columns if column not in SUBMISSION_KEY]
    )


def enrolment_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered corrections and new enrolments into the stored enrolment table."""
    students, archives = Catalog(spark, source).tables("student_info", "csv_archives")
    store = Outputs(spark, output).store("corrected_enrolments")
    if "enrolments" not in store:
        init_enrolments_table(store, students)
    apply_corrections(store, archives)
    return store.read("enrolments").select(*students.columns, "archive_id")


def init_enrolments_table(store: TableStore, students: DataFrame) -> None:
    """Initialise the ``enrolments`` table. Its precedence columns are null, so any correction supersedes these rows."""
    null_precedence = {
        name: F.lit(None).cast(sql_type) for name, sql_type in PRECEDENCE_SCHEMA.items()
    }
    with store.change() as transaction:
        transaction.upsert(
            "enrolments",
            students.distinct().withColumns(null_precedence),
            ENROLMENT_KEY,
            split_by=PRESENTATION_KEY,
        )


def apply_corrections(store: TableStore, archives: DataFrame) -> None:
    """Upsert the latest export of each enrolment. Rows store their precedence, so arrival order does not matter."""
    precedence = F.struct(*PRECEDENCE_SCHEMA)
    with receive(store, archives, same_id, [FILE_STEMS["student_info"]]) as delivery:
        changes = delivery.typed("student_info", required=ENROLMENT_KEY).join(
            delivery.archives, "archive_id"
        )
        latest = latest_per_key(
            changes.select(*TABLE_SCHEMAS["student_info"], *PRECEDENCE_SCHEMA),
            ENROLMENT_KEY,
            list(PRECEDENCE_SCHEMA),
        )
        existing = store.read("enrolments", matching=latest.select(ENROLMENT_KEY))
        candidates = latest.join(
            existing.select(*ENROLMENT_KEY, precedence.alias("standing")),
            ENROLMENT_KEY,
            "left",
        )
        upserts = candidates.filter(
            F.isnull("standing") | (precedence > F.col("standing"))
        )
        delivery.upsert("enrolments", upserts.drop("standing"), ENROLMENT_KEY)


def engagement_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving clicks into the stored engagement totals. The click log is read only on the first run."""
    catalog = Catalog(spark, source)
    store = Outputs(spark, output).store("merged_engagement")
    sites, archives = catalog.tables("vle", "csv_archives")
    if "engagement" not in store:
        init_engagement_tables(store, catalog.table("student_vle"), sites)
    merge_late_clicks(store, archives, sites)
    return store.read("engagement")


def init_engagement_tables(
    store: TableStore, clicks: DataFrame, sites: DataFrame
) -> None:
    """Initialise ``engagement`` and the partial aggregates in ``tallies``, which track each enrolment's active days."""
    tallies = engagement.tally(
        engagement.get_student_clicks(clicks, sites), ENROLMENT_KEY
    )
    with store.change() as transaction:
        tallies = transaction.append(
            "tallies",
            tallies.withColumn("n_late_records", F.expr("0L")),
            split_by=PRESENTATION_KEY,
        )
        transaction.upsert(
            "engagement",
            engagement.enrolment_totals(tallies, ["n_late_records"]),
            ENROLMENT_KEY,
        )


def merge_late_clicks(store: TableStore, archives: DataFrame, sites: DataFrame) -> None:
    """Update the totals of enrolments that have records in new archives. Archives are deduplicated by content."""
    with receive(
        store, archives, same_content, [FILE_STEMS["student_vle"]]
    ) as delivery:
        clicks = delivery.typed("student_vle", required=PRESENTATION_KEY)
        late_tallies = engagement.tally(
            engagement.get_student_clicks(clicks, sites), ENROLMENT_KEY
        )
        late_tallies = delivery.change.append(
            "tallies", late_tallies.withColumn("n_late_records", F.col("n_records"))
        )
        affected_tallies = store.read(
            "tallies", matching=late_tallies.select(ENROLMENT_KEY)
        ).unionByName(late_tallies)
        delivery.upsert(
            "engagement",
            engagement.enrolment_totals(affected_tallies, ["n_late_records"]),
            ENROLMENT_KEY,
        )
