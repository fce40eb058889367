"""Input table schemas, keys, and the column groups used by the jobs."""

PRESENTATION_KEY = ["code_module", "code_presentation"]
ENROLMENT_KEY = [*PRESENTATION_KEY, "id_student"]
SITE_KEY = [*PRESENTATION_KEY, "id_site"]
SUBMISSION_KEY = ["id_assessment", "id_student"]

# Column names and Spark types of every input table.
TABLE_SCHEMAS = {
    "courses": {
        "code_module": "string",
        "code_presentation": "string",
        "module_presentation_length": "int",
    },
    "assessments": {
        "code_module": "string",
        "code_presentation": "string",
        "id_assessment": "bigint",
        "assessment_type": "string",
        "date": "int",
        "weight": "double",
    },
    "vle": {
        "id_site": "bigint",
        "code_module": "string",
        "code_presentation": "string",
        "activity_type": "string",
        "week_from": "int",
        "week_to": "int",
    },
    "student_info": {
        "code_module": "string",
        "code_presentation": "string",
        "id_student": "bigint",
        "gender": "string",
        "region": "string",
        "highest_education": "string",
        "imd_band": "string",
        "age_band": "string",
        "num_of_prev_attempts": "int",
        "studied_credits": "int",
        "disability": "string",
        "final_result": "string",
    },
    "student_registration": {
        "code_module": "string",
        "code_presentation": "string",
        "id_student": "bigint",
        "date_registration": "int",
        "date_unregistration": "int",
    },
    "student_assessment": {
        "id_assessment": "bigint",
        "id_student": "bigint",
        "date_submitted": "int",
        "is_banked": "int",
        "score": "double",
    },
    "student_vle": {
        "code_module": "string",
        "code_presentation": "string",
        "id_student": "bigint",
        "id_site": "bigint",
        "date": "int",
        "sum_click": "int",
    },
    "csv_archives": {
        "archive_id": "bigint",
        "file_name": "string",
        "exported_at": "timestamp",
        "content": "binary",
    },
    "forest_leaves": {
        "leaf_id": "bigint",
        "tree_id": "bigint",
        "bounds": "array<struct<feature:string,above:double,at_most:double>>",
        "risk_permille": "int",
    },
}

# CSV export filename stem for each of the seven raw tables.
FILE_STEMS = {
    "student_info": "studentInfo",
    "student_registration": "studentRegistration",
    "student_vle": "studentVle",
    "vle": "vle",
    "student_assessment": "studentAssessment",
    "assessments": "assessments",
    "courses": "courses",
}
RAW_TABLES = list(FILE_STEMS)

# The standard activity types of the virtual learning environment (VLE).
ACTIVITY_TYPES = [
    "dataplus",
    "dualpane",
    "externalquiz",
    "folder",
    "forumng",
    "glossary",
    "homepage",
    "htmlactivity",
    "oucollaborate",
    "oucontent",
    "ouelluminate",
    "ouwiki",
    "page",
    "questionnaire",
    "quiz",
    "repeatactivity",
    "resource",
    "sharedsubpage",
    "subpage",
    "url",
]

DAYS_PREFIX = "n_days_"
CLICKS_PREFIX = "avg_sum_clicks_"
ACTIVITY_PREFIXES = (DAYS_PREFIX, CLICKS_PREFIX)


def activity_columns(activities: list[str]) -> list[str]:
    """Return the wide-format engagement column names: all day counts first, then all click averages."""
    return [
        prefix + activity for prefix in ACTIVITY_PREFIXES for activity in activities
    ]


ACTIVITY_COLUMNS = activity_columns(ACTIVITY_TYPES)
TOTAL_COLUMNS = ["total_n_days", "avg_total_sum_clicks"]
CLICK_FEATURES = [*TOTAL_COLUMNS, "overall_total_clicks"]
STUDY_COLUMNS = ["num_of_prev_attempts", "studied_credits"]

# Numeric columns covered by the descriptive statistics.
MAIN_NUMERIC = [
    "num_of_prev_attempts",
    "studied_credits",
    "total_n_days",
    "avg_total_sum_clicks",
]

# Categorical columns covered by the descriptive statistics. All but the last are grouping columns.
MAIN_CATEGORIES = [
    "code_module",
    "code_presentation",
    "gender",
    "region",
    "highest_education",
    "imd_band",
    "age_band",
    "disability",
    "final_result",
]
SCORE_CATEGORIES = [*MAIN_CATEGORIES, "assessment_type"]
GROUP_COLUMNS = MAIN_CATEGORIES[:-1]
DEMOGRAPHICS = [column for column in GROUP_COLUMNS if column not in PRESENTATION_KEY]

# Final results. The adverse outcomes form the positive class for the classifiers.
OUTCOME = "final_result"
OUTCOMES = ["Pass", "Fail", "Distinction", "Withdrawn"]
ADVERSE_OUTCOMES = ["Fail", "Withdrawn"]
LABEL = "dv"

# Categorical columns that are ordinal-encoded for tree models.
ORDINAL_ENCODED_COLUMNS = [
    "final_result",
    "age_band",
    "imd_band",
    "disability",
    "gender",
    "region",
    "highest_education",
    "code_module",
    "semester",
]

# Categorical columns that are one-hot encoded for regression.
INDICATOR_COLUMNS = [
    "final_result",
    "age_band",
    "imd_band",
    "disability",
    "gender",
    "region",
    "highest_education",
    "code_module",
    "assessment_type",
]

# Feature columns for the outcome and score models.
OUTCOME_FEATURES = [
    "code_module",
    "gender",
    "region",
    "highest_education",
    "imd_band",
    "age_band",
    "num_of_prev_attempts",
    "studied_credits",
    "disability",
    "total_n_days",
    "avg_total_sum_clicks",
    "year",
    "semester",
    "overall_total_clicks",
]
SCORE_FEATURES = [*OUTCOME_FEATURES, "assessment_type", *ACTIVITY_COLUMNS]
