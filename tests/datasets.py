"""Small input tables for tests. All students, courses and values are synthetic."""

import random

from cohortwise.schemas import OUTCOME_FEATURES, TABLE_SCHEMAS

COURSE = ("AAA", "2013J")

# Days at the int32 limits, and on both sides of the word and block boundaries of the day bitmaps.
EDGE_CASE_DAYS = [
    -(2**31),
    -449,
    -448,
    -65,
    -64,
    -1,
    0,
    63,
    64,
    319,
    320,
    703,
    704,
    2**31 - 1,
]


def make_student(
    id_student,
    imd_band="low",
    attempts=0,
    credits=60,
    result="Pass",
    region="North",
    course=COURSE,
):
    return (
        *course,
        id_student,
        "F",
        region,
        "School",
        imd_band,
        "18-24",
        attempts,
        credits,
        "N",
        result,
    )


def make_five_student_dataset() -> dict[str, list]:
    """Build a dataset small enough to compute expected results by hand."""
    students = [
        make_student(1),
        make_student(2, "high", 1, 120, "Withdrawn"),
        make_student(3, credits=600, result="Fail"),
        make_student(4, imd_band=None),
        make_student(5, result="Distinction"),
    ]
    clicks = {
        1: [(1, 0, 2), (2, 0, 4), (1, 3, 6), (3, 0, 8)],
        2: [(3, -2, 1), (3, -2, 1)],
        3: [(1, 5, 5), (99, 6, 50)],
        4: [(3, 1, 3)],
    }
    return {
        "student_info": students,
        "student_registration": [(*row[:3], -10, None) for row in students],
        "vle": [
            (site, *COURSE, activity, None, None)
            for site, activity in enumerate(["quiz", "quiz", "homepage", "url"], 1)
        ],
        "student_vle": [
            (*COURSE, id_student, *click)
            for id_student, student_clicks in clicks.items()
            for click in student_clicks
        ],
    }


def make_edge_case_dataset(seed: int = 7) -> dict[str, list]:
    """Build all tables with nulls, duplicates, hot keys, extreme day values and strings that need escaping."""
    rng = random.Random(seed)

    def pick_or_null(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    presentations = [
        COURSE,
        ("AAA", "\t2014B\u3000"),
        ("aaa", "2013J"),
        ("B'B", " "),
        ("CCC", "20x4Ü"),
    ]
    activities = ["quiz", "Quiz", "homepage", "url", "live poll", "a.`b` ${c}", None]
    sites = [
        (10 * i + j, *presentation, activity, pick_or_null(1), pick_or_null(2))
        for i, presentation in enumerate(presentations)
        for j, activity in enumerate(activities)
    ]
    sites.append((900, "DDD", "2015J", "glossary", None, None))
    regions = [
        "North",
        "north",
        " North",
        "",
        "0",
        "NA",
        'a,"b"\\',
        "two\nlines",
        "é",
        "e\u0301",
        "😀",
        "～",
        "${x}'",
    ]
    students = [
        (
            *presentation,
            id_student,
            pick_or_null("F", "M"),
            pick_or_null(*regions),
            pick_or_null("School", "Degree"),
            pick_or_null("low", "high", ""),
            "18-24",
            pick_or_null(0, 0, 0, 1, 6),
            pick_or_null(30, 60, 60, 120, 655),
            pick_or_null("N", "Y"),
            pick_or_null(
                "Pass", "Pass", "Fail", "Withdrawn", "Distinction", "fail", "2.5"
            ),
        )
        for presentation in presentations
        for id_student in [0, -3, 2**40, *range(1, 18)]
    ]
    registrations = [
        (*row[:3], pick_or_null(-20, -5), pick_or_null(None, 0, 40))
        for row in students
        if rng.random() < 0.95
    ]

    def make_click(presentation, id_student):
        site = pick_or_null(
            *[
                10 * presentations.index(presentation) + j
                for j in range(len(activities))
            ],
            12,
            999
        )
        return (
            *presentation,
            id_student,
            site,
            pick_or_null(*range(-9, 45), *EDGE_CASE_DAYS),
            pick_or_null(0, 1, 2, 3, 7, 20),
        )

    clicks = [
        make_click(row[:2], pick_or_null(row[2]))
        for row in students
        for _ in range(rng.choice([0, 1, 2, 9, 30]))
    ]
    clicks += [make_click(COURSE, 1) for _ in range(len(clicks) // 2)]
    clicks += [(*COURSE, 77, 0, 1, 2**31 - 1)] * 3 + [
        ("AAA ", "2013J", 1, 0, 1, 1),
        (*COURSE, 78, 6, 1, 1),
    ]

    assessments = [
        (
            *presentation,
            10 * i + j,
            pick_or_null("Essay", "Exam"),
            due_day,
            pick_or_null(25.0),
        )
        for i, presentation in enumerate(presentations)
        for j, due_day in enumerate([5, 30, None, -(2**31)])
    ]
    submissions = [
        (
            id_assessment,
            id_student,
            pick_or_null(3, 40),
            pick_or_null(0, 1),
            pick_or_null(float("nan"), 0.0, *map(float, range(40, 101, 5))),
        )
        for id_assessment in [*(row[2] for row in assessments), 999]
        for id_student in rng.sample(range(20), 12)
    ]
    return {
        "courses": [
            (*presentations[0], 40),
            (*presentations[1], None),
            (*presentations[2], 25),
        ],
        "assessments": assessments,
        "vle": sites,
        "student_info": students + students[:5] + [students[4]] * 50,
        "student_registration": registrations
        + registrations[3:8]
        + [(*COURSE, 77, None, None)],
        "student_assessment": submissions + submissions[:9],
        "student_vle": clicks,
        "forest_leaves": make_edge_case_leaves(rng),
    }


def make_edge_case_leaves(rng: random.Random) -> list[tuple]:
    """Build forest leaves that overlap, repeat a feature, test many or no features, or have bounds to be ignored."""

    def make_bound(feature):
        return (
            feature,
            rng.choice([None, None, -1.0, 0.0, 1.0]),
            rng.choice([None, None, 1.0, 5.0, 60.0, 2013.0]),
        )

    bounds = [
        [
            make_bound(rng.choice(OUTCOME_FEATURES[:-2]))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(24)
    ]
    bounds += [
        [],
        [None, (None, 5.0, 1.0), ("shoe_size", 5.0, 1.0), ("x_gender", 5.0, 1.0)],
        [("total_n_days", 1.0, 20.0), ("total_n_days", 5.0, None), None],
        [
            (feature, -1.0, 4.0)
            for feature in OUTCOME_FEATURES[:7] + OUTCOME_FEATURES[8:11]
        ],
    ]
    return [
        (leaf_id, leaf_id % 7, leaf_bounds, rng.randint(0, 600))
        for leaf_id, leaf_bounds in enumerate(bounds)
    ]


def make_empty_column_dataset() -> dict[str, list]:
    """Build a dataset with all-null categorical, numeric, outcome and click count columns that cleaning must drop."""
    null_columns = {
        "gender",
        "studied_credits",
        "final_result",
        "sum_click",
        "assessment_type",
    }
    return {
        name: [
            tuple(
                None if column in null_columns else value
                for column, value in zip(TABLE_SCHEMAS[name], row)
            )
            for row in rows
        ]
        for name, rows in make_edge_case_dataset().items()
    }
