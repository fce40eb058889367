import pytest
from pyspark.ml.functions import vector_to_array

from cohortwise.operators import encoding
from cohortwise.operators.encoding import OrdinalEncoder, DummyEncoder
from tests.support import assert_rows, get_query_plan

TEXTS = [
    "Pass",
    "Pass",
    "pass",
    " Pass",
    "",
    "it's",
    "back\\slash",
    "${x}",
    "😀",
    "～",
    "e\u0301",
    "é",
]


@pytest.mark.parametrize("joined", [False, True])
def test_ordinal_codes_follow_code_point_order_with_inline_or_join_lookup(
    spark, monkeypatch, joined
):
    if joined:
        monkeypatch.setattr(encoding, "MAX_INLINE_CATEGORIES", 3)
    rows = [(index, text, "same", None) for index, text in enumerate([*TEXTS, None])]
    df = spark.createDataFrame(
        rows, "id int, text string, constant string, empty string"
    )
    encoder = OrdinalEncoder.of(df, ["text", "constant", "empty"])
    categories = sorted(set(TEXTS))

    encoded_df = encoder.encode(df)
    assert ("Join" in get_query_plan(encoded_df)) == joined
    assert_rows(
        encoded_df,
        [
            (index, None if text is None else categories.index(text), 0, None)
            for index, text, *_ in rows
        ],
    )
    assert_rows(
        encoder.table,
        [
            ("constant", "same", 0),
            *[("text", text, code) for code, text in enumerate(categories)],
        ],
    )
    assert encoder.sizes == {"text": len(categories), "constant": 1, "empty": 0}


def test_unseen_category_is_encoded_as_null(spark):
    encoder = OrdinalEncoder.of(
        spark.createDataFrame([("a",), ("c",)], "text string"), ["text"]
    )
    assert_rows(
        encoder.encode(spark.createDataFrame([("b",), ("c",)], "text string")),
        [(None,), (1,)],
    )


def test_dummy_encoder_drops_first_category_in_all_output_formats(spark):
    rows = [
        (1.0, "a", "k", "y"),
        (2.0, "b", "k", "x"),
        (3.0, "c", "k", "y"),
        (4.0, "a", "k", "x"),
    ]
    df = spark.createDataFrame(
        rows, "id double, first string, constant string, second string"
    )
    encoder = DummyEncoder(df, ["first", "constant", "second"])

    assert_rows(encoder.names(), [(0, "first_b"), (1, "first_c"), (2, "second_y")])
    assert_rows(
        encoder.with_lists(df).select(
            "id", "n_indicators", "hot_positions", "hot_names"
        ),
        [
            (1.0, 3, [2], ["second_y"]),
            (2.0, 3, [0], ["first_b"]),
            (3.0, 3, [1, 2], ["first_c", "second_y"]),
        ]
        + [(4.0, 3, [], [])],
    )
    expected_dense = [(0, 0, 1, 1.0), (1, 0, 0, 2.0), (0, 1, 1, 3.0), (0, 0, 0, 4.0)]
    assert_rows(
        encoder.with_columns(df).select(
            "indicator_0", "indicator_1", "indicator_2", "id"
        ),
        expected_dense,
    )
    vectors_df = encoder.with_vector(df, ["id"]).select(vector_to_array("features"))
    assert_rows(vectors_df, [(list(map(float, row)),) for row in expected_dense])
