import math

import numpy as np
import pytest

from aislewise.operators.comparison import select_best_version
from aislewise.operators.metrics import prediction_metrics, user_ranking_metrics
from aislewise.sources.tables import create_local_df
from tests.support import sql, collect_sorted_tuples, values

SCORED_PAIRS = [(1.0, 0.9), (0.0, 0.8), (0.5, 0.3), (0.0, 0.1)]


def compute_metrics(spark, scored, k):
    rows = [(row_id, *row) for row_id, row in enumerate(scored)]
    df = create_local_df(spark, rows, "row_id bigint, rating double, prediction double")
    return tuple(prediction_metrics(df, k=k).first())


@pytest.mark.parametrize(
    "scored, k, expected",
    [
        (SCORED_PAIRS, 2, (4, 0, 0.418330, 0.3, 0.5, 0.5)),
        (
            [*SCORED_PAIRS, (1.0, math.nan), (1.0, math.inf)],
            10,
            (4, 2, 0.418330, 0.3, 0.5, 1),
        ),
        ([(0.0, 0.5)], 10, (1, 0, 0.5, 0.5, 0, 0)),
        ([(0.0, 0.5), (1.0, 0.5)], 1, (2, 0, 0.5, 0.5, 1, 1)),
        ([], 10, (0, 0, None, None, 0, 0)),
    ],
)
def test_prediction_metrics_report_errors_precision_and_recall(
    spark, scored, k, expected
):
    assert compute_metrics(spark, scored, k) == pytest.approx(expected)


def test_user_ranking_metrics_deduplicate_pairs(spark):
    rows = [
        (1, 1, 0, 0.9),
        (1, 2, 1, 0.1),
        (1, 2, 0, 0.8),
        (1, 3, 0.5, 0.5),
        (2, 1, 0, 0.5),
    ]
    df = create_local_df(
        spark, rows, "user_id int, item_id int, rating double, prediction double"
    )
    gain = 1 / math.log2(3)
    expected = (1, 0.5, 0.5, gain / (1 + gain))
    assert tuple(user_ranking_metrics(df, [], k=2).first()) == pytest.approx(expected)


@pytest.mark.parametrize(
    "errors, best",
    [([0.3, 0.2, 0.4, None], [1]), ([0.2, 0.2], [1]), ([None, math.nan], [])],
)
def test_selects_lowest_rmse_and_breaks_ties_by_latest_version(spark, errors, best):
    versions_df = create_local_df(
        spark, enumerate(errors), "model_version int, rmse double"
    )
    assert values(select_best_version(versions_df), "model_version") == best
