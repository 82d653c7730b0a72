"""Bootstrap intervals against all draws of few rows and against many random draws."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from textloom.operators.comparison import compare_predictions, difference_interval
from textloom.operators.head import collect_heads
from textloom.plans import serving
from textloom.session import table


@pytest.mark.parametrize("rows, wins, losses", [(1, 1, 0), (5, 2, 1), (6, 0, 0), (6, 6, 0), (6, 1, 5), (7, 3, 3)])
def test_interval_equals_all_draws(rows, wins, losses):
    values = [1] * wins + [-1] * losses + [0] * (rows - wins - losses)
    sums = [sum(draw) for draw in product(values, repeat=rows)]
    assert difference_interval(rows, wins, losses) == tuple(np.quantile(sums, [0.025, 0.975], method="inverted_cdf"))


@pytest.mark.parametrize("rows, wins, losses", [(20_000, 900, 700), (10**9, 3, 0), (10**9, 4 * 10**8, 10**8)])
def test_interval_of_many_rows(rows, wins, losses):
    low, high = difference_interval(rows, wins, losses)
    drawn = np.random.default_rng(1).multinomial(rows, [wins / rows, losses / rows, 1 - (wins + losses) / rows], 200_000)
    want = np.quantile(drawn[:, 0] - drawn[:, 1], [0.025, 0.975], method="inverted_cdf")
    assert np.abs(want - [low, high]).max() <= (want[1] - want[0]) / 50


def test_only_clear_wins_are_better(spark):
    # Per challenger: label, its prediction, the published one.
    rows = [("same", 1, 1, 1)] * 30 + [("same", 1, 0, 0)] * 10 + [("chance", 1, 1, 0)] * 3 + [("chance", 0, 1, 0)] * 2
    rows += [("good", 0, 0, 1)] * 30 + [("good", 0, 0, 0)] * 10 + [("bad", 0, None, 0)] * 40
    got = {r.run_id: r for r in compare_predictions(spark.createDataFrame(rows, "run_id string, label int, pred int, published_pred int"), ["run_id"]).collect()}
    assert (got["same"].difference, got["same"].low, got["same"].high, got["same"].accuracy) == (0, 0, 0, 75)
    assert {r for r in got if got[r].better} == {"good"}
    assert (got["bad"].difference, got["bad"].low) == (-100, -100)
    assert got["chance"].low < 0 < got["chance"].high


def test_every_other_head_is_tested(spark, sf01):
    got = serving.challenger_test(spark, sf01).collect()
    stored = {h[:2] for h in collect_heads(table(spark, sf01, "head_weights"))}
    published = {h[:2] for h in serving.published_head(spark, sf01)}
    assert len(published) == 1 and {(r.run_id, r.epoch) for r in got} == stored - published
    assert len({(r.posts, r.published_accuracy) for r in got}) == 1
    assert all(r.low <= r.difference <= r.high and r.better == (r.low > 0) for r in got)
