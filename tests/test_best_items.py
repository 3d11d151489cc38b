"""The best items of a factor model, against scoring every user with every item."""

import numpy as np
import pytest

from venuelake.operators import best_items as module


@pytest.mark.parametrize("together", [5, 64])
def test_best_items_equal_those_of_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(module, "SCORED_TOGETHER", together)
    monkeypatch.setattr(module, "CELL_USERS", 40)
    rng = np.random.default_rng(3)
    users = rng.gamma(0.5, 1.0, (300, 4)).astype("float32")
    items = rng.gamma(0.5, 1.0, (400, 4)).astype("float32")
    users[:4], users[4:9, 1:], items[:30] = 0, 0, items[30:60]  # no interest, a single one, and ties
    wanted = [500 if i % 50 == 7 else 3 + i % 9 for i in range(len(users))]

    def factors(rows):
        return spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id int, features array<float>")

    found = module.best_items(factors(users), factors(items),
                              spark.createDataFrame(list(enumerate(wanted)), "user int, wanted long")).collect()
    scores = (users.astype("float64") @ items.T.astype("float64")).astype("float32")
    expected = {(u, int(i)) for u, row in enumerate(scores) for i in np.argsort(-row, kind="stable")[:wanted[u]]}
    assert len(found) == len(expected)
    assert {(r.user, r.item) for r in found} == expected
    assert all(r.score == pytest.approx(scores[r.user, r.item]) for r in found)
