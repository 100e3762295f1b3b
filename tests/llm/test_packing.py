"""Best fit under each of the three capacities."""

from __future__ import annotations

import numpy as np
import pytest

from tablelab.llm.packing import Capacity, best_fit


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("limits,sequences", [((100, 100, 10_000), 1), ((6, 100, 10_000), 4), ((100, 2, 10_000), 4), ((100, 100, 18), 4)])
def test_every_capacity_can_bind(limits, sequences, rule):
    lengths = np.full(8, 3)
    chosen, places = best_fit(lengths, Capacity(*limits, rule=rule))
    assert len(set(chosen)) == sequences
    for k in set(chosen):
        mine = lengths[chosen == k]
        assert mine.sum() <= limits[0] and len(mine) <= limits[1] and (mine ** 2).sum() <= limits[2]
        assert sorted(places[chosen == k]) == [0, *mine.cumsum()[:-1]]
