"""Connected components, joined in one group of links or in many."""

from __future__ import annotations

import numpy as np
import pytest

from ringlist.operators import graphs


@pytest.mark.parametrize("together", [10, 1 << 20])
def test_components_of_chains_and_stars(spark, monkeypatch, tmp_path, together):
    monkeypatch.setattr(graphs, "TOGETHER", together)
    rng = np.random.default_rng(6)
    names = rng.permutation(400)
    links = [(int(names[i]), int(names[i + 1])) for i in range(149)] + [(int(names[200]), int(names[i])) for i in range(201, 260)] + [(7000, 7001)] * 3
    found = {r.node: r.component for r in graphs.components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "c")).collect()}
    groups = [names[:150], names[200:260], [7000, 7001]]
    assert found == {int(x): int(min(g)) for g in groups for x in g}
