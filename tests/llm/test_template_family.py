"""Near copies among filled-in templates, more than are compared at once."""

import numpy as np
import pytest

from folio.llm import near_dedup


@pytest.mark.parametrize("count, choices", [(1500, 30), (5000, 48)])
def test_links_between_filled_in_templates(spark, count, choices):
    """The made-up texts share 160 shingles, and link only if most of their five fillings
    agree: nearly all pairs are a little too different."""
    draw = np.random.default_rng(3)
    template = " ".join(f"t{i}" for i in range(164))
    filling = lambda place, choice: " ".join(f"v{place}x{choice}y{k}" for k in range(10))
    texts = [" ".join([template, *(filling(i, draw.integers(choices)) for i in range(5))]) for _ in range(count)]
    sets = [near_dedup.shingles(t) for t in texts]
    known = np.unique(np.concatenate(sets))
    member = np.zeros((len(sets), len(known)), np.float32)
    for row, tokens in zip(member, sets):
        row[np.searchsorted(known, tokens)] = 1
    both, size = member @ member.T, member.sum(axis=1)
    linked = 100 * both >= 75 * (size[:, None] + size - both)
    component = np.full(len(sets), -1)
    for i in range(len(sets)):
        reached = np.array([i]) if component[i] < 0 else np.zeros(0, int)
        while len(reached):
            component[reached] = i
            reached = np.nonzero(linked[reached].any(axis=0) & (component < 0))[0]
    assert 100 < len(np.unique(component)) < count
    found = near_dedup.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == set(enumerate(component.tolist()))
