"""Test secret scanning. All credentials here are fake and grant no access."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ballast.llm import crf, queries
from ballast.llm.tables import read_table

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def reference_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("seed", range(15))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 1 + seed % 3 * 3, (10, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 1, 7, 10])
    best_tags = []
    marginals = []
    for emissions in np.split(scores, offsets[1:-1]):
        paths = np.array(list(product(crf.TAGS, repeat=len(emissions))))
        padded_paths = np.pad(paths, ((0, 0), (1, 1)))
        path_scores = emissions[range(len(emissions)), paths].sum(1) + transitions[
            padded_paths[:, :-1], padded_paths[:, 1:]
        ].sum(1)
        best_tags += paths[path_scores.argmax()].tolist()
        marginals += np.average(
            np.eye(3)[paths], axis=0, weights=np.exp(path_scores)
        ).tolist()
    assert crf.viterbi(scores, transitions, offsets).tolist() == best_tags
    np.testing.assert_allclose(
        crf.compute_marginals(scores, transitions, offsets)[0], marginals, atol=1e-9
    )
