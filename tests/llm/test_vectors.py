"""Cap filters keep their recall, and their work per vector, as tables grow."""

import numpy as np

from furrow.llm.vectors import ProductCode, settings


def test_comparisons_grow_in_proportion_to_the_rows():
    rng = np.random.default_rng(15)
    a, b = rng.normal(size=(2, 800, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)  # as far apart as linked vectors may be
    met = []
    for rows in (50_000, 1_000_000, 20_000_000):
        codes, caps = settings(rows)
        code = ProductCode(64, 8, codes, caps)
        one, two = code.decode(a), code.decode(b)
        assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(one, two)]) > 0.95
        passed = np.mean([len(x) for x in one])
        met.append(passed * passed / (8 * codes**2) * rows)  # vectors that a vector meets in its filters
    assert met[2] < 4 * met[0] < 3000  # for 400 times the rows


def test_settings_at_the_ends():
    assert settings(0) == settings(1) == settings(50_000) == (64, 13)
    assert 8 * settings(10**12)[0] ** 2 < 2**31
