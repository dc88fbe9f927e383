import random

import numpy as np

from starmart.llm import edit_distance
from starmart.llm.edit_distance import are_similar, distance
from tests.llm.corpus import TextGenerator


def test_prefilter_has_no_false_negatives_at_band_boundary():
    # The lines and their edits are synthetic.
    rng = random.Random(1)

    def random_text(max_length: int) -> str:
        return "".join(
            rng.choices("abcdefghijklmnop\0\1é東", k=rng.randint(0, max_length))
        )

    pairs = []
    for size in [0, 1, 5, 70, 200, 600] * 8:
        line = random_text(size)
        extra = random_text(size // 2)
        other = random_text(size // 2)
        pairs += [
            (extra + line, line + other),
            (line + extra, other + line),
            (line, extra),
        ]
    distances = np.array([distance(*pair) for pair in pairs])
    assert edit_distance.may_be_within_distance(*zip(*pairs), distances).all()
    for (left, right), max_distance in zip(pairs, distances[:, None]):
        assert edit_distance.may_be_within_distance([left], [right], max_distance).all()


def test_templated_lines_rarely_need_full_comparison(monkeypatch):
    generator, compared = TextGenerator(2), []
    prefix = generator.words(20)
    suffix = generator.words(40)
    lines = [f"{prefix} {generator.words(40)} {suffix}" for _ in range(200)]
    left, right = lines[1:], lines[:-1]
    right[:20] = [generator.edited(line, 5) for line in left[:20]]
    least_distances = edit_distance.least_distances

    def least_distances_spy(first, second):
        compared.extend(first)
        return least_distances(first, second)

    monkeypatch.setattr(edit_distance, "least_distances", least_distances_spy)
    expected = [5 * distance(a, b) <= max(len(a), len(b)) for a, b in zip(left, right)]
    assert are_similar(left, right, 0.8).tolist() == expected and sum(expected) == 20
    assert sum(map(len, compared)) < sum(map(len, left)) / 4
    assert not are_similar([], [], 0.8).size
    assert are_similar(lines, lines, 1.0).all()
