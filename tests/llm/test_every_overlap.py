"""All copies of a benchmark text, and short benchmark texts with every change allowed."""

from itertools import combinations

import pytest

from dialmerge.llm.contamination import Benchmark

ITEM = [f"w{i}" for i in range(40)]
FILL = [f"x{i}" for i in range(30)]


def test_copies_and_halves_are_all_found():
    bench = Benchmark([" ".join(ITEM)])
    twice = bench.overlaps(" ".join(FILL + ITEM + FILL + ITEM))
    assert sorted(twice) == [(0, 30, 40, 40), (0, 100, 40, 40)]
    split = sorted(bench.overlaps(" ".join(FILL + ITEM[:20] + ["new"] + ITEM[20:] + FILL)))
    assert len(split) == 2 and sum(r[3] for r in split) >= 37 and split[0][1] + split[0][2] <= split[1][1]


@pytest.mark.parametrize("n, changes", [(5, 0), (7, 0), (8, 1), (9, 1), (10, 2), (11, 2), (12, 2)])
def test_short_texts_are_found_with_any_change_allowed(n, changes):
    bench = Benchmark([" ".join(ITEM[:n])])
    for places in combinations(range(n), changes):
        words = ["other" if i in places else w for i, w in enumerate(ITEM[:n])]
        assert bench.overlaps(" ".join(FILL + words + FILL)) == [(0, 30, n, n - changes)]
    assert not bench.overlaps(" ".join(FILL + ["other"] * (changes + 1) + ITEM[changes + 1:n] + FILL))


def test_a_phrase_counts_only_as_the_whole_document():
    bench = Benchmark(["yes indeed"])
    assert bench.overlaps("Yes, indeed!") == [(0, 0, 2, 2)] and not bench.overlaps("oh yes indeed")
