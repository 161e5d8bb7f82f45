"""Hashes of words and runs of words."""

import numpy as np
import pyarrow as pa

from furrow.llm.wordhash import PIECE, PRIME, run_hashes, times, words_of


def test_products_are_exact():
    rng = np.random.default_rng(1)
    a = np.r_[rng.integers(0, PRIME, 500, np.uint64), np.uint64([0, 1, PRIME - 1, PRIME - 1])]
    b = np.r_[rng.integers(0, PRIME, 500, np.uint64), np.uint64([PRIME - 1, PRIME - 1, PRIME - 1, 1])]
    assert times(a, b).tolist() == [x * y % PRIME for x, y in zip(a.tolist(), b.tolist())]


def test_equal_runs_hash_alike_wherever_they_stand():
    rng = np.random.default_rng(2)
    run = rng.integers(0, 1 << 63, 3 * PIECE // 2, np.uint64)
    values = np.r_[run, rng.integers(0, 1 << 63, PIECE + 7, np.uint64), run]
    far = len(values) - len(run)
    starts = np.array([far, 0, far + PIECE, PIECE, 5])
    ends = np.array([len(values), len(run), far + PIECE + 9, PIECE + 9, 5])
    whole, again, part, same_part, none = run_hashes(values, starts, ends).tolist()
    assert whole == again and part == same_part and len({whole, part, none}) == 3
    assert run_hashes(run, np.array([0]), np.array([len(run)])).tolist() == [whole]


def test_words_that_collide_modulo_powers_of_two_differ():
    # the Thue-Morse word and its complement have equal polynomials modulo 2**64, whatever the base
    word = "a"
    for _ in range(11):
        word += word.translate(str.maketrans("ab", "ba"))
    words = words_of(pa.array([word, word.translate(str.maketrans("ab", "ba")), word, None, ""]))
    first, second, third = words.hashes.tolist()
    assert first == third != second
    assert words.first.tolist() == [0, 1, 2, 3, 3, 3]
