"""Joining reports to rounds, in any order and split in any way."""

import pandas as pd

from arenastat.streaming.rounds import _winners, join_rounds

S = 1_000_000


def sums(*rows):
    return pd.DataFrame(rows, columns=["killer", "reports", "first_us", "last_us"])


def test_rounds_join_when_a_report_closes_their_gap():
    held = join_rounds(None, sums(("oak", 2, 0, 10 * S), ("ash", 1, 75 * S, 75 * S)))
    assert len(held) == 2
    held = join_rounds(held, sums((None, 1, 70 * S, 70 * S), ("ash", 1, 135 * S, 135 * S)))
    assert _winners(7, held) == [(7, 0, 135 * S, 5, ["ash", "oak"], 2)]


def test_a_gap_of_sixty_seconds_is_one_round_and_a_longer_one_two():
    assert len(join_rounds(None, sums(("oak", 1, 0, 0), ("oak", 1, 60 * S, 60 * S)))) == 1
    assert len(join_rounds(None, sums(("oak", 1, 0, 0), ("oak", 1, 60 * S + 1, 60 * S + 1)))) == 2


def test_a_round_without_killers_has_no_winner():
    assert _winners(1, join_rounds(None, sums((None, 3, 5, 9)))) == [(1, 5, 9, 3, [], 0)]
