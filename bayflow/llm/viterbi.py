"""Viterbi decoding with a uniform penalty for switching states."""

import numpy as np

_BLOCK = 1024


def decode_spans(scores: np.ndarray, penalty: int) -> list[tuple[int, int, int]]:
    """Return the ``(start, end, state)`` spans of the best path through ``scores[state, step]``; ties avoid a switch.

    ``advantage`` is the score of the best path to a state minus the score of staying in that state from the start. The
    recurrence then becomes a running maximum of the gains from switching, vectorised over a block of steps. Each pass
    allows one more switch, so a block without switches converges in one or two passes.
    """
    cum_scores = np.cumsum(scores, axis=1)
    advantage = np.zeros_like(cum_scores)
    for start in range(0, scores.shape[1], _BLOCK):
        block = advantage[:, start : start + _BLOCK + 1]
        sums = cum_scores[:, start : start + _BLOCK + 1][:, :-1]
        block[:, 1:] = block[:, :1]
        while (
            (switch_gains := (block[:, :-1] + sums).max(axis=0) - penalty - sums)
            > block[:, 1:]
        ).any():
            np.maximum.accumulate(
                np.maximum(block[:, 1:], switch_gains), axis=1, out=block[:, 1:]
            )

    spans, end = [], scores.shape[1]
    while end:
        state = int((advantage[:, end - 1] + cum_scores[:, end - 1]).argmax())
        start = int(np.searchsorted(advantage[state, :end], advantage[state, end - 1]))
        spans.append((start, end, state))
        end = start
    return spans[::-1]
