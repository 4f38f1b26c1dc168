"""Exchange clustering (Kneser and Ney 1993) over a bigram count matrix."""

from __future__ import annotations

import numpy as np

BOUNDARY = 0
_GAIN_TOLERANCE = 1e-6


def exchange_classes(bigrams: np.ndarray, class_count: int, sweeps: int) -> np.ndarray:
    """Assign a class to each unit, where `bigrams[u, v]` counts how often `v` follows `u`.

    Each sweep greedily reassigns every unit to the class that maximizes the class bigram model's likelihood,
    stopping early if no unit moves. Class `BOUNDARY` is reserved for the unit with the same index.
    """
    if class_count < 2:
        raise ValueError("one class is the boundary's, so at least two are needed")
    frequencies = bigrams.sum(axis=0)
    movable = [
        unit for unit in np.argsort(-frequencies, kind="stable") if unit != BOUNDARY
    ]
    classes = np.full(len(bigrams), BOUNDARY)
    classes[movable] = 1 + np.arange(len(movable)) % (class_count - 1)
    table = class_bigrams(bigrams, classes, class_count)
    for _ in range(sweeps):
        moves = sum(
            _move_to_best_class(unit, bigrams, classes, table)
            for unit in movable
            if frequencies[unit]
        )
        if not moves:
            break
    return classes


def best_classes(
    table: np.ndarray,
    classes: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood class for each word, holding all other assignments fixed.

    `following[w, c]` and `preceding[w, c]` count the neighbours of word `w` in class `c`, excluding itself, and
    `self_loops[w]` counts how often it follows itself. Each word must have equal incoming and outgoing bigram
    counts. The boundary token is never reassigned.
    """
    words = np.arange(len(classes))
    frequencies = following.sum(axis=1) + self_loops
    totals = table.sum(axis=0)
    gains = -2 * _x_log_x_deltas(totals, frequencies)
    _accumulate_gains(
        gains, np.vstack([table.T, table]), np.hstack([following, preceding])
    )

    # Correct the three cells that receive overlapping updates: (new, new), (new, old) and (old, new).
    word, new = np.divmod(
        np.flatnonzero((following > 0) | (preceding > 0) | (self_loops > 0)[:, None]),
        len(table),
    )
    old = classes[word]
    outgoing = following[word, new]
    incoming = preceding[word, new]
    diagonal = table.diagonal()[new]
    within_class = outgoing + incoming + self_loops[word]
    correction, removal_delta = np.zeros((2, len(word)))
    idx = np.flatnonzero(within_class > np.maximum(outgoing, incoming))
    joint_delta, out_delta, in_delta = _x_log_x_delta(
        diagonal[idx], np.stack([within_class[idx], outgoing[idx], incoming[idx]])
    )
    correction[idx] = joint_delta - out_delta - in_delta
    for cells, removed, additions in (
        (table, incoming, following),
        (table.T, outgoing, preceding),
    ):
        idx = np.flatnonzero(removed > 0)
        cell = cells[new[idx], old[idx]]
        added = additions[words, classes][word[idx]]
        remaining = cell - removed[idx]
        cell_term = _x_log_x(cell)
        remaining_term = _x_log_x(remaining)
        correction[idx] += (_x_log_x(remaining + added) - remaining_term) - (
            _x_log_x(cell + added) - cell_term
        )
        removal_delta[idx] += remaining_term - cell_term
    gains[word, new] += correction

    idx = np.flatnonzero(new == old)
    removal_delta[idx] = _x_log_x_delta(diagonal[idx], -within_class[idx])
    removal_delta = np.bincount(word, removal_delta, len(words))
    gains[words, classes] = (
        2 * _x_log_x_delta(totals[classes], -frequencies)
        - removal_delta
        + _GAIN_TOLERANCE
    )
    gains[:, BOUNDARY] = -np.inf
    return np.where(classes == BOUNDARY, BOUNDARY, gains.argmax(axis=1))


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, class_count: int
) -> np.ndarray:
    membership = np.eye(class_count)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(table: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    return float(
        _x_log_x(table).sum()
        - _x_log_x(table.sum(axis=0)).sum()
        - _x_log_x(table.sum(axis=1)).sum()
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray | float) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _x_log_x_deltas(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return one row of `_x_log_x_delta` per increment. Most increments repeat, so each value is computed once."""
    distinct, inverse = np.unique(increments, return_inverse=True)
    return _x_log_x_delta(counts, distinct[:, None])[inverse]


def _accumulate_gains(gains: np.ndarray, cells: np.ndarray, counts: np.ndarray) -> None:
    """Add `_x_log_x_delta(cells[c], counts[w, c])` to `gains[w]` for every `c`. Counts are sparse and often repeat."""
    word, column = np.divmod(np.flatnonzero(counts > 0), len(cells))
    distinct, inverse = np.unique(
        counts[word, column].astype(np.int64) * len(cells) + column, return_inverse=True
    )
    increments, row = np.divmod(distinct, len(cells))
    deltas = _x_log_x(cells[row] + increments[:, None]) - _x_log_x(cells)[row]

    # Sort by descending term count so that, at each step, the words with terms remaining form a contiguous prefix.
    term_counts = np.bincount(word, minlength=len(gains))
    order = np.argsort(-term_counts)
    sums = gains[order]
    offsets = (np.cumsum(term_counts) - term_counts)[order]
    for step, active_count in enumerate(
        len(gains) - np.cumsum(np.bincount(term_counts))[:-1]
    ):
        sums[:active_count] += deltas.take(
            inverse[offsets[:active_count] + step], axis=0
        )
    gains[order] = sums


def _move_to_best_class(
    unit: int, bigrams: np.ndarray, classes: np.ndarray, table: np.ndarray
) -> bool:
    """Reassign a unit, updating `classes` and the class bigram `table` in place. Return whether its class changed."""
    old = classes[unit]
    self_loops = bigrams[unit, unit]
    following = np.bincount(classes, bigrams[unit], len(table))
    preceding = np.bincount(classes, bigrams[:, unit], len(table))
    following[old] -= self_loops
    preceding[old] -= self_loops

    def update_counts(target: int, sign: int) -> None:
        table[target] += sign * following
        table[:, target] += sign * preceding
        table[target, target] += sign * self_loops

    update_counts(old, -1)
    off_diagonal = _x_log_x_delta(table, following) + _x_log_x_delta(table.T, preceding)
    np.fill_diagonal(off_diagonal, 0)
    gains = (
        off_diagonal.sum(axis=1)
        + _x_log_x_delta(table.diagonal(), following + preceding + self_loops)
        - _x_log_x_delta(table.sum(axis=1) + preceding, following.sum() + self_loops)
        - _x_log_x_delta(table.sum(axis=0) + following, preceding.sum() + self_loops)
    )
    gains[BOUNDARY] = -np.inf
    if gains.max() > gains[old]:
        classes[unit] = gains.argmax()
    update_counts(classes[unit], 1)
    return classes[unit] != old
