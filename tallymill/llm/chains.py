"""Batched forward-backward algorithm for linear chains.

Arrays have shape (position, label, chain), so one NumPy operation advances all chains. Weights are
exponentiated scores: ``potentials`` for a label at a position and ``transitions`` between labels.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np

_SECTION_LENGTH = 64

# Relative tolerance within which two messages are considered equal up to rounding error.
_CONVERGENCE_TOLERANCE = 1e-12


def _normalise(weights: np.ndarray, axis: int = 0) -> np.ndarray:
    return weights / weights.sum(axis, keepdims=True)


def expected_counts(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return label marginals and expected transition counts for equal-length chains."""
    forward = np.empty_like(potentials)
    backward = np.ones_like(potentials)
    incoming = 1.0
    for position, potential in enumerate(potentials):
        forward[position] = _normalise(incoming * potential)
        incoming = transitions.T @ forward[position]
    for position in reversed(range(1, len(potentials))):
        backward[position - 1] = _normalise(
            transitions @ (potentials[position] * backward[position])
        )

    from_weights = forward[:-1]
    to_weights = (potentials * backward)[1:]
    totals = (from_weights * (transitions @ to_weights)).sum(axis=1, keepdims=True)
    transition_counts = transitions * np.tensordot(
        from_weights / totals, to_weights, axes=((0, 2), (0, 2))
    )
    return _normalise(forward * backward, axis=1), transition_counts


def compute_marginals(
    potentials: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute exact label marginals for variable-length chains, given one row per position.

    The chains are concatenated and split into sections that are processed in parallel, so a very
    long chain needs few more steps than short ones. Only vectors are multiplied by the transition
    matrix.
    """
    num_positions, num_labels = potentials.shape
    padding = -num_positions % _SECTION_LENGTH
    sections = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1)
    sections = (
        sections.reshape(-1, _SECTION_LENGTH, num_labels).transpose(1, 2, 0).copy()
    )
    is_boundary = np.zeros(num_positions + padding + 1, bool)
    is_boundary[offsets], is_boundary[num_positions:] = True, True
    is_start, is_end = (
        mask.reshape(-1, _SECTION_LENGTH).T
        for mask in (is_boundary[:-1], is_boundary[1:])
    )

    beliefs = _compute_forward_messages(sections, is_end, transitions.T)
    beliefs *= _compute_forward_messages(
        sections[::-1, :, ::-1], is_start[::-1, ::-1], transitions
    )[::-1, :, ::-1]
    beliefs *= sections
    return (
        _normalise(beliefs, axis=1)
        .transpose(2, 0, 1)
        .reshape(-1, num_labels)[:num_positions]
    )


def iter_block_marginals(
    get_potentials: Callable[[int, int], np.ndarray],
    offsets: np.ndarray,
    transitions: np.ndarray,
    block_size: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and :func:`compute_marginals` result for each block of positions.

    Only one block is held in memory at a time. When a chain continues past a block, a backward
    message summarises the remainder. These messages are computed first, in reverse block order,
    so the potentials of such a chain are requested twice.
    """
    blocks = list(pairwise([*range(0, offsets[-1], block_size), int(offsets[-1])]))
    backward_messages: dict[int, np.ndarray] = {}
    for start, end in reversed(blocks):
        if start < (stop := min(int(offsets[offsets.searchsorted(start)]), end)):
            tail = get_potentials(start, stop)
            tail[-1] *= backward_messages.get(stop, 1.0)
            backward_messages[start] = (
                transitions
                @ compute_marginals(tail, np.array([0, len(tail)]), transitions)[0]
            )

    incoming = 1.0
    for start, end in blocks:
        potentials = get_potentials(start, end)
        potentials[0] *= incoming
        potentials[-1] *= backward_messages.get(end, 1.0)
        marginals = compute_marginals(
            potentials, offsets.clip(start, end) - start, transitions
        )
        incoming = (
            transitions.T @ _normalise(marginals[-1] / backward_messages[end])
            if end in backward_messages
            else 1.0
        )
        yield start, marginals


def _compute_forward_messages(
    potentials: np.ndarray, is_end: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the message each position receives from the preceding positions in its chain.

    Each section is first processed as if it started a chain. It is then recomputed from the
    previous section's outgoing message until the new messages converge to the stored ones, which
    takes only a few informative words. If a section never converges, its outgoing message changes
    and the next section must be recomputed again.
    """
    _, num_labels, num_sections = potentials.shape
    messages = np.full((_SECTION_LENGTH + 1, num_labels, num_sections), 1 / num_labels)

    def propagate(
        message: np.ndarray, position: int, section_ids: np.ndarray | slice
    ) -> np.ndarray:
        next_message = _normalise(
            transitions @ (message * potentials[position][:, section_ids])
        )
        next_message[:, is_end[position, section_ids]] = 1 / num_labels
        return next_message

    for position in range(_SECTION_LENGTH):
        messages[position + 1] = propagate(messages[position], position, slice(None))
    stale_ids = np.arange(1, num_sections)
    while len(stale_ids):
        message = messages[_SECTION_LENGTH][:, stale_ids - 1]
        for position, stored in enumerate(messages):
            changed = (
                np.abs(message - stored[:, stale_ids])
                > _CONVERGENCE_TOLERANCE * message
            ).any(axis=0)
            stale_ids, message = stale_ids[changed], message[:, changed]
            stored[:, stale_ids] = message
            if position == _SECTION_LENGTH or not len(stale_ids):
                break
            message = propagate(message, position, stale_ids)
        stale_ids = stale_ids[stale_ids < num_sections - 1] + 1
    return messages[:_SECTION_LENGTH]
