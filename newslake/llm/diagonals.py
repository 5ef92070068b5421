"""Align two tokenizations of the same bytes by skipping along diagonals.

Each tokenization is given as ascending token end offsets. Within an aligned run, token ``i`` of A ends at the same
offset as token ``i + shift`` of B. A cursor skips such a run with a galloping search, comparing blocks of doubling
width at its shift. It then resolves the irregular (not one-to-one) group that ended the run from the nearby offsets,
which gives the next shift. Many cursors advance in lockstep, each over its own segment, so every move is vectorized.
"""

import numpy as np

# A step moves from one link (a pair of overlapping tokens) to the next by advancing A, B, or both.
# Advancing both starts a new group.
NEXT_A, NEXT_B = 1, 2
NEXT_BOTH = NEXT_A | NEXT_B
# Prime, so that periodic text does not put every candidate start position inside a group.
_CURSOR_SPACING = 127


def _gather_blocks(ends: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return ``width`` end offsets from each start index, padded with increasing values past the last token."""
    indices = starts[:, None] + np.arange(width)
    return ends.take(indices, mode="clip") + np.maximum(indices - (len(ends) - 1), 0)


def _init_cursors(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial cursor positions and shifts: a sample of A's tokens that start a group, including token 0."""
    idx_a = np.arange(_CURSOR_SPACING, len(a), _CURSOR_SPACING)
    idx_b = np.searchsorted(b, a[idx_a])
    is_shared = b[idx_b] == a[idx_a]
    return np.append(0, idx_a[is_shared] + 1), np.append(0, (idx_b - idx_a)[is_shared])


def _skip_aligned_runs(
    a: np.ndarray, b: np.ndarray, pos: np.ndarray, shift: np.ndarray, stop: np.ndarray
) -> None:
    """Advance each cursor in place to the next token with no exact match, or until it reaches or passes ``stop``.

    Entire blocks are compared, because an irregular group with the same token count on both sides leaves later
    offsets aligned.
    """
    active, width = np.arange(len(pos)), 2
    while len(active):
        matches = _gather_blocks(a, pos[active], width) == _gather_blocks(
            b, pos[active] + shift[active], width
        )
        all_match = matches.all(axis=1)
        pos[active] += np.where(all_match, width, matches.argmin(axis=1))
        active = active[all_match & (pos[active] < stop[active])]
        width = 2 * width


def _traverse_irregular_groups(
    a: np.ndarray,
    b: np.ndarray,
    pos: np.ndarray,
    shift: np.ndarray,
    inner_steps: np.ndarray,
) -> None:
    """Advance each cursor in place past its irregular group by merging end offsets up to the first shared one.

    Each step within a group is written to ``inner_steps``, indexed by the number of preceding tokens in A and B.
    """
    active, width = np.arange(len(pos)), 4
    while len(active):
        idx_a = pos[active]
        idx_b = pos[active] + shift[active]
        tagged = np.sort(
            np.hstack(
                [
                    _gather_blocks(a, idx_a, width) << 2 | NEXT_A,
                    _gather_blocks(b, idx_b, width) << 2 | NEXT_B,
                ]
            )
        )
        num_inner_ends = (np.diff(tagged) == NEXT_B - NEXT_A).argmax(axis=1)
        group_idx, step_idx = np.nonzero(np.arange(2 * width) < num_inner_ends[:, None])
        steps = tagged[group_idx, step_idx] & NEXT_BOTH
        inner_steps[(idx_a + idx_b + 2)[group_idx] + step_idx] = steps
        num_a_steps = np.bincount(group_idx[steps == NEXT_A], minlength=len(active))
        pos[active] += num_a_steps + (num_inner_ends > 0)
        shift[active] += num_inner_ends - 2 * num_a_steps
        active = active[num_inner_ends == 0]
        width = 2 * width


def compute_link_steps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return one step per pair of overlapping tokens, in order. ``a`` and ``b`` must have the same final offset."""
    if not len(a):
        return np.empty(0, np.uint8)
    pos, shift = _init_cursors(a, b)
    stop = np.append(pos[1:], len(a))
    inner_steps = np.zeros(len(a) + len(b), np.uint8)
    while len(pos):
        _skip_aligned_runs(a, b, pos, shift, stop)
        is_active = pos < stop
        pos = pos[is_active]
        shift = shift[is_active]
        stop = stop[is_active]
        _traverse_irregular_groups(a, b, pos, shift, inner_steps)

    # A step within a group consumes one token; a NEXT_BOTH step consumes two.
    tokens_before = np.flatnonzero(inner_steps)
    steps = np.full((len(inner_steps) + len(tokens_before)) // 2, NEXT_BOTH, np.uint8)
    steps[(tokens_before + np.arange(len(tokens_before))) // 2] = inner_steps[
        tokens_before
    ]
    return steps


def steps_to_token_indices(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's token index in A and in B."""
    return np.cumsum(steps != NEXT_B) - 1, np.cumsum(steps != NEXT_A) - 1
