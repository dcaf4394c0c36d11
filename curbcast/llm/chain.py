"""Forward-backward inference for a linear-chain conditional random field (CRF) with two tags, outside and inside."""

import numpy as np

# Beyond this limit probabilities saturate in double precision, and products of larger potentials could underflow.
MAX_LOG_ODDS = 60.0


def compute_chain_marginals(
    scores: np.ndarray, transition_score: float, is_chain_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals P(token is inside) and P(token and previous token are both inside) for each token.

    The log potential of a tag sequence is the sum of `scores` over its inside tokens, plus `transition_score` for
    each adjacent pair of inside tokens; with two tags, any transition matrix reduces to this form. The input may
    concatenate independent chains, with `is_chain_start` marking the first token of each.
    """
    potentials = np.ones((2, 2, len(scores)))
    potentials[:, 1] = np.exp(
        np.clip(
            [scores, scores + transition_score * ~is_chain_start],
            -MAX_LOG_ODDS,
            MAX_LOG_ODDS,
        )
    )
    forward, backward = _forward_backward_messages(potentials)
    pair_beliefs = forward[:, None] * potentials * backward
    p_enter, p_continue = pair_beliefs[:, 1] / pair_beliefs.sum(axis=(0, 1))
    return p_enter + p_continue, p_continue * ~is_chain_start


def _forward_backward_messages(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward message into each step and the backward message out of it, up to a scale factor.

    `potentials[i, j, t]` is the potential of tag `j` at token `t` following tag `i`. Adjacent steps are multiplied
    pairwise to halve the chain recursively, so the exact messages take O(log n) array operations.
    """
    length = potentials.shape[2]
    if length <= 1:
        return np.ones((2, length)), np.ones((2, length))
    if length % 2:
        potentials = np.dstack([potentials, np.eye(2)])
    left = potentials[..., 0::2]
    right = potentials[..., 1::2]
    merged = left[:, :1] * right[0] + left[:, 1:] * right[1]
    forward_left, backward_right = _forward_backward_messages(
        merged / merged.sum(axis=(0, 1))
    )
    forward_right = forward_left[0] * left[0] + forward_left[1] * left[1]
    backward_left = right[:, 0] * backward_right[0] + right[:, 1] * backward_right[1]

    forward, backward = np.empty((2, 2, potentials.shape[2]))
    forward[:, 0::2], forward[:, 1::2] = (
        forward_left,
        forward_right / forward_right.sum(axis=0),
    )
    backward[:, 0::2], backward[:, 1::2] = (
        backward_left / backward_left.sum(axis=0),
        backward_right,
    )
    return forward[:, :length], backward[:, :length]
