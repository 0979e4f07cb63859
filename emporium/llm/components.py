"""Fewer links for the same connected components."""

from __future__ import annotations

import numpy as np


def spanning_forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what the symmetric boolean matrix ``linked`` connects: ends and their parents."""
    open_, ends, parents = linked.any(axis=1), [], []
    while open_.any():
        level = np.array([np.argmax(open_)])
        open_[level] = False
        while len(level):
            reach = linked[level] & open_
            fresh = np.flatnonzero(reach.any(axis=0))
            ends.append(fresh)
            parents.append(level[reach[:, fresh].argmax(axis=0)] if len(fresh) else fresh)
            open_[fresh] = False
            level = fresh
    return (np.concatenate(ends), np.concatenate(parents)) if ends else (np.zeros(0, dtype=np.int64),) * 2
