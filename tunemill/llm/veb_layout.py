"""One block of a Merkle tree, stored in van Emde Boas order (Prokop, 1999).

The tree is split at half its height. The top subtree is stored first, followed by each bottom subtree, all laid out
recursively. A leaf-to-root path therefore touches few pages regardless of page size, and node addresses are computed
arithmetically, without pointers. Digests are stored as 32 bytes and hashed as lowercase hexadecimal text.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa

from tunemill.llm.arrays import get_data_buffer, lengths_to_offsets

_DIGEST_DTYPE = np.dtype("S64")


@dataclass(frozen=True)
class VebLayout:
    """Layout of a tree with ``height`` levels above its ``width`` leaves, with slots for ``arity ** height`` leaves."""

    arity: int
    height: int
    width: int

    def _n_slots(self, n_levels: int) -> int:
        return (self.arity**n_levels - 1) // (self.arity - 1)

    def _n_nodes(self, level: int) -> int:
        return -(-self.width // self.arity**level)

    def address(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Return the slot indices of the nodes at ``positions`` in a level. Leaves are level 0; the root is in slot 0."""
        depth = self.height - level
        n_levels = self.height + 1
        slots = np.zeros_like(positions)
        while n_levels > 1:
            n_top_levels = n_levels // 2
            if depth < n_top_levels:
                n_levels = n_top_levels
            else:
                depth = depth - n_top_levels
                n_levels = n_levels - n_top_levels
                subtrees, positions = np.divmod(positions, self.arity**depth)
                slots += self._n_slots(n_top_levels) + subtrees * self._n_slots(
                    n_levels
                )
        return slots

    def build(self, leaves: pa.Array) -> bytes:
        """Build and serialize the tree over the leaf digests. A parent hashes its children, even if it has only one."""
        slots = np.full(
            self._n_slots(self.height + 1), b"0" * _DIGEST_DTYPE.itemsize, _DIGEST_DTYPE
        )
        addresses = self.address(0, np.arange(self.width))
        slots[addresses] = get_data_buffer(leaves).view(_DIGEST_DTYPE)
        stride = self.arity * _DIGEST_DTYPE.itemsize
        for level in range(1, self.height + 1):
            children, addresses = slots[addresses].tobytes(), self.address(
                level, np.arange(self._n_nodes(level))
            )
            slots[addresses] = [
                sha256(children[start : start + stride]).hexdigest()
                for start in range(0, len(children), stride)
            ]
        return bytes.fromhex(slots.tobytes().decode())

    def paths(
        self, tree_bytes: bytes, positions: np.ndarray
    ) -> tuple[pa.Array, pa.StructArray]:
        """Return the leaves at ``positions`` and their Merkle paths, flattened to ``height`` steps per leaf.

        Steps run from leaf to root. Each holds the concatenated digests of the ``left`` and of the ``right`` siblings.
        """
        slots = np.frombuffer(tree_bytes.hex().encode(), _DIGEST_DTYPE)
        addresses, sides = np.zeros(
            (2, len(positions), self.height, self.arity), np.int64
        )
        for level in range(self.height):
            path_nodes = positions[:, None] // self.arity**level
            sibling_groups = (
                path_nodes - path_nodes % self.arity + np.arange(self.arity)
            )
            addresses[:, level] = self.address(level, sibling_groups)
            sides[:, level] = np.sign(sibling_groups - path_nodes) * (
                sibling_groups < self._n_nodes(level)
            )
        siblings = [
            _concat_digests(
                slots[addresses[sides == side]], (sides == side).sum(axis=2).ravel()
            )
            for side in (-1, 1)
        ]
        leaves = _concat_digests(
            slots[self.address(0, positions)], np.ones(len(positions), int)
        )
        return leaves, pa.StructArray.from_arrays(siblings, ["left", "right"])


def _concat_digests(digests: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive digests into strings, with ``counts[i]`` digests in string ``i``."""
    offsets = (lengths_to_offsets(counts) * _DIGEST_DTYPE.itemsize).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(counts), pa.py_buffer(offsets), pa.py_buffer(digests.tobytes())
    )
