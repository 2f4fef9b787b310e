"""A compressed radix trie over byte strings."""

from __future__ import annotations

import numpy as np


class TrieNode:
    """Radix trie node. ``label`` is its incoming edge's bytes; terminal nodes hold a ``value``."""

    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes = b"") -> None:
        self.label = label
        self.children: dict[int, TrieNode] = {}
        self.value = None

    def terminal(self, key: bytes) -> TrieNode:
        """Get or create the key's terminal node in this subtree. Node references stay valid."""
        node, depth = self, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = TrieNode(key[depth:])
            elif not key.startswith(child.label, depth):
                child = node.children[key[depth]] = child._fork(key, depth)
            node, depth = child, depth + len(child.label)
        return node

    def _fork(self, key: bytes, depth: int) -> TrieNode:
        """Split the incoming edge after its common prefix with the key; return the new parent."""
        size = min(len(self.label), len(key) - depth)
        label_bytes = np.frombuffer(self.label, np.uint8, size)
        mismatches = label_bytes != np.frombuffer(key, np.uint8, size, depth)
        prefix_len = int(mismatches.argmax()) if mismatches.any() else size
        parent, self.label = TrieNode(self.label[:prefix_len]), self.label[prefix_len:]
        parent.children[self.label[0]] = self
        return parent
