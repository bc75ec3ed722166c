"""Burkhard-Keller trees for searching 64-bit fingerprints by Hamming distance."""

from collections.abc import Iterator, Sequence

_UINT64_MASK = 2**64 - 1


class BKTree:
    """A tree in which each child is keyed by its distance to its parent.

    It is serialized between tasks as three lists: ``values``, starting with the root, and the
    ``parents`` and ``distances`` of all non-root nodes.
    """

    def __init__(
        self, values: Sequence[int], parents: Sequence[int], distances: Sequence[int]
    ):
        self.values = list(values)
        self.parents = list(parents)
        self.distances = list(distances)
        self._children: list[dict[int, int]] = [{} for _ in values]
        for child, (parent, distance) in enumerate(
            zip(parents, distances, strict=True), 1
        ):
            self._children[parent][distance] = child

    @classmethod
    def of(cls, values: Sequence[int]) -> "BKTree":
        """Build a tree from one or more values."""
        tree = cls(values[:1], [], [])
        for value in values[1:]:
            tree._add(value)
        return tree

    def within(self, query: int, radius: int) -> Iterator[int]:
        """Yield the values within Hamming distance ``radius`` of ``query``.

        By the triangle inequality, the search only needs to follow edges whose key is within
        ``radius`` of the query's distance to the current node.
        """
        stack = [0]
        while stack:
            node = stack.pop()
            distance = ((query ^ self.values[node]) & _UINT64_MASK).bit_count()
            if distance <= radius:
                yield self.values[node]
            for key, child in self._children[node].items():
                if abs(key - distance) <= radius:
                    stack.append(child)

    def _add(self, value: int) -> None:
        node = 0
        while (
            key := ((value ^ self.values[node]) & _UINT64_MASK).bit_count()
        ) in self._children[node]:
            node = self._children[node][key]
        self._children[node][key] = len(self.values)
        self._children.append({})
        self.values.append(value)
        self.parents.append(node)
        self.distances.append(key)
