"""The graph of territory levels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LevelGraph:
    """A DAG mapping each level to its direct parents. Children are listed before their parents."""

    parents: Mapping[str, Sequence[str]]

    @property
    def levels(self) -> list[str]:
        """All levels, from the base upward."""
        return list(self.parents)

    @property
    def links(self) -> list[tuple[str, str]]:
        """All ``(child, parent)`` edges in the graph."""
        return [
            (child, parent)
            for child, parents in self.parents.items()
            for parent in parents
        ]

    def ancestors(self, level: str) -> set[str]:
        """Return all direct and indirect parents of ``level``."""
        return set(self.parents[level]).union(*map(self.ancestors, self.parents[level]))

    def height(self, level: str) -> int:
        """Return the length of the longest path from a base level to ``level``."""
        children = (child for child, parent in self.links if parent == level)
        return max((self.height(child) + 1 for child in children), default=0)

    def common_level(self, *levels: str) -> str:
        """Return the highest level that equals or rolls up to each of the given levels."""
        candidates = (
            level
            for level in self.levels
            if set(levels) <= {level} | self.ancestors(level)
        )
        return max(candidates, key=self.height)


# Two branches start at the address zone (ZA). The administrative branch covers the municipality (COM),
# city with boroughs, district (ARR), canton (CV), inter-municipal group (EPCI), department, region and
# country. The postal branch covers the postcode (CP), delivery site, hub and directorate (DEX).
FRANCE = LevelGraph(
    {
        "ZA": ("COM", "CP"),
        "COM": ("COM_GLOBALE_ARM", "ARR", "CV", "EPCI"),
        "COM_GLOBALE_ARM": (),
        "ARR": ("DEP",),
        "CV": ("DEP",),
        "EPCI": (),
        "DEP": ("REG",),
        "REG": ("METROPOLE_DOM_TOM",),
        "METROPOLE_DOM_TOM": ("PAYS",),
        "PAYS": (),
        "CP": ("PDC_PPDC",),
        "PDC_PPDC": ("PPDC_PDC",),
        "PPDC_PDC": ("DEX",),
        "DEX": (),
    }
)
