"""Matching settings and the reference register that addresses are matched against."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import run_concurrently, materialize
from waymark.operators.dictionary.entries import (
    HAS_LABEL,
    complement_label,
    complement_labels,
    street_labels,
    tagged_labels,
)
from waymark.operators.dictionary.words import word_roles
from waymark.sources.filesystem import FileSystem

# Minimum score a word must contribute to a fuzzy match, by default role.
ROLE_THRESHOLDS = {
    "A": 0.0,
    "E": 0.3,
    "V": 0.3,
    "G": 0.3,
    "H": 0.3,
    "I": 0.3,
    "P": 0.5,
    "T": 0.6,
}

# How strongly a word identifies a street, by default role. Unlisted roles have a factor of 1.
ROLE_FACTORS = {
    "A": 0.1,
    "E": 0.1,
    "V": 0.25,
    "G": 0.25,
    "H": 0.25,
    "I": 0.25,
    "T": 0.75,
}


@dataclass(frozen=True)
class MatchSettings:
    """Matching thresholds and weights, which can be overridden per request."""

    name_likeness: float = 0.5
    """Minimum trigram score for a fuzzy place name match."""
    word_likeness: float = 0.5
    """Minimum spelling score that at least one word of a fuzzy street match must reach."""
    role_thresholds: Mapping[str, float] = field(default_factory=ROLE_THRESHOLDS.copy)
    name_threshold: float = 0.7
    """Fallback threshold for unknown words and roles missing from ``role_thresholds``."""
    near_streets: bool = True
    """Whether to fall back to fuzzy matching when no street label matches exactly."""
    similarity_weight: float = 6.0
    rarity_weight: float = 2.0
    role_weight: float = 3.0
    """Weights of the three components of a pivot word's rating."""
    candidates: int = 4
    """Number of candidates to rank for each input street."""
    ambiguity_ratio: float = 1.15
    """A fuzzy match is ambiguous unless its score exceeds the second-best score times this ratio."""
    reject_ambiguous: bool = False
    rare_word_uses: int = 10
    """A word is rare if at most this many distinct labels use it as a name."""

    @property
    def contenders(self) -> int:
        """Number of top candidates needed to determine a label's match status."""
        return 2 if self.reject_ambiguous else 1

    @property
    def total_weight(self) -> float:
        """Sum of the weights, used to normalize a pivot word's rating."""
        return self.similarity_weight + self.rarity_weight + self.role_weight


@dataclass
class Register:
    """The register's tables, with word statistics that are either supplied or computed lazily."""

    areas: DataFrame
    streets: DataFrame | None = None
    addresses: DataFrame | None = None
    """An optional ``label`` column overrides the complement labels derived from ``building``."""
    roles: DataFrame | None = None
    """Precomputed output of ``word_roles`` for streets and complements."""
    version: object = None
    """A JSON value that changes when the tables do. If unset, their query plans and files are hashed."""
    extensions: DataFrame | None = None
    """Precomputed output of ``extension_abbreviations``."""
    zone_index: DataFrame | None = None
    """Precomputed output of ``index_zones``, for reuse across matching runs."""

    def prepare(self, streets: bool, complements: bool) -> None:
        """Compute the selected statistics eagerly so the computation can overlap with other work."""
        requested = {"street_roles": streets, "complement_roles": complements}
        tasks = (partial(getattr, self, name) for name in requested if requested[name])
        run_concurrently(self.areas.sparkSession, *tasks)

    def fingerprint(self) -> object:
        """Return the register's version or hash, stored with match results to detect staleness."""
        if self.version is not None:
            return self.version
        fs = FileSystem(self.areas.sparkSession)
        tables = [
            df for df in (self.areas, self.streets, self.addresses) if df is not None
        ]
        input_files = sorted({path for df in tables for path in df.inputFiles()})
        state = [
            *(df.semanticHash() for df in tables),
            *map(fs.fingerprint, input_files),
        ]
        return hashlib.sha256(repr(state).encode()).hexdigest()

    def extension_abbreviations(self) -> DataFrame:
        """Map each ``number_ext`` to its minimum ``ext_short`` among active house numbers."""
        if self.extensions is not None:
            return self.extensions
        numbers = self.addresses.filter(
            "address_level = 'HOUSENUMBER' AND active AND number_ext IS NOT NULL"
        )
        return numbers.groupBy("number_ext").agg(F.expr("min(ext_short) AS ext_short"))

    @property
    def complements(self) -> DataFrame:
        """The complements that have a ``label``."""
        complements = self.addresses.filter(
            f"address_level = 'COMPLEMENT' AND {HAS_LABEL}"
        )
        if "label" in complements.columns:
            return complements
        return complements.withColumn("label", complement_label())

    @cached_property
    def street_roles(self) -> DataFrame:
        """The role counts of street words."""
        return self._roles("STREET", street_labels(self.streets))

    @cached_property
    def complement_roles(self) -> DataFrame:
        """The role counts of complement words."""
        return self._roles("COMPLEMENT", complement_labels(self.addresses))

    def _roles(self, element: str, labels: DataFrame) -> DataFrame:
        if self.roles is not None:
            return self.roles.filter(f"element = '{element}'")
        return materialize(word_roles(tagged_labels(labels)))
