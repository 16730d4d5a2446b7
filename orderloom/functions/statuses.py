"""Roll up raw marketplace statuses to one per order, and map them to canonical statuses."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_min, coalesce, get, lit, lower, transform, when

from orderloom import rules
from orderloom.functions.text import folded, map_literal_values


@dataclass(frozen=True)
class StatusMapping:
    """Mapping entries of the form ``(marketplace, raw_status, canonical_status)``.

    Raw statuses are lowercase and trimmed. A marketplace of None applies to all marketplaces.
    Marketplace-specific entries override global ones, and later entries override earlier ones.
    """

    entries: tuple[tuple[str | None, str, str], ...]

    def extended(self, entries: Iterable[tuple[str | None, str, str]]) -> StatusMapping:
        """Return a copy of this mapping with ``entries`` appended."""
        return StatusMapping((*self.entries, *entries))

    def check(self) -> None:
        """Raise ``ValueError`` if any entry maps to a non-canonical status."""
        invalid_entries = [
            entry for entry in self.entries if entry[2] not in rules.CANONICAL_STATUSES
        ]
        if invalid_entries:
            raise ValueError(
                f"Status words with a non-canonical target: {invalid_entries}"
            )

    def lookup(self, raw_status: Column | str, marketplace: Column) -> Column:
        """Return the canonical status for ``raw_status``, or null if it is unmapped."""
        mappings_by_scope: dict[str | None, dict[str, str]] = {None: {}}
        for scope, lookup_key, status in self.entries:
            mappings_by_scope.setdefault(scope, {})[lookup_key] = status
        lookup_key = folded(raw_status)
        global_status = map_literal_values(lookup_key, mappings_by_scope.pop(None))
        overrides = [
            when(marketplace == name, map_literal_values(lookup_key, mapping))
            for name, mapping in mappings_by_scope.items()
        ]
        return coalesce(*overrides, global_status)

    def normalize(self, raw_status: Column | str, marketplace: Column) -> Column:
        """Return the canonical status, defaulting to pending for unmapped or blank values."""
        return coalesce(self.lookup(raw_status, marketplace), lit(rules.DEFAULT_STATUS))


BUILT_IN_STATUSES = StatusMapping(
    tuple(
        (None, raw_status, status)
        for status, raw_statuses in rules.RAW_STATUSES_BY_CANONICAL.items()
        for raw_status in raw_statuses
    )
).extended(rules.MARKETPLACE_STATUS_OVERRIDES)


def roll_up_status(statuses: Column, priority: rules.StatusPriority) -> Column:
    """Return the highest-priority label matched by any of ``statuses``, or null if none match."""

    def get_priority_rank(status: Column) -> Column:
        return coalesce(
            *(
                when(_matches(status, words, priority.substring), rank)
                for rank, (_, words) in enumerate(priority.rungs)
            )
        )

    ranks = transform(
        transform(statuses, lambda status: lower(status)), get_priority_rank
    )
    return get(lit([label for label, _ in priority.rungs]), array_min(ranks))


def _matches(status: Column, words: tuple[str, ...], substring: bool) -> Column:
    if not substring:
        return status.isin(*words)
    patterns = (
        ".*".join(re.escape(part) for part in word.split("%")) for word in words
    )
    return status.rlike("(?s)" + "|".join(patterns))
