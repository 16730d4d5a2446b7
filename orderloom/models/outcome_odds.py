"""Estimate shipment outcome probabilities from a per-tenant Markov chain of status transitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from orderloom.rules import FINAL_STATUSES
from orderloom.session import ship_library_to_executors
from orderloom.sources.schemas import DOUBLE, LONG, STRING, record

MAX_TRANSITIONS = 30

_PROBABILITY_COLUMNS = [f"p_{status}" for status in FINAL_STATUSES]
_PROBABILITY_SCHEMA = record(
    company_id=STRING,
    status=STRING,
    observed=LONG,
    **dict.fromkeys(_PROBABILITY_COLUMNS, DOUBLE),
)


def compute_outcome_probabilities(
    transitions: DataFrame, moves: int = MAX_TRANSITIONS
) -> DataFrame:
    """Return the probability of reaching each final status within ``moves`` transitions.

    The result has one row per tenant and non-final status. Transitions are pre-aggregated by
    status pair, so a tenant's chain is bounded by its number of distinct statuses and can be
    solved in one task regardless of data volume.
    """
    transition_counts = (
        transitions.where(~col("from_status").isin(*FINAL_STATUSES))
        .groupBy("company_id", "from_status", "to_status")
        .agg(count("*").alias("transitions"))
    )

    def compute_absorption_probabilities(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["from_status", "to_status"])
        from_statuses = pdf["from_status"].unique()
        statuses = pd.Index(
            [*FINAL_STATUSES, *from_statuses, *pdf["to_status"]]
        ).unique()
        from_idx, to_idx = (
            statuses.get_indexer(pdf[name]) for name in ("from_status", "to_status")
        )
        counts = pdf["transitions"].to_numpy()
        outgoing_counts = np.bincount(from_idx, counts)
        transition_probs = (counts / outgoing_counts[from_idx])[:, None]

        probs = absorbing_probs = np.eye(len(statuses), len(FINAL_STATUSES))
        for _ in range(moves):
            probs, prev_probs = absorbing_probs.copy(), probs
            np.add.at(probs, from_idx, transition_probs * prev_probs[to_idx])

        row_idx = statuses.get_indexer(from_statuses)
        return pd.DataFrame(probs[row_idx], columns=_PROBABILITY_COLUMNS).assign(
            company_id=pdf["company_id"].iloc[0],
            status=from_statuses,
            observed=outgoing_counts[row_idx].astype(np.int64),
        )

    ship_library_to_executors()
    return transition_counts.groupBy("company_id").applyInPandas(
        compute_absorption_probabilities, _PROBABILITY_SCHEMA
    )
