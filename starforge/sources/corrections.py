"""Predicate-based corrections to stored source tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from starforge.operators.constraints import (
    find_primary_key_violations,
    assert_no_violations,
)
from starforge.operators.mutations import update_where
from starforge.sources.landing import LandingZone
from starforge.sources.schemas import MASTER_IDS

logger = logging.getLogger(__name__)


def correct_rows(
    zone: LandingZone, name: str, predicate: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` to rows matching `predicate` and return their pre-update values.

    The schema is preserved. The table is left unchanged if no row matches, a value doesn't fit its
    column type, or the update would create a duplicate primary key in a master table.
    """
    table = zone.table(name)
    matched_df = table.read().filter(predicate)
    matched_count = matched_df.count()
    if matched_count:
        draft = table.write(update_where(table.read(), predicate, assignments))
        if (key := MASTER_IDS.get(name)) in assignments:
            assert_no_violations(
                {
                    f"ids of {name}": find_primary_key_violations(
                        table.read_draft(draft), [key]
                    )
                }
            )
        table.commit(draft, replacing=table.partitions)
    logger.info(
        "Corrected %s in %d row(s) of %s", ", ".join(assignments), matched_count, name
    )
    return matched_df
