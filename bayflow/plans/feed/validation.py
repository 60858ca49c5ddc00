"""Validate messages against the declared schema and the key constraints of the serving tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayflow.functions.geo import has_valid_position
from bayflow.functions.measures import parse_facility_id, sensor_time
from bayflow.operators.codec import WELL_FORMED, decode_messages
from bayflow.operators.relational import observe_metrics
from bayflow.schemas import (
    ARCHIVE_SCHEMA,
    AVAILABILITY,
    CAPACITY,
    FREE,
    FULL_THRESHOLD,
    ID,
    MESSAGE_SCHEMA,
    NAME,
    OBJECT_ID,
    STATUS,
)
from bayflow.sources.tables import save_result
from bayflow.workspace import cached

log = logging.getLogger(__name__)

MALFORMED = "malformed"
REQUIRED_FIELDS = (
    NAME,
    OBJECT_ID,
    STATUS,
    FREE,
    CAPACITY,
    FULL_THRESHOLD,
    AVAILABILITY,
)


@dataclass(frozen=True)
class ValidationResult:
    """The accepted and quarantined outputs, read back from storage, and the failure count per rule."""

    accepted: DataFrame
    quarantined: DataFrame
    per_reason: dict[str, int]


def _field_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition for well-formed messages, in reporting order."""
    return {
        "no_id": F.col(ID).isNull(),
        "bad_id": F.col(ID).isNotNull() & parse_facility_id().isNull(),
        "missing_field": F.greatest(
            *[F.col(name).isNull() for name in REQUIRED_FIELDS]
        ),
        "bad_capacity": F.col(CAPACITY) <= 0,
        "bad_time": sensor_time().isNull(),
        "bad_location": ~has_valid_position(),
    }


def validate_messages(
    messages: DataFrame, accepted_path: str, quarantine_path: str
) -> ValidationResult:
    """Write the readings that pass all rules, and quarantine the other messages with their payload and ``reasons``."""
    rules = _field_rules()
    failed_rules = F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    is_rejected = F.col("reasons") != ""
    validated = (
        decode_messages(messages)
        .withColumn(
            "reasons", F.when(F.col(WELL_FORMED), failed_rules).otherwise(MALFORMED)
        )
        .withColumn("value", F.when(is_rejected, F.col("value")))
    )
    with cached(validated):
        accepted = save_result(
            validated.filter(~is_rejected).select(
                "partition", "offset", *ARCHIVE_SCHEMA.names
            ),
            accepted_path,
        )
        rejected, get_metrics = observe_metrics(
            validated.filter(is_rejected).select(*MESSAGE_SCHEMA.names, "reasons"),
            **{
                name: F.count_if(F.find_in_set(F.lit(name), "reasons") > 0)
                for name in (MALFORMED, *rules)
            },
        )
        validation = ValidationResult(
            accepted,
            save_result(rejected.hint("rebalance"), quarantine_path),
            get_metrics(),
        )
    log.info("Quarantined messages per reason: %s", validation.per_reason)
    return validation
