"""Queries that build the facility register from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from bayflow.plans.register import history, identity
from bayflow.sizing import bounded_tasks, materialise_with_bounded_tasks
from bayflow.sources.dataset import archive_readings
from bayflow.sources.tables import save_result
from bayflow.workspace import new_scratch_path


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the versioned register of names, capacities and positions, and read it back.

    Each row is a ``version`` of a facility, valid from its first reading until the next version begins. Join on that
    validity period for a point-in-time lookup of the facility's attributes.
    """
    readings = archive_readings(spark, data_dir)
    with bounded_tasks(readings):
        return save_result(
            history.versions(readings), new_scratch_path(spark, "register")
        )


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and for how long each facility was active or out of service.

    Each row is a period with one status code, along with the previous code. Reporting gaps don't end a period, so
    ``observed_minutes`` gives the time actually covered by readings.
    """
    return materialise_with_bounded_tasks(
        history.status_periods, archive_readings(spark, data_dir)
    )


def facility_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same facility across renumbering and formatting changes.

    Returns one row per id. ``group_id``, the minimum id in the group, is the canonical join key for a facility's
    full history.
    """
    return identity.resolve_identities(archive_readings(spark, data_dir))
