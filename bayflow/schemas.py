"""Column names and schemas for the feed, the archive and the serving tables.

The feed's French field names are preserved in storage. The constants give them English names in code.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = "grp_identifiant"
NAME = "grp_nom"
STATUS = "grp_statut"
FREE = "grp_disponible"
CAPACITY = "grp_exploitation"
FULL_THRESHOLD = "grp_complet"
SENSOR_TIME_TEXT = "grp_horodatage"
OBJECT_ID = "idobj"
AVAILABILITY = "disponibilite"
PERCENT = "dispo_pourcentage"
FRESH = "valide"
MEAN = "moyenne_disponibilite"

# Hour of day and day of month: the archive's partition columns and the hourly table's time key.
SLOT_COLUMNS = ("heure", "jour")

# Sort key for messages: greater values were sent later.
SEND_ORDER = ("timestamp", "partition", "offset")


def _nullable_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SNAPSHOT_SCHEMA = _nullable_schema(
    {
        "snapshot_id": LongType(),
        "source_id": LongType(),
        "fetched_at": TimestampType(),
        "body": StringType(),
    }
)

MESSAGE_SCHEMA = _nullable_schema(
    {
        "partition": IntegerType(),
        "offset": LongType(),
        "timestamp": TimestampType(),
        "value": BinaryType(),
    }
)

# The JSON payload of a message.
RECORD_SCHEMA = _nullable_schema(
    {
        ID: StringType(),
        NAME: StringType(),
        STATUS: IntegerType(),
        FREE: IntegerType(),
        CAPACITY: IntegerType(),
        FULL_THRESHOLD: IntegerType(),
        SENSOR_TIME_TEXT: StringType(),
        OBJECT_ID: StringType(),
        "location": _nullable_schema({"lon": DoubleType(), "lat": DoubleType()}),
        AVAILABILITY: IntegerType(),
    }
)

# A flattened record, with its arrival time at minute precision.
READING_SCHEMA = _nullable_schema(
    {
        "date": TimestampType(),
        **{
            field.name: field.dataType
            for field in RECORD_SCHEMA
            if field.name not in ("location", AVAILABILITY)
        },
        "longitude": DoubleType(),
        "latitude": DoubleType(),
        AVAILABILITY: IntegerType(),
    }
)

RECORD_COLUMNS = tuple(name for name in READING_SCHEMA.names if name != "date")

ARCHIVE_SCHEMA = StructType(
    [
        *READING_SCHEMA,
        *_nullable_schema({"heure": IntegerType(), "jour": IntegerType()}),
    ]
)

LIVE_SCHEMA = StructType(
    [*READING_SCHEMA, *_nullable_schema({PERCENT: DoubleType(), FRESH: BooleanType()})]
)

HOURLY_SCHEMA = _nullable_schema(
    {
        "heure": IntegerType(),
        "jour": IntegerType(),
        ID: LongType(),
        NAME: StringType(),
        "latitude": DoubleType(),
        "longitude": DoubleType(),
        MEAN: DoubleType(),
    }
)

# Availability aggregates per ID and calendar hour, retained after the raw readings expire.
HOURLY_SUMMARY_SCHEMA = _nullable_schema(
    {
        ID: StringType(),
        "hour_start": TimestampType(),
        "n_rows": LongType(),
        "n_values": LongType(),
        "total": LongType(),
        "lowest": IntegerType(),
        "highest": IntegerType(),
    }
)


def column_types(schema: StructType) -> dict[str, str]:
    """Map each column name in ``schema`` to its SQL type, preserving column order."""
    return {field.name: field.dataType.simpleString() for field in schema}
