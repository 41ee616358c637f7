"""Schemas for trip files, tables and messages."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT = StringType()
BYTES = BinaryType()
# Taxi meters record local wall-clock time, so all timestamps in this library are timezone-naive.
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema.fields, *columns(**types).fields])


ZONE_SCHEMA = columns(
    location_id=INT,
    borough=VarcharType(255),
    zone=VarcharType(255),
    service_zone=VarcharType(255),
)

GREEN_TRIP_SCHEMA = columns(
    vendor_id=SMALLINT,
    lpep_pickup_datetime=TIMESTAMP_NTZ,
    lpep_dropoff_datetime=TIMESTAMP_NTZ,
    store_and_fwd_flag=VarcharType(1),
    ratecode_id=SMALLINT,
    pu_location_id=INT,
    do_location_id=INT,
    passenger_count=INT,
    trip_distance=FLOAT,
    fare_amount=FLOAT,
    extra=FLOAT,
    mta_tax=FLOAT,
    tip_amount=FLOAT,
    tolls_amount=FLOAT,
    ehail_fee=FLOAT,
    improvement_surcharge=FLOAT,
    total_amount=FLOAT,
    payment_type=SMALLINT,
    trip_type=SMALLINT,
    congestion_surcharge=FLOAT,
)

YELLOW_TRIP_SCHEMA = columns(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    ratecodeid=BIGINT,
    store_and_fwd_flag=TEXT,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
)

FHV_TRIP_SCHEMA = columns(
    dispatching_base_num=TEXT,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    pulocationid=TEXT,
    dolocationid=TEXT,
    sr_flag=TEXT,
    affiliated_base_number=TEXT,
)

# Topic messages keep IDs and timestamps as strings so consumers see them exactly as they were sent.
GREEN_MESSAGE_SCHEMA = columns(
    vendorid=TEXT,
    lpep_pickup_datetime=TEXT,
    lpep_dropoff_datetime=TEXT,
    store_and_fwd_flag=TEXT,
    ratecodeid=TEXT,
    pulocationid=TEXT,
    dolocationid=TEXT,
    passenger_count=INT,
    trip_distance=FLOAT,
    fare_amount=FLOAT,
    extra=FLOAT,
    mta_tax=FLOAT,
    tip_amount=FLOAT,
    tolls_amount=FLOAT,
    ehail_fee=TEXT,
    improvement_surcharge=FLOAT,
    total_amount=FLOAT,
    payment_type=INT,
    trip_type=INT,
    congestion_surcharge=TEXT,
)

FHV_MESSAGE_SCHEMA = columns(**dict.fromkeys(FHV_TRIP_SCHEMA.names, TEXT))

RIDE_MESSAGE_SCHEMA = columns(pulocationid=TEXT, dolocationid=TEXT)

# One row per line of a text file. ``byte_pos`` is the line's start offset in the decompressed file.
LINE_SCHEMA = columns(file_path=TEXT, byte_pos=BIGINT, raw_line=TEXT)

# One row per topic message. ``topic`` is last because topic folders are partitioned by it.
MESSAGE_SCHEMA = columns(
    partition_id=BIGINT,
    msg_offset=BIGINT,
    arrived_at=TIMESTAMP_NTZ,
    msg_key=BYTES,
    msg_value=BYTES,
    topic=TEXT,
)
