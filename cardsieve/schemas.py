"""Explicit schemas for every record that is read or stored. Schema inference is never used."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 9)
EXACT_TOTAL = DecimalType(38, 9)
ROUNDED_TOTAL = DecimalType(38, 2)


def build_schema(*, optional: Collection[str] = (), **columns: DataType) -> StructType:
    """Build a schema in which only the `optional` columns are nullable."""
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in columns.items()
        ]
    )


def extend_schema(
    base: StructType, *, optional: Collection[str] = (), **columns: DataType
) -> StructType:
    """Return a new schema with `columns` appended to `base`."""
    return StructType(base.fields + build_schema(optional=optional, **columns).fields)


PAYLOAD = build_schema(
    tx_id=STRING,
    card_id=STRING,
    amount=AMOUNT,
    currency=STRING,
    merchant_id=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    timestamp=STRING,
)

# A payload with its timestamp parsed.
PAYMENT = extend_schema(PAYLOAD[:-1], event_timestamp=TIMESTAMP)
PAYMENT_COLUMNS = tuple(PAYMENT.names)

TRANSACTION = extend_schema(PAYMENT, message_id=STRING, publish_time=TIMESTAMP)

# One delivery from the message bus. A redelivery has the same message id and a new delivery id.
MESSAGE = build_schema(
    delivery_id=BIGINT,
    message_id=STRING,
    data=BINARY,
    attributes=MapType(STRING, STRING),
    publish_time=TIMESTAMP,
    received_at=TIMESTAMP,
    optional={"attributes"},
)

# A row from Spark's Kafka source, or from a stored copy of a broker's log.
BROKER_RECORD = build_schema(
    topic=STRING,
    partition=INT,
    offset=BIGINT,
    value=BINARY,
    headers=ArrayType(build_schema(key=STRING, value=BINARY, optional={"value"})),
    timestamp=TIMESTAMP,
    optional={"value", "headers"},
)

BRONZE_ROW = build_schema(
    ingestion_id=STRING,
    raw_payload=STRING,
    raw_bytes=BINARY,
    message_id=STRING,
    publish_time=TIMESTAMP,
    ingestion_timestamp=TIMESTAMP,
    optional={"raw_bytes", "message_id"},
)
BRONZE = extend_schema(BRONZE_ROW, delivery_id=BIGINT, publish_date=DATE)

SILVER_ROW = extend_schema(
    PAYMENT,
    risk_zone=STRING,
    risk_score=BIGINT,
    window_tx_count=BIGINT,
    ingestion_timestamp=TIMESTAMP,
    message_id=STRING,
    window_start=TIMESTAMP,
    optional={"window_tx_count", "message_id"},
)
# `ingestion_id` references the source Bronze row, if there is one.
SILVER = extend_schema(
    SILVER_ROW,
    window_end=TIMESTAMP,
    ingestion_id=STRING,
    event_date=DATE,
    optional={"ingestion_id"},
)

GOLD = build_schema(
    summary_date=DATE,
    total_transactions=BIGINT,
    total_flagged=BIGINT,
    total_amount_processed=ROUNDED_TOTAL,
    total_amount_flagged=ROUNDED_TOTAL,
    avg_risk_score=DOUBLE,
    top_risk_zone=STRING,
    high_velocity_cards=BIGINT,
    fraud_rate_pct=DOUBLE,
    optional={"top_risk_zone"},
)

# Audit log of changes to Silver and Gold, with one row per load and date.
LOAD_LOG = build_schema(
    load_name=STRING,
    summary_date=DATE,
    added_rows=BIGINT,
    recounted_rows=BIGINT,
    action=STRING,
    total_transactions=BIGINT,
    total_amount_flagged=ROUNDED_TOTAL,
    high_velocity_cards=BIGINT,
    bytes_read=BIGINT,
)

DEAD_LETTER = build_schema(
    delivery_id=BIGINT,
    message_id=STRING,
    publish_time=TIMESTAMP,
    original_payload=STRING,
    error_code=STRING,
    error_type=STRING,
    error_message=STRING,
    rejected_at=TIMESTAMP,
    batch_start=TIMESTAMP,
    year=INT,
    month=INT,
    day=INT,
    hour=INT,
    optional={"delivery_id", "message_id"},
)
DEAD_LETTER_LINE = build_schema(line_id=BIGINT, batch_start=TIMESTAMP, line=STRING)

STAGED_ROW = build_schema(
    row_id=BIGINT, **dict.fromkeys(SILVER_ROW.names, STRING), optional=SILVER_ROW.names
)
TYPED_STAGED_ROW = extend_schema(SILVER_ROW, row_id=BIGINT)
QUARANTINED_ROW = extend_schema(STAGED_ROW, bad_columns=ArrayType(STRING))

REVIEW = build_schema(
    review_id=BIGINT,
    tx_id=STRING,
    is_fraud=BOOLEAN,
    reviewed_at=TIMESTAMP,
    optional={"is_fraud"},
)

CARD_LOOKUP = build_schema(
    lookup_id=BIGINT,
    card_id=STRING,
    from_date=DATE,
    until_date=DATE,
    optional={"card_id", "from_date", "until_date"},
)

ZONE_BOX = build_schema(
    box_id=BIGINT,
    risk_zone=STRING,
    lat_min=DOUBLE,
    lat_max=DOUBLE,
    lon_min=DOUBLE,
    lon_max=DOUBLE,
    base_score=BIGINT,
)

FX_RATE = build_schema(
    rate_id=BIGINT,
    currency=STRING,
    valid_from=TIMESTAMP,
    cad_rate=DecimalType(12, 6),
    optional={"cad_rate"},
)
