"""Built-in event schemas that can be used without a catalogue."""

from eventsluice.schema import EventSchema

REGISTRATION_V1 = EventSchema.with_body(
    "registration_v1",
    first_name="STRING",
    last_name="STRING",
    integer_1="INTEGER",
    string_2="STRING",
    timestamp_3="TIMESTAMP",
)

SALE_COMPLETE_V1 = EventSchema.with_body(
    "sale_complete_v1",
    user_id="STRING",
    transaction_id="STRING",
    column_1="FLOAT",
    column_2="TIMESTAMP",
    column_3="BOOLEAN",
)

SALE_COMPLETE_V2 = EventSchema.with_body(
    "sale_complete_v2",
    **{field.name: field.type for field in SALE_COMPLETE_V1.body},
    currency="STRING",
    quantity="INTEGER",
)

REFUND_ISSUED_V1 = EventSchema.with_body(
    "refund_issued_v1",
    user_id="STRING",
    transaction_id="STRING",
    amount="FLOAT",
    approved="BOOLEAN",
    settle_on="DATE",
)

BUILTIN_SCHEMAS = (
    REGISTRATION_V1,
    SALE_COMPLETE_V1,
    SALE_COMPLETE_V2,
    REFUND_ISSUED_V1,
)
