"""Verdicts produced by validating a message against a schema."""

ACCEPTED = "accepted"

# Listed in validation order: a message gets the first verdict that applies.
VERDICTS = (
    "invalid_utf8",
    "malformed_json",
    "not_object",
    "missing_field",
    "timestamp_not_float",
    "name_not_string",
    "bad_version",
    "bad_date",
    "timestamp_out_of_range",
    "date_mismatch",
    "type_mismatch",
    ACCEPTED,
)
REJECT_VERDICTS = VERDICTS[:-1]

# The payload is not a JSON object, so the failure can't be attributed to a field.
UNREADABLE_VERDICTS = VERDICTS[:3]

# Failures of the four data quality checks. These only discard the message; all other rejects are errors.
DISCARD_VERDICTS = (
    "timestamp_not_float",
    "name_not_string",
    "bad_version",
    "date_mismatch",
)
