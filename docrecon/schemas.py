"""Declared schemas of every table the engine reads or writes.

Every layer has a fixed ``StructType`` so that scans never infer types and the
batch and streaming paths write identical tables.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_DIFF = T.DecimalType(19, 2)


def _fields(spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


# The schema a binary-file scan produces: one row per landed file.
DOCUMENTS = _fields([
    ("path", T.StringType()),
    ("modificationTime", T.TimestampType()),
    ("length", T.LongType()),
    ("content", T.BinaryType()),
])

POLICY_COLUMNS = [
    "reference_no", "policyholder", "policy_type", "policy_status",
    "coverage_limit", "effective_date",
]

POLICIES = _fields([
    ("reference_no", T.StringType()),
    ("policyholder", T.StringType()),
    ("policy_type", T.StringType()),
    ("policy_status", T.StringType()),
    ("coverage_limit", MONEY),
    ("effective_date", T.DateType()),
])

POLICY_REGISTER = _fields([("line_no", T.LongType())] + [(f.name, f.dataType) for f in POLICIES.fields])

POLICY_CHANGES = _fields([("change_seq", T.LongType())] + [(f.name, f.dataType) for f in POLICIES.fields])

DECISIONS = _fields([
    ("path", T.StringType()),
    ("new_status", T.StringType()),
    ("auditor_comment", T.StringType()),
    ("audited_by", T.StringType()),
    ("audited_time", T.TimestampType()),
])

BRONZE = _fields([
    ("path", T.StringType()),
    ("ingested_time", T.TimestampType()),
    ("length", T.LongType()),
    ("raw_text", T.StringType()),
])

INGEST_ERRORS = _fields([
    ("path", T.StringType()),
    ("ingested_time", T.TimestampType()),
    ("length", T.LongType()),
    ("extract_error", T.StringType()),
])

# Bronze and the error table are written together, partitioned by ``kind``
# ('bronze' or 'error'), so extraction runs once per document.
INTAKE = _fields([
    ("path", T.StringType()),
    ("ingested_time", T.TimestampType()),
    ("length", T.LongType()),
    ("raw_text", T.StringType()),
    ("extract_error", T.StringType()),
    ("kind", T.StringType()),
])

SILVER = _fields([
    ("path", T.StringType()),
    ("ingested_time", T.TimestampType()),
    ("surrogate_key", T.StringType()),
    ("reference_no", T.StringType()),
    ("claimant_name", T.StringType()),
    ("claim_date", T.StringType()),
    ("claim_amount", MONEY),
    ("claim_reason", T.StringType()),
])

GOLD = _fields([(f.name, f.dataType) for f in SILVER.fields] + [
    ("policyholder_db", T.StringType()),
    ("policy_type_db", T.StringType()),
    ("policy_status_db", T.StringType()),
    ("coverage_limit_db", MONEY),
    ("is_policy_found", T.BooleanType()),
    ("is_name_matched", T.BooleanType()),
    ("is_policy_active", T.BooleanType()),
    ("is_limit_exceeded", T.BooleanType()),
    ("amount_difference", MONEY_DIFF),
    ("is_duplicate", T.BooleanType()),
    ("claim_status", T.StringType()),
    ("rejection_reason", T.StringType()),
    ("outcome", T.StringType()),
    ("reason_detail", T.StringType()),
    ("processed_time", T.TimestampType()),
])


def with_batch(schema):
    """A layer's schema with the number of the micro-batch that wrote the row."""
    return _fields([(f.name, f.dataType) for f in schema.fields] + [("batch_id", T.LongType())])


STREAMED_GOLD = with_batch(GOLD)

CURRENT_GOLD = _fields([(f.name, f.dataType) for f in GOLD.fields] + [
    ("is_quarantined", T.BooleanType()),
    ("is_override", T.BooleanType()),
    ("audited_by", T.StringType()),
    ("audited_time", T.TimestampType()),
])

REVIEW_INVENTORY = _fields([
    ("filename", T.StringType()),
    ("location", T.StringType()),
    ("size_bytes", T.LongType()),
    ("modified_time", T.TimestampType()),
])


def columns(schema):
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]


def ddl(schema):
    """``name type, ...`` text of a schema, for CREATE TABLE statements."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
