"""Declared schemas for every raw layout, so no job pays for inference.

Column names keep each source's own spelling and case; the two captures spell
the process id ``ProcessId`` and ``ProcessID``, which only a case-sensitive
read keeps apart.
"""

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L = StringType(), IntegerType(), LongType()

HOST_LOG = _schema(
    ("Time", L), ("EventID", I), ("LogHost", S), ("UserName", S), ("DomainName", S),
    ("LogonID", S), ("LogonType", I), ("LogonTypeDescription", S), ("Source", S),
    ("AuthenticationPackage", S), ("ProcessName", S), ("ProcessID", S),
    ("ParentProcessName", S), ("FailureReason", S), ("Status", S))

EVTX_EXPORT = _schema(
    ("SystemTime", S), ("Computer", S), ("EventID", I), ("EVTX_FileName", S),
    ("EventRecordID", L), ("Channel", S), ("Provider", S))

PLAYBOOK_CAPTURE = _schema(
    ("IngestTime", S), ("EventTime", S), ("host", S), ("Hostname", S), ("EventID", I),
    ("SourceName", S), ("Channel", S), ("SubjectUserName", S), ("SubjectDomainName", S),
    ("TargetUserName", S), ("LogonType", I), ("ServiceName", S), ("FailureReason", S),
    ("Status", S), ("ProcessId", L), ("ProcessName", S), ("IpAddress", S),
    ("AuthenticationPackageName", S), ("RestrictedAdminMode", S))

APT_CAPTURE = _schema(
    ("TimeCreated", S), ("EventID", I), ("ProcessName", S), ("ProcessID", L),
    ("Hostname", S), ("SourceName", S), ("Channel", S), ("Task", I), ("Status", S),
    ("Keywords", S), ("LogonId", S), ("SubjectUserName", S), ("ServiceName", S),
    ("DestinationHostname", S), ("ParentProcessName", S), ("ParentProcessId", L),
    ("Message", S))

FEATURE_FEED = _schema(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", S), ("partition", I),
    ("offset", L), ("timestamp", TimestampType()), ("timestampType", I))

# Per-user activity export: headerless CSV read by position.
USER_ACTIVITY_CSV = _schema(
    ("time", L), ("username", S), ("event_id", I), ("total_events", L),
    ("total_per_event", L))

RAW_SCHEMAS = {
    "host_log": HOST_LOG,
    "evtx_export": EVTX_EXPORT,
    "playbook_capture": PLAYBOOK_CAPTURE,
    "apt_capture": APT_CAPTURE,
    "feature_feed": FEATURE_FEED,
}
