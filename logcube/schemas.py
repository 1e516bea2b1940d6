"""Column layouts, rollup dimensions and case rules of the proxy log family.

Every raw layout is an ordered list of string fields; position is what names a
field, so the order below must not change.  The enriched layout is the common
68-column shape all sites are conformed to, and the rollup keeps a day plus 33
of its columns with three additive metrics.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Base proxy layout (25 fields), starting with the UTC date and time.
BASIC_B = [
    "date", "time", "time_taken", "c_ip", "cs_username", "cs_auth_group",
    "x_exception_id", "sc_filter_result", "cs_categories", "cs_referer",
    "sc_status", "s_action", "cs_method", "rs_content_type", "cs_uri_scheme",
    "cs_host", "cs_uri_port", "cs_uri_path", "cs_uri_query", "cs_uri_extension",
    "cs_user_agent", "s_ip", "sc_bytes", "cs_bytes", "x_virus_id",
]

# Base layout plus two application fields and the reverse-proxy address (28).
BASIC_B_V0 = BASIC_B + [
    "x_bluecoat_application_name", "x_bluecoat_application_operation", "r_ip",
]

# Base layout plus application fields, transaction id and ICAP headers (30).
BASIC_B_V1 = BASIC_B + [
    "x_bluecoat_application_name", "x_bluecoat_application_operation",
    "x_bluecoat_transaction_uuid", "x_icap_reqmod_header", "x_icap_respmod_header",
]

# V1 with four upstream supplier fields and the threat risk (35).
BASIC_B_V2 = [
    "date", "time", "time_taken", "c_ip", "cs_username", "cs_auth_group",
    "s_supplier_name", "s_supplier_ip", "s_supplier_country", "s_supplier_failures",
    "x_exception_id", "sc_filter_result", "cs_categories", "cs_referer",
    "sc_status", "s_action", "cs_method", "rs_content_type", "cs_uri_scheme",
    "cs_host", "cs_uri_port", "cs_uri_path", "cs_uri_query", "cs_uri_extension",
    "cs_user_agent", "s_ip", "sc_bytes", "cs_bytes", "x_virus_id",
    "x_bluecoat_application_name", "x_bluecoat_application_operation",
    "cs_threat_risk", "x_bluecoat_transaction_uuid", "x_icap_reqmod_header",
    "x_icap_respmod_header",
]

# V2 with a bracketed site-clock time in place of date and time, two
# authentication fields and the reverse-proxy address (37).
BASIC_B_V3 = [
    "localtime", "time_taken", "c_ip", "cs_username", "x_cs_auth_domain",
    "x_auth_credential_type", "cs_auth_group", "s_supplier_name", "s_supplier_ip",
    "s_supplier_country", "s_supplier_failures", "x_exception_id",
    "sc_filter_result", "cs_categories", "cs_referer", "sc_status", "s_action",
    "cs_method", "rs_content_type", "cs_uri_scheme", "cs_host", "cs_uri_port",
    "cs_uri_path", "cs_uri_query", "cs_uri_extension", "cs_user_agent", "s_ip",
    "sc_bytes", "cs_bytes", "x_virus_id", "x_bluecoat_application_name",
    "x_bluecoat_application_operation", "cs_threat_risk",
    "x_bluecoat_transaction_uuid", "x_icap_reqmod_header", "x_icap_respmod_header",
    "r_ip",
]

# The second log format (19 fields): epoch time and a whole request URL.
BASIC_V = [
    "timestamp", "s_action", "sc_status", "sc_bytes", "cs_method", "s_hierarchy",
    "cs_username", "c_ip", "c_port", "cs_host", "rs_content_type", "cs_bytes",
    "s_ip", "cs_uri_port", "cs_auth_group", "cs_categories", "cs_user_agent",
    "cs_url", "cs_uri",
]

LAYOUTS: dict[str, list[str]] = {
    "BASIC_B": BASIC_B,
    "BASIC_B_V0": BASIC_B_V0,
    "BASIC_B_V1": BASIC_B_V1,
    "BASIC_B_V2": BASIC_B_V2,
    "BASIC_B_V3": BASIC_B_V3,
    "BASIC_V": BASIC_V,
}

# Name of the blank field padded sites carry just before sc_status.
PAD_FIELD = "empty"

# Layout a site is forced to when its configuration asks for the new schema.
NEW_SCHEMA_LAYOUT = "BASIC_B_V3"


def padded(layout: list[str]) -> list[str]:
    """The layout with the blank pad field inserted just before sc_status."""
    i = layout.index("sc_status")
    return layout[:i] + [PAD_FIELD] + layout[i:]


# The 68 enriched columns, in stored order.
ENRICHED_COLUMNS = [
    "cs_username", "vid", "time_taken", "c_ip", "x_cs_auth_domain",
    "x_auth_credential_type", "s_supplier_name", "s_supplier_ip",
    "s_supplier_country", "s_supplier_failures", "x_exception_id",
    "sc_filter_result", "cs_referer", "sc_status", "s_action", "cs_method",
    "rs_content_type", "cs_uri_scheme", "cs_host", "cs_uri_port", "cs_uri_path",
    "cs_uri_query", "cs_uri_extension", "cs_user_agent", "s_ip", "sc_bytes",
    "cs_bytes", "x_virus_id", "x_bluecoat_application_name",
    "x_bluecoat_application_operation", "cs_threat_risk",
    "x_bluecoat_transaction_uuid", "x_icap_reqmod_header", "x_icap_respmod_header",
    "r_ip", "file_path", "insert_datetime", "source", "cs_categories",
    "cs_auth_group", "event_datetime", "site", "datetime", "vzeid", "uuid",
    "c0", "c1", "c2", "c3", "c4", "c5", "c6", "c7", "c8", "c9", "c10", "c11",
    "c12", "c13", "c14", "c15", "c16", "m1", "m2", "m3", "m4", "m5", "m6",
]

# Spare columns appended to every enriched row: 17 strings and 6 longs.
RESERVED_STRING_COLUMNS = [f"c{i}" for i in range(17)]
RESERVED_LONG_COLUMNS = [f"m{i}" for i in range(1, 7)]
RESERVED_COLUMNS = RESERVED_STRING_COLUMNS + RESERVED_LONG_COLUMNS

ENRICHED_LONG_COLUMNS = {"sc_bytes", "cs_bytes", *RESERVED_LONG_COLUMNS}
ENRICHED_TIMESTAMP_COLUMNS = {"insert_datetime", "event_datetime", "datetime"}

# Partition columns stored after the 68 enriched columns.
ENRICHED_PARTITION_COLUMNS = ["arrival_date", "date"]


def enriched_schema(with_partitions: bool = False) -> T.StructType:
    """StructType of the enriched layout, optionally with its partition columns."""
    fields = []
    for name in ENRICHED_COLUMNS:
        if name in ENRICHED_LONG_COLUMNS:
            dtype = T.LongType()
        elif name in ENRICHED_TIMESTAMP_COLUMNS:
            dtype = T.TimestampType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype, True))
    if with_partitions:
        fields.append(T.StructField("arrival_date", T.DateType(), True))
        fields.append(T.StructField("date", T.StringType(), True))
    return T.StructType(fields)


# The 33 rollup dimensions, in stored order.
ROLLUP_DIMENSIONS = [
    "cs_username", "vid", "time_taken", "c_ip", "x_cs_auth_domain",
    "x_auth_credential_type", "s_supplier_name", "s_supplier_ip",
    "s_supplier_country", "s_supplier_failures", "x_exception_id",
    "sc_filter_result", "cs_referer", "sc_status", "s_action", "rs_content_type",
    "cs_uri_scheme", "cs_host", "cs_uri_port", "cs_uri_path", "cs_uri_query",
    "cs_uri_extension", "cs_user_agent", "s_ip", "x_virus_id",
    "x_bluecoat_application_name", "x_bluecoat_application_operation",
    "cs_threat_risk", "x_bluecoat_transaction_uuid", "x_icap_reqmod_header",
    "x_icap_respmod_header", "r_ip", "site",
]

# Additive rollup metrics: the row count and the two byte sums.
ROLLUP_METRICS = ["count", "sc_bytes", "cs_bytes"]

ROLLUP_COLUMNS = ["day"] + ROLLUP_DIMENSIONS + ROLLUP_METRICS

# Case rules of the main flow.  Columns a table lacks are skipped.
LOWER_CASE_COLUMNS = [
    "vzid", "x_exception_id", "cs_referer", "rs_content_type", "cs_uri_scheme",
    "cs_host", "cs_uri_path", "cs_uri_query", "cs_uri_extension", "cs_user_agent",
    "x_bluecoat_application_name", "x_bluecoat_application_operation",
    "cs_categories", "cs_auth_group", "company_name",
]
UPPER_CASE_COLUMNS = [
    "x_cs_auth_domain", "sc_status", "s_action", "cs_method", "x_virus_id",
    "sc_filter_result",
]

CASE_RULES: dict[str, str] = {
    **{c: "lower" for c in LOWER_CASE_COLUMNS},
    **{c: "upper" for c in UPPER_CASE_COLUMNS},
}

# Renames of the second log format onto the common field names.
SECOND_FORMAT_RENAMES = {
    "s_action": "action",
    "cs_username": "src_user",
    "c_ip": "src_ip",
    "cs_host": "dst_host",
    "rs_content_type": "content_type",
    "s_ip": "dst_ip",
    "cs_uri_port": "dst_port",
    "cs_auth_group": "auth_group",
    "cs_categories": "category",
    "cs_uri": "cs_uri_path",
    "sc_bytes": "bytes_in",
    "cs_bytes": "bytes_out",
}
