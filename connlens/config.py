"""Constants shared by the whole library."""

# The monitored address the direction reports are relative to (a default only;
# every report takes local_ip as an argument).
LOCAL_IP = "192.168.0.50"

# The 21 fields of a connection-log data line, in file order, as the log's
# "#fields" header names them.
LOG_FIELD_HEADER_NAMES = (
    "ts", "uid", "id.orig_h", "id.orig_p", "id.resp_h", "id.resp_p", "proto",
    "service", "duration", "orig_bytes", "resp_bytes", "conn_state",
    "local_orig", "local_resp", "missed_bytes", "history", "orig_pkts",
    "orig_ip_bytes", "resp_pkts", "resp_ip_bytes", "tunnel_parents",
)

# The same 21 fields as DataFrame column names (the "id." prefix dropped).
LOG_FIELDS = tuple(name.replace("id.", "") for name in LOG_FIELD_HEADER_NAMES)

# Markers the log writer uses for an unset field and for an empty set/string.
UNSET_FIELD = "-"
EMPTY_FIELD = "(empty)"

# Display formats (all rendered in UTC).
TIME_LABEL_FORMAT = "HH:mm:ss.SSS MM/dd"
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
REPORT_STAMP_FORMAT = "yyyy/MM/dd HH:mm:ss"
HEADER_TIME_FORMAT = "yyyy-MM-dd-HH-mm-ss"

# Connection states that mean the attempt failed (no answer, or rejected).
FAILED_STATES = ("S0", "REJ")

# Panel names of the seven-panel report, in display order.
LATEST_PANELS = ("latest_incoming", "latest_outgoing", "latest_others")
TOP_PANELS = (
    "top_incoming_sources",
    "top_outgoing_destinations",
    "top_incoming_ports",
    "top_outgoing_ports",
)
