"""Column names and schemas of the input tables."""

BENIGN = "BENIGN"
SEED = 42

# A flow is classified as an attack if its score exceeds this threshold.
ALERT_SCORE_THRESHOLD = 0.5

# Flow features in column order. Times are in microseconds and rates are per second.
_FEATURE_SCHEMA = """
    duration_us bigint, fwd_packets bigint, bwd_packets bigint, fwd_bytes bigint, bwd_bytes bigint,
    fwd_len_max bigint, fwd_len_min bigint, fwd_len_mean double, fwd_len_std double,
    bwd_len_max bigint, bwd_len_min bigint, bwd_len_mean double, bwd_len_std double,
    byte_rate double, packet_rate double, gap_mean double, gap_std double, gap_max bigint, gap_min bigint,
    fwd_gap_total bigint, fwd_gap_mean double, fwd_gap_std double, fwd_gap_max bigint, fwd_gap_min bigint,
    bwd_gap_total bigint, bwd_gap_mean double, bwd_gap_std double, bwd_gap_max bigint, bwd_gap_min bigint,
    fwd_psh bigint, bwd_psh bigint, fwd_urg bigint, bwd_urg bigint,
    fwd_header_bytes bigint, bwd_header_bytes bigint, fwd_packet_rate double, bwd_packet_rate double,
    len_min bigint, len_max bigint, len_mean double, len_std double, len_var double,
    fin_count bigint, syn_count bigint, rst_count bigint, psh_count bigint,
    ack_count bigint, urg_count bigint, cwr_count bigint, ece_count bigint,
    down_up_ratio bigint, wire_size_mean double, fwd_segment_mean double, bwd_segment_mean double,
    fwd_header_bytes_1 bigint, fwd_bulk_bytes bigint, fwd_bulk_packets bigint, fwd_bulk_rate bigint,
    bwd_bulk_bytes bigint, bwd_bulk_packets bigint, bwd_bulk_rate bigint,
    fwd_subflow_packets bigint, fwd_subflow_bytes bigint, bwd_subflow_packets bigint, bwd_subflow_bytes bigint,
    fwd_init_window bigint, bwd_init_window bigint, fwd_data_packets bigint, fwd_header_min bigint,
    active_mean double, active_std double, active_max bigint, active_min bigint,
    idle_mean double, idle_std double, idle_max bigint, idle_min bigint
"""

_IDENTIFIER_SCHEMA = """
    flow_id string, source_ip string, source_port int, destination_ip string, destination_port int,
    protocol int, started_at timestamp_ntz
"""


def _parse_column_types(schema: str) -> dict[str, str]:
    return dict(field.split() for field in schema.split(","))


FEATURE_TYPES = _parse_column_types(_FEATURE_SCHEMA)
FEATURES = tuple(FEATURE_TYPES)
IDENTIFIERS = tuple(_parse_column_types(_IDENTIFIER_SCHEMA))
NUMERIC_IDENTIFIERS = ("source_port", "destination_port", "protocol")

# The PCA-based models also use the ports and protocol as inputs.
MODEL_INPUTS = NUMERIC_IDENTIFIERS + FEATURES

TABLE_SCHEMAS = {
    "flows": f"row_id bigint, {_IDENTIFIER_SCHEMA}, {_FEATURE_SCHEMA}, label string",
    "live_flows": f"event_id bigint, received_at timestamp_ntz, {_IDENTIFIER_SCHEMA}, {_FEATURE_SCHEMA}",
    "capture_lines": "file_name string, line_no bigint, raw_line binary",
    "binary_scores": "sample_id bigint, model string, actual int, predicted int, score double",
    "class_scores": "sample_id bigint, model string, actual int, predicted int, probabilities array<double>",
    "saved_classes": "class_name string, class_index int",
    "saved_scaler": "feature string, feature_no int, mean double, scale double",
    "saved_centres": "model string, cluster_no int, centre array<double>",
    "saved_components": "model string, component int, origin array<double>, weights array<double>",
    "saved_trees": (
        "tree_id bigint, model string, class_index int, nodes "
        "array<struct<component int, threshold double, below int, above int, gain double, leaf double>>"
    ),
}
