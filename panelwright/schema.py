"""Key columns and schemas for the indicator panel and its related tables."""

SERIES_KEY = ["ref_area", "indicator_id"]
SECTION_KEY = ["indicator_id", "time_period"]
PANEL_KEY = ["ref_area", "indicator_id", "time_period"]
LABEL_COLUMNS = ["ref_area", "ref_area_name", "indicator_id", "indicator_name"]

RECORD_TYPES = {
    "database_id": "string",
    "indicator_id": "string",
    "indicator_name": "string",
    "ref_area": "string",
    "ref_area_name": "string",
    "time_period": "string",
    "obs_value": "double",
    "unit_measure": "string",
    "freq": "string",
}
RECORD_COLUMNS = list(RECORD_TYPES)
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)

OBSERVATIONS_SCHEMA = f"obs_id bigint, {RECORD_SCHEMA}"
REVISIONS_SCHEMA = f"revision_id bigint, published_at timestamp_ntz, received_at timestamp_ntz, {RECORD_SCHEMA}"
API_RESPONSES_SCHEMA = (
    "response_id bigint, run_id bigint, request_id bigint, database_id string, indicator_id string, "
    "ref_areas array<string>, requested_at timestamp_ntz, elapsed_ms int, http_status int, "
    "error_kind string, body string"
)
SERVICE_REPLIES_SCHEMA = (
    "reply_id bigint, database_id string, indicator_id string, ref_area string, delay_ms int, http_status int, "
    "body string"
)
RECORD_FILES_SCHEMA = "file_id bigint, file_path string, file_text string"
AREAS_SCHEMA = (
    "ref_area string, area_name string, parent_area string, macro_region string, income_group string, "
    "tracked boolean"
)
INDICATORS_SCHEMA = (
    "indicator_id string, database_id string, indicator_name string, topic string, unit_measure string, "
    "lower_is_better boolean, additive boolean, valid_min double, valid_max double, tracked boolean"
)
SHOCK_SCENARIOS_SCHEMA = "scenario_id bigint, scenario_name string, baseline_years array<int>, shock_year int, recovery_year int"

PANEL_SCHEMA = (
    "ref_area string, indicator_id string, time_period bigint, obs_value double"
)
