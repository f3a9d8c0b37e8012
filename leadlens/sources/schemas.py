"""Source table schemas. `*_utc` columns are in UTC; `business_date` and `created_local` are in local time."""

SCHEMAS = {
    "pings": """
        ping_id bigint, business_date date, lead_id string, application_id string, affiliate_id bigint,
        lender_id bigint, tier_id bigint, status_code int, cost decimal(18,4), created_local string""",
    "stage_events": """
        event_id bigint, application_id string, affiliate_id bigint, stage_code int,
        created_utc timestamp_ntz, loaded_utc timestamp_ntz""",
    "applications": """
        application_id string, lead_id string, affiliate_id bigint, reference_id string, state_code string,
        post_code string, residential_status string, employment_status string, employment_duration string,
        payment_frequency string, monthly_income decimal(18,4), loan_amount decimal(18,4), loan_purpose string,
        secured_loans boolean, marketing_consent boolean, terms_agreed boolean, is_australian_resident boolean,
        anti_hawking boolean, created_utc timestamp_ntz, date_of_birth date, move_in_date date,
        employer_name string, ip_address string""",
    "accepts": """
        accept_id string, application_id string, lead_id string, affiliate_id bigint, tier_id bigint,
        created_utc timestamp_ntz, url string""",
    "leads": """
        lead_id string, first_name string, last_name string, email string, mobile_number string,
        date_of_birth date, city string, state_code string, created_utc timestamp_ntz""",
    "lead_metrics": """
        metric_id bigint, business_date date, application_id string, affiliate_id bigint, payload string""",
    "report_fetches": """
        fetch_id bigint, shard_id bigint, kind string, purpose string, business_date date, end_date date,
        fetched_utc timestamp_ntz, http_status int, elapsed_ms int, error_text string, payload string""",
    "failed_filters": """
        failure_id bigint, application_id string, lender_id bigint, tier_id bigint, filter_code int,
        message string, created_utc timestamp_ntz""",
    "custom_values": """
        value_id bigint, application_id string, affiliate_id bigint, field_name string, field_value string,
        created_utc timestamp_ntz""",
    "portal_log": """
        log_id bigint, at_utc timestamp_ntz, kind string, username string, ok boolean, user_role string,
        ip_address string, user_agent string, path string, tier_id bigint, lender_id bigint,
        form struct<brand: string, company: string, lender_type: string, notes: string>""",
    "affiliates": """
        affiliate_id bigint, name string, display_name string, group_id bigint, group_name string,
        commission_type string, commission_value string, is_internal boolean, is_active boolean,
        is_deleted boolean, username string, password string, provider_secret_key string,
        created_utc timestamp_ntz, modified_utc timestamp_ntz""",
    "lender_tiers": """
        tier_id bigint, lender_id bigint, name string, display_name string, lender_name string, code string,
        price decimal(18,4), is_active boolean, filters array<struct<filter_code: int, message: string>>,
        contact_name string, email string""",
}
