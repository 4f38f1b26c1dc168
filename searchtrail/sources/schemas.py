"""Explicit schemas. No job uses schema inference, so a changed input file cannot silently change output types."""

SEARCH_TYPES = ("movie", "tv", "person")

EVENT_KEY = ("userid", "createdat", "cassandra_timestamp")
EVENT_COLUMNS = (*EVENT_KEY, "keyword", "searchtype")
# Join key between a history document and the event rows for the same search.
SEARCH_KEY = ("userid", "createdat", "keyword")
SEARCH_COLUMNS = (*SEARCH_KEY, "searchtype")
DOCUMENT_FIELDS = (
    "userid",
    "id",
    "image",
    "title",
    "searchtype",
    "keyword",
    "createdat",
)

EVENTS_SCHEMA = """
    userid string, createdat timestamp_ntz, cassandra_timestamp timestamp_ntz,
    keyword string, searchtype string"""
SEARCHES_SCHEMA = (
    "userid string, createdat timestamp_ntz, keyword string, searchtype string"
)
LAKE_FILE_SCHEMA = "userid string, createdat string, cassandra_timestamp string, keyword string, searchtype string"
LAKE_ROWS_SCHEMA = f"{LAKE_FILE_SCHEMA}, folder_month string, file_name string"

HISTORY_ENTRY_SCHEMA = """
    id bigint, image string, title string, searchtype string, keyword string, createdat timestamp_ntz"""
DOCUMENTS_SCHEMA = f"_id string, userid string, {HISTORY_ENTRY_SCHEMA}"
CHANGES_SCHEMA = f"""
    change_id bigint, clustertime timestamp_ntz, operationtype string, documentkey string,
    fulldocument struct<{DOCUMENTS_SCHEMA}>"""
# Change events in the document store's native format, with timestamps as ISO strings.
STORE_EVENTS_SCHEMA = """
    _id string, clusterTime string, operationType string, documentKey struct<_id string>,
    fullDocument struct<
        _id string, userId string, id bigint, image string, title string, searchType string, keyword string,
        createdAt string>"""
MESSAGES_SCHEMA = "msg_offset bigint, sent_at timestamp_ntz, payload binary"
RESPONSES_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, userid string, searchtype string, query_text string,
    results array<struct<id bigint, title string, name string, poster_path string, profile_path string>>"""
DELETE_REQUESTS_SCHEMA = (
    "delete_id bigint, requested_at timestamp_ntz, userid string, id bigint"
)
ERASURE_REQUESTS_SCHEMA = "erasure_id bigint, requested_at timestamp_ntz, userid string"

ACCOUNTS_SCHEMA = f"""
    _id string, username string, email string, password string, image string,
    searchhistory array<struct<{HISTORY_ENTRY_SCHEMA}>>"""
SIGNUPS_SCHEMA = "seq bigint, email string, password string, username string"

KEYWORD_MAP_SCHEMA = "most_search string, category string"
USER_MAP_SCHEMA = """
    userid string, user_name string, age int, gender string, location string,
    subscription_type string, registration_date date"""
REGION_MAP_SCHEMA = "location string, region string, time_zone string"
MAP_FILE_SCHEMAS = {
    "keyword_map": KEYWORD_MAP_SCHEMA,
    "user_map": USER_MAP_SCHEMA,
    "region_map": REGION_MAP_SCHEMA,
}

REPORT_SCHEMA = """
    location string, userid string, Most_Search string, Number_Active_Date bigint, Activeness string,
    month int, is_weekend boolean, time_period string, TotalSearch bigint, Rank int, category string,
    user_name string, age int, gender string, subscription_type string, registration_date date,
    Region string, Time_Zone string"""
REPORT_COLUMNS = tuple(field.split()[0] for field in REPORT_SCHEMA.split(","))

TABLE_SCHEMAS = {
    "search_log": EVENTS_SCHEMA,
    "lake_rows": LAKE_ROWS_SCHEMA,
    "search_history": DOCUMENTS_SCHEMA,
    "search_changes": CHANGES_SCHEMA,
    "topic_messages": MESSAGES_SCHEMA,
    "search_responses": RESPONSES_SCHEMA,
    "delete_requests": DELETE_REQUESTS_SCHEMA,
    "erasure_requests": ERASURE_REQUESTS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "signups": SIGNUPS_SCHEMA,
    **{
        name: f"{schema}, snapshot_month string"
        for name, schema in MAP_FILE_SCHEMAS.items()
    },
}
