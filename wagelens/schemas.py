"""Schemas of the input tables and of the intermediate tables shared between jobs."""

# The text columns of a raw posting, and the renames applied by the cleaning stage.
POSTING_TEXT_COLUMNS = (
    "source",
    "title",
    "company",
    "location",
    "skills",
    "salary",
    "url",
    "posted_date",
    "job_id",
    "summary",
)
CLEANING_COLUMN_RENAMES = {"title": "job_title", "summary": "description"}

RAW_POSTINGS = """
    posting_id bigint, collected_at timestamp, source string, title string, company string,
    location string, skills string, salary string, url string, posted_date string, job_id string,
    summary string
"""

SEARCHES = """
    search_id bigint, requested_at timestamp, keyword string, location string, page_count int,
    results_per_page int
"""

HTML_PAGES = """
    page_id bigint, search_id bigint, page_no int, fetched_at timestamp, url string, html string
"""

API_RESPONSES = """
    response_id bigint, search_id bigint, page_no int, fetched_at timestamp, status_code int,
    body string
"""

EXPORT_FILES = "file_id bigint, file_name string, content string"

COMPANY_PROFILES = """
    profile_id bigint, company string, reported_at timestamp, headcount int, industry string
"""

COMPANY_MENTIONS = "mention_id bigint, company string"

NAME_ABBREVIATIONS = "short_form string, long_form string"

SKILL_TERMS = "term string, term_group string"

INGESTED_POSTINGS = """
    posting_id bigint, collected_at timestamp, source string, payload_id bigint, item_no int,
    title string, company string, location string, skills array<string>, salary string, url string,
    posted_date string, job_id string, summary string
"""

SYNTHETIC_NOTE = "synthetic placeholder, unrelated to the company"
_PROCESSED_COLUMNS_DDL = f"""
    source string, job_title string, company string, location string, salary string, url string,
    posted_date string, job_id string, description string, standardized_title string,
    salary_low double, salary_avg double, standardized_location string, experience_years int,
    skills array<string>, skills_count int, company_size string comment '{SYNTHETIC_NOTE}'
"""
PROCESSED_POSTINGS = (
    f"posting_id bigint, collected_at timestamp, {_PROCESSED_COLUMNS_DDL}"
)
PROCESSED_RECORDS = f"file_id bigint, record_no int, {_PROCESSED_COLUMNS_DDL}"

INPUT_TABLES = {
    "raw_postings": RAW_POSTINGS,
    "searches": SEARCHES,
    "html_pages": HTML_PAGES,
    "api_responses": API_RESPONSES,
    "export_files": EXPORT_FILES,
    "company_profiles": COMPANY_PROFILES,
    "company_mentions": COMPANY_MENTIONS,
    "name_abbreviations": NAME_ABBREVIATIONS,
    "skill_terms": SKILL_TERMS,
}
