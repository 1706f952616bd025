"""DuckDB SQL for the cleaning queries."""

from wagelens.queries.rules_sql import CLEANING_CTES, collapse_whitespace

CONFORM_POSTINGS = f"{CLEANING_CTES} SELECT * FROM conformed"

DEDUPE_POSTINGS = f"""{CLEANING_CTES}
SELECT posting_id, source, job_title, company, description, location, salary, sightings FROM kept"""

NORMALIZE_TEXT = f"""
SELECT posting_id, {collapse_whitespace("title")} AS title, {collapse_whitespace("company")} AS company,
    {collapse_whitespace("location")} AS location, {collapse_whitespace("summary")} AS summary
FROM raw_postings"""

ANNUAL_SALARY = (
    f"{CLEANING_CTES} SELECT posting_id, salary_low, salary_avg FROM featured"
)

STANDARD_TITLES = (
    f"{CLEANING_CTES} SELECT posting_id, standardized_title, field FROM featured"
)

EXPERIENCE_YEARS = (
    f"{CLEANING_CTES} SELECT posting_id, stated_years, experience_years FROM featured"
)

POSTED_DATES = """
SELECT posting_id,
    CASE WHEN regexp_matches(posted_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(left(posted_date, 10) AS DATE)
        WHEN regexp_full_match(posted_date, '[0-9]{1,4}d') THEN utc::DATE - posted_date[:-2]::INT
        WHEN regexp_full_match(posted_date, '[0-9]{1,4}h')
            THEN (utc - to_hours(posted_date[:-2]::INT))::DATE
        WHEN posted_date = 'Just posted' THEN utc::DATE END AS posted_on,
    (utc::DATE - posted_on)::INT AS age_days
FROM (SELECT *, make_timestamp(epoch_us(collected_at)) AS utc FROM raw_postings)"""

CLEAN_LOCATIONS = f"{CLEANING_CTES} SELECT posting_id, location_key FROM featured"

FREQUENT_LOCATIONS = f"{CLEANING_CTES} SELECT * FROM frequent"

STANDARD_LOCATIONS = (
    f"{CLEANING_CTES} SELECT posting_id, standardized_location FROM cleaned"
)

CLEANING_FUNNEL = f"""{CLEANING_CTES}
SELECT *, salaried < 50 AS too_few FROM (SELECT
    (SELECT count(*) FROM raw_postings) AS loaded,
    (SELECT count(*) FROM (SELECT DISTINCT job_title, company, description FROM conformed)) AS deduplicated,
    (SELECT count(*) FROM kept) AS complete,
    (SELECT count(salary_avg) FROM kept) AS salaried)"""

DATASET_PROFILE = f"""{CLEANING_CTES}
SELECT count(*) AS postings, count(DISTINCT standardized_title) AS distinct_titles,
    100 * avg((salary_avg IS NOT NULL)::INT) AS salary_pct, avg(skills_count) AS mean_skills
FROM cleaned"""

TOP_TITLES_AND_LOCATIONS = f"""{CLEANING_CTES}
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY postings DESC, group_name)::INT AS group_rank
FROM (SELECT 'title' AS dimension, standardized_title AS group_name, count(*) AS postings FROM cleaned GROUP BY 2
    UNION ALL SELECT 'location', standardized_location, count(*) FROM cleaned GROUP BY 2)
QUALIFY group_rank <= 5"""

PREPROCESS_POSTINGS = f"""{CLEANING_CTES}
SELECT posting_id, collected_at, source, job_title, company, location, salary, url, posted_date,
    job_id, description, standardized_title, salary_low, salary_avg, standardized_location,
    experience_years, skills, skills_count, company_size
FROM cleaned"""

CLEANING_JOB_METRICS = " UNION ALL ".join(
    f"""SELECT '{report_name}' AS report, * FROM (SELECT COLUMNS(*)::DOUBLE FROM ({metrics_sql}))
    UNPIVOT INCLUDE NULLS (value FOR figure IN (COLUMNS(*))) WHERE figure != 'too_few'"""
    for report_name, metrics_sql in (
        ("cleaning_funnel", CLEANING_FUNNEL),
        ("dataset_profile", DATASET_PROFILE),
    )
)

MERGE_NEW_POSTINGS = f"""{CLEANING_CTES}
SELECT posting_id, job_title, company, description, standardized_title, salary_avg,
    standardized_location, experience_years, skills, sightings
FROM cleaned"""

COMPACT_POSTING_STORE = MERGE_NEW_POSTINGS

ADVERT_TURNOVER = f"""{CLEANING_CTES},
    monthly AS (
        SELECT date_trunc('month', make_timestamp(epoch_us(collected_at)))::DATE AS month_start,
            job_title, company, description, count(*) AS sightings
        FROM conformed WHERE job_title IS NOT NULL AND company IS NOT NULL AND collected_at IS NOT NULL GROUP BY ALL),
    traced AS (
        SELECT month_start, sightings, (month_start - INTERVAL 1 MONTH)::DATE AS month_before,
            lag(month_start) OVER (PARTITION BY job_title, company, description ORDER BY month_start) AS previous
        FROM monthly)
SELECT month_start, sum(sightings)::BIGINT AS sightings, count(*) AS adverts,
    count(*) FILTER (previous IS NULL) AS new_adverts,
    count(*) FILTER (previous = month_before) AS continuing_adverts,
    count(*) FILTER (previous < month_before) AS returning_adverts,
    coalesce(held, 0) - continuing_adverts AS gone_adverts
FROM traced
LEFT JOIN (SELECT month_start AS month_before, count(*) AS held FROM monthly GROUP BY 1) USING (month_before)
GROUP BY month_start, held"""
