"""DuckDB SQL for the listing queries."""

from wagelens.queries.rules_sql import CLEANING_CTES

SIGHTINGS_CTES = f"""{CLEANING_CTES},
    seen AS (
        SELECT r.source, f.* EXCLUDE (source) FROM featured f JOIN raw_postings r USING (posting_id)
        WHERE f.job_id IS NOT NULL AND f.collected_at IS NOT NULL)"""

UPSERT_LISTINGS = f"""{SIGHTINGS_CTES}
SELECT source, job_id, min(collected_at) OVER listing AS first_seen, collected_at AS last_seen,
    count(*) OVER listing AS sightings, posting_id, job_title, company, location, salary
FROM seen WINDOW listing AS (PARTITION BY source, job_id)
QUALIFY row_number() OVER (PARTITION BY source, job_id ORDER BY collected_at DESC, posting_id DESC) = 1"""

LISTING_SALARY_HISTORY = f"""{SIGHTINGS_CTES},
    changes AS (
        SELECT *, row_number() OVER w = 1 OR salary IS DISTINCT FROM lag(salary) OVER w AS opens
        FROM seen WINDOW w AS (PARTITION BY source, job_id ORDER BY collected_at, posting_id)),
    versions AS (
        SELECT source, job_id, version_no, salary, salary_avg, min(collected_at) AS valid_from,
            count(*) AS sightings
        FROM (SELECT *, sum(opens::INT) OVER (
            PARTITION BY source, job_id ORDER BY collected_at, posting_id)::INT AS version_no FROM changes)
        GROUP BY ALL)
SELECT * EXCLUDE (sightings),
    lead(valid_from) OVER (PARTITION BY source, job_id ORDER BY version_no) AS valid_to, sightings
FROM versions"""
