"""DuckDB SQL equivalents of the final tables produced by the streaming jobs over postings."""

from wagelens.queries.listings_sql import SIGHTINGS_CTES
from wagelens.queries.rules_sql import CLEANING_CTES

STREAM_DEDUPE_POSTINGS = f"""{CLEANING_CTES}
SELECT posting_id, job_title, company, description, salary, count(*) OVER copies AS sightings,
    max(collected_at) OVER copies AS last_seen
FROM conformed WHERE job_title IS NOT NULL AND company IS NOT NULL
WINDOW copies AS (PARTITION BY job_title, company, description)
QUALIFY posting_id = min(posting_id) OVER copies"""

STREAM_DAILY_COVERAGE = f"""{CLEANING_CTES}
SELECT make_timestamp(epoch_us(f.collected_at))::DATE AS collected_on, r.source, count(*) AS postings,
    count(*) FILTER (job_title IS NULL OR f.company IS NULL) AS incomplete,
    count(salary_avg) AS salaried, avg(salary_avg) AS mean_salary
FROM featured f JOIN raw_postings r USING (posting_id) WHERE f.collected_at IS NOT NULL GROUP BY 1, 2"""

STREAM_SKILL_DEMAND = f"""{CLEANING_CTES}
SELECT period_start, skill, count(*) AS postings
FROM (SELECT day - unnest(range(7))::INT AS period_start, skill
    FROM (SELECT make_timestamp(epoch_us(collected_at))::DATE AS day, unnest(skills) AS skill
        FROM featured WHERE collected_at IS NOT NULL))
GROUP BY ALL"""

STREAM_LISTING_SPELLS = f"""{SIGHTINGS_CTES},
    gaps AS (
        SELECT *, epoch_us(collected_at) - epoch_us(lag(collected_at) OVER (
            PARTITION BY source, job_id ORDER BY collected_at, posting_id)) AS silence
        FROM seen)
SELECT source, job_id, min(collected_at) AS first_seen, max(collected_at) AS last_seen, count(*) AS sightings,
    (epoch_us(last_seen) - epoch_us(first_seen)) // 1000000 AS open_seconds
FROM (SELECT *, count(*) FILTER (silence > 336 * 3600000000) OVER (
    PARTITION BY source, job_id ORDER BY collected_at, posting_id) AS spell FROM gaps)
GROUP BY source, job_id, spell"""
