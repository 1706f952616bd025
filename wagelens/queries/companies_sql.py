"""DuckDB SQL for the company queries."""

from wagelens.queries.rules_sql import (
    CLEANING_CTES,
    build_box_plot_ctes,
    collapse_whitespace,
)

COMPANY_SIZE_CTES = f"""{CLEANING_CTES},
    sized AS (
        SELECT posting_id, profile_id, headcount, industry, salary_avg, coalesce(field, 'Other') AS field,
            CASE WHEN headcount >= 1000 THEN 'Large' WHEN headcount >= 100 THEN 'Medium'
                WHEN headcount >= 1 THEN 'Small' ELSE 'Unknown' END AS size_band
        FROM (SELECT *, nullif({collapse_whitespace("lower(company)")}, '') AS name FROM kept) p
        LEFT JOIN (SELECT *, {collapse_whitespace("lower(company)")} AS name FROM company_profiles WHERE headcount >= 1) r
            ON p.name = r.name AND reported_at <= collected_at
        QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY reported_at DESC, profile_id DESC) = 1)"""

COMPANY_SIZE_LOOKUP = f"{COMPANY_SIZE_CTES} SELECT posting_id, profile_id, headcount, industry, size_band FROM sized"

SALARY_BY_COMPANY_SIZE = f"""{COMPANY_SIZE_CTES},
    paid AS (SELECT * FROM sized WHERE salary_avg IS NOT NULL), {build_box_plot_ctes("paid", "field, size_band")}
SELECT * FROM boxes"""

COMPANY_HIRING_PROFILE = f"""{CLEANING_CTES},
    totals AS (
        SELECT company, count(*) AS postings, count(DISTINCT location) AS locations,
            median(salary_avg) AS median_salary
        FROM kept GROUP BY 1),
    titles AS (
        SELECT company, first(standardized_title ORDER BY n DESC, standardized_title) AS top_title
        FROM (SELECT company, standardized_title, count(*) AS n FROM kept GROUP BY ALL) GROUP BY 1),
    wanted AS (
        SELECT company, list(skill ORDER BY n DESC, skill)[:3] AS skills
        FROM (SELECT company, skill, count(*) AS n
            FROM (SELECT company, unnest(skills) AS skill FROM kept) GROUP BY ALL)
        GROUP BY 1)
SELECT totals.*, top_title, coalesce(skills, []) AS top_skills
FROM totals JOIN titles USING (company) LEFT JOIN wanted USING (company)"""
