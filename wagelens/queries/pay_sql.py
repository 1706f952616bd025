"""DuckDB SQL for the pay queries."""

from wagelens.queries.rules_sql import (
    CLEANING_CTES,
    build_box_plot_ctes,
    collapse_whitespace,
)

BOX_PLOT_CTES = f"""
    grouped AS (
        SELECT 'title' AS dimension, standardized_title AS group_name, posting_id, salary_avg FROM salaried
        UNION ALL SELECT 'location', standardized_location, posting_id, salary_avg FROM salaried),
    {build_box_plot_ctes("grouped", "dimension, group_name")}"""

TREND_CTES = """
    points AS (
        SELECT 'experience_years' AS predictor, experience_years AS x, salary_avg AS y FROM salaried
        UNION ALL SELECT 'skills_count', skills_count, salary_avg FROM salaried),
    lines AS (
        SELECT predictor, count(y) AS postings, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
            avg(y) - slope * avg(x) AS intercept
        FROM (VALUES ('experience_years'), ('skills_count')) p(predictor) LEFT JOIN points USING (predictor)
        GROUP BY 1)"""

SALARY_BOX_STATS = f"{CLEANING_CTES}, {BOX_PLOT_CTES} SELECT * FROM boxes"

SALARY_BY_SYNTHETIC_SIZE = f"""{CLEANING_CTES}, {build_box_plot_ctes("salaried", "company_size")}
SELECT * RENAME (company_size AS synthetic_size) FROM boxes"""

SALARY_OUTLIERS = f"""{CLEANING_CTES}, {BOX_PLOT_CTES}
SELECT dimension, posting_id, group_name, salary_avg, if(salary_avg < low, 'low', 'high') AS side,
    if(salary_avg < low, low, high) AS fence
FROM fenced WHERE salary_avg NOT BETWEEN low AND high"""

SALARY_CUBE = f"""{CLEANING_CTES}
SELECT ['title_location', 'title', 'location', 'all'][grouping(t, l) + 1] AS grain,
    coalesce(t, '*') AS standardized_title, coalesce(l, '*') AS standardized_location,
    count(*) AS postings, count(salary_avg) AS salaried, count(DISTINCT company) AS companies,
    avg(salary_avg) AS mean_salary, median(salary_avg) AS median_salary, avg(salary_low) AS mean_salary_low
FROM (SELECT *, standardized_title AS t, standardized_location AS l FROM cleaned)
GROUP BY CUBE (t, l) HAVING count(*) > 0"""

SALARY_PERCENTILE_RANK = f"""{CLEANING_CTES}
SELECT posting_id, standardized_title, salary_avg, count(*) OVER (PARTITION BY standardized_title) AS peers,
    rank() OVER by_pay - 1 AS paid_less, percent_rank() OVER by_pay AS pay_percentile
FROM salaried WINDOW by_pay AS (PARTITION BY standardized_title ORDER BY round(salary_avg, 4))"""

SKILL_SALARY_PREMIUM = f"""{CLEANING_CTES},
    compared AS (
        SELECT skills, salary_avg, avg(salary_avg) OVER (PARTITION BY standardized_title) AS usual,
            count(*) OVER () AS n, sum(salary_avg) OVER () AS total
        FROM salaried)
SELECT skill, count(*) AS postings, avg(salary_avg) AS mean_with,
    (max(total) - sum(salary_avg)) / nullif(max(n) - count(*), 0) AS mean_without,
    avg(usual) AS mean_usual, mean_with / nullif(mean_usual, 0) AS premium_ratio
FROM (SELECT *, unnest(skills) AS skill FROM compared) GROUP BY 1"""

SALARY_WORDING_AUDIT = f"""{CLEANING_CTES}, {build_box_plot_ctes("salaried", "standardized_title")}
SELECT c.source, regexp_replace({collapse_whitespace("lower(c.salary)")}, '[0-9]+([.,][0-9]+)*', '#', 'g') AS wording,
    count(*) AS postings, count(*) - count(c.salary_avg) AS unparsed,
    count(*) FILTER (c.salary_avg < low) AS low_outliers, count(*) FILTER (c.salary_avg > high) AS high_outliers,
    median(c.salary_avg) AS median_salary, min_by(c.salary, posting_id) AS example
FROM cleaned c LEFT JOIN fenced USING (posting_id) WHERE c.salary IS NOT NULL GROUP BY 1, 2"""

COMPARABLE_POSTINGS = f"""{CLEANING_CTES},
    compared AS (
        SELECT c.posting_id, s.posting_id AS comparable_id, s.salary_avg AS comparable_salary,
            len(list_intersect(c.skills, s.skills)) / len(list_distinct(c.skills || s.skills)) AS similarity
        FROM cleaned c JOIN salaried s USING (standardized_title, standardized_location)
        WHERE c.salary_avg IS NULL AND len(c.skills) > 0)
SELECT posting_id,
    row_number() OVER (PARTITION BY posting_id ORDER BY similarity DESC, comparable_id)::INT AS match_rank,
    comparable_id, similarity, comparable_salary
FROM compared WHERE similarity >= 0.5 QUALIFY match_rank <= 5"""

SALARY_TREND = f"{CLEANING_CTES}, {TREND_CTES} SELECT * FROM lines"

SALARY_TREND_BAND = f"""{CLEANING_CTES}, {TREND_CTES},
    spreads AS (
        SELECT predictor, count(*) AS n, avg(x) AS m, var_pop(x) * count(*) AS sxx,
            sum(pow(y - intercept - slope * x, 2)) / if(n > 2, n - 2, NULL) AS s2
        FROM points JOIN lines USING (predictor) GROUP BY 1)
SELECT predictor, x, count(*) AS postings, fitted, fitted - margin AS band_low, fitted + margin AS band_high
FROM (SELECT predictor, x, intercept + slope * x AS fitted,
        1.96 * sqrt(s2 * (1 / n + pow(x - m, 2) / nullif(sxx, 0))) AS margin
    FROM points JOIN lines USING (predictor) JOIN spreads USING (predictor))
GROUP BY ALL"""
