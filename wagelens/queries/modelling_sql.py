"""DuckDB SQL for the modelling queries that do not need a fitted tree model."""

from wagelens.queries.pay_sql import BOX_PLOT_CTES, TREND_CTES
from wagelens.queries.rules_sql import CLEANING_CTES, deterministic_choice
from wagelens.queries.skills_sql import DEMAND_CTES

SUBSET_EXPR = f"""if({deterministic_choice("split", 100, "posting_id")} < 20, 'test', 'train') AS subset"""

FEATURE_SLOT_CTES = f"""{DEMAND_CTES},
    slots AS (
        SELECT (row_number() OVER (ORDER BY block, feature) - 1)::INT AS slot, feature FROM (
            SELECT 0 AS block, unnest(['experience_years', 'skills_count']) AS feature
            UNION SELECT 1, 'standardized_title_' || standardized_title FROM salaried
            UNION SELECT 2, 'standardized_location_' || standardized_location FROM salaried
            UNION SELECT 3, 'company_size_' || unnest(['Small', 'Medium', 'Large'])
            UNION SELECT 4, feature FROM flags))"""

MODEL_INPUTS = f"""{CLEANING_CTES}
SELECT posting_id, salary_avg, standardized_title, standardized_location, company_size,
    experience_years, skills_count, skills, {SUBSET_EXPR}
FROM salaried"""

TRAIN_TEST_SPLIT = f"{CLEANING_CTES} SELECT posting_id, {SUBSET_EXPR} FROM salaried"


def _z_score(expr: str) -> str:
    salaried_expr = f"if(salary_avg IS NULL, NULL, {expr})"
    return f"({expr} - avg({salaried_expr}) OVER ()) / coalesce(nullif(stddev_pop({salaried_expr}) OVER (), 0), 1)"


IMPUTE_AND_SCALE = f"""{CLEANING_CTES}
SELECT posting_id, coalesce(location, 'missing') AS location_filled, years_filled,
    {_z_score("years_filled")} AS years_z, {_z_score("skills_count")} AS skills_z
FROM (SELECT *, coalesce(stated_years, (SELECT median(stated_years::DOUBLE) FROM salaried)) AS years_filled
    FROM cleaned)"""

FEATURE_SLOTS = f"{FEATURE_SLOT_CTES} SELECT * FROM slots"

FEATURE_VECTORS = f"""{FEATURE_SLOT_CTES}
SELECT posting_id, (SELECT count(*) FROM slots)::INT AS vector_size,
    {_z_score("experience_years")} AS experience_z, {_z_score("skills_count")} AS skills_z,
    t.slot AS title_slot, l.slot AS location_slot, c.slot AS size_slot, coalesce(found, []) AS skill_slots
FROM cleaned
LEFT JOIN slots t ON t.feature = 'standardized_title_' || standardized_title
LEFT JOIN slots l ON l.feature = 'standardized_location_' || standardized_location
LEFT JOIN slots c ON c.feature = 'company_size_' || company_size
LEFT JOIN (SELECT posting_id, list(slot ORDER BY slot) AS found FROM flags JOIN slots USING (feature) GROUP BY 1)
    USING (posting_id)
WHERE EXISTS (FROM salaried)"""

BASELINE_SALARY_METRICS = f"""{CLEANING_CTES},
    guesses AS (
        SELECT salary_avg AS y,
            avg(y) OVER (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
                AS overall_mean,
            coalesce(avg(y) OVER (PARTITION BY standardized_title
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), overall_mean)
                AS title_mean,
            coalesce(avg(y) OVER (PARTITION BY standardized_title, standardized_location
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), title_mean)
                AS title_location_mean
        FROM salaried)
SELECT model, count(*) AS postings, avg(abs(guess - y)) AS mae, sqrt(avg(pow(guess - y, 2))) AS rmse,
    1 - avg(pow(guess - y, 2)) / nullif(var_pop(y), 0) AS r2
FROM guesses UNPIVOT (guess FOR model IN (overall_mean, title_mean, title_location_mean)) GROUP BY 1"""

MARKET_TABLES = f"""{DEMAND_CTES}, {BOX_PLOT_CTES}, {TREND_CTES}
SELECT 'salary_by_' || dimension AS chart, group_name AS series,
    unnest(['q1', 'median', 'q3', 'whisker_low', 'whisker_high']) AS item,
    unnest([q1, median, q3, whisker_low, whisker_high]) AS figure
FROM boxes
UNION ALL SELECT 'salary_vs_' || replace(predictor, '_years', ''), 'all', unnest(['slope', 'intercept']),
    unnest([slope, intercept]) FROM lines
UNION ALL SELECT 'top_skills', 'all', feature, share FROM vocabulary WHERE share_rank <= 20
UNION ALL SELECT 'skill_heatmap', field, feature, frequency FROM field_top WHERE freq_rank <= 10"""
