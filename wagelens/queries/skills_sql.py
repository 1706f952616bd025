"""DuckDB SQL for the skill queries."""

from wagelens.queries.rules_sql import (
    CLEANING_CTES,
    NON_WORD_CHAR_PATTERN,
    context_matches,
    dictionary_matches,
    feature_label,
)

TAGGING_CTES = f"""{CLEANING_CTES},
    texts AS (SELECT posting_id AS id, concat_ws(' ', job_title, description) AS text FROM conformed),
    by_dictionary AS ({dictionary_matches("texts")}),
    by_context AS ({context_matches("texts")})"""

DEMAND_CTE_FRAGMENT = f"""
    flags AS (
        SELECT DISTINCT posting_id, field, 'skill_' || replace(unnest(skills), ' ', '_') AS feature
        FROM cleaned),
    vocabulary AS (
        SELECT feature, {feature_label("feature")} AS label, postings,
            postings / (SELECT count(*) FROM cleaned) AS share,
            row_number() OVER (ORDER BY postings DESC, feature)::INT AS share_rank
        FROM (SELECT feature, count(*) AS postings FROM flags GROUP BY 1)),
    field_shares AS (
        SELECT field, feature, label, field_postings, coalesce(named, 0) AS postings,
            coalesce(named, 0) / field_postings AS frequency
        FROM (SELECT feature, label, unnest((
                SELECT list(f) FROM (
                    SELECT field, count(*) AS field_postings FROM cleaned WHERE field IS NOT NULL GROUP BY 1) f
            ), recursive := true) FROM vocabulary)
        LEFT JOIN (SELECT field, feature, count(*) AS named FROM flags GROUP BY ALL) USING (field, feature)),
    field_top AS (
        SELECT field, feature, label, frequency,
            row_number() OVER (PARTITION BY field ORDER BY frequency DESC, feature)::INT AS freq_rank
        FROM field_shares QUALIFY freq_rank <= 20)"""
DEMAND_CTES = f"{CLEANING_CTES}, {DEMAND_CTE_FRAGMENT}"

DICTIONARY_SKILLS = f"{TAGGING_CTES} SELECT id AS posting_id, skill FROM by_dictionary"

CONTEXT_SKILLS = f"{TAGGING_CTES} SELECT id AS posting_id, skill FROM by_context"

RETAG_POSTINGS = f"""{TAGGING_CTES}
SELECT posting_id, tagged, [s FOR s IN tagged IF NOT list_contains(skills, s)] AS added,
    list_sort(list_distinct(skills || tagged)) AS skills
FROM (SELECT posting_id, skills, coalesce(found, []) AS tagged FROM featured LEFT JOIN (
    SELECT id, list(skill ORDER BY skill) AS found FROM (FROM by_dictionary UNION FROM by_context) GROUP BY 1
) ON id = posting_id)"""

APPROX_NEW_SKILL_TERMS = f"""{TAGGING_CTES}
SELECT skill, count(*) AS postings FROM by_context
WHERE skill NOT IN (SELECT lower(term) FROM skill_terms)
GROUP BY 1 QUALIFY 2000 * count(*) >= sum(count(*)) OVER ()"""

DECODE_SKILLS = f"{CLEANING_CTES} SELECT posting_id, skills, len(skills)::INT AS skills_count FROM featured"

SKILL_COUNTS = f"""{CLEANING_CTES}
SELECT skill, count(*) AS postings FROM (SELECT unnest(skills) AS skill FROM featured) GROUP BY 1"""

TOP_SKILLS = f"""
SELECT *, row_number() OVER (ORDER BY postings DESC, skill)::INT AS skill_rank
FROM ({SKILL_COUNTS}) QUALIFY skill_rank <= 20"""

SKILL_FLAGS = f"{DEMAND_CTES} SELECT posting_id, feature FROM flags"

SKILL_VOCABULARY = f"{DEMAND_CTES} SELECT * FROM vocabulary"

TOP_SKILL_SHARE = f"{SKILL_VOCABULARY} WHERE share_rank <= 20"

FIELD_SKILL_SHARE = f"{DEMAND_CTES} SELECT * FROM field_shares"

FIELD_TOP_SKILLS = f"{DEMAND_CTES} SELECT * FROM field_top"

FIELD_SKILL_MATRIX = f"""{DEMAND_CTES}
SELECT feature, label,
    max(frequency) FILTER (field = 'Software Engineering') AS software_engineering,
    max(frequency) FILTER (field = 'Data Science') AS data_science,
    max(frequency) FILTER (field = 'Machine Learning') AS machine_learning
FROM field_top WHERE freq_rank <= 10 GROUP BY ALL"""

MONTHLY_SKILL_DEMAND = f"""{CLEANING_CTES},
    dated AS (
        SELECT date_trunc('month', make_timestamp(epoch_us(collected_at)))::DATE AS month_start, skills
        FROM cleaned WHERE collected_at IS NOT NULL),
    months AS (SELECT month_start, count(*) AS total FROM dated GROUP BY 1),
    shares AS (
        SELECT month_start, skill, count(*) AS postings, count(*) / any_value(total) AS share
        FROM (SELECT month_start, unnest(skills) AS skill FROM dated) JOIN months USING (month_start)
        GROUP BY 1, 2)
SELECT s.*, if(m.total IS NULL, NULL, coalesce(p.share, 0)) AS previous_share,
    row_number() OVER (PARTITION BY s.month_start ORDER BY s.postings DESC, s.skill)::INT AS month_rank
FROM shares s
LEFT JOIN months m ON m.month_start = s.month_start - INTERVAL 1 MONTH
LEFT JOIN shares p ON p.month_start = m.month_start AND p.skill = s.skill"""

SKILL_PAIRS = f"""{CLEANING_CTES},
    named AS (
        SELECT *, count(*) OVER (PARTITION BY skill) AS total
        FROM (SELECT posting_id, unnest(skills) AS skill FROM cleaned))
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings, a.total AS postings_a,
    b.total AS postings_b, (SELECT count(*) FROM cleaned) * count(*) / (a.total * b.total) AS lift,
    count(*) / (a.total + b.total - count(*)) AS jaccard
FROM named a JOIN named b ON a.posting_id = b.posting_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.total, b.total HAVING count(*) >= 5"""

SKILL_BUNDLES = f"""{CLEANING_CTES},
    held(bundle, skills, salary_avg, total) AS (
        SELECT []::VARCHAR[], skills, salary_avg, count(*) OVER () FROM cleaned
        UNION ALL
        SELECT list_append(bundle, skill) AS larger, skills, salary_avg, total
        FROM (SELECT *, unnest(skills) AS skill FROM held) WHERE len(bundle) = 0 OR skill > bundle[-1]
        QUALIFY count(*) OVER (PARTITION BY larger) >= greatest(10, total / 100))
SELECT bundle AS skills, len(bundle)::INT AS bundle_size, count(*) AS postings, count(*) / total AS share,
    avg(salary_avg) AS mean_salary
FROM held WHERE len(bundle) > 1 GROUP BY bundle, total"""

IMPORT_SKILL_DICTIONARY = rf"""{TAGGING_CTES},
    imported AS (
        SELECT lower(term) AS term, list_sort(list_distinct(list(nullif(term_group, '')))) AS term_groups
        FROM skill_terms WHERE regexp_full_match(term, '[^\r\n]+') GROUP BY 1),
    holding AS MATERIALIZED (
        SELECT id, term, lower(text) AS text FROM texts JOIN imported ON contains(lower(text), term)
        WHERE regexp_matches(term, '^{NON_WORD_CHAR_PATTERN}|{NON_WORD_CHAR_PATTERN}$')),
    unfound AS (
        SELECT id, term FROM holding
        WHERE regexp_matches(text, '(^|{NON_WORD_CHAR_PATTERN})' || regexp_escape(term) || '({NON_WORD_CHAR_PATTERN}|$)')
        EXCEPT SELECT * FROM by_dictionary)
SELECT *, (SELECT count(*) FROM by_dictionary WHERE skill = i.term) AS postings,
    (SELECT count(*) FROM unfound WHERE term = i.term) AS missed
FROM imported i"""
