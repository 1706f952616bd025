"""DuckDB SQL for the file queries that do not read external CSV files."""

from wagelens.queries.rules_sql import parse_skills, null_if_missing
from wagelens.queries.skills_sql import DEMAND_CTES

JSON_POSTINGS_SCAN = """
WITH files AS (
    SELECT file_id, json_extract(if(json_valid(content), content, NULL), '$[*]') AS records
    FROM export_files WHERE ends_with(file_name, '.json'))
SELECT file_id, record_no, r->>'source' AS source, r->>'title' AS title, r->>'company' AS company,
    r->>'location' AS location, json_extract(r, '$.skills')::VARCHAR[] AS skills, r->>'salary' AS salary,
    r->>'url' AS url, r->>'posted_date' AS posted_date, r->>'job_id' AS job_id, r->>'summary' AS summary
FROM (SELECT file_id, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS r FROM files)"""

RAW_JSON_EXPORT = f"""
SELECT posting_id, source, title, company, location, {parse_skills("stored")} AS skills, salary, url,
    posted_date, job_id, summary
FROM (SELECT *, {null_if_missing("skills")} AS stored FROM raw_postings)"""

RAW_CSV_EXPORT = f"""
SELECT posting_id, nullif(COLUMNS(* EXCLUDE (posting_id)), '')
FROM (SELECT * REPLACE (array_to_string(skills, ', ') AS skills) FROM ({RAW_JSON_EXPORT}))"""

SINGLE_FILE_EXPORTS = f"""
WITH listed AS (
    SELECT row_number() OVER (ORDER BY posting_id) AS record_no,
        * EXCLUDE (posting_id) REPLACE (nullif(array_to_string(skills, ', '), '') AS skills)
    FROM ({RAW_JSON_EXPORT}))
SELECT 'json' AS file_format, * FROM listed
UNION ALL SELECT 'csv', record_no, nullif(COLUMNS(* EXCLUDE (record_no)), '') FROM listed"""

WIDE_PROCESSED_EXPORT = f"""{DEMAND_CTES}
SELECT feature, (row_number() OVER (ORDER BY feature) + 19)::INT AS column_no, postings FROM vocabulary"""
