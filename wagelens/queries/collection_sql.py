"""DuckDB SQL for the collection queries that do not require HTML parsing."""

from wagelens.queries.rules_sql import strip_whitespace

HAS_SALARY = "coalesce(salary, '') NOT IN ('', 'N/A')"


def _form_urlencode(column: str) -> str:
    encoded = f"""url_encode({strip_whitespace(f"coalesce({column}, '')")})"""
    return f"replace(replace(replace({encoded}, '%20', '+'), '%2A', '*'), '~', '%7E')"


def _is_null_or_json_type(expected_type: str, *paths: str) -> str:
    return " AND ".join(
        f"coalesce(json_type(d, '${path}'), 'NULL') IN ('NULL', '{expected_type}')"
        for path in paths
    )


SEARCH_REQUESTS = f"""
WITH pages AS (
    SELECT search_id, {_form_urlencode("keyword")} AS k, {_form_urlencode("location")} AS l,
        coalesce(results_per_page, 25) AS size, unnest(generate_series(1, coalesce(page_count, 3)))::INT AS page_no
    FROM searches)
SELECT search_id, 'board' AS source, page_no,
    concat('https://board.example/search?q=', k, '&l=', l, '&pn=', page_no) AS url
FROM pages
UNION ALL SELECT search_id, 'api', page_no, concat('https://api.example/api/search?Keyword=', k,
    '&LocationName=', l, '&ResultsPerPage=', size, '&Page=', page_no)
FROM pages"""

API_POSTINGS = f"""
WITH lists AS (
    SELECT DISTINCT response_id,
        json_extract(if(json_valid(body), body, NULL), '$.SearchResult.SearchResultItems[*]') AS items
    FROM api_responses WHERE status_code = 200),
items AS (
    SELECT response_id, generate_subscripts(items, 1)::INT AS item_no,
        json_type(unnest(items)) AS kind, json_extract(unnest(items), '$.MatchedObjectDescriptor') AS d
    FROM lists)
SELECT response_id, item_no, d->>'PositionTitle' AS title,
    coalesce(d->>'OrganizationName', 'None') || ' (U.S. Federal Government)' AS company,
    nullif(d->>'$.PositionLocation[0].LocationCity', '') || ', '
        || nullif(d->>'$.PositionLocation[0].LocationState', '') AS location,
    '$' || nullif(d->>'$.PositionRemuneration[0].MinimumRange', '') || ' - $'
        || nullif(d->>'$.PositionRemuneration[0].MaximumRange', '') || ' '
        || coalesce(d->>'$.PositionRemuneration[0].RateIntervalCode', 'None') AS salary,
    d->>'$.ApplyURI[0]' AS url, coalesce(d->>'PublicationStartDate', 'N/A') AS posted_date,
    coalesce(d->>'PositionID', 'N/A') AS job_id,
    coalesce(left(nullif(d->>'QualificationSummary', ''), 200) || '...', 'N/A') AS summary
FROM items
WHERE kind = 'OBJECT'
    AND {_is_null_or_json_type("OBJECT", "", ".UserArea", ".UserArea.Details", ".PositionLocation[0]", ".PositionRemuneration[0]")}
    AND {_is_null_or_json_type("ARRAY", ".PositionLocation", ".PositionRemuneration", ".ApplyURI")}
    AND {_is_null_or_json_type("VARCHAR", ".QualificationSummary")}"""

COLLECTION_SUMMARY = f"""
SELECT source, count(*) AS postings, count(*) FILTER ({HAS_SALARY}) AS with_salary,
    100 * with_salary / postings AS salary_pct,
    100 * sum(with_salary) OVER () / sum(postings) OVER () AS overall_salary_pct
FROM raw_postings GROUP BY 1"""

SALARY_SAMPLE = f"""
SELECT posting_id, title, company, salary FROM raw_postings WHERE {HAS_SALARY} ORDER BY 1 LIMIT 10"""
