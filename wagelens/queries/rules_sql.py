"""DuckDB SQL for the row-level rules and cleaning steps, used by the other ``*_sql`` modules.

No constants or patterns are shared with the Spark code, so a bug in either shows up as a mismatch.
"""

WHITESPACE_PATTERN = r"[\s\pZ\x0b\x{85}]"
WORD_CHAR_PATTERN = r"[\pL\pN_]"
NON_WORD_CHAR_PATTERN = r"[^\pL\pN_]"
TOKEN_PATTERN = r"[\pL\pN_+]+(?:[./-][\pL\pN_+]+)*|[^\s\pZ\x0b\x{85}]"
QUOTED_STRING_PATTERN = r"""(?s:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""


def null_if_missing(text: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"""CASE WHEN {text} NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
        '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
        THEN {text} END"""


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace(text: str) -> str:
    """Return SQL that collapses consecutive whitespace to a single space and trims the result."""
    return f"trim(regexp_replace(nullif({text}, ''), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def deterministic_choice(salt: str, num_buckets: int, key: str) -> str:
    """Return SQL that deterministically assigns a key to a bucket using a salted hash."""
    return f"(('0x' || left(md5(concat_ws(':', '{salt}:42', {key})), 8))::BIGINT % {num_buckets})"


def parse_skills(text: str) -> str:
    """Return SQL that parses a stored skills string into a sorted, deduplicated list."""
    return rf"""list_sort(list_distinct(list_filter(CASE
        WHEN {text} IS NULL THEN []::VARCHAR[]
        WHEN NOT (starts_with({text}, '[') AND ends_with({text}, ']')) THEN string_split(lower({text}), ', ')
        WHEN regexp_full_match({text}, '\[\s*({QUOTED_STRING_PATTERN}\s*,\s*)*({QUOTED_STRING_PATTERN}\s*)?\]') THEN
            [lower(regexp_replace(e[2:-2], '(?s)\\(.)', '\1', 'g'))
             FOR e IN regexp_extract_all({text}, '{QUOTED_STRING_PATTERN}')]
        ELSE []::VARCHAR[] END, lambda s: s != '')))"""


def feature_label(feature: str) -> str:
    """Return SQL that formats a feature name as a display label."""
    return rf"""array_to_string([if(regexp_matches(r, '^\pL'), upper(r[1]) || lower(r[2:]), r)
        FOR r IN regexp_extract_all(replace(regexp_replace({feature}, '^skill_', ''), '_', ' '), '\pL+|\PL+')], '')"""


def dictionary_matches(relation: str) -> str:
    """Return SQL selecting ``id, skill`` for each dictionary term found in an ``id, text`` relation."""
    segment_pattern = f"'{WORD_CHAR_PATTERN}+|{NON_WORD_CHAR_PATTERN}+'"
    return f"""
    SELECT DISTINCT id, skill FROM (
        SELECT id, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
        FROM (SELECT id, regexp_extract_all(
            regexp_replace(lower(text), '^{NON_WORD_CHAR_PATTERN}+|{NON_WORD_CHAR_PATTERN}+$', '', 'g'), {segment_pattern}) AS runs FROM {relation})
    ) JOIN (
        SELECT skill, unnest(runs) AS run, generate_subscripts(runs, 1) AS step, len(runs) AS steps
        FROM (SELECT DISTINCT lower(term) AS skill, regexp_extract_all(lower(term), {segment_pattern}) AS runs FROM skill_terms)
    ) USING (run)
    GROUP BY id, skill, steps, place - step HAVING count(*) = steps"""


def context_matches(relation: str) -> str:
    """Return SQL selecting ``id, skill`` for each token after an indicator word in an ``id, text`` relation."""
    return f"""
    SELECT DISTINCT id, skill FROM (
        SELECT id, unnest(tokens) AS token, unnest(tokens[2:]) AS skill
        FROM (SELECT id, regexp_extract_all(lower(text), '{TOKEN_PATTERN}') AS tokens FROM {relation}))
    WHERE skill IS NOT NULL AND token IN ('software', 'framework', 'library', 'platform', 'tools',
        'system', 'programming', 'language', 'develop', 'code', 'tech', 'technology')"""


def _has_word(words: str) -> str:
    return f"regexp_matches(d, '(^|{NON_WORD_CHAR_PATTERN})({words})($|{NON_WORD_CHAR_PATTERN})')"


def build_cleaning_ctes(
    raw_table: str = "raw_postings", key: str = "posting_id"
) -> str:
    """Build the CTEs that derive ``cleaned`` and ``salaried``; ``key`` orders the raw rows for deduplication."""
    return rf"""
    conformed AS (
        SELECT {key}, collected_at, {null_if_missing("source")} AS source, {null_if_missing("title")} AS job_title,
            {null_if_missing("company")} AS company, {null_if_missing("location")} AS location,
            {null_if_missing("skills")} AS skills, {null_if_missing("salary")} AS salary, {null_if_missing("url")} AS url,
            {null_if_missing("posted_date")} AS posted_date, {null_if_missing("job_id")} AS job_id,
            {null_if_missing("summary")} AS description
        FROM {raw_table}),
    parts AS (
        SELECT *, lower(job_title) AS t, lower(description) AS d,
            CASE WHEN regexp_matches(t, 'senior|lead|(^|{WHITESPACE_PATTERN})sr($|{WHITESPACE_PATTERN})') THEN 'Senior '
                WHEN regexp_matches(t, 'junior|(^|{WHITESPACE_PATTERN})jr($|{WHITESPACE_PATTERN})') THEN 'Junior '
                WHEN regexp_matches(t, 'principal|staff') THEN 'Principal ' END AS level,
            CASE WHEN regexp_matches(t, 'software{WHITESPACE_PATTERN}+engineer|developer|programmer|swe($|{NON_WORD_CHAR_PATTERN})'
                    || '|front{WHITESPACE_PATTERN}*end|back{WHITESPACE_PATTERN}*end|full{WHITESPACE_PATTERN}*stack') THEN 'Software Engineering'
                WHEN regexp_matches(t, 'data{WHITESPACE_PATTERN}+scien|analyst') THEN 'Data Science'
                WHEN regexp_matches(t, '(machine|deep){WHITESPACE_PATTERN}+learning|(ml|ai){WHITESPACE_PATTERN}+engineer')
                    THEN 'Machine Learning' END AS field,
            [TRY_CAST(replace(f, ',', '') AS DOUBLE) FOR f IN regexp_extract_all(salary, '[0-9,.]+')[:2]] AS figures,
            if(regexp_matches(lower(salary), 'hour|/hr'), [f * 40 * 52 FOR f IN figures], figures) AS pay
        FROM conformed),
    featured AS (
        SELECT * EXCLUDE (t, d, level, figures, pay, skills), {parse_skills("skills")} AS skills,
            CASE WHEN field = 'Software Engineering' THEN coalesce(level || 'Software Engineer', CASE
                    WHEN contains(t, 'front') AND regexp_matches(t, 'end|developer') THEN 'Frontend Engineer'
                    WHEN contains(t, 'back') AND regexp_matches(t, 'end|developer') THEN 'Backend Engineer'
                    WHEN contains(t, 'full') AND regexp_matches(t, 'stack|developer') THEN 'Full Stack Engineer'
                    ELSE 'Software Engineer' END)
                WHEN field = 'Data Science' THEN coalesce(level || 'Data Scientist',
                    if(contains(t, 'analyst'), 'Data Analyst', 'Data Scientist'))
                WHEN field = 'Machine Learning' THEN coalesce(level || 'ML Engineer',
                    if(contains(t, 'research'), 'ML Research Scientist', 'ML Engineer'))
                WHEN regexp_matches(t, 'devops|sre|site{WHITESPACE_PATTERN}+reliability|infra|cloud') THEN 'DevOps/Cloud Engineer'
                WHEN regexp_matches(t, '(product|project|program){WHITESPACE_PATTERN}+manager') THEN 'Product/Project Manager'
                WHEN regexp_matches(t, 'tech|engineer|architect|administrator|it($|{NON_WORD_CHAR_PATTERN})') THEN 'Other Tech Role'
                WHEN t IS NULL THEN 'Unknown' ELSE 'Other' END AS standardized_title,
            if(isfinite(pay[1] + pay[-1]), list_min(pay), NULL) AS salary_low,
            if(isfinite(pay[1] + pay[-1]), (pay[1] + pay[-1]) / 2, NULL) AS salary_avg,
            coalesce(
                TRY_CAST(regexp_extract(d, '([0-9]+)\+?{WHITESPACE_PATTERN}+years?{WHITESPACE_PATTERN}+(of{WHITESPACE_PATTERN}+)?experience', 1) AS INT),
                TRY_CAST(regexp_extract(d, 'experience{WHITESPACE_PATTERN}*:?{WHITESPACE_PATTERN}*([0-9]+)\+?{WHITESPACE_PATTERN}+years?', 1) AS INT)
            ) AS stated_years,
            coalesce(stated_years, CASE WHEN d IS NULL THEN 0
                WHEN {_has_word("senior|sr")} THEN 5
                WHEN {_has_word("junior|jr|entry level|entry-level")} THEN 1
                WHEN {_has_word("intermediate|mid level|mid-level")} THEN 3
                WHEN {_has_word("principal|staff|architect")} THEN 8
                WHEN {_has_word("director|vp|head")} THEN 10 ELSE 3 END) AS experience_years,
            coalesce({strip_whitespace(_strip_remote_markers("location"))}, 'Unknown') AS location_key,
            ['Small', 'Medium', 'Large'][{deterministic_choice("company_size", 3, key)} + 1] AS company_size
        FROM parts),
    kept AS (
        SELECT *, len(skills)::INT AS skills_count,
            count(*) OVER (PARTITION BY job_title, company, description) AS sightings
        FROM featured WHERE job_title IS NOT NULL AND company IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY job_title, company, description ORDER BY {key}) = 1),
    frequent AS (SELECT location_key, count(*) AS postings FROM kept GROUP BY 1 HAVING count(*) >= 5),
    cleaned AS (
        SELECT * EXCLUDE (l), CASE WHEN l IS NULL THEN 'Unknown'
            WHEN contains(l, 'remote') THEN 'Remote'
            WHEN regexp_matches(l, 'new york|nyc|brooklyn|manhattan|queens|bronx') THEN 'New York, NY'
            WHEN regexp_matches(l, 'san francisco|sf|bay area|oakland|berkeley') THEN 'San Francisco Bay Area, CA'
            WHEN regexp_matches(l, 'los angeles|la($|{NON_WORD_CHAR_PATTERN})|hollywood|santa monica|pasadena')
                THEN 'Los Angeles, CA'
            WHEN regexp_matches(l, 'seattle|bellevue|redmond|tacoma') THEN 'Seattle, WA'
            WHEN regexp_matches(l, 'boston|cambridge|somerville') THEN 'Boston, MA'
            WHEN contains(l, 'chicago') THEN 'Chicago, IL'
            WHEN regexp_matches(l, 'austin|texas') THEN 'Austin, TX'
            WHEN regexp_matches(l, 'washington,?{WHITESPACE_PATTERN}*d\.?c|dc($|{NON_WORD_CHAR_PATTERN})') THEN 'Washington, DC'
            WHEN location IN (SELECT location_key FROM frequent) THEN location
            ELSE 'Other' END AS standardized_location
        FROM (SELECT *, lower(location) AS l FROM kept)),
    salaried AS (SELECT * FROM cleaned WHERE salary_avg IS NOT NULL)"""


def build_box_plot_ctes(relation: str, group_keys: str) -> str:
    """Build the ``fenced`` and ``boxes`` CTEs from a relation with ``group_keys`` and ``salary_avg``."""
    return f"""
    quartiles AS (
        SELECT {group_keys}, quantile_cont(salary_avg, 0.25) AS q1, quantile_cont(salary_avg, 0.5) AS median,
            quantile_cont(salary_avg, 0.75) AS q3
        FROM {relation} GROUP BY ALL),
    fenced AS (
        SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM {relation} JOIN quartiles USING ({group_keys})),
    boxes AS (
        SELECT {group_keys}, count(*) AS postings, q1, median, q3,
            least(q1, min(salary_avg) FILTER (salary_avg >= low)) AS whisker_low,
            greatest(q3, max(salary_avg) FILTER (salary_avg <= high)) AS whisker_high,
            count(*) FILTER (salary_avg < low OR salary_avg > high) AS outliers
        FROM fenced GROUP BY {group_keys}, q1, median, q3)"""


def _strip_remote_markers(location: str) -> str:
    tokens = rf"regexp_extract_all({location}, '(?s)\(Remote\)|{WORD_CHAR_PATTERN}+|.')"
    return f"array_to_string([if(p IN ('Remote', '(Remote)'), '', p) FOR p IN {tokens}], '')"


CLEANING_CTES = f"WITH RECURSIVE {build_cleaning_ctes()}"
