"""Expected results of the named queries, stated as DuckDB SQL over the same tables.

Each constant is plain SQL over views named after the stored tables (papers,
stop_words, report_requests, ...). The tests run both sides and compare; the
SQL restates what a query returns in the simplest way, with no concern for
scale.
"""

from __future__ import annotations

# Shared pieces: the stop list as one list value, the domain key, the cleaner.
_STOP = "(SELECT coalesce(list(word), []::VARCHAR[]) FROM stop_words)"
_KEY = "translate(harvest_domain, '-.', '__')"


def _clean(text: str) -> str:
    """DuckDB form of the default cleaner: lowercase, keep a-z and ASCII white space, split, filter."""
    return (
        "coalesce(list_filter(string_split_regex(regexp_replace(lower({t}), '[^a-z \\t\\n\\x0B\\f\\r]', '', 'g'), "
        "'[ \\t\\n\\x0B\\f\\r]+'), lambda w: length(w) >= 2 AND NOT list_contains(stop.s, w)), []::VARCHAR[])"
    ).format(t=text)


def _bigrams(tokens: str) -> str:
    return f"list_transform(range(1, len({tokens})), lambda i: {tokens}[i] || ' ' || {tokens}[i + 1])"


def _words(text: str) -> str:
    return f"CASE WHEN {text} IS NULL THEN NULL ELSE len(string_split({text}, ' ')) END"


PAPERS_PER_MONTH_SQL = f"""
SELECT strftime(submission_date, '%Y-%m') AS month, count(DISTINCT id) AS value
FROM papers WHERE starts_with({_KEY}, 'hep_ex')
GROUP BY 1 ORDER BY 1
"""

AVG_SUMMARY_WORDS_PER_MONTH_SQL = f"""
WITH t AS (SELECT DISTINCT id, submission_date, summary FROM papers WHERE starts_with({_KEY}, 'hep_ex'))
SELECT strftime(submission_date, '%Y-%m') AS month, avg({_words('summary')}) AS value
FROM t GROUP BY 1 ORDER BY 1
"""

AVG_AUTHORS_PER_MONTH_SQL = f"""
WITH t AS (SELECT DISTINCT id, submission_date, author FROM papers WHERE starts_with({_KEY}, 'hep_ex'))
SELECT strftime(submission_date, '%Y-%m') AS month, avg(len(author))::DOUBLE AS value
FROM t GROUP BY 1 ORDER BY 1
"""

AVG_SUMMARY_WORDS_PER_MONTH_ROWS_SQL = f"""
SELECT strftime(submission_date, '%Y-%m') AS month, avg({_words('summary')}) AS value
FROM papers WHERE {_KEY} = 'hep_ex' GROUP BY 1 ORDER BY 1
"""

AVG_AUTHORS_PER_MONTH_ROWS_SQL = f"""
SELECT strftime(submission_date, '%Y-%m') AS month, avg(len(author))::DOUBLE AS value
FROM papers WHERE {_KEY} = 'hep_ex' GROUP BY 1 ORDER BY 1
"""


def _top_paper_counts(term: str, expr: str, key_filter: str, top_n: int = 20) -> str:
    return f"""
WITH stop AS (SELECT {_STOP} AS s),
t AS (SELECT id, {_clean('title')} AS tok FROM papers, stop WHERE {key_filter}),
p AS (SELECT DISTINCT id, unnest({expr}) AS {term} FROM t)
SELECT {term}, count(DISTINCT id) AS count FROM p GROUP BY 1 ORDER BY count DESC, {term} LIMIT {top_n}
"""


def _top_occurrences(term: str, expr: str, key_filter: str, top_n: int = 20) -> str:
    return f"""
WITH stop AS (SELECT {_STOP} AS s),
t AS (SELECT id, {_clean('title')} AS tok FROM papers, stop WHERE {key_filter}),
p AS (SELECT unnest({expr}) AS {term} FROM t)
SELECT {term}, count(*) AS count FROM p GROUP BY 1 ORDER BY count DESC, {term} LIMIT {top_n}
"""


TOP_TITLE_WORDS_SQL = _top_paper_counts("word", "tok", f"starts_with({_KEY}, 'hep_ex')")
TOP_TITLE_BIGRAMS_SQL = _top_paper_counts("bigram", _bigrams("tok"), f"starts_with({_KEY}, 'hep_ex')")
TOP_TITLE_WORD_OCCURRENCES_SQL = _top_occurrences("word", "tok", f"{_KEY} = 'hep_ex'")
TOP_TITLE_BIGRAM_OCCURRENCES_SQL = _top_occurrences("bigram", _bigrams("tok"), f"{_KEY} = 'hep_ex'")


def _trend(term: str, expr: str, terms: list[str], key_filter: str, distinct: bool) -> str:
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in terms)
    count = "count(DISTINCT id)" if distinct else "count(*)"
    return f"""
WITH stop AS (SELECT {_STOP} AS s),
t AS (SELECT id, strftime(submission_date, '%Y') AS year, {_clean('title')} AS tok FROM papers, stop
      WHERE {key_filter}),
p AS (SELECT id, year, unnest({expr}) AS {term} FROM t)
SELECT year, {term}, {count} AS count FROM p WHERE {term} IN ({listed}) GROUP BY 1, 2 ORDER BY 1, 2
"""


_WORDS = ["collision", "decay", "search"]
_BIGRAMS = ["higgs boson", "machine learning", "dark matter"]
TITLE_WORD_TREND_SQL = _trend("word", "tok", _WORDS, f"starts_with({_KEY}, 'hep_ex')", True)
TITLE_BIGRAM_TREND_SQL = _trend("bigram", _bigrams("tok"), _BIGRAMS, f"starts_with({_KEY}, 'hep_ex')", True)
TITLE_WORD_TREND_OCCURRENCES_SQL = _trend("word", "tok", _WORDS, f"{_KEY} = 'hep_ex'", False)
TITLE_BIGRAM_TREND_OCCURRENCES_SQL = _trend("bigram", _bigrams("tok"), _BIGRAMS, f"{_KEY} = 'hep_ex'", False)

HEP_EX_PREFIX_ROWS_SQL = f"""
SELECT title, summary, submission_date, id, author, primary_category, categories, {_KEY} AS domain_key
FROM papers WHERE starts_with({_KEY}, 'hep_ex')
"""

FIXED_SCHEMA_SCAN_SQL = """
SELECT title, summary, submission_date, id, author, primary_category, categories, harvest_domain FROM papers
"""

AVAILABLE_YEARS_SQL = f"""
SELECT title, summary, submission_date, id, author, primary_category, categories, {_KEY} AS domain_key,
       year(submission_date)::INTEGER AS year
FROM papers
WHERE harvest_domain IN ('hep-ex', 'cs.AI', 'cs.SI') AND year(submission_date) >= 2000 AND year(submission_date) < 2025
"""

RECORD_LENGTHS_SQL = f"""
SELECT id, harvest_domain, submission_date, ({_words('title')})::INTEGER AS title_words,
       ({_words('summary')})::INTEGER AS summary_words, len(author)::INTEGER AS n_authors
FROM papers
"""

PERIOD_KEYS_SQL = """
SELECT id, harvest_domain, submission_date, strftime(submission_date, '%Y-%m') AS month,
       strftime(submission_date, '%Y') AS year
FROM papers
"""

CLEAN_TOKENS_SQL = f"""
WITH stop AS (SELECT {_STOP} AS s)
SELECT id, harvest_domain, {_clean('title')} AS cleaned_title, {_clean('summary')} AS cleaned_summary
FROM papers, stop
"""

EXPLODE_TITLE_TOKENS_SQL = f"""
WITH stop AS (SELECT {_STOP} AS s),
t AS (SELECT id, harvest_domain, submission_date, {_clean('title')} AS tok FROM papers, stop)
SELECT id, harvest_domain, submission_date, i::INTEGER AS pos, tok[i] AS word
FROM t, (SELECT unnest(range(1, len(tok) + 1)) AS i)
"""

EXPLODE_TITLE_BIGRAMS_SQL = f"""
WITH stop AS (SELECT {_STOP} AS s),
t AS (SELECT id, harvest_domain, submission_date, {_clean('title')} AS tok FROM papers, stop)
SELECT id, harvest_domain, submission_date, i::INTEGER AS pos, tok[i] || ' ' || tok[i + 1] AS bigram
FROM t, (SELECT unnest(range(1, len(tok))) AS i)
"""

FILTER_TITLE_TERMS_SQL = f"""
WITH stop AS (SELECT {_STOP} AS s),
t AS (SELECT id, harvest_domain, {_clean('title')} AS tok FROM papers, stop),
w AS (SELECT unnest(['learning', 'network', 'decay', 'Decay', ' search']) AS word)
SELECT id, harvest_domain, word, len(list_filter(tok, lambda x: x = word))::INTEGER AS occurrences
FROM t, w WHERE list_contains(tok, word)
"""

CS_DISTINCT_SUMMARIES_SQL = f"""
SELECT DISTINCT id, submission_date, summary AS value FROM papers WHERE starts_with({_KEY}, 'cs')
"""

DOMAIN_MONTHLY_OVERVIEW_SQL = f"""
WITH r AS (SELECT {_KEY} AS domain_key, strftime(submission_date, '%Y-%m') AS month, * FROM papers),
c AS (SELECT domain_key, month, count(DISTINCT id) AS papers FROM r GROUP BY 1, 2),
ti AS (SELECT domain_key, month, avg({_words('title')}) AS avg_title_words
       FROM (SELECT DISTINCT domain_key, month, id, submission_date, title FROM r) GROUP BY 1, 2),
su AS (SELECT domain_key, month, avg({_words('summary')}) AS avg_summary_words
       FROM (SELECT DISTINCT domain_key, month, id, submission_date, summary FROM r) GROUP BY 1, 2),
au AS (SELECT domain_key, month, avg(len(author))::DOUBLE AS avg_authors
       FROM (SELECT DISTINCT domain_key, month, id, submission_date, author FROM r) GROUP BY 1, 2)
SELECT c.domain_key, c.month, papers, avg_title_words, avg_summary_words, avg_authors
FROM c JOIN ti USING (domain_key, month) JOIN su USING (domain_key, month) JOIN au USING (domain_key, month)
ORDER BY 1, 2
"""

LATEST_HEP_EX_PAPERS_SQL = """
WITH d AS (SELECT DISTINCT id, submission_date FROM papers WHERE list_contains(categories, 'hep-ex'))
SELECT row_number() OVER (ORDER BY submission_date DESC, id)::INTEGER AS rank, id, submission_date
FROM d ORDER BY submission_date DESC, id LIMIT 500
"""

TREND_FIT_SQL = f"""
WITH s AS (SELECT strftime(submission_date, '%Y-%m') AS month, count(DISTINCT id)::DOUBLE AS value
           FROM papers WHERE starts_with({_KEY}, 'hep_ex') GROUP BY 1),
p AS (SELECT (CAST(month || '-01' AS DATE) - DATE '1970-01-01')::DOUBLE AS x, value FROM s)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 THEN regr_slope(value, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(value, x) END AS intercept
FROM p
"""

REPORT_REQUEST_VALIDATION_SQL = """
WITH c AS (
  SELECT *,
    CASE WHEN domain NOT IN ('hep-ex', 'cs', 'astro-ph') THEN 'unknown_domain'
         WHEN report NOT IN ('papers_per_month', 'avg_title_length', 'avg_summary_length', 'avg_authors',
                             'top_words_title', 'top_words_summary', 'top_bigrams_title', 'top_bigrams_summary',
                             'word_trends', 'bigram_trends') THEN 'unknown_report'
         WHEN report IN ('word_trends', 'bigram_trends') AND text_column IS NOT NULL
              AND text_column NOT IN ('cleaned_title', 'cleaned_summary') THEN 'bad_column'
         WHEN report LIKE 'top\\_%' ESCAPE '\\' AND top_n IS NOT NULL AND top_n < 1 THEN 'bad_top_n'
    END AS error
  FROM report_requests)
SELECT request_id, error IS NULL AS valid, error,
  CASE WHEN error IS NULL AND report IN ('word_trends', 'bigram_trends')
       THEN coalesce(text_column, CASE WHEN report = 'word_trends' THEN 'cleaned_title' ELSE 'cleaned_summary' END)
  END AS column_used,
  CASE WHEN error IS NULL AND report LIKE 'top\\_%' ESCAPE '\\' THEN coalesce(top_n, 20) END::INTEGER AS top_n_used,
  CASE WHEN error IS NULL AND report = 'word_trends' THEN coalesce(words, ['collision', 'decay', 'search'])
       WHEN error IS NULL AND report = 'bigram_trends'
       THEN coalesce(bigrams, ['higgs boson', 'machine learning', 'dark matter']) END AS terms_used
FROM c ORDER BY request_id
"""

SLICE_CATALOG_SQL = f"""
SELECT {_KEY} AS domain_key, year(submission_date)::INTEGER AS year, count(*) AS rows,
       count(DISTINCT id) AS distinct_ids, min(submission_date) AS first_date, max(submission_date) AS last_date
FROM papers GROUP BY 1, 2 ORDER BY 1, 2
"""

RAW_SLICE_AUDIT_SQL = """
WITH d AS (SELECT harvest_domain, count(*) AS n FROM (SELECT DISTINCT * FROM papers) GROUP BY 1),
r AS (SELECT harvest_domain, count(*) AS revised_ids FROM (
        SELECT harvest_domain, id FROM (SELECT DISTINCT harvest_domain, id, title, summary FROM papers)
        GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT p.harvest_domain, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) - any_value(d.n) AS repeated_rows, coalesce(any_value(r.revised_ids), 0) AS revised_ids,
       count(*) FILTER (WHERE title IS NULL) AS null_title, count(*) FILTER (WHERE summary IS NULL) AS null_summary,
       count(*) FILTER (WHERE summary = '') AS empty_summary, count(*) FILTER (WHERE author IS NULL) AS null_author,
       count(*) FILTER (WHERE len(author) = 0) AS empty_author
FROM papers p JOIN d USING (harvest_domain) LEFT JOIN r USING (harvest_domain)
GROUP BY 1 ORDER BY 1
"""

HARVEST_WINDOWS_SQL = """
WITH m AS (
  SELECT request_id, domain, coalesce(max_per_window, 10000) AS cap, refresh,
         unnest(generate_series(make_date(start_year, 1, 1), make_date(end_year - 1, 12, 1), INTERVAL 1 MONTH)) AS ws
  FROM harvest_requests WHERE end_year > start_year)
SELECT request_id, domain, translate(domain, '-.', '__') AS domain_key, ws::DATE AS window_start,
       last_day(ws)::DATE AS window_end, cap::INTEGER AS cap, refresh
FROM m ORDER BY request_id, window_start
"""

# Query name -> expected-result SQL, for the queries whose result SQL can state.
ORACLE_SQL = {
    "papers_per_month": PAPERS_PER_MONTH_SQL,
    "avg_words_per_month": AVG_SUMMARY_WORDS_PER_MONTH_SQL,
    "avg_authors_per_month": AVG_AUTHORS_PER_MONTH_SQL,
    "avg_words_per_month_rows": AVG_SUMMARY_WORDS_PER_MONTH_ROWS_SQL,
    "avg_authors_per_month_rows": AVG_AUTHORS_PER_MONTH_ROWS_SQL,
    "top_words": TOP_TITLE_WORDS_SQL,
    "top_bigrams": TOP_TITLE_BIGRAMS_SQL,
    "top_words_occurrences": TOP_TITLE_WORD_OCCURRENCES_SQL,
    "top_bigrams_occurrences": TOP_TITLE_BIGRAM_OCCURRENCES_SQL,
    "word_trend": TITLE_WORD_TREND_SQL,
    "bigram_trend": TITLE_BIGRAM_TREND_SQL,
    "word_trend_occurrences": TITLE_WORD_TREND_OCCURRENCES_SQL,
    "bigram_trend_occurrences": TITLE_BIGRAM_TREND_OCCURRENCES_SQL,
    "domain_prefix_rows": HEP_EX_PREFIX_ROWS_SQL,
    "scan_fixed_schema": FIXED_SCHEMA_SCAN_SQL,
    "scan_inferred_schema": FIXED_SCHEMA_SCAN_SQL,
    "scan_available_years": AVAILABLE_YEARS_SQL,
    "record_lengths": RECORD_LENGTHS_SQL,
    "period_keys": PERIOD_KEYS_SQL,
    "clean_tokens": CLEAN_TOKENS_SQL,
    "explode_tokens": EXPLODE_TITLE_TOKENS_SQL,
    "explode_bigrams": EXPLODE_TITLE_BIGRAMS_SQL,
    "filter_terms": FILTER_TITLE_TERMS_SQL,
    "distinct_papers": CS_DISTINCT_SUMMARIES_SQL,
    "domain_monthly_overview": DOMAIN_MONTHLY_OVERVIEW_SQL,
    "latest_papers": LATEST_HEP_EX_PAPERS_SQL,
    "trend_fit": TREND_FIT_SQL,
    "report_request_validation": REPORT_REQUEST_VALIDATION_SQL,
    "slice_catalog": SLICE_CATALOG_SQL,
    "raw_slice_audit": RAW_SLICE_AUDIT_SQL,
    "harvest_windows": HARVEST_WINDOWS_SQL,
}


# Reports, shares, coverage and bands --------------------------------------------------

def _top_list(domain_key: str, column: str, kind: str, top_n: int = 20) -> str:
    """SQL of a top-N term list by distinct papers for a domain family."""
    expr = "tok" if kind == "word" else _bigrams("tok")
    return f"""
WITH stop AS (SELECT {_STOP} AS s),
t AS (SELECT id, {_clean(column)} AS tok FROM papers, stop WHERE starts_with({_KEY}, '{domain_key}')),
p AS (SELECT DISTINCT id, unnest({expr}) AS term FROM t)
SELECT term, count(DISTINCT id) AS count FROM p GROUP BY 1 ORDER BY count DESC, term LIMIT {top_n}
"""


def _share(top_sql: str) -> str:
    return f"""
WITH top AS ({top_sql}),
s AS (SELECT term, count, sum(count) OVER () AS total, count(*) OVER () AS n,
             row_number() OVER (ORDER BY count DESC, term DESC) AS rank FROM top)
SELECT term, count, 100.0 * count / total AS percent, rank::INTEGER AS rank,
       CASE WHEN n <= 7 OR rank <= 6 THEN term ELSE 'Other' END AS label
FROM s ORDER BY rank
"""


TERM_SHARE_SQL = _share(_top_list("cs", "title", "word"))
REPORT_TOP_WORDS_TITLE_SQL = _share(_top_list("hep_ex", "title", "word"))
REPORT_TOP_WORDS_SUMMARY_SQL = _share(_top_list("hep_ex", "summary", "word"))
REPORT_TOP_BIGRAMS_TITLE_SQL = _share(_top_list("hep_ex", "title", "bigram"))
REPORT_TOP_BIGRAMS_SUMMARY_SQL = _share(_top_list("hep_ex", "summary", "bigram"))


def _yearly(domain_key: str, column: str, kind: str, terms: list[str]) -> str:
    expr = "tok" if kind == "word" else _bigrams("tok")
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in terms)
    return f"""
WITH stop AS (SELECT {_STOP} AS s),
t AS (SELECT id, strftime(submission_date, '%Y') AS year, {_clean(column)} AS tok FROM papers, stop
      WHERE starts_with({_KEY}, '{domain_key}')),
p AS (SELECT id, year, unnest({expr}) AS term FROM t)
SELECT year, term, count(DISTINCT id) AS count FROM p WHERE term IN ({listed}) GROUP BY 1, 2
"""


def _requested(terms: list[str]) -> str:
    return "SELECT DISTINCT unnest([" + ", ".join("'" + t.replace("'", "''") + "'" for t in terms) + "]) AS term"


def _coverage(domain_key: str, column: str, kind: str, terms: list[str]) -> str:
    return f"""
WITH tr AS ({_yearly(domain_key, column, kind, terms)}),
req AS ({_requested(terms)}),
agg AS (SELECT term, max(count) AS peak, count(*) AS years FROM tr WHERE regexp_full_match(year, '[0-9]{{4}}')
        GROUP BY 1)
SELECT req.term, agg.peak IS NOT NULL AS found, agg.peak, coalesce(agg.years, 0) AS years
FROM req LEFT JOIN agg USING (term) ORDER BY 1
"""


def _trend_report(domain_key: str, column: str, kind: str, terms: list[str]) -> str:
    return f"""
WITH tr AS ({_yearly(domain_key, column, kind, terms)}),
req AS ({_requested(terms)}),
found AS (SELECT term, year, count, true AS found, max(count) OVER (PARTITION BY term) AS peak FROM tr)
SELECT term, year, count, found, peak FROM found
UNION ALL
SELECT term, NULL, NULL, false, NULL FROM req WHERE term NOT IN (SELECT term FROM tr)
"""


TERM_COVERAGE_SQL = _coverage("hep_ex", "title", "word", ["collision", "decay", "search", "Decay", "zzz"])
REPORT_WORD_TRENDS_SQL = _trend_report("hep_ex", "title", "word", _WORDS)
REPORT_BIGRAM_TRENDS_SQL = _trend_report("hep_ex", "summary", "bigram", _BIGRAMS)


def _t975(dof: str) -> str:
    """t(0.975, dof) in SQL: the table up to 30 degrees of freedom, the expansion above."""
    from corpuslens.functions.stats import T_975_TABLE, Z_975

    x = Z_975
    g = [(x**3 + x) / 4, (5 * x**5 + 16 * x**3 + 3 * x) / 96, (3 * x**7 + 19 * x**5 + 17 * x**3 - 15 * x) / 384,
         (79 * x**9 + 776 * x**7 + 1482 * x**5 - 1920 * x**3 - 945 * x) / 92160]
    table = ", ".join(repr(v) for v in T_975_TABLE)
    dof = f"({dof})"
    return (f"(CASE WHEN {dof} < 1 THEN NULL WHEN {dof} <= 30 THEN [{table}][{dof}] "
            f"ELSE {x!r} + {g[0]!r} / {dof} + {g[1]!r} / pow({dof}, 2) + {g[2]!r} / pow({dof}, 3) "
            f"+ {g[3]!r} / pow({dof}, 4) END)")


def _band(series_sql: str, with_months: bool) -> str:
    """Fit, band and 100-point grid over a (month, value) series."""
    grid_cols = ("'grid' AS kind, i::INTEGER AS i, NULL::VARCHAR AS month, gx AS x, NULL::DOUBLE AS value"
                 if with_months else "i::INTEGER AS i, gx AS x")
    half = (f"{_t975('n - 2')} * sqrt(greatest(syy - slope * sxy, 0) / (n - 2) * "
            "(1.0 / n + pow({x} - avg_x, 2) / sxx))")
    body = f"""
WITH s AS ({series_sql}),
p AS (SELECT month, (CAST(month || '-01' AS DATE) - DATE '1970-01-01')::DOUBLE AS x, value::DOUBLE AS value FROM s),
f AS (SELECT regr_count(value, x) AS n, regr_slope(value, x) AS slope, regr_intercept(value, x) AS intercept,
             regr_avgx(value, x) AS avg_x, regr_sxx(value, x) AS sxx, regr_sxy(value, x) AS sxy,
             regr_syy(value, x) AS syy, min(x) FILTER (WHERE value IS NOT NULL) AS lo,
             max(x) FILTER (WHERE value IS NOT NULL) AS hi FROM p),
g AS (SELECT i, lo + i * (hi - lo) / 99.0 AS gx, f.* FROM f, range(0, 100) r(i) WHERE n >= 1),
grid AS (SELECT {grid_cols},
         CASE WHEN n >= 2 THEN intercept + slope * gx END AS fitted,
         CASE WHEN n >= 3 THEN intercept + slope * gx - {half.format(x='gx')} END AS lower,
         CASE WHEN n >= 3 THEN intercept + slope * gx + {half.format(x='gx')} END AS upper FROM g)"""
    if not with_months:
        return body + "\nSELECT * FROM grid ORDER BY i"
    return body + f""",
m AS (SELECT 'month' AS kind, NULL::INTEGER AS i, p.month, p.x, p.value,
      CASE WHEN n >= 2 THEN intercept + slope * p.x END AS fitted,
      CASE WHEN n >= 3 THEN intercept + slope * p.x - {half.format(x='p.x')} END AS lower,
      CASE WHEN n >= 3 THEN intercept + slope * p.x + {half.format(x='p.x')} END AS upper
      FROM p, f WHERE n >= 1)
SELECT * FROM m UNION ALL SELECT * FROM grid
"""


TREND_BAND_SQL = _band(PAPERS_PER_MONTH_SQL.replace("ORDER BY 1", ""), False)
REPORT_PAPERS_PER_MONTH_SQL = _band(PAPERS_PER_MONTH_SQL.replace("ORDER BY 1", ""), True)
REPORT_AVG_SUMMARY_LENGTH_SQL = _band(AVG_SUMMARY_WORDS_PER_MONTH_SQL.replace("ORDER BY 1", ""), True)
REPORT_AVG_TITLE_LENGTH_SQL = _band(
    AVG_SUMMARY_WORDS_PER_MONTH_SQL.replace("summary", "title").replace("ORDER BY 1", ""), True)
REPORT_AVG_AUTHORS_SQL = _band(AVG_AUTHORS_PER_MONTH_SQL.replace("ORDER BY 1", ""), True)

TOP_TITLE_WORDS_BY_DOMAIN_YEAR_SQL = f"""
WITH stop AS (SELECT {_STOP} AS s),
t AS (SELECT {_KEY} AS domain_key, strftime(submission_date, '%Y') AS year, id, {_clean('title')} AS tok
      FROM papers, stop),
p AS (SELECT DISTINCT domain_key, year, id, unnest(tok) AS word FROM t),
c AS (SELECT domain_key, year, word, count(DISTINCT id) AS count FROM p GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY domain_key, year ORDER BY count DESC, word) AS rank FROM c)
SELECT domain_key, year, rank::INTEGER AS rank, word, count FROM r WHERE rank <= 20 ORDER BY 1, 2, 3
"""

TREND_FITS_ALL_DOMAINS_SQL = f"""
WITH o AS ({DOMAIN_MONTHLY_OVERVIEW_SQL.replace("ORDER BY 1, 2", "")}),
l AS (SELECT domain_key, (CAST(month || '-01' AS DATE) - DATE '1970-01-01')::DOUBLE AS x, m.metric, m.value
      FROM o, (SELECT unnest([{{'metric': 'papers', 'value': papers::DOUBLE}},
                              {{'metric': 'avg_title_words', 'value': avg_title_words}},
                              {{'metric': 'avg_summary_words', 'value': avg_summary_words}},
                              {{'metric': 'avg_authors', 'value': avg_authors}}]) AS m))
SELECT domain_key, metric, regr_count(value, x) AS n,
       CASE WHEN regr_count(value, x) >= 2 THEN regr_slope(value, x) END AS slope,
       CASE WHEN regr_count(value, x) >= 2 THEN regr_intercept(value, x) END AS intercept
FROM l GROUP BY 1, 2 ORDER BY 1, 2
"""

ORACLE_SQL.update({
    "term_share": TERM_SHARE_SQL,
    "report_top_words_title": REPORT_TOP_WORDS_TITLE_SQL,
    "report_top_words_summary": REPORT_TOP_WORDS_SUMMARY_SQL,
    "report_top_bigrams_title": REPORT_TOP_BIGRAMS_TITLE_SQL,
    "report_top_bigrams_summary": REPORT_TOP_BIGRAMS_SUMMARY_SQL,
    "term_coverage": TERM_COVERAGE_SQL,
    "report_word_trends": REPORT_WORD_TRENDS_SQL,
    "report_bigram_trends": REPORT_BIGRAM_TRENDS_SQL,
    "trend_band": TREND_BAND_SQL,
    "report_papers_per_month": REPORT_PAPERS_PER_MONTH_SQL,
    "report_avg_summary_length": REPORT_AVG_SUMMARY_LENGTH_SQL,
    "report_avg_title_length": REPORT_AVG_TITLE_LENGTH_SQL,
    "report_avg_authors": REPORT_AVG_AUTHORS_SQL,
    "top_words_by_domain_year": TOP_TITLE_WORDS_BY_DOMAIN_YEAR_SQL,
    "trend_fits_all_domains": TREND_FITS_ALL_DOMAINS_SQL,
})
