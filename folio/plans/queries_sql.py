"""SQL statements (DuckDB dialect) stating what catalog queries return, over
views named after the staged tables. Tests run each against the same tables
and compare it with the Spark query of the same name.

DuckDB and Spark parse dates and numbers differently, so the statements spell
out the catalog's rules with regular expressions instead of relying on casts.
"""

# The curated catalog: seven fields, distinct tuples, then the cleaning rules.
CURATED_CTE = r"""
WITH sel AS (
  SELECT authors, genres, number_of_pages, publish_date, publishers, title, created.value AS created
  FROM editions
), dist AS (
  SELECT DISTINCT * FROM sel
), req AS (
  SELECT *,
    CASE WHEN regexp_full_match(right(publish_date, 4), '[0-9]{4}')
         THEN CAST(right(publish_date, 4) AS INTEGER) END AS publish_year,
    regexp_extract(created, '^\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?\s*$', 1) AS cy,
    regexp_extract(created, '^\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?\s*$', 2) AS cm,
    regexp_extract(created, '^\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?\s*$', 3) AS cd
  FROM dist
  WHERE authors IS NOT NULL AND number_of_pages IS NOT NULL AND publish_date IS NOT NULL
    AND title IS NOT NULL AND created IS NOT NULL AND genres IS NOT NULL
), dated AS (
  SELECT * EXCLUDE (cy, cm, cd),
    TRY_CAST(CASE WHEN cy <> '' THEN cy || '-' || lpad(CASE WHEN cm = '' THEN '1' ELSE cm END, 2, '0')
                  || '-' || lpad(CASE WHEN cd = '' THEN '1' ELSE cd END, 2, '0') END AS DATE) AS created_date
  FROM req
  WHERE publish_year > 1950 AND number_of_pages > 20 AND title <> ''
), curated AS (
  SELECT *, CAST(month(created_date) AS INTEGER) AS created_month, CAST(year(created_date) AS INTEGER) AS created_year
  FROM dated
  WHERE year(created_date) BETWEEN 1950 AND 2021
), author_rows AS (
  SELECT DISTINCT c.rowid_ AS rid, c.publish_year, k AS author
  FROM (SELECT row_number() OVER () AS rowid_, * FROM curated) c,
       unnest(list_transform(c.authors, lambda x: x.key)) AS t(k)
  WHERE k IS NOT NULL
)
"""

TOP_GENRES_SQL = CURATED_CTE + """
SELECT g AS genre, count(*) AS book_count
FROM curated, unnest(genres) AS t(g)
GROUP BY g ORDER BY book_count DESC, genre ASC NULLS FIRST LIMIT 5
"""

LONGEST_BOOKS_SQL = CURATED_CTE + """
SELECT title, number_of_pages FROM curated
WHERE number_of_pages = (SELECT max(number_of_pages) FROM curated)
"""

REPEATED_TITLES_SQL = CURATED_CTE + """
SELECT authors, title FROM curated
WHERE title IN (SELECT title FROM curated GROUP BY title HAVING count(*) > 1)
"""

RECORDS_PER_PUBLISH_YEAR_SQL = CURATED_CTE + """
SELECT publish_year, count(*) AS record_count FROM curated GROUP BY publish_year ORDER BY publish_year
"""

AUTHOR_LISTS_PER_CREATED_MONTH_SQL = CURATED_CTE + """
SELECT created_year, created_month, count(DISTINCT authors) AS author_list_count
FROM curated GROUP BY created_year, created_month ORDER BY created_year, created_month
"""

BOOKS_PER_CREATED_MONTH_SQL = CURATED_CTE + """
SELECT created_year, created_month, count(*) AS book_count
FROM curated GROUP BY created_year, created_month ORDER BY created_year, created_month
"""

TOP_AUTHORS_SQL = CURATED_CTE + """
SELECT author, count(*) AS book_count FROM author_rows
GROUP BY author ORDER BY book_count DESC, author ASC LIMIT 5
"""

AUTHORS_PER_PUBLISH_YEAR_SQL = CURATED_CTE + """
SELECT publish_year, count(DISTINCT author) AS author_count FROM author_rows
GROUP BY publish_year ORDER BY publish_year
"""

MONTHLY_PUBLICATION_ACTIVITY_SQL = CURATED_CTE + r"""
, months AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, publish_year, authors,
    CAST(NULLIF(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
      regexp_extract(lower(publish_date), '(^|[^\p{L}\p{N}])(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)', 2)), 0)
      AS INTEGER) AS publish_month
  FROM curated WHERE publish_year BETWEEN 1950 AND 1970
), keyed AS (
  SELECT m.rid, k AS author FROM months m, unnest(list_transform(m.authors, lambda x: x.key)) AS t(k)
  WHERE k IS NOT NULL
)
SELECT m.publish_year, m.publish_month,
  count(DISTINCT k.author) AS author_count, count(DISTINCT m.rid) AS book_count
FROM months m LEFT JOIN keyed k ON k.rid = m.rid
GROUP BY m.publish_year, m.publish_month ORDER BY m.publish_year, m.publish_month
"""

EXPLODE_GENRES_SQL = CURATED_CTE + """
SELECT g AS genre, title FROM curated, unnest(genres) AS t(g)
"""

COUNT_ROWS_SQL = CURATED_CTE + """
SELECT (SELECT count(*) FROM editions) AS raw_rows, (SELECT count(*) FROM curated) AS clean_rows
"""

COLUMN_BOUNDS_SQL = CURATED_CTE + """
SELECT min(publish_year) AS min_publish_year, max(publish_year) AS max_publish_year,
  min(number_of_pages) AS min_pages, max(number_of_pages) AS max_pages,
  min(created_date) AS min_created_date, max(created_date) AS max_created_date
FROM curated
"""

COUNT_VIOLATIONS_SQL = r"""
SELECT count(*) FILTER (WHERE number_of_pages IS NULL) AS null_pages,
  count(*) FILTER (WHERE number_of_pages <= 20) AS low_pages,
  count(*) FILTER (WHERE title IS NULL) AS null_titles,
  count(*) FILTER (WHERE title = '') AS empty_titles,
  count(*) FILTER (WHERE regexp_full_match(title, '[\s\x{0B}\x{85}\p{Z}]+')) AS blank_titles,
  count(*) FILTER (WHERE genres IS NULL) AS null_genres
FROM editions
"""

ROWS_AT_MAX_SQL = """
SELECT key, title, number_of_pages FROM editions
WHERE number_of_pages = (SELECT max(number_of_pages) FROM editions)
"""

PREVIEW_EDITIONS_SQL = """
SELECT key, title FROM editions ORDER BY key LIMIT 20
"""

FILTER_PAGES_SQL = """
SELECT key, number_of_pages FROM editions WHERE number_of_pages > 20
"""

FILTER_TITLE_SQL = """
SELECT key, title FROM editions WHERE title <> ''
"""

# The publication-year rule: last four characters, trimmed, optional sign and digits.
PUBLISH_YEAR_EXPR = r"""CASE WHEN regexp_full_match(regexp_replace(right(publish_date, 4), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
  THEN TRY_CAST(regexp_replace(right(publish_date, 4), '^\s+|\s+$', '', 'g') AS INTEGER) END"""

PARSE_PUBLISH_YEAR_SQL = f"""
SELECT key, publish_date, {PUBLISH_YEAR_EXPR} AS publish_year FROM editions
"""

FILTER_PUBLISH_YEAR_SQL = f"""
SELECT * FROM (SELECT key, publish_date, {PUBLISH_YEAR_EXPR} AS publish_year FROM editions)
WHERE publish_year > 1950
"""

EDITIONS_PER_PUBLISHER_SQL = CURATED_CTE + """
, pubs AS (SELECT DISTINCT r.rid, p FROM (SELECT row_number() OVER () AS rid, publishers FROM curated) r,
           unnest(r.publishers) AS t(p) WHERE p IS NOT NULL)
SELECT p AS publisher, count(*) AS book_count FROM pubs GROUP BY p
"""

TOP_PUBLISHERS_SQL = CURATED_CTE + """
, pubs AS (SELECT DISTINCT r.rid, p FROM (SELECT row_number() OVER () AS rid, publishers FROM curated) r,
           unnest(r.publishers) AS t(p) WHERE p IS NOT NULL)
SELECT p AS publisher, count(*) AS book_count FROM pubs GROUP BY p
ORDER BY book_count DESC, publisher ASC LIMIT 10
"""

TITLES_WITH_MANY_EDITIONS_SQL = CURATED_CTE + """
SELECT title, count(*) AS record_count FROM curated GROUP BY title HAVING count(*) > 1
"""

PAGES_BY_GENRE_SQL = CURATED_CTE + """
SELECT g AS genre, count(*) AS book_count, min(number_of_pages) AS min_pages,
  max(number_of_pages) AS max_pages, avg(number_of_pages) AS avg_pages
FROM curated, unnest(genres) AS t(g) GROUP BY g
"""

COAUTHOR_PAIRS_SQL = CURATED_CTE + """
SELECT a.author AS author_a, b.author AS author_b, count(*) AS book_count
FROM author_rows a JOIN author_rows b ON a.rid = b.rid AND a.author < b.author
GROUP BY a.author, b.author
"""

GENRE_PAIR_COUNTS_SQL = CURATED_CTE + """
, gr AS (SELECT DISTINCT r.rid, g FROM (SELECT row_number() OVER () AS rid, genres FROM curated) r,
         unnest(r.genres) AS t(g) WHERE g IS NOT NULL)
SELECT a.g AS genre_a, b.g AS genre_b, count(*) AS book_count
FROM gr a JOIN gr b ON a.rid = b.rid AND a.g < b.g GROUP BY a.g, b.g
"""

CATALOG_GROWTH_BY_MONTH_SQL = CURATED_CTE + """
SELECT created_year, created_month, count(*) AS added,
  CAST(sum(count(*)) OVER (ORDER BY created_year, created_month) AS BIGINT) AS cumulative
FROM curated GROUP BY created_year, created_month ORDER BY created_year, created_month
"""

TOP_AUTHORS_PER_YEAR_SQL = CURATED_CTE + """
SELECT publish_year, rank, author, book_count FROM (
  SELECT publish_year, author, count(*) AS book_count,
    CAST(row_number() OVER (PARTITION BY publish_year ORDER BY count(*) DESC, author ASC) AS INTEGER) AS rank
  FROM author_rows GROUP BY publish_year, author)
WHERE rank <= 3
"""

LATEST_AUTHOR_RECORDS_SQL = """
SELECT key, name, birth_date, death_date, revision FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY revision DESC) AS rn FROM authors) WHERE rn = 1
"""

AUTHOR_BIRTH_YEARS_SQL = """
SELECT key, birth_date,
  CAST(NULLIF(regexp_extract(birth_date, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2), '') AS INTEGER) AS birth_year
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY revision DESC) AS rn FROM authors) WHERE rn = 1
"""

AUTHOR_BOOK_COUNTS_SQL = CURATED_CTE + """
, latest AS (SELECT key, name FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY revision DESC) AS rn FROM authors) WHERE rn = 1)
SELECT c.author, l.name, c.book_count
FROM (SELECT author, count(*) AS book_count FROM author_rows GROUP BY author) c
LEFT JOIN latest l ON l.key = c.author
"""

DANGLING_AUTHOR_REFS_SQL = """
WITH cited AS (
  SELECT DISTINCT e.rid, k AS author
  FROM (SELECT row_number() OVER () AS rid, authors FROM editions) e, unnest(e.authors) AS t(a), unnest([a.key]) AS u(k)
  WHERE k IS NOT NULL)
SELECT author, count(*) AS edition_rows FROM cited
WHERE author NOT IN (SELECT key FROM authors)
GROUP BY author
"""

NEAR_DUPLICATE_GROUPS_SQL = """
SELECT min(key) AS first_key, count(DISTINCT key) AS key_count, count(*) AS row_count, title
FROM (SELECT key, authors, genres, number_of_pages, publish_date, publishers, title, created.value AS created FROM editions)
GROUP BY authors, genres, number_of_pages, publish_date, publishers, title, created
HAVING count(DISTINCT key) >= 2
"""

EDITIONS_PER_WORK_SQL = """
SELECT works[1].key AS work, count(DISTINCT key) AS edition_count, count(DISTINCT title) AS title_count
FROM editions WHERE works[1].key IS NOT NULL GROUP BY works[1].key
"""

TOP_SUBJECTS_SQL = """
WITH pairs AS (SELECT DISTINCT key, s FROM editions, unnest(subjects) AS t(s) WHERE s IS NOT NULL)
SELECT s AS subject, count(*) AS subject_count FROM pairs GROUP BY s
ORDER BY subject_count DESC, subject ASC LIMIT 20
"""

CHANGE_CONFLICTS_SQL = """
SELECT key, revision, count(DISTINCT change_id) AS change_count FROM edition_changes
GROUP BY key, revision HAVING count(DISTINCT change_id) >= 2
"""

PUBLISH_DATE_PATTERNS_SQL = f"""
SELECT regexp_replace(regexp_replace(regexp_replace(publish_date, '[0-9]', chr(1), 'g'),
         '[\\p{{L}}\\p{{Nd}}]', 'a', 'g'), chr(1), '9', 'g') AS pattern,
  count(*) AS row_count, count({PUBLISH_YEAR_EXPR}) AS year_rows
FROM editions GROUP BY 1
"""

# The seven-field projection of the raw records, repeats kept.
SEVEN_FIELDS_CTE = """
WITH sel AS (
  SELECT authors, genres, number_of_pages, publish_date, publishers, title, created.value AS created
  FROM editions
)
"""

SELECT_FIELDS_SQL = SEVEN_FIELDS_CTE + "SELECT * FROM sel"

DEDUP_EDITIONS_SQL = SEVEN_FIELDS_CTE + "SELECT DISTINCT * FROM sel"

REQUIRE_FIELDS_SQL = SEVEN_FIELDS_CTE + """
SELECT * FROM sel WHERE authors IS NOT NULL AND number_of_pages IS NOT NULL AND publish_date IS NOT NULL
  AND title IS NOT NULL AND created IS NOT NULL
"""

REQUIRE_GENRES_SQL = SEVEN_FIELDS_CTE + "SELECT * FROM sel WHERE genres IS NOT NULL"

# Creation date from ISO text: yyyy, yyyy-m(m) or yyyy-m(m)-d(d) (+ 'T'/space and anything).
CREATED_DATE_EXPR = r"""TRY_CAST(CASE WHEN regexp_extract({c}, '^\s*([0-9]{{4}})(?:-([0-9]{{1,2}})(?:-([0-9]{{1,2}})(?:[T ].*)?)?)?\s*$', 1) <> ''
  THEN regexp_extract({c}, '^\s*([0-9]{{4}})(?:-([0-9]{{1,2}})(?:-([0-9]{{1,2}})(?:[T ].*)?)?)?\s*$', 1) || '-'
    || lpad(coalesce(nullif(regexp_extract({c}, '^\s*([0-9]{{4}})(?:-([0-9]{{1,2}})(?:-([0-9]{{1,2}})(?:[T ].*)?)?)?\s*$', 2), ''), '1'), 2, '0') || '-'
    || lpad(coalesce(nullif(regexp_extract({c}, '^\s*([0-9]{{4}})(?:-([0-9]{{1,2}})(?:-([0-9]{{1,2}})(?:[T ].*)?)?)?\s*$', 3), ''), '1'), 2, '0')
  END AS DATE)"""

FILTER_CREATED_YEAR_SQL = f"""
SELECT key, created_year FROM (
  SELECT key, CAST(year({CREATED_DATE_EXPR.format(c="created.value")}) AS INTEGER) AS created_year FROM editions)
WHERE created_year BETWEEN 1950 AND 2021
"""

# Cleaning-rule flags per distinct tuple, with how many raw rows each stands for.
FLAGS_CTE = f"""
WITH sel AS (
  SELECT authors, genres, number_of_pages, publish_date, publishers, title, created.value AS created FROM editions
), tuples AS (
  SELECT authors, genres, number_of_pages, publish_date, publishers, title, created, count(*) AS n
  FROM sel GROUP BY ALL
), flags AS (
  SELECT n, number_of_pages, title, {PUBLISH_YEAR_EXPR} AS publish_year,
    authors IS NOT NULL AND number_of_pages IS NOT NULL AND publish_date IS NOT NULL
      AND title IS NOT NULL AND created IS NOT NULL AS f2,
    genres IS NOT NULL AS g3,
    coalesce({PUBLISH_YEAR_EXPR} > 1950, false) AS g4,
    coalesce(number_of_pages > 20, false) AS g5,
    coalesce(title <> '', false) AS g6,
    coalesce(year({CREATED_DATE_EXPR.format(c="created")}) BETWEEN 1950 AND 2021, false) AS g7
  FROM tuples
), steps AS (
  SELECT *, f2 AND g3 AS f3, f2 AND g3 AND g4 AS f4, f2 AND g3 AND g4 AND g5 AS f5,
    f2 AND g3 AND g4 AND g5 AND g6 AS f6, f2 AND g3 AND g4 AND g5 AND g6 AND g7 AS f7
  FROM flags
)
"""

CLEANING_FUNNEL_SQL = FLAGS_CTE + """
, counts AS (
  SELECT * FROM (VALUES (0, 'load'), (1, 'dedup'), (2, 'required_fields'), (3, 'genres'), (4, 'publish_year'),
                        (5, 'pages'), (6, 'title'), (7, 'created_year')) AS v(step_no, step)
  JOIN (SELECT CAST(sum(n) AS BIGINT) AS s0, count(*) AS s1, count(*) FILTER (WHERE f2) AS s2,
          count(*) FILTER (WHERE f3) AS s3, count(*) FILTER (WHERE f4) AS s4, count(*) FILTER (WHERE f5) AS s5,
          count(*) FILTER (WHERE f6) AS s6, count(*) FILTER (WHERE f7) AS s7 FROM steps) ON true
), rows_left AS (
  SELECT CAST(step_no AS INTEGER) AS step_no, step,
    CAST([s0, s1, s2, s3, s4, s5, s6, s7][step_no + 1] AS BIGINT) AS rows_left FROM counts
)
SELECT step_no, step, rows_left,
  CAST(coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS BIGINT) AS removed
FROM rows_left
"""

QUALITY_REPORT_SQL = FLAGS_CTE + """
, m AS (
  SELECT CAST(sum(n) AS BIGINT) AS raw_rows, count(*) AS distinct_rows,
    CAST(min(publish_year) FILTER (WHERE f4) AS BIGINT) AS min_publish_year,
    min(number_of_pages) FILTER (WHERE f5) AS min_pages,
    count(*) FILTER (WHERE f5 AND number_of_pages IS NULL) AS null_pages,
    count(*) FILTER (WHERE f6 AND title IS NULL) AS null_titles,
    count(*) FILTER (WHERE f6 AND title = '') AS empty_titles,
    count(*) FILTER (WHERE f7) AS clean_rows
  FROM steps
)
SELECT metric, value FROM m UNPIVOT (value FOR metric IN
  (raw_rows, distinct_rows, min_publish_year, min_pages, null_pages, null_titles, empty_titles, clean_rows))
"""

LANGUAGE_BREAKDOWN_SQL = """
WITH langs AS (
  SELECT key, list_distinct(list_filter(list_transform(languages, lambda l: l.key), lambda k: k IS NOT NULL)) AS ks
  FROM editions
), pairs AS (
  SELECT key, unnest(ks) AS language FROM langs WHERE len(ks) > 0
  UNION ALL
  SELECT key, NULL AS language FROM langs WHERE ks IS NULL OR len(ks) = 0
)
SELECT language, count(DISTINCT key) AS edition_count FROM pairs GROUP BY language
"""

FORMAT_BREAKDOWN_SQL = r"""
SELECT NULLIF(lower(regexp_replace(physical_format, '^\s+|\s+$', '', 'g')), '') AS format,
  count(DISTINCT key) AS edition_count
FROM editions GROUP BY 1
"""

PUBLISHERS_PER_PUBLISH_YEAR_SQL = CURATED_CTE + """
SELECT publish_year, count(DISTINCT p) AS publisher_count
FROM (SELECT publish_year,
        unnest(CASE WHEN publishers IS NULL OR len(publishers) = 0 THEN [NULL] ELSE publishers END) AS p
      FROM curated)
GROUP BY publish_year
"""

AUTHOR_LISTS_PER_PUBLISHER_SQL = CURATED_CTE + """
SELECT p AS publisher, count(DISTINCT authors) AS author_list_count
FROM (SELECT DISTINCT r.rid, r.authors, p FROM (SELECT row_number() OVER () AS rid, authors, publishers FROM curated) r,
      unnest(r.publishers) AS t(p) WHERE p IS NOT NULL)
GROUP BY p
"""

EDITIONS_WITH_KNOWN_AUTHORS_SQL = """
SELECT key, title FROM editions e
WHERE EXISTS (SELECT 1 FROM authors a WHERE list_contains(list_transform(e.authors, lambda x: x.key), a.key))
"""

CATALOG_SQL_VIEWS_SQL = CURATED_CTE + """
SELECT 'books' AS view_name, count(*) AS row_count FROM curated
UNION ALL
SELECT 'book_genres', CAST(coalesce(sum(len(genres)), 0) AS BIGINT) FROM curated
"""

DEDUP_CHANGE_FEED_SQL = """
SELECT DISTINCT change_id, key, op, revision, changed_at, received_at FROM edition_changes
"""

LATE_CHANGES_SQL = """
SELECT DISTINCT change_id, key, changed_at, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM edition_changes WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000
"""

# The winning change of each key: highest revision, then latest changed_at, then highest change_id.
WINNERS_CTE = """
WITH feed AS (SELECT DISTINCT * FROM edition_changes),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY revision DESC, changed_at DESC, change_id DESC) AS rn
    FROM feed) WHERE rn = 1
)
"""

KEY_CHANGE_ACTIVITY_SQL = WINNERS_CTE + """
SELECT f.key, count(*) AS change_count, min(f.changed_at) AS first_changed_at, max(f.changed_at) AS last_changed_at,
  any_value(w.op) = 'delete' AS deleted
FROM feed f JOIN winners w ON w.key = f.key GROUP BY f.key
"""

STREAM_LATEST_EDITIONS_SQL = WINNERS_CTE + """
SELECT key, revision, title, number_of_pages, changed_at FROM winners WHERE op = 'upsert'
"""

HOURLY_CHANGE_COUNTS_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, op, count(DISTINCT change_id) AS change_count
FROM edition_changes GROUP BY 1, 2
"""

VALIDATE_CHANGE_FEED_SQL = """
SELECT change_id, reason IS NULL AS valid, reason FROM (
  SELECT DISTINCT change_id,
    CASE WHEN op = 'delete' THEN NULL
         WHEN title IS NULL OR authors IS NULL OR number_of_pages IS NULL OR publish_date IS NULL THEN 'missing_field'
         WHEN genres IS NULL THEN 'no_genres'
         WHEN NOT coalesce(regexp_full_match(right(publish_date, 4), '[0-9]{4}')
                           AND TRY_CAST(right(publish_date, 4) AS INTEGER) > 1950, false) THEN 'publish_year'
         WHEN number_of_pages <= 20 THEN 'pages'
         WHEN title = '' THEN 'title'
    END AS reason
  FROM edition_changes)
"""

UPSERT_EDITION_CHANGES_SQL = WINNERS_CTE + """
, base AS (
  SELECT * FROM (
    SELECT key, title, authors, genres, number_of_pages, publish_date, publishers, revision,
      row_number() OVER (PARTITION BY key ORDER BY revision DESC, title DESC NULLS LAST,
        authors DESC NULLS LAST, genres DESC NULLS LAST, number_of_pages DESC NULLS LAST,
        publish_date DESC NULLS LAST, publishers DESC NULLS LAST) AS rn
    FROM editions) WHERE rn = 1
), joined AS (
  SELECT coalesce(b.key, w.key) AS key, b.title AS b_title, b.authors AS b_authors, b.genres AS b_genres,
    b.number_of_pages AS b_pages, b.publish_date AS b_date, b.publishers AS b_publishers, b.revision AS b_revision,
    w.op, w.title AS w_title, w.authors AS w_authors, w.genres AS w_genres, w.number_of_pages AS w_pages,
    w.publish_date AS w_date, w.publishers AS w_publishers, w.revision AS w_revision,
    w.op IS NOT NULL AND (b.revision IS NULL OR w.revision >= b.revision) AS applies
  FROM base b FULL OUTER JOIN winners w ON b.key = w.key
)
SELECT key,
  CASE WHEN applies THEN w_title ELSE b_title END AS title,
  CASE WHEN applies THEN w_authors ELSE b_authors END AS authors,
  CASE WHEN applies THEN w_genres ELSE b_genres END AS genres,
  CASE WHEN applies THEN w_pages ELSE b_pages END AS number_of_pages,
  CASE WHEN applies THEN w_date ELSE b_date END AS publish_date,
  CASE WHEN applies THEN w_publishers ELSE b_publishers END AS publishers,
  CASE WHEN applies THEN w_revision ELSE b_revision END AS revision,
  CASE WHEN applies THEN 'change' ELSE 'base' END AS source
FROM joined WHERE NOT (applies AND op = 'delete')
"""

AUTHOR_PUBLICATION_SPAN_SQL = CURATED_CTE + """
SELECT author, min(publish_year) AS first_year, max(publish_year) AS last_year, count(*) AS book_count
FROM author_rows GROUP BY author
"""

GENRE_TRENDS_BY_DECADE_SQL = CURATED_CTE + """
, counts AS (
  SELECT CAST(floor(publish_year / 10) * 10 AS INTEGER) AS decade, g AS genre, count(*) AS book_count
  FROM curated, unnest(genres) AS t(g) GROUP BY ALL
)
SELECT decade, genre, book_count, book_count / sum(book_count) OVER (PARTITION BY decade) AS share FROM counts
"""

PUBLISHER_GENRE_MIX_SQL = CURATED_CTE + """
, pubs AS (
  SELECT DISTINCT r.rid, p, r.genres FROM (SELECT row_number() OVER () AS rid, publishers, genres FROM curated) r,
    unnest(r.publishers) AS t(p) WHERE p IS NOT NULL
), counts AS (
  SELECT p AS publisher, g AS genre, count(*) AS book_count FROM pubs, unnest(pubs.genres) AS u(g) GROUP BY ALL
)
SELECT publisher, genre, book_count, book_count / sum(book_count) OVER (PARTITION BY publisher) AS share FROM counts
"""

EXPECTED_RESULT_SQL = {
    "top_genres": TOP_GENRES_SQL,
    "longest_books": LONGEST_BOOKS_SQL,
    "repeated_titles": REPEATED_TITLES_SQL,
    "records_per_publish_year": RECORDS_PER_PUBLISH_YEAR_SQL,
    "author_lists_per_created_month": AUTHOR_LISTS_PER_CREATED_MONTH_SQL,
    "books_per_created_month": BOOKS_PER_CREATED_MONTH_SQL,
    "top_authors": TOP_AUTHORS_SQL,
    "authors_per_publish_year": AUTHORS_PER_PUBLISH_YEAR_SQL,
    "monthly_publication_activity": MONTHLY_PUBLICATION_ACTIVITY_SQL,
    "explode_genres": EXPLODE_GENRES_SQL,
    "count_rows": COUNT_ROWS_SQL,
    "column_bounds": COLUMN_BOUNDS_SQL,
    "count_violations": COUNT_VIOLATIONS_SQL,
    "rows_at_max": ROWS_AT_MAX_SQL,
    "preview_editions": PREVIEW_EDITIONS_SQL,
    "filter_pages": FILTER_PAGES_SQL,
    "filter_title": FILTER_TITLE_SQL,
    "parse_publish_year": PARSE_PUBLISH_YEAR_SQL,
    "filter_publish_year": FILTER_PUBLISH_YEAR_SQL,
    "editions_per_publisher": EDITIONS_PER_PUBLISHER_SQL,
    "top_publishers": TOP_PUBLISHERS_SQL,
    "titles_with_many_editions": TITLES_WITH_MANY_EDITIONS_SQL,
    "pages_by_genre": PAGES_BY_GENRE_SQL,
    "coauthor_pairs": COAUTHOR_PAIRS_SQL,
    "genre_pair_counts": GENRE_PAIR_COUNTS_SQL,
    "catalog_growth_by_month": CATALOG_GROWTH_BY_MONTH_SQL,
    "top_authors_per_year": TOP_AUTHORS_PER_YEAR_SQL,
    "latest_author_records": LATEST_AUTHOR_RECORDS_SQL,
    "author_birth_years": AUTHOR_BIRTH_YEARS_SQL,
    "author_book_counts": AUTHOR_BOOK_COUNTS_SQL,
    "dangling_author_refs": DANGLING_AUTHOR_REFS_SQL,
    "near_duplicate_groups": NEAR_DUPLICATE_GROUPS_SQL,
    "editions_per_work": EDITIONS_PER_WORK_SQL,
    "top_subjects": TOP_SUBJECTS_SQL,
    "change_conflicts": CHANGE_CONFLICTS_SQL,
    "publish_date_patterns": PUBLISH_DATE_PATTERNS_SQL,
    "select_fields": SELECT_FIELDS_SQL,
    "dedup_editions": DEDUP_EDITIONS_SQL,
    "require_fields": REQUIRE_FIELDS_SQL,
    "require_genres": REQUIRE_GENRES_SQL,
    "filter_created_year": FILTER_CREATED_YEAR_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "language_breakdown": LANGUAGE_BREAKDOWN_SQL,
    "format_breakdown": FORMAT_BREAKDOWN_SQL,
    "publishers_per_publish_year": PUBLISHERS_PER_PUBLISH_YEAR_SQL,
    "author_lists_per_publisher": AUTHOR_LISTS_PER_PUBLISHER_SQL,
    "editions_with_known_authors": EDITIONS_WITH_KNOWN_AUTHORS_SQL,
    "catalog_sql_views": CATALOG_SQL_VIEWS_SQL,
    "dedup_change_feed": DEDUP_CHANGE_FEED_SQL,
    "late_changes": LATE_CHANGES_SQL,
    "key_change_activity": KEY_CHANGE_ACTIVITY_SQL,
    "stream_latest_editions": STREAM_LATEST_EDITIONS_SQL,
    "hourly_change_counts": HOURLY_CHANGE_COUNTS_SQL,
    "validate_change_feed": VALIDATE_CHANGE_FEED_SQL,
    "upsert_edition_changes": UPSERT_EDITION_CHANGES_SQL,
    "author_publication_span": AUTHOR_PUBLICATION_SPAN_SQL,
    "genre_trends_by_decade": GENRE_TRENDS_BY_DECADE_SQL,
    "publisher_genre_mix": PUBLISHER_GENRE_MIX_SQL,
}
