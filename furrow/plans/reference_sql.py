"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each constant reads the tables by their names (registered as views) and
returns the same columns as the job it is named after. The statements share
small fragments for the line rules: strip U+0000-U+0020 from both ends, skip
null, blank and '#' lines, keep one row per (file_name, line_no), split on
',' after dropping trailing empty fields, and accept decimal or scientific
numbers with optional white space around them.
"""

STRIP_SQL = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
NUMBER_SQL = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def strip_sql(x: str) -> str:
    return STRIP_SQL.format(x=x)


def kept_cte(table: str, name: str = "src") -> str:
    """CTE ``name`` of distinct kept source lines of ``table`` with the field list 'f'."""
    return f"""
{name}0 AS (
  SELECT DISTINCT file_name, line_no, {strip_sql('line')} AS line FROM {table} WHERE line IS NOT NULL
), {name} AS (
  SELECT file_name, line_no, line,
         CASE WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM {name}0 WHERE line <> '' AND NOT starts_with(line, '#')
)"""


def all_numbers_sql(lst: str) -> str:
    return f"list_bool_and(list_transform({lst}, lambda x: regexp_full_match({strip_sql('x')}, {NUMBER_SQL})))"


def doubles_sql(lst: str) -> str:
    return f"list_transform({lst}, lambda x: TRY_CAST({strip_sql('x')} AS DOUBLE))"


def int32_sql(x: str) -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"


def labeled_dense_cte(table: str, width: int) -> str:
    """CTE 'ld' of valid labelled dense rows: file_name, line_no, label, features."""
    return kept_cte(table) + f""", ld AS (
  SELECT file_name, line_no, TRY_CAST({strip_sql('f[1]')} AS DOUBLE) AS label, {doubles_sql('f[2:]')} AS features
  FROM src WHERE len(f) = {width + 1} AND {all_numbers_sql('f')}
)"""


def dense_cte(table: str, width: int, name: str = "dn") -> str:
    """CTE ``name`` of valid unlabelled dense rows: file_name, line_no, features."""
    return kept_cte(table, name + "_src") + f""", {name} AS (
  SELECT file_name, line_no, {doubles_sql('f')} AS features
  FROM {name}_src WHERE len(f) = {width} AND {all_numbers_sql('f')}
)"""


def ratings_cte() -> str:
    """CTE 'rt' of valid rating lines: file_name, line_no, user, item, rating."""
    return kept_cte("rating_lines") + f""", rt AS (
  SELECT file_name, line_no, CAST(f[1] AS INTEGER) AS "user", CAST(f[2] AS INTEGER) AS item,
         TRY_CAST({strip_sql('f[3]')} AS DOUBLE) AS rating
  FROM src
  WHERE len(f) = 3 AND {int32_sql('f[1]')} AND {int32_sql('f[2]')}
    AND regexp_full_match({strip_sql('f[3]')}, {NUMBER_SQL})
)"""


def test_row_sql() -> str:
    return "((('0x' || substr(md5('11:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8))::UBIGINT % 100) >= 80)"


# Distinct stripped source lines of rating_lines.
CLEAN_LINES_SQL = "WITH " + kept_cte("rating_lines") + "\nSELECT file_name, line_no, line FROM src"

# Typed ratings of every valid rating line.
LOAD_RATINGS_SQL = "WITH " + ratings_cte() + '\nSELECT file_name, line_no, "user", item, rating FROM rt'

# Label and 12 features of every valid labelled dense line of class_lines.
LOAD_LABELED_DENSE_SQL = "WITH " + labeled_dense_cte("class_lines", 12) + \
    "\nSELECT file_name, line_no, label, features FROM ld"

# 12 features of every valid unlabelled dense line of query_lines.
LOAD_DENSE_SQL = "WITH " + dense_cte("query_lines", 12) + "\nSELECT file_name, line_no, features FROM dn"

# Items of every kept basket line, as written.
LOAD_BASKETS_SQL = "WITH " + kept_cte("basket_lines") + "\nSELECT file_name, line_no, f AS items FROM src"

# Distinct valid user request ids.
LOAD_REQUEST_IDS_SQL = "WITH " + kept_cte("user_request_lines") + f"""
SELECT DISTINCT CAST(line AS INTEGER) AS id FROM src WHERE {int32_sql('line')}"""

# Keyed 80/20 part of every valid labelled line of class_lines.
SPLIT_TRAIN_TEST_SQL = "WITH " + labeled_dense_cte("class_lines", 12) + f"""
SELECT file_name, line_no, CASE WHEN {test_row_sql()} THEN 'test' ELSE 'train' END AS part FROM ld"""

# Baskets holding each item and its share of all baskets.
ITEM_SUPPORTS_SQL = "WITH " + kept_cte("basket_lines") + """
, n AS (SELECT count(*) AS n FROM src)
, per AS (SELECT DISTINCT file_name, line_no, unnest(f) AS item FROM src)
SELECT item, count(*)::BIGINT AS baskets, count(*) / (SELECT n FROM n) AS support FROM per GROUP BY item"""

# Per delivered file: rows, repeats, skipped, rejected and valid lines, load window.
LINE_QUALITY_REPORT_SQL = f"""
WITH s AS (
  SELECT file_name, line_no, loaded_at, {strip_sql('line')} AS sl FROM rating_lines
), c AS (
  SELECT *, (sl IS NULL OR sl = '' OR starts_with(sl, '#')) AS skipped,
         CASE WHEN rtrim(sl, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(sl, ','), ',') END AS f
  FROM s
), v AS (
  SELECT *, CASE WHEN skipped THEN 0
                 WHEN len(f) = 3 AND {int32_sql('f[1]')} AND {int32_sql('f[2]')}
                      AND regexp_full_match({strip_sql('f[3]')}, {NUMBER_SQL}) THEN 2
                 ELSE 1 END AS code
  FROM c
), per_line AS (
  SELECT file_name, line_no, count(*) AS n, min(loaded_at) AS first, max(loaded_at) AS last, max(code) AS code
  FROM v GROUP BY file_name, line_no
)
SELECT file_name, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS repeats,
       count(*) FILTER (WHERE code = 0)::BIGINT AS skipped,
       count(*) FILTER (WHERE code = 1)::BIGINT AS rejected,
       count(*) FILTER (WHERE code = 2)::BIGINT AS valid,
       min(first) AS first_loaded, max(last) AS last_loaded
FROM per_line GROUP BY file_name"""

# User-item pairs rated on several valid lines: count, range and latest rating.
REPEATED_RATING_PAIRS_SQL = "WITH " + ratings_cte() + """
, loads AS (SELECT file_name, line_no, max(loaded_at) AS loaded_at FROM rating_lines
           WHERE line IS NOT NULL GROUP BY file_name, line_no)
, r AS (SELECT rt.*, loads.loaded_at FROM rt JOIN loads USING (file_name, line_no))
SELECT "user", item, count(*)::BIGINT AS lines, min(rating) AS min_rating, max(rating) AS max_rating,
       arg_max(rating, (loaded_at, file_name, line_no)) AS last_rating
FROM r GROUP BY "user", item HAVING count(*) > 1"""

def naive_bayes_ctes() -> str:
    """CTEs 'prior' and 'lik': naive Bayes (smoothing 1) fitted on the train rows of class_lines."""
    return labeled_dense_cte("class_lines", 12) + """
, tr AS (SELECT label, features FROM ld WHERE NOT """ + test_row_sql() + """)
, k AS (SELECT count(DISTINCT label) AS kk, count(*) AS n FROM tr)
, prior AS (SELECT label, ln((count(*) + 1.0) / ((SELECT n FROM k) + (SELECT kk FROM k))) AS lp FROM tr GROUP BY label)
, fs AS (SELECT label, j, sum(features[j]) AS s FROM tr, range(1, 13) t(j) GROUP BY label, j)
, tot AS (SELECT label, sum(s) AS sc FROM fs GROUP BY label)
, lik AS (SELECT fs.label, fs.j, ln((fs.s + 1.0) / (tot.sc + 12)) AS ll FROM fs JOIN tot USING (label))"""


def naive_bayes_predictions(rows: str) -> str:
    """CTE 'pred' of the label with the largest log posterior for each row of CTE ``rows``."""
    return f"""
, post AS (
  SELECT q.file_name, q.line_no, p.label, p.lp + sum(q.features[l.j] * l.ll) AS score
  FROM {rows} q CROSS JOIN prior p JOIN lik l ON l.label = p.label
  GROUP BY q.file_name, q.line_no, p.label, p.lp
), pred AS (
  SELECT file_name, line_no, first(label ORDER BY score DESC, label ASC) AS prediction
  FROM post GROUP BY file_name, line_no
)"""


# Distinct users who rated each item among valid rating lines.
DISTINCT_RATERS_SQL = "WITH " + ratings_cte() + \
    '\nSELECT item, count(DISTINCT "user")::BIGINT AS raters FROM rt GROUP BY item'

# Naive Bayes (smoothing 1) fitted on the train rows of class_lines, applied to query_lines.
SCORE_NAIVE_BAYES_MODEL_SQL = "WITH " + naive_bayes_ctes() + ", " + dense_cte("query_lines", 12, "q0") + \
    naive_bayes_predictions("q0") + "\nSELECT file_name, line_no, prediction FROM pred"

_NB_HOLDOUT = "WITH " + naive_bayes_ctes() + """
, te AS (SELECT * FROM ld WHERE """ + test_row_sql() + ")" + naive_bayes_predictions("te") + """
, acc AS (
  SELECT avg(CASE WHEN pred.prediction = te.label THEN 1.0 ELSE 0.0 END) AS value, count(*)::BIGINT AS n_test,
         (SELECT count(*) FROM tr)::BIGINT AS n_train
  FROM te JOIN pred USING (file_name, line_no)
)"""

# Holdout precision and recall (both the share predicted right) of naive Bayes on class_lines.
BUILD_NAIVE_BAYES_MODEL_SQL = _NB_HOLDOUT + """
SELECT m AS metric, value, n_train, n_test FROM acc, (VALUES ('precision'), ('recall')) v(m)"""

# The same holdout metrics without the train count.
EVALUATE_NAIVE_BAYES_SQL = _NB_HOLDOUT + """
SELECT m AS metric, value, n_test FROM acc, (VALUES ('precision'), ('recall')) v(m)"""

# Baskets holding each item (no support column).
ITEM_BASKET_COUNTS_SQL = "WITH " + kept_cte("basket_lines") + """
, per AS (SELECT DISTINCT file_name, line_no, unnest(f) AS item FROM src)
SELECT item, count(*)::BIGINT AS baskets FROM per GROUP BY item"""

def _sparse_entries(table: str, labelled: bool) -> str:
    """CTE 'sp' of parsed entry lists: label (if any), raw tokens, 1-based indices, values."""
    tokens = "t[2:]" if labelled else "t"
    label = "t[1] AS lab," if labelled else ""
    return kept_cte(table) + f""", tok AS (
  SELECT file_name, line_no, string_split_regex(line, ' +') AS t FROM src
), sp AS (
  SELECT file_name, line_no, {label} {tokens} AS entries,
         list_transform({tokens}, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
         list_transform({tokens}, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
  FROM tok
), ok AS (
  SELECT * FROM sp
  WHERE list_bool_and(list_transform(entries, lambda x: regexp_full_match(x, '[0-9]+:' || {NUMBER_SQL})))
    AND NOT list_bool_or(list_transform(idx, lambda i: i IS NULL OR i < 1))
)"""


# Label, width and 0-based entries of every valid LibSVM line of binary_lines.
LOAD_LABELED_LIBSVM_SQL = "WITH " + _sparse_entries("binary_lines", True) + f"""
, v AS (
  SELECT * FROM ok WHERE regexp_full_match(lab, {NUMBER_SQL}) AND list_sort(list_distinct(idx)) = idx
)
SELECT file_name, line_no, TRY_CAST(lab AS DOUBLE) AS label,
       (SELECT max(list_max(idx)) FROM v)::INTEGER AS size,
       list_transform(idx, lambda i: i - 1) AS indices, vals AS "values"
FROM v"""

# Inferred width and sorted 0-based entries of every valid sparse line of sparse_query_lines.
LOAD_SPARSE_SQL = "WITH " + _sparse_entries("sparse_query_lines", False) + """
, v AS (SELECT * FROM ok WHERE len(list_distinct(idx)) = len(idx))
SELECT file_name, line_no, (SELECT max(list_max(idx)) FROM v)::INTEGER AS size,
       list_transform(list_sort(idx), lambda i: i - 1) AS indices,
       list_transform(list_grade_up(idx), lambda p: vals[p]) AS "values"
FROM v"""

# Sorted 0-based entries of every sparse line of sparse_query_lines at width 20000.
LOAD_SPARSE_FIXED_WIDTH_SQL = "WITH " + _sparse_entries("sparse_query_lines", False) + """
, v AS (SELECT * FROM ok WHERE len(list_distinct(idx)) = len(idx) AND list_max(idx) <= 20000)
SELECT file_name, line_no, 20000 AS size,
       list_transform(list_sort(idx), lambda i: i - 1) AS indices,
       list_transform(list_grade_up(idx), lambda p: vals[p]) AS "values"
FROM v"""

# Frequent brand sets of every size by a recursive walk over each order's brands.
# An order whose matched parts have no brand is an empty basket: it counts in the total only.
BRAND_ITEMSETS_SQL = """
WITH RECURSIVE j AS (
  SELECT DISTINCT l_orderkey AS o, p_brand AS i FROM lineitem JOIN part ON l_partkey = p_partkey
), b AS (
  SELECT o, i FROM j WHERE i IS NOT NULL
), r(o, last_item, items) AS (
  SELECT o, i, [i] FROM b
  UNION ALL
  SELECT r.o, b.i, list_append(r.items, b.i) FROM r JOIN b ON b.o = r.o AND b.i > r.last_item
), f AS (
  SELECT items, count(*) AS freq FROM r GROUP BY items
  HAVING count(*) >= ceil(0.02::DOUBLE * (SELECT count(DISTINCT o) FROM j))
)
SELECT items, freq::BIGINT AS freq, (row_number() OVER (ORDER BY freq DESC, items))::INTEGER AS rank FROM f
"""
