"""SQL statements of what the SQL-expressible jobs return, for DuckDB.

They run over the landed tables registered as views under their own names
(``train_lines``, ``test_lines``) and state each result independently of the
Spark code: the tests compare every job with its statement.  Hash-bucket
features are left out, as their hash has no SQL counterpart here.
"""

from __future__ import annotations

from polarix.functions.text import STOP_WORDS

# One RFC 4180 field (RE2 syntax; RE2 never backtracks, so no possessive forms).
_FIELD = r'"(?:[^"]|"")*"|[^",]*'


def _extract(k: int) -> str:
    return rf"regexp_extract(v, '^(?:(?:{_FIELD}),){{{k}}}({_FIELD})', 1)"


def _unquote(expr: str) -> str:
    return f"""CASE WHEN starts_with({expr}, '"') THEN replace(({expr})[2:-2], '""', '"') ELSE {expr} END"""


def _has_fields(k: int) -> str:
    return rf"regexp_matches(v, '^(?:(?:{_FIELD}),){{{k}}}')"


def _norm(expr: str) -> str:
    # Spark lower-cases dotted capital I to 'i' plus a combining dot; DuckDB to plain 'i'.
    return f"regexp_replace(lower(replace({expr}, 'İ', 'i' || chr(775))), '[^a-z]', ' ', 'g')"


def _label_num(expr: str) -> str:
    return rf"TRY_CAST(regexp_replace({expr}, '^\s+|\s+$', '', 'g') AS DOUBLE)"


_STOP = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS) + "]"

LINES_CTE = """
lines AS (
  SELECT DISTINCT ON (line_id) line_id, 'train' AS split, file_name, line_no, value FROM train_lines
  UNION ALL
  SELECT DISTINCT ON (line_id) line_id, 'test' AS split, file_name, line_no, value FROM test_lines
)"""

CSV_CTE = LINES_CTE + rf""",
stripped AS (
  SELECT *, regexp_replace(regexp_replace(value, '\A\x{{FEFF}}', ''), '\r\z', '') AS v FROM lines
),
raw_fields AS (
  SELECT *,
    CASE WHEN NOT regexp_full_match(v, '(?:{_FIELD})(?:,(?:{_FIELD}))*') THEN 'malformed'
         WHEN NOT {_has_fields(2)} THEN 'too_few_fields' ELSE 'ok' END AS status,
    {_extract(0)} AS f0, {_extract(2)} AS f2,
    CASE WHEN {_has_fields(3)} THEN {_extract(3)} END AS f3
  FROM stripped
),
csv AS (
  SELECT line_id, split, file_name, line_no, value, status,
    CASE WHEN status = 'ok' THEN {_unquote('f0')} END AS label_raw,
    CASE WHEN status = 'ok' THEN {_unquote('f2')} END AS text,
    CASE WHEN status = 'ok' THEN {_unquote('f3')} END AS product
  FROM raw_fields
),
labelled AS (
  SELECT *, {_label_num('label_raw')} AS label_num FROM csv
),
judged AS (
  SELECT *, CASE WHEN status <> 'ok' THEN status
                 WHEN label_num IS NULL OR label_num NOT IN (1, 2) THEN 'bad_label' END AS reason
  FROM labelled
),
corpus AS (
  SELECT line_id AS doc_id, split, label_num - 1 AS label, {_norm('text')} AS text, product
  FROM judged WHERE reason IS NULL
)"""

DOCS_CTE = CSV_CTE + f""",
docs AS (
  SELECT *, list_filter(regexp_extract_all(text, '[a-z]+'), lambda w: NOT list_contains({_STOP}, w)) AS filtered
  FROM corpus
)"""

SPLIT_CTE = LINES_CTE + f""",
pieces AS (
  SELECT line_id, split, string_split(value, ',') AS p FROM lines
),
split_parsed AS (
  SELECT line_id, split,
    CASE WHEN len(p) >= 3 THEN 'ok' ELSE 'too_few_fields' END AS status,
    CASE WHEN len(p) >= 3 THEN replace(p[1], '"', '') END AS label_raw,
    CASE WHEN len(p) >= 3 THEN p[3] END AS text
  FROM pieces
),
split_corpus AS (
  SELECT line_id AS doc_id, split, {_label_num('label_raw')} - 1 AS label, {_norm('text')} AS text
  FROM split_parsed
  WHERE status = 'ok' AND {_label_num('label_raw')} IN (1, 2)
)"""

SCAN_LINES = f"WITH {LINES_CTE} SELECT line_id, split, file_name, line_no, value FROM lines"

PARSE_LINES_CSV = f"WITH {CSV_CTE} SELECT line_id, split, label_raw, text, status FROM csv"

PARSE_LINES_SPLIT = f"WITH {SPLIT_CTE} SELECT line_id, split, label_raw, text, status FROM split_parsed"

VALIDATE_LINES = f"""WITH {CSV_CTE}
SELECT line_id, split, file_name, line_no, value, reason FROM judged WHERE reason IS NOT NULL"""

INGEST_SUMMARY = rf"""WITH
all_lines AS (
  SELECT line_id, 'train' AS split, value FROM train_lines
  UNION ALL
  SELECT line_id, 'test' AS split, value FROM test_lines
),
{CSV_CTE.replace(LINES_CTE, '''
lines AS (SELECT line_id, split, NULL AS file_name, NULL AS line_no, value FROM all_lines)''')}
SELECT split, coalesce(reason, 'ok') AS outcome, count(DISTINCT line_id)::BIGINT AS lines, count(*)::BIGINT AS rows
FROM judged GROUP BY ALL"""

ENCODE_LABEL = f"WITH {CSV_CTE} SELECT doc_id AS line_id, split, label FROM corpus"

NORMALIZE_TEXT = f"WITH {CSV_CTE} SELECT doc_id AS line_id, split, text FROM corpus"

PREPARE_CORPUS = f"WITH {CSV_CTE} SELECT doc_id, split, label, text FROM corpus"

PREPARE_CORPUS_SPLIT_MODE = f"WITH {SPLIT_CTE} SELECT doc_id, split, label, text FROM split_corpus"

PARSE_MODE_DIFFERENCES = f"""WITH {CSV_CTE.replace(LINES_CTE, SPLIT_CTE)}
SELECT coalesce(c.doc_id, s.doc_id) AS doc_id, coalesce(c.split, s.split) AS split,
       c.label AS csv_label, s.label AS split_label, c.text AS csv_text, s.text AS split_text
FROM corpus c FULL OUTER JOIN split_corpus s ON c.doc_id = s.doc_id
WHERE c.label IS DISTINCT FROM s.label OR c.text IS DISTINCT FROM s.text"""

TRAIN_VALIDATION_SPLIT = f"""WITH {CSV_CTE}
SELECT doc_id,
  CASE WHEN ('0x' || substr(md5('2018:' || doc_id::VARCHAR), 1, 8))::UBIGINT % 100 < 70
       THEN 'fit' ELSE 'validation' END AS part
FROM corpus WHERE split = 'train'"""

PREVIEW_ROWS = f"""WITH {CSV_CTE}
SELECT doc_id, split, label, text, n FROM (
  SELECT *, (row_number() OVER (PARTITION BY split ORDER BY doc_id))::INTEGER AS n FROM corpus
) WHERE n <= 20"""

TOKENS_CTE = DOCS_CTE + """,
tokens AS (SELECT doc_id, split, label, unnest(filtered) AS term FROM docs)"""

CORPUS_PROFILE = f"""WITH {TOKENS_CTE},
per_split AS (
  SELECT split, count(*)::BIGINT AS docs,
    count(*) FILTER (WHERE label = 1)::BIGINT AS good,
    count(*) FILTER (WHERE label = 0)::BIGINT AS bad,
    count(DISTINCT text)::BIGINT AS distinct_texts,
    count(*) FILTER (WHERE len(filtered) = 0)::BIGINT AS empty_docs,
    sum(len(filtered))::BIGINT AS tokens
  FROM docs GROUP BY split
),
terms AS (SELECT split, count(DISTINCT term)::BIGINT AS distinct_terms FROM tokens GROUP BY split)
SELECT p.split, docs, good, bad, distinct_texts, empty_docs, tokens, coalesce(distinct_terms, 0)::BIGINT AS distinct_terms
FROM per_split p LEFT JOIN terms t USING (split)"""

TOKENIZE = f"""WITH {CSV_CTE}
SELECT doc_id, split, regexp_extract_all(text, '[a-z]+') AS words FROM corpus"""

REMOVE_STOPWORDS = f"WITH {DOCS_CTE} SELECT doc_id, split, filtered FROM docs"

TERM_DOCUMENT_FREQUENCY = f"""WITH {TOKENS_CTE}
SELECT term, count(DISTINCT doc_id)::BIGINT AS df, count(*)::BIGINT AS total
FROM tokens WHERE split = 'train' GROUP BY term"""

CLASS_TERM_COUNTS = f"""WITH {TOKENS_CTE}
SELECT term, label, count(DISTINCT doc_id)::BIGINT AS docs, count(*)::BIGINT AS occurrences
FROM tokens WHERE split = 'train' GROUP BY term, label"""


def _bayes_ctes(fit_docs: str, score_docs: str) -> str:
    """Vocabulary, counts, model and margins; ``fit_docs``/``score_docs`` are row filters on docs."""
    return f"""
fit_tokens AS (SELECT doc_id, label, unnest(filtered) AS term FROM docs WHERE {fit_docs}),
tdf AS (SELECT term, count(DISTINCT doc_id) AS df, count(*) AS total FROM fit_tokens GROUP BY term),
ranked AS (
  SELECT term, (row_number() OVER (ORDER BY total DESC, term ASC) - 1)::INTEGER AS term_index,
         total::BIGINT AS total, df::BIGINT AS df
  FROM tdf WHERE df >= 5
),
vocab AS (SELECT * FROM ranked WHERE term_index < 20000),
fit_counts AS (
  SELECT t.label, v.term_index, count(*)::DOUBLE AS c
  FROM fit_tokens t JOIN vocab v USING (term) GROUP BY ALL
),
sums AS (
  SELECT v.term_index, v.term,
    coalesce(sum(c) FILTER (WHERE label = 0), 0) AS s0,
    coalesce(sum(c) FILTER (WHERE label = 1), 0) AS s1
  FROM vocab v LEFT JOIN fit_counts f USING (term_index) GROUP BY ALL
),
totals AS (SELECT sum(s0) AS t0, sum(s1) AS t1, count(*) AS width FROM sums),
classes AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
  FROM docs WHERE {fit_docs}
),
model AS (
  SELECT term_index, term,
    ln((s0 + 1) / (t0 + width)) AS theta_bad, ln((s1 + 1) / (t1 + width)) AS theta_good,
    ln((n0 + 1) / (n + 2)) AS log_prior_bad, ln((n1 + 1) / (n + 2)) AS log_prior_good
  FROM sums, totals, classes
),
priors AS (SELECT ln((n1 + 1) / (n + 2)) - ln((n0 + 1) / (n + 2)) AS prior FROM classes),
score_counts AS (
  SELECT t.doc_id, v.term_index, count(*)::DOUBLE AS c
  FROM (SELECT doc_id, unnest(filtered) AS term FROM docs WHERE {score_docs}) t
  JOIN vocab v USING (term) GROUP BY ALL
),
dots AS (
  SELECT s.doc_id, sum(s.c * (m.theta_good - m.theta_bad)) AS dot
  FROM score_counts s JOIN model m USING (term_index) GROUP BY s.doc_id
),
scores AS (
  SELECT d.doc_id, d.label, d.product, p.prior + coalesce(x.dot, 0) AS margin
  FROM docs d CROSS JOIN priors p LEFT JOIN dots x USING (doc_id) WHERE {score_docs}
)"""


_BAYES = DOCS_CTE + "," + _bayes_ctes("split = 'train'", "split = 'test'")

BUILD_VOCABULARY = f"WITH {_BAYES} SELECT term, term_index, total, df FROM vocab"

COUNT_VECTORIZE = f"""WITH {_BAYES}
SELECT t.doc_id, t.split, v.term_index, count(*)::DOUBLE AS count
FROM (SELECT doc_id, split, unnest(filtered) AS term FROM docs) t JOIN vocab v USING (term) GROUP BY ALL"""

VOCABULARY_COVERAGE = f"""WITH {_BAYES},
covered AS (
  SELECT t.doc_id, count(*) AS c
  FROM (SELECT doc_id, unnest(filtered) AS term FROM docs) t JOIN vocab v USING (term) GROUP BY t.doc_id
),
per_doc AS (
  SELECT d.doc_id, d.split, len(d.filtered) AS n, coalesce(c.c, 0) AS c
  FROM docs d LEFT JOIN covered c USING (doc_id)
)
SELECT split, count(*)::BIGINT AS docs, sum(n)::BIGINT AS tokens, sum(c)::BIGINT AS covered,
  CASE WHEN sum(n) > 0 THEN sum(c) / sum(n) END AS coverage,
  count(*) FILTER (WHERE c = 0)::BIGINT AS empty_docs
FROM per_doc GROUP BY split"""

FIT_NAIVE_BAYES_COUNTS = f"""WITH {_BAYES}
SELECT term_index, term, theta_bad, theta_good, log_prior_bad, log_prior_good FROM model"""

SCORE_NAIVE_BAYES_COUNTS = f"""WITH {_BAYES}
SELECT doc_id, label, margin, 1 / (1 + exp(-margin)) AS probability,
  CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
FROM scores"""

INDICATIVE_TERMS = f"""WITH {_BAYES},
ratios AS (
  SELECT 'good' AS class, term, theta_good - theta_bad AS log_ratio FROM model
  UNION ALL
  SELECT 'bad' AS class, term, theta_bad - theta_good AS log_ratio FROM model
)
SELECT class, rank, term, log_ratio FROM (
  SELECT *, (row_number() OVER (PARTITION BY class ORDER BY round(log_ratio, 9) DESC, term ASC))::INTEGER AS rank FROM ratios
) WHERE rank <= 25"""


def _curve_ctes(keys: str = "") -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f""",
points AS (
  SELECT {sel}round(margin, 6) AS score,
    count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM scores GROUP BY ALL
),
cum AS (
  SELECT *, sum(pos) OVER ({part} ORDER BY score DESC) AS tp, sum(neg) OVER ({part} ORDER BY score DESC) AS fp,
         sum(pos) OVER ({part}) AS p_all, sum(neg) OVER ({part}) AS n_all
  FROM points
),
terms AS (
  SELECT *, tp - pos AS tp0, fp - neg AS fp0, tp / (tp + fp) AS prec FROM cum
),
area_terms AS (
  SELECT *,
    CASE WHEN p_all > 0 AND n_all > 0 THEN (fp - fp0) * (tp + tp0) / (2.0 * n_all * p_all) END AS roc_t,
    CASE WHEN p_all > 0 THEN (tp - tp0) * (prec + CASE WHEN tp0 + fp0 = 0 THEN prec ELSE tp0 / (tp0 + fp0) END)
         / (2.0 * p_all) END AS pr_t
  FROM terms
),
areas AS (
  SELECT {sel}
    CASE WHEN max(p_all) = 0 THEN 0.0 WHEN max(n_all) = 0 THEN 1.0 ELSE sum(pr_t) END AS pr,
    CASE WHEN max(p_all) = 0 THEN 0.0 WHEN max(n_all) = 0 THEN 1.0 ELSE sum(roc_t) END AS auc,
    (max(p_all) + max(n_all))::BIGINT AS docs, max(p_all)::BIGINT AS positives
  FROM area_terms {('GROUP BY ' + keys) if keys else ''}
)"""


AREA_UNDER_PR = f"WITH {_BAYES}{_curve_ctes()} SELECT pr AS value, docs, positives FROM areas"

AREA_UNDER_ROC = f"WITH {_BAYES}{_curve_ctes()} SELECT auc AS value, docs, positives FROM areas"

ROC_CURVE_POINTS = f"""WITH {_BAYES}{_curve_ctes()}
SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
  CASE WHEN p_all > 0 THEN tp / p_all END AS tpr, CASE WHEN n_all > 0 THEN fp / n_all END AS fpr
FROM cum"""

PR_CURVE_POINTS = f"""WITH {_BAYES}{_curve_ctes()}
SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
  CASE WHEN p_all > 0 THEN tp / p_all END AS recall, tp / (tp + fp) AS precision
FROM cum"""

AREAS_BY_PRODUCT = f"""WITH {_BAYES}{_curve_ctes('product')}
SELECT product, docs, positives, pr, auc FROM areas"""

_VALIDATION = DOCS_CTE + """,
parted AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('2018:' || doc_id::VARCHAR), 1, 8))::UBIGINT % 100 < 70
                 THEN 'fit' ELSE 'validation' END AS part
  FROM docs WHERE split = 'train'
)""" + "," + _bayes_ctes("split = 'train' AND doc_id IN (SELECT doc_id FROM parted WHERE part = 'fit')",
                         "split = 'train' AND doc_id IN (SELECT doc_id FROM parted WHERE part = 'validation')")

BAYES_VALIDATION_EVAL = f"""WITH {_VALIDATION}{_curve_ctes()}
SELECT 'pr' AS metric, pr AS value, docs, positives FROM areas
UNION ALL
SELECT 'auc' AS metric, auc AS value, docs, positives FROM areas"""
